-- The eight checks before and after cleaning.
SELECT 'landed' AS stage, * FROM dq_suite_landed
UNION ALL SELECT 'gold', * FROM dq_suite
