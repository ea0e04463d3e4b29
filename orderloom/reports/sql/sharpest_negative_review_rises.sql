-- Each month's three largest rises in negatively reviewed items over the calendar month before.
WITH counts AS (
    SELECT *, (year_month || '-01')::DATE AS first_day FROM negative_reviews_mom
    WHERE english_category IS NOT NULL
), rises AS (
    SELECT now.year_month, now.english_category, now.negative_review_count,
        coalesce(past.negative_review_count, 0) AS previous_count,
        now.negative_review_count - previous_count AS increase
    FROM counts now
    LEFT JOIN counts past ON past.english_category = now.english_category
        AND past.first_day + INTERVAL 1 MONTH = now.first_day
    WHERE now.year_month > (SELECT min(year_month) FROM counts)
)
SELECT year_month,
    (row_number() OVER (PARTITION BY year_month ORDER BY increase DESC, english_category))::INTEGER
        AS rise_rank,
    * EXCLUDE (year_month)
FROM rises
WHERE increase > 0
QUALIFY rise_rank <= 3
