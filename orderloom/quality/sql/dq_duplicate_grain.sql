-- One check, before and after cleaning.
SELECT * FROM checks_by_stage WHERE check_name = 'duplicate_grain'
