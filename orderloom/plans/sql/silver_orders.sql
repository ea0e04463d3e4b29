-- Each order's current version.
SELECT * EXCLUDE (export_date) FROM dedupe_latest
