"""Data quality: pass/fail checks, diagnostic audits and location data cleansing."""
