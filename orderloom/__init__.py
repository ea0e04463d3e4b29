"""A Spark marketplace warehouse that builds a star schema, checks and reports from CSV exports."""
