"""Models over the star schema, trained without sampling using aggregations or Spark MLlib."""
