"""Readers and writers for CSV files, export archives and the warehouse's Parquet tables."""
