"""Warehouse jobs: full and incremental loads from landing files to bronze, silver and gold."""
