"""Streaming jobs that keep tables up to date as export files arrive.

Corrections can arrive months late and must still be applied, so no watermark can safely evict
state. Spark's state store holds the latest version of every key. Each micro-batch upserts its keys'
latest versions into plain Parquet tables, using batch operators that can split a skewed order key.
"""
