"""Line-by-line parsing of potentially malformed CSV files.

Spark's CSV reader either repairs an unmatched quote or merges the following lines into the field.
This module validates each line independently against its file's header, so that malformed lines
are isolated and can be reported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from orderloom.datasets import EXPORT_DATE
from orderloom.operators.joins import lookup
from orderloom.sources.csv_files import EVERY_CSV_FILE, with_origin
from orderloom.sources.csv_records import (
    BYTE_ORDER_MARK,
    SOURCE_FILE,
    is_valid,
    leading_fields,
    unquoted,
)
from orderloom.sources.scratch import materialize

LOADED = "loaded"
MALFORMED = "malformed"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``file_name``, ``line_no``, ``line_text`` and export date.

    Large files are read and numbered in parallel, block by block. Only per-block line counts are
    shuffled to a single partition per file, to compute each block's line number offset.
    """
    raw_lines = with_origin(spark.read.options(**EVERY_CSV_FILE).text(path))
    lines = materialize(
        raw_lines.select(
            col(SOURCE_FILE).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
            EXPORT_DATE,
        )
    )
    block_key = ["file_name", "block"]
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*block_key, (last_line_no - col("last_position")).alias("shift"))
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    lines_with_offsets = lookup(lines, block_offsets, block_key, "inner")
    return lines_with_offsets.select("file_name", line_no, "line_text", EXPORT_DATE)


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign an ``outcome`` to each line after the header and parse loaded lines into ``columns``.

    ``lines`` must have ``file_name``, ``line_no`` and ``line_text``; all input columns are
    preserved. The outcome is the first match among ``blank``, ``repeated_header``, ``malformed``
    (an invalid field in the line or its header, or a field count mismatch) and ``loaded``. Empty
    and missing fields are null.
    """
    input_cols = lines.columns
    lines = lines.withColumn("text", regexp_replace("line_text", r"\r\z", ""))
    first_line = regexp_replace(min_by("text", "line_no"), f"^{BYTE_ORDER_MARK}", "")
    header_names = transform("fields", unquoted)
    column_positions = [
        array_position(header_names, name).alias(name) for name in columns
    ]
    headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"), first_line.alias("header"))
        .withColumn("fields", leading_fields("header"))
        .select(
            "file_name",
            "header_no",
            "header",
            when(is_valid("header", "fields"), size("fields")).alias("width"),
            struct(*column_positions).alias("places"),
        )
    )
    outcome = (
        when(col("text") == "", "blank")
        .when(col("text") == col("header"), "repeated_header")
        .when(is_valid("text", "fields") & (size("fields") == col("width")), LOADED)
        .otherwise(MALFORMED)
    )
    classified_lines = (
        lookup(lines, headers, "file_name", "inner")
        .filter(col("line_no") > col("header_no"))
        .withColumn("fields", leading_fields("text"))
        .withColumn("outcome", outcome)
    )

    def extract_field(name: str) -> Column:
        position = col("places")[name].cast("int")
        field = nullif(unquoted(get("fields", position - 1)), lit(""))
        return when(col("outcome") == LOADED, field).alias(name)

    return classified_lines.select(*input_cols, "outcome", *map(extract_field, columns))
