"""Column lineage: track each column's source Parquet folder through any number of joins.

A job can then count a key's values by scanning just the source column, instead of recomputing its
whole DataFrame. The origin is stored as column metadata, which Spark preserves through selects,
renames, joins and groupings, and drops for derived columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from orderloom.session import needs_salting
from orderloom.sources.files import Folder

_FOLDER = "origin_folder"
_COLUMN = "origin_column"


def with_origin_metadata(
    spark: SparkSession, schema: StructType, folder: str
) -> StructType:
    """Return the read schema for ``folder``, with origin metadata if the session needs salting."""
    if not needs_salting(spark):
        return schema
    annotated_schema = StructType()
    for field in schema:
        origin = {_FOLDER: folder, _COLUMN: field.name}
        annotated_schema.add(
            field.name, field.dataType, metadata=field.metadata | origin
        )
    return annotated_schema


def read_origin_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame | None:
    """Read ``columns`` from their source if all came unchanged from one existing folder."""
    spark = df.sparkSession
    fields = [df.schema[name] for name in columns]
    folder, *other_folders = {field.metadata.get(_FOLDER) for field in fields}
    if other_folders or folder is None or not Folder(spark, folder).has(""):
        return None
    types = {field.metadata[_COLUMN]: field.dataType for field in fields}
    reader = spark.read.schema(
        StructType([StructField(*item) for item in types.items()])
    )
    return (
        reader.parquet(folder)
        .select([field.metadata[_COLUMN] for field in fields])
        .toDF(*columns)
    )
