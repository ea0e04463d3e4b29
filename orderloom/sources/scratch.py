"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, when

from orderloom.session import dropping_shuffle_files
from orderloom.sources.files import TemporaryFolder
from orderloom.sources.origins import with_origin_metadata

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark's default, Snappy, only compresses repeated sequences, so unique ID columns do not shrink.
PARQUET_CODEC = "zstd"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return TemporaryFolder(
        spark, _get_checkpoint_root(spark), f"orderloom-{label}"
    ).path


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with dropping_shuffle_files(spark):
        rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(with_origin_metadata(spark, rows.schema, path)).parquet(
        path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet and reading them back.

    This truncates the lineage. Unlike an RDD checkpoint, the Parquet copy supports column pruning
    and gives the planner accurate size statistics for choosing join strategies.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running jobs accumulate no files."""
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), "orderloom-step")
    try:
        yield _write_and_reload(rows, folder.path)
    finally:
        folder.discard()


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows that satisfy ``condition`` in the same pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count(when(condition, 1))
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]
