"""Bronze layer: every exported row as raw text, with its load time and source file."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from orderloom.datasets import DATASETS, Dataset
from orderloom.operators.joins import lookup
from orderloom.plans.warehouse import Warehouse
from orderloom.session import run_in_parallel
from orderloom.sources.csv_files import (
    list_deliveries,
    naming_malformed_files,
    read_by_header,
    with_load_time,
)
from orderloom.sources.csv_lines import LOADED, MALFORMED, parse_lines, read_lines
from orderloom.sources.csv_records import SOURCE_FILE
from orderloom.sources.files import Folder
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Table


def ingest(
    landing_root: str, warehouse: Warehouse, datasets: Sequence[Dataset] = DATASETS
) -> dict[str, int]:
    """Append new CSV files to bronze and return the number of files loaded per dataset.

    A dataset's files are under ``<landing_root>/<dataset>/``, in one date-suffixed folder per
    export (``export_date=2024-06-01``). Each is loaded once and must not change afterwards. Any
    other file, such as ``<landing_root>/<dataset>.csv``, uses its modification date as the export
    date and is reloaded whenever a new export overwrites it.

    A malformed file raises :class:`~orderloom.sources.csv_files.MalformedFileError`, and none of
    that dataset's pending files is marked as loaded. Fix the file, or move it out of the landing
    zone and load it with :func:`ingest_damaged_files`.
    """
    jobs = [
        partial(_ingest_dataset, landing_root, warehouse, dataset)
        for dataset in datasets
    ]
    return dict(
        zip(
            (dataset.name for dataset in datasets),
            run_in_parallel(warehouse.spark, jobs),
        )
    )


def _ingest_dataset(landing_root: str, warehouse: Warehouse, dataset: Dataset) -> int:
    spark = warehouse.spark
    table = warehouse.bronze(dataset)
    landing = Folder(spark, landing_root)
    if not landing.has(""):
        raise FileNotFoundError(landing.path)
    pending_files = {}
    if names := landing.names(f"{dataset.name}{{,.csv,.csv.gz,.csv.bz2}}"):
        landed_files = list_deliveries(
            spark, [f"{landing.path}/{name}" for name in names]
        )
        pending_files = dict(
            landed_files.join(table.sources(), "source", "left_anti").collect()
        )
    if pending_files or not table.exists():
        with naming_malformed_files():
            raw_df = read_by_header(
                spark, list(pending_files.values()), dataset.csv_columns
            )
            table.append(with_load_time(raw_df), sources=list(pending_files))
    return len(pending_files)


def _filter_new_file_rows(df: DataFrame, table: Table) -> DataFrame:
    """Keep only the rows whose source file does not appear in any row of ``table``."""
    if not table.exists():
        return df
    return lookup(
        df, table.read().select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_anti"
    )


def ingest_lines(
    lines: DataFrame, columns: Sequence[str], bronze: Table, quarantine: Table
) -> DataFrame:
    """Load files with schema drift or corrupt records line by line; return each line's outcome.

    Valid lines go to ``bronze`` and malformed ones go verbatim to ``quarantine``. Each table skips
    files it has already loaded. See :func:`~orderloom.sources.csv_lines.parse_lines` for the rules.
    """
    parsed_df = materialize(parse_lines(lines, columns))
    stamped_df = with_load_time(parsed_df.withColumn(SOURCE_FILE, col("file_name")))
    valid_df = stamped_df.filter(col("outcome") == LOADED).drop(
        "outcome", "file_name", "line_text"
    )
    malformed_df = stamped_df.filter(col("outcome") == MALFORMED).drop(
        "outcome", *columns
    )
    run_in_parallel(
        lines.sparkSession,
        [
            partial(bronze.append, _filter_new_file_rows(valid_df, bronze)),
            partial(quarantine.append, _filter_new_file_rows(malformed_df, quarantine)),
        ],
    )
    return parsed_df.drop("line_text")


def ingest_damaged_files(
    path: str, warehouse: Warehouse, dataset: Dataset
) -> DataFrame:
    """Load the valid lines of a dataset's damaged files and count lines per file and outcome.

    Keep these files outside the landing zone so that :func:`ingest` does not also load them.
    """
    lines = read_lines(warehouse.spark, path)
    quarantine = warehouse.quality("malformed_lines")
    outcomes = ingest_lines(
        lines, dataset.csv_columns, warehouse.bronze(dataset), quarantine
    )
    return outcomes.groupBy("file_name", "outcome").agg(count("*").alias("lines"))
