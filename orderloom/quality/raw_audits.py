"""Audits of the raw exports, before deduplication or filtering."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    map_from_arrays,
    struct,
    trim,
    when,
)

from orderloom.datasets import DATASETS, EXPORT_DATE, Dataset, Field
from orderloom.functions.sketches import distinct_sketch
from orderloom.operators.joins import union_by_name
from orderloom.plans.silver import RowSource
from orderloom.quality.checks import QualityError
from orderloom.sources.tables import Table


def profile_columns(
    raw: RowSource, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Profile nulls, blanks, maximum length and approximate distinct count per column and export."""

    def build_column_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(trim(name) == "").alias("blank_count"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )

    def profile_dataset(dataset: Dataset) -> DataFrame:
        column_stats = array(*map(build_column_stats, dataset.csv_columns)).alias(
            "columns"
        )
        per_export = raw(dataset).groupBy(EXPORT_DATE).agg(column_stats)
        return per_export.select(
            _dataset_name_column(dataset), EXPORT_DATE, inline("columns")
        )

    return union_by_name([profile_dataset(dataset) for dataset in datasets])


def audit_duplicate_keys(
    raw: RowSource, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Count duplicate, changed and conflicting keys in each keyed dataset.

    Exact duplicates are harmless and changes are expected. A conflict means that a key has
    differing rows in its latest export, so only the tie-breaker determines the current row.
    """

    def audit_dataset(dataset: Dataset) -> DataFrame:
        df = dataset.typed(raw(dataset), *dataset.bronze_only)
        # Deduplicate, keeping each version's last export date; aggregate by key and date, then by key.
        distinct_versions = df.groupBy(
            *(name for name in df.columns if name != EXPORT_DATE)
        ).agg(count("*").alias("copies"), F.max(EXPORT_DATE).alias("last_sent"))
        key_date_counts = distinct_versions.groupBy(*dataset.key, "last_sent").agg(
            F.sum("copies").alias("copies"), count("*").alias("variants")
        )
        last_conflict_date = F.max(when(col("variants") > 1, col("last_sent")))
        key_stats = key_date_counts.groupBy(*dataset.key).agg(
            F.sum("copies").alias("copies"),
            F.sum("variants").alias("variants"),
            (last_conflict_date == F.max("last_sent")).alias("conflicts"),
        )
        return key_stats.agg(
            _dataset_name_column(dataset),
            coalesce(F.sum("copies"), lit(0)).alias("raw_rows"),
            count("*").alias("distinct_keys"),
            count_if(col("copies") > 1).alias("repeated_keys"),
            count_if(col("variants") > 1).alias("changed_keys"),
            count_if("conflicts").alias("conflicting_keys"),
        )

    return union_by_name(
        [audit_dataset(dataset) for dataset in datasets if dataset.key]
    )


def find_cast_failures(
    raw: RowSource, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return raw rows with a number or timestamp that silver would silently cast to null.

    ``raw_row`` maps each column to its raw string and ``failures`` lists the failed casts. Null
    and blank values are not failures.
    """

    def build_failure_struct(field: Field) -> Column:
        details = struct(
            lit(field.raw_name).alias("column_name"),
            col(field.raw_name).alias("raw_value"),
        )
        return when(_is_cast_failure(field), details)

    def find_failing_rows(dataset: Dataset, fields: list[Field]) -> DataFrame:
        names = dataset.csv_columns
        return (
            raw(dataset)
            .filter(reduce(or_, map(_is_cast_failure, fields)))
            .select(
                _dataset_name_column(dataset),
                EXPORT_DATE,
                map_from_arrays(lit(names), array(*names)).alias("raw_row"),
                array_compact(array(*map(build_failure_struct, fields))).alias(
                    "failures"
                ),
            )
        )

    cast_fields = {
        dataset: [field for field in dataset.fields if field.can_fail]
        for dataset in datasets
    }
    return union_by_name(
        [
            find_failing_rows(dataset, fields)
            for dataset, fields in cast_fields.items()
            if fields
        ]
    )


def quarantine_cast_failures(
    raw: RowSource, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Quarantine :func:`find_cast_failures` rows; return each failing value's count and export dates.

    With ``strict`` any failure raises :class:`QualityError`, after the quarantine is written.
    """
    quarantine.replace(find_cast_failures(raw))
    failures = quarantine.read().select("dataset", EXPORT_DATE, inline("failures"))
    if strict and (example := failures.first()):
        raise QualityError(
            f"{example.dataset}.{example.column_name} holds the unreadable value "
            f"{example.raw_value!r}; all failing rows are in {quarantine.path}"
        )
    return failures.groupBy("dataset", "column_name", "raw_value").agg(
        count("*").alias("failure_count"),
        F.min(EXPORT_DATE).alias("first_export"),
        F.max(EXPORT_DATE).alias("last_export"),
    )


def _is_cast_failure(field: Field) -> Column:
    return (trim(field.raw_name) != "") & field.value().isNull()


def _dataset_name_column(dataset: Dataset) -> Column:
    return lit(dataset.raw_table).alias("dataset")
