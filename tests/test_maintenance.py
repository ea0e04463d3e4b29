"""Test merge, republish and withdrawal against reference SQL over the applicable exports."""

from collections import defaultdict
from datetime import date

import pytest

from orderloom.datasets import DATASETS
from orderloom.plans import queries
from orderloom.plans.silver import silver_key
from orderloom.sql_definitions import build_sql_query
from tests.samples import make_edge_case_rows, write_exports
from tests.support import assert_rows, run_sql

pytestmark = pytest.mark.usefixtures("interpreted")

JUNE = date(2024, 6, 1)
AUGUST = date(2024, 8, 1)
DECEMBER = date(2024, 12, 1)


@pytest.fixture
def built_from(tmp_path_factory):
    """Return a factory for readers that run reference SQL on edge-case exports filtered by date."""

    def make_reader(date_filter):
        rows = {
            dataset: [r for r in rows if date_filter(r[-1])]
            for dataset, rows in make_edge_case_rows(1).items()
        }
        folder = write_exports(tmp_path_factory.mktemp("exports"), rows)

        def read(name):
            columns, result_rows = run_sql(build_sql_query(name), folder)
            return [dict(zip(columns, row)) for row in result_rows]

        return read

    return make_reader


def test_incremental_silver_merge_matches_full_rebuild(spark, awkward, built_from):
    expected = []
    for day in (AUGUST, DECEMBER):
        readers = [
            built_from(date_filter)
            for date_filter in (day.__gt__, day.__eq__, day.__ge__)
        ]
        for dataset in DATASETS:
            tables = [read(dataset.silver_table) for read in readers]
            existing_keys, batch_keys, _ = (
                {tuple(map(row.get, silver_key(dataset))) for row in table}
                for table in tables
            )
            values = [value for row in tables[2] for value in row.values()]
            char_count = sum(len(value) for value in values if isinstance(value, str))
            stats = len(tables[2]), values.count(None), char_count
            expected.append(
                (
                    dataset.silver_table,
                    day,
                    len(batch_keys & existing_keys),
                    len(batch_keys - existing_keys),
                    *stats,
                )
            )
    assert_rows(queries.silver_incremental_merge(spark, awkward, JUNE), expected)


def test_paths_and_views_expose_only_current_published_version(
    spark, awkward, built_from
):
    readers = built_from(JUNE.__ge__), built_from(DECEMBER.__ge__)
    row_counts = queries.warehouse_republish(spark, awkward, JUNE).collect()
    assert len(row_counts) == 23
    for row in row_counts:
        name = row.object_name.removeprefix("gold_").removeprefix("vw_")
        expected = [
            len(read(name.replace("fact_order_item", "fact_sales"))) for read in readers
        ]
        assert [row.rows_before, row.rows_after] == expected


def test_withdrawal_matches_fact_built_from_remaining_exports(
    spark, awkward, built_from
):
    before, after = (
        built_from(date_filter)("fact_sales")
        for date_filter in (DECEMBER.__ge__, AUGUST.__ne__)
    )
    after_by_key = {(row["order_id"], row["order_item_id"]): row for row in after}
    monthly_totals = defaultdict(lambda: [0, 0, 0, 0, 0.0])
    for row in before:
        after_row = after_by_key.get((row["order_id"], row["order_item_id"]))
        for index, increment in (
            (0, 1),
            (2, after_row is None),
            (3, after_row not in (None, row)),
        ):
            monthly_totals[row["partition_year_month"]][index] += increment
    for row in after:
        monthly_totals[row["partition_year_month"]][1] += 1
        monthly_totals[row["partition_year_month"]][4] += row["total_item_value"] or 0
    expected = [(month, *totals) for month, totals in monthly_totals.items()]
    assert_rows(queries.export_withdrawal(spark, awkward, AUGUST), expected)


def test_maintenance_of_empty_warehouse_reports_no_rows(spark, empty):
    assert queries.export_withdrawal(spark, empty).isEmpty()
    assert {row[2:] for row in queries.warehouse_republish(spark, empty).collect()} == {
        (0, 0)
    }
