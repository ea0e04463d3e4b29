"""End-to-end pipeline runs: failure recovery, incremental loads and the CLI."""

import os
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import accumulate
from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.datasets import (
    DATASETS,
    ITEMS,
    ORDER_DATASETS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from orderloom.named_jobs import named_queries
from orderloom.plans import refresh
from orderloom.plans.bronze import ingest
from orderloom.plans.catalog import publish_views
from orderloom.plans.refresh import apply_export
from orderloom.plans.run import load_to_gold, run_warehouse
from orderloom.plans.silver import clean
from orderloom.plans.star import Star
from orderloom.plans.warehouse import Warehouse
from orderloom.quality.checks import QualityError
from orderloom.sources.exports import Exports
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Table
from orderloom.sources.upserts import upsert
from orderloom.streaming.launch import STREAMS
from tests.samples import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_edge_case_rows,
    make_raw_row,
    write_exports,
    write_landing,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")

ROWS = make_edge_case_rows(seed=2)
DIMENSIONS = ("dim_customer", "dim_seller", "dim_product", "dim_date")
GOLD_TABLES = (*DIMENSIONS, "fact_sales", "fact_order_item", "fact_orders")


def take_alternate_rows(start):
    """Return every other row, so each half has new keys, updates and late-arriving files."""
    return {dataset: rows[start::2] for dataset, rows in ROWS.items()}


def contents(warehouse):
    """Collect each table's rows, reading silver and gold by path as any Spark job would."""
    tables = {
        name: warehouse.spark.read.parquet(warehouse.gold(name).path)
        for name in GOLD_TABLES
    }
    tables["checks"] = warehouse.quality("gold_checks").read()
    for dataset in DATASETS:
        tables[dataset.raw_table] = (
            warehouse.bronze(dataset).read().select(dataset.raw_schema.names)
        )
        tables[dataset.silver_table] = warehouse.spark.read.parquet(
            warehouse.silver(dataset).path
        )
    return {name: df.collect() for name, df in tables.items()}


def assert_same_tables(warehouse, expected_warehouse):
    expected = contents(expected_warehouse)
    for name, rows in contents(warehouse).items():
        assert_rows(rows, expected[name])


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("landing"), ROWS)


@pytest.fixture(scope="module")
def finished(spark, landing):
    warehouse = Warehouse.temporary(spark)
    run_warehouse(landing, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Write the landing rows as an archive. Empty strings become null, as in a CSV round trip."""
    rows = {
        dataset: [[value or None for value in row] for row in ROWS[dataset]]
        for dataset in ROWS
    }
    return write_exports(tmp_path_factory.mktemp("archive"), rows)


@pytest.mark.parametrize(
    "name",
    [
        "seller_late_deliveries",
        "shipping_lane_performance",
        "payment_allocation",
        "monthly_restatements",
        "dq_suite",
        "dq_null_keys",
        "source_orphans",
        "duplicate_key_report",
        "product_family_imputation",
    ],
)
def test_job_results_match_between_warehouse_and_archive(
    spark, finished, archive, name
):
    job = named_queries()[name]
    assert_rows(job(spark, finished.root), job(spark, archive))


def test_warehouse_report_reads_only_gold(spark, finished):
    files = named_queries()["delivery_lag_by_state"](spark, finished.root).inputFiles()
    assert files and all("/gold/" in file for file in files)


def test_csv_run_matches_star_schema_built_from_exports(spark, finished, archive):
    star = Star.of(Exports(spark, archive))
    assert_rows(finished.gold("fact_sales").read(), star.fact_sales)
    customers = finished.gold("dim_customer").read()
    assert_rows(customers.drop("customer_sk"), star.dimension("customer"))


def test_silver_stores_only_current_rows_with_cleaned_schema(spark, finished, archive):
    for dataset in DATASETS:
        actual = spark.read.parquet(finished.silver(dataset).path)
        expected = clean(Exports(spark, archive).raw, dataset)
        assert actual.dtypes == expected.dtypes and "export_date" not in actual.columns
        assert_rows(actual, expected)


@pytest.mark.parametrize("incremental", [False, True])
def test_rerunning_completed_run_writes_nothing(landing, finished, incremental):
    root = Path(finished.root.removeprefix("file:"))
    paths_before = set(root.rglob("*"))
    run_warehouse(landing, finished, incremental)
    assert paths_before and set(root.rglob("*")) == paths_before


@pytest.mark.parametrize("incremental", [False, True])
def test_repeatedly_interrupted_second_load_matches_full_run(
    monkeypatch, tmp_path, warehouse, finished, incremental
):
    landing = write_landing(tmp_path, take_alternate_rows(0), "first.csv")
    run_warehouse(landing, warehouse, incremental)
    write_landing(tmp_path, take_alternate_rows(1), "second.csv")

    original_publish = Table.publish
    payments = warehouse.silver(PAYMENTS)
    products = warehouse.silver(PRODUCTS)
    fact = warehouse.gold("fact_sales")
    mid_stages = [[payments, products], [fact]]
    for failing in [
        [warehouse.bronze(ORDERS)],
        *mid_stages,
        [warehouse.gold("fact_order_item")],
    ]:
        rows_before = {table.path: table.read().collect() for table in failing}

        def publish_or_fail(table, version, failing_paths=rows_before):
            if table.path in failing_paths:
                raise InterruptedError
            original_publish(table, version)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "publish", publish_or_fail)
            run_warehouse(landing, warehouse, incremental)
        for table in failing:
            assert_rows(table.read(), rows_before[table.path])

    run_warehouse(landing, warehouse, incremental)
    assert_same_tables(warehouse, finished)


def test_apply_export_rewrites_only_changed_partitions(spark, warehouse, tmp_path):
    def make_order(order_id, purchased_at, export_date):
        return make_raw_row(
            ORDERS, order_id, "c", "shipped", purchased_at, on=export_date
        )

    april = date(2024, 4, 1)
    rows = {
        ORDERS: [
            make_order("quiet", "2023-09-05", JANUARY),
            make_order("quiet", "2023-09-05", FEBRUARY),
            make_order("moves", "2023-10-05", JANUARY),
            make_order("moves", "2023-11-05", FEBRUARY),
            make_order("awaited", None, MARCH),
        ],
        ITEMS: [
            make_raw_row(ITEMS, order_id, "1")
            for order_id in ("quiet", "moves", "awaited")
        ],
        PAYMENTS: [make_raw_row(PAYMENTS, "quiet", "1", "9.90", on=april)],
    }
    exports = Exports(spark, write_exports(tmp_path, rows))
    fact = warehouse.gold("fact_sales")
    apply_export(warehouse, exports.on(JANUARY).raw, exports.on(JANUARY).raw)
    steps = {
        FEBRUARY: {"2023-10", "2023-11"},
        MARCH: {None},
        april: {"2023-09"},
        JANUARY: set(),
    }
    for (export_date, expected), latest_date in zip(
        steps.items(), accumulate(steps, max)
    ):
        version_before = fact.version().number
        apply_export(
            warehouse, exports.on(export_date).raw, exports.through(latest_date).raw
        )
        assert fact.partitions_changed_since(version_before) == expected
    assert_rows(fact.read(), Star.of(exports).fact_sales)


def test_repeated_refreshes_join_only_changed_orders(warehouse, tmp_path, monkeypatch):
    upserted_order_ids = []

    def upsert_spy(table, df, *args, **kwargs):
        if table.name == "fact_sales":
            df = materialize(df)
            upserted_order_ids.append([row.order_id for row in df.collect()])
        upsert(table, df, *args, **kwargs)

    monkeypatch.setattr(refresh, "upsert", upsert_spy)
    for batch in range(20):
        day = JANUARY + timedelta(days=batch)
        rows = {
            ORDERS: [
                make_raw_row(ORDERS, f"o{batch}", None, None, "2023-12-05", on=day)
            ]
        }
        if batch == 0:
            rows[ITEMS] = [make_raw_row(ITEMS, f"o{i}", "1") for i in range(20)]
        ingest(
            write_landing(tmp_path, rows),
            warehouse,
            [ORDERS] if batch else ORDER_DATASETS,
        )
        refresh.refresh_silver(warehouse, ORDER_DATASETS)
        refresh.refresh_sales_fact(warehouse)
    assert upserted_order_ids == [[f"o{batch}"] for batch in range(1, 20)]
    assert warehouse.gold("fact_sales").read().count() == 20
    assert warehouse.gold("fact_sales").unused_folders() == []


def test_late_arriving_product_backfills_key_only_in_affected_partitions(
    warehouse, tmp_path
):
    rows = {
        ORDERS: [
            make_raw_row(ORDERS, "a", None, None, "2023-10-05"),
            make_raw_row(ORDERS, "b"),
        ],
        ITEMS: [
            make_raw_row(ITEMS, "a", "1", "late"),
            make_raw_row(ITEMS, "b", "1", "never"),
        ],
    }
    run_warehouse(write_landing(tmp_path, rows), warehouse, incremental=True)
    late_rows = {PRODUCTS: [make_raw_row(PRODUCTS, "late", on=MARCH)]}
    run_warehouse(write_landing(tmp_path, late_rows), warehouse, incremental=True)
    fact = warehouse.gold("fact_order_item")
    assert_rows(
        fact.read().selectExpr("order_id", "product_sk >= 0"),
        [("a", True), ("b", False)],
    )
    assert fact.partitions_changed_since(1) == {"2023-10"}


def test_cli_builds_checks_and_queries_warehouse(
    spark, landing, warehouse, finished, tmp_path, capsys
):
    root = warehouse.root
    output = str(tmp_path / "lag")
    for command in (
        ["ingest", landing, root],
        ["silver", root],
        ["gold", root],
        ["check", root],
    ):
        assert main(command) == 0
    assert_same_tables(warehouse, finished)
    assert main(["run", landing, root, "--enforce"]) == 1
    assert "Check 3 (negative_price) failed" in capsys.readouterr().err
    query = "SELECT * FROM gold_vw_delivery_lag_by_state"
    assert main(["sql", root, query, "--output", output]) == 0
    assert spark.read.parquet(output).count() > 0
    assert main(["publish", root]) == 0
    assert warehouse.gold("published_sales").exists()


def test_cli_lists_and_runs_named_jobs(spark, awkward, capsys):
    assert main(["list"]) == main(["query", "silver_sellers", awkward]) == 0
    stdout = capsys.readouterr().out
    assert "delivery_lag_by_state" in stdout and "seller_zip_prefix" in stdout


def test_cli_reports_missing_path(spark, tmp_path, capsys):
    assert main(["query", "seller_scorecard", str(tmp_path / "nowhere")]) == 2
    assert "nowhere" in capsys.readouterr().err


def test_cli_passes_settings_to_job(spark, awkward, capsys):
    assert (
        main(["query", "cast_failure_quarantine", awkward, "--set", "strict=true"]) == 1
    )
    assert "unreadable" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["query", "fact_change_feed", awkward, "--set", "since=yesterday"])
    assert "since=<date>" in capsys.readouterr().err


@pytest.fixture
def copy_of_finished(finished, warehouse):
    shutil.copytree(finished.root.removeprefix("file:"), warehouse.root)
    return warehouse


DECEMBER = datetime(2023, 12, 5)
DUE = datetime(2024, 1, 15)
SCENARIO_ROWS = {
    ORDERS: [
        ("open", "c", "shipped", "2023-12-05", None, None, None, "2024-01-15", JANUARY),
        ("done", "c", "shipped", "2023-12-05", None, None, None, "2024-01-15", JANUARY),
        (
            "done",
            "c",
            "delivered",
            "2023-12-05",
            None,
            None,
            "2024-01-20",
            "2024-01-15",
            FEBRUARY,
        ),
    ],
    ITEMS: [
        ("done", "1", "p", "s", "900", "0", JANUARY),
        ("done", "1", "p", "s", "10", "0", FEBRUARY),
        ("open", "1", "unlisted", "s", "1", "6", JANUARY),
    ],
    REVIEWS: [
        ("r", "done", "5", None, JANUARY),
        ("r", "done", "2", "too\r\nlate", FEBRUARY),
    ],
    PRODUCTS: [make_raw_row(PRODUCTS, "p", "casa", None, None, None, "460")],
}
# For each stream, the columns to compare and the expected output for SCENARIO_ROWS.
EXPECTED_STREAM_OUTPUTS = {
    "products": (
        "product_id english_category product_weight_g",
        [("p", "casa", 460.0)],
    ),
    "sales": (
        "order_id order_status purchased_at total_item_value",
        [
            ("done", "DELIVERED", DECEMBER, Decimal(10)),
            ("open", "SHIPPED", DECEMBER, Decimal(7)),
        ],
    ),
    "order_status": (
        "*",
        [(DECEMBER.date(), "DELIVERED", 1, 1), (DECEMBER.date(), "SHIPPED", 1, 0)],
    ),
    "negative_reviews": ("*", [("casa", "2023-12", 1, 1)]),
    "item_quality": (
        "*",
        [(JANUARY, 2, 0, 0, 0, 1, 1, True), (FEBRUARY, 1, 0, 0, 0, 0, 0, False)],
    ),
    "overdue_orders": ("*", []),
    "anomalous_items": ("*", [("done", 1, JANUARY, "casa", Decimal(900), Decimal(10))]),
}


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("story")
    load_to_gold(
        write_landing(root / "landing", SCENARIO_ROWS),
        Warehouse(spark, root / "warehouse"),
    )
    return root


@pytest.fixture
def stream_story(spark, story, warehouse, tmp_path_factory):
    shutil.copytree(story / "warehouse", warehouse.root)

    def run_stream(name, landing, *cli_args):
        output = str(tmp_path_factory.mktemp("stream") / "result")
        assert (
            main(
                [
                    "stream",
                    name,
                    str(landing),
                    warehouse.root,
                    "--output",
                    output,
                    *cli_args,
                ]
            )
            == 0
        )
        return spark.read.parquet(output).select(
            EXPECTED_STREAM_OUTPUTS[name][0].split()
        )

    return run_stream


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if not name.startswith("bronze")]
)
def test_cli_runs_stream(story, stream_story, name):
    assert_rows(stream_story(name, story / "landing"), EXPECTED_STREAM_OUTPUTS[name][1])


def test_stale_streamed_product_does_not_overwrite_batch_record(stream_story, tmp_path):
    for day, weight, expected in [
        (date(2020, 1, 1), "1", 460.0),
        (MARCH, "500", 500.0),
    ]:
        rows = {
            PRODUCTS: [
                make_raw_row(PRODUCTS, "p", "casa", None, None, None, weight, on=day)
            ]
        }
        landing = write_landing(tmp_path / "other", rows)
        assert_rows(stream_story("products", landing), [("p", "casa", expected)])


def test_close_export_emits_alerts_regardless_of_file_mtimes(stream_story, tmp_path):
    landing = write_landing(tmp_path / "landing", SCENARIO_ROWS)
    for age_minutes, path in enumerate(
        sorted(Path(landing, ORDERS.name).rglob("*.csv"))
    ):
        os.utime(path, (path.stat().st_mtime - 60 * age_minutes,) * 2)
    alerts = stream_story(
        "overdue_orders", landing, "--batch-bytes", "1", "--close-export"
    )
    assert_rows(alerts, [("open", FEBRUARY, DUE, None)])


def test_bronze_stream_matches_batch_load(landing, finished, warehouse):
    assert (
        main(
            [
                "stream",
                "bronze_orders",
                landing,
                warehouse.root,
                "--batch-bytes",
                "12000",
            ]
        )
        == 0
    )
    assert warehouse.bronze(ORDERS).version().number > 1
    assert_rows(
        *(wh.raw(ORDERS).drop("_bronze_loaded_at") for wh in (warehouse, finished))
    )


def test_withdrawn_export_stays_in_bronze_but_later_runs_skip_it(
    spark, copy_of_finished, archive
):
    warehouse = copy_of_finished
    withdrawn_date = date(2024, 12, 1)
    fact = warehouse.gold("fact_sales")
    bronze_files = warehouse.bronze(ORDERS).read().inputFiles()
    command = ["withdraw", warehouse.root, str(withdrawn_date), "--dataset", "orders"]
    assert main(command) == 0
    version_before = fact.version().number
    assert (
        main(command)
        == main(["silver", warehouse.root])
        == main(["gold", warehouse.root])
        == 0
    )
    assert fact.version().number == version_before
    assert warehouse.bronze(ORDERS).read().inputFiles() == bronze_files

    def read_excluding_withdrawn(dataset):
        df = Exports(spark, archive).raw(dataset)
        return (
            df.filter(df.export_date != withdrawn_date)
            if dataset.name == ORDERS.name
            else df
        )

    expected = Star(partial(clean, read_excluding_withdrawn)).fact_sales
    assert_rows(
        warehouse.gold("fact_order_item").read().select(expected.columns), expected
    )


def test_saved_model_scores_without_retraining(spark, copy_of_finished):
    job = named_queries()["delivery_days_estimate"]
    root = copy_of_finished.root
    predictions = job(spark, root, retrain=False).collect()
    assert_rows(job(spark, root, retrain=False), predictions)
    assert predictions and copy_of_finished.model("delivery_days").version().number == 1


def test_persistent_views_are_visible_to_other_sessions_unless_enforced_check_fails(
    spark, landing, finished, tmp_path, capsys
):
    spark.sql(f"CREATE DATABASE marketplace LOCATION '{tmp_path}'")
    with pytest.raises(QualityError):
        run_warehouse(landing, finished, database="marketplace", enforce_checks=True)
    assert not spark.catalog.tableExists("marketplace.gold_fact_order_item")

    run_warehouse(landing, finished, database="marketplace")
    other_session = spark.newSession()
    fact = other_session.table("marketplace.gold_fact_order_item")
    assert_rows(fact, finished.gold("fact_order_item").read())
    lags = other_session.table("marketplace.gold_vw_delivery_lag_by_state")
    assert_rows(lags, named_queries()["delivery_lag_by_state"](spark, finished.root))
    fact.filter("partition_year_month IS NULL").explain()
    assert "PartitionFilters: [isnull(partition_year_month" in capsys.readouterr().out


@pytest.mark.parametrize("database", [None, "following"])
def test_views_and_path_reads_reflect_replaced_fact(
    spark, copy_of_finished, tmp_path, database
):
    if database:
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/catalog'")
    publish_views(copy_of_finished, database)
    prefix = f"{database}." if database else ""
    fact = copy_of_finished.gold("fact_order_item")
    count_query = (
        f"SELECT sum(delivered_order_count) FROM {prefix}gold_vw_delivery_lag_by_state"
    )
    assert spark.sql(count_query).first()[0] > 3
    fact.replace(
        fact.read().filter("customer_sk >= 0 AND delivered_at > purchased_at").limit(3)
    )
    assert spark.sql(count_query).first()[0] == 3
    assert spark.table(f"{prefix}gold_fact_order_item").count() == 3
    assert spark.read.parquet(fact.path).count() == 3


def test_deleting_unused_folders_preserves_table_data(copy_of_finished, capsys):
    fact = copy_of_finished.gold("fact_sales")
    rows = fact.read().collect()
    month = next(row.partition_year_month for row in rows if row.partition_year_month)
    fact.replace_partitions(fact.read_partitions([month]), [month])
    assert main(["unused", copy_of_finished.root]) == 0
    [unused_folder] = capsys.readouterr().out.splitlines()
    shutil.rmtree(unused_folder)
    assert_rows(fact.read(), rows)
