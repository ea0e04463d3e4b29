"""Test that jobs avoid unnecessary shuffles, writes and broadcasts. All rows are synthetic."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from orderloom.datasets import ITEMS, ORDER_DATASETS, ORDERS, REVIEWS
from orderloom.operators import joins, versions
from orderloom.operators.keys import hashed_key, make_id_shortener
from orderloom.operators.skew import split_large_groups
from orderloom.plans.control_totals import monthly_losses
from orderloom.plans.gold import build_gold, build_marts
from orderloom.plans.queries import late_dimension_repair
from orderloom.plans.refresh import apply_export
from orderloom.plans.silver import build_silver, clean, clean_to_regroup, store_silver
from orderloom.plans.star import Star
from orderloom.plans.warehouse import MONTH, Warehouse
from orderloom.predictions import queries as models
from orderloom.predictions import recommendations
from orderloom.predictions.anomalies import anomaly_scores
from orderloom.predictions.regression import Regression
from orderloom.reports.affinity import product_centrality
from orderloom.sources.exports import Exports
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Table
from orderloom.sources.upserts import upsert
from tests.samples import make_raw_row, write_exports
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch, configure):
    """Record the plan of each Parquet write by path, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans


def test_tables_and_materialized_dataframes_use_zstd(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    files = [*table.read().inputFiles(), *materialize(spark.range(3)).inputFiles()]
    assert all(name.endswith(".zstd.parquet") for name in files)


def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path, written):
    table = Table(spark, tmp_path, partition_by="month")
    df = spark.range(100).selectExpr("id", "0 AS value", "'jan' AS month")
    upsert(table, df, ["id"])
    upsert(table, df.filter("id = 7").withColumn("value", lit(1)), ["id"])
    assert re.search("Union|Exchange", [*written.values()][-1])[0] == "Union"
    assert_rows(table.read(), [(i, int(i == 7), "jan") for i in range(100)])


def test_anti_join_is_exact_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BITMAP_WORD_BITS", 1)
    df = spark.range(300).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id < 100")
    assert_rows(joins.anti_join(df, keys_df), [(i,) for i in range(100, 300)])


def test_recommendation_partitions_scale_with_candidate_count(spark, monkeypatch):
    sales_df = spark.range(100).selectExpr(
        "string(id) AS order_id",
        "timestamp_ntz'2024-01-01' AS purchased_at",
        "string(least(id % 20, 12)) AS customer_id",
        "string(id) AS product_id",
        "date'2024-01-01' + int(id) AS purchase_date",
    )
    buyers_df = sales_df.selectExpr(
        "customer_id", "customer_id AS customer_unique_id"
    ).distinct()
    products_df = spark.range(100).selectExpr(
        "string(id) product_id", "string(id%3) source_category"
    )
    recommend = partial(
        recommendations.recommend, sales_df, buyers_df, products_df, date(2024, 7, 1)
    )
    expected = recommend().collect()
    monkeypatch.setattr(recommendations, "_OFFERS_PER_TASK", 2)
    assert re.search(
        r"hashpartitioning\(customer_unique_id#\d+, 1151\)",
        get_executed_plan(recommend()),
    )
    monkeypatch.undo()
    split_with_low_threshold = partial(split_large_groups, rows_per_task=10)
    monkeypatch.setattr(recommendations, "split_large_groups", split_with_low_threshold)
    assert_rows(recommend(), expected)


def get_write_plans(table: str, plans_by_path: dict[str, str]) -> list[str]:
    return [plan for path, plan in plans_by_path.items() if f"/{table}/" in path]


def test_order_item_fact_is_written_without_rebalance(spark, awkward, written):
    warehouse = Warehouse.temporary(spark)
    build_silver(warehouse, Exports(spark, awkward).raw)
    build_gold(warehouse)
    build_marts(warehouse)
    [sales_plan], [item_plan] = get_write_plans("fact_sales", written), get_write_plans(
        "fact_order_item", written
    )
    assert "REBALANCE" in sales_plan and "REBALANCE" not in item_plan


def test_store_silver_shuffles_only_duplicate_keys(spark, warehouse, monkeypatch):
    row_counts = []
    original_latest_per_key = versions.latest_per_key

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_latest_per_key(df, *args)

    monkeypatch.setattr(versions, "latest_per_key", record_row_count)
    items = [make_raw_row(ITEMS, "o", str(i), "p") for i in range(20)]
    items += [make_raw_row(ITEMS, None, None, product) for product in "ba"]
    store_silver(
        warehouse, lambda _: create_literal_df(spark, items, ITEMS.raw_schema), ITEMS
    )
    silver_df = warehouse.silver(ITEMS).read().select(*ITEMS.key, "product_id")
    assert_rows(silver_df, [(None, None, "a"), *(("o", i, "p") for i in range(20))])
    assert row_counts == [2]


def test_refresh_shuffles_items_only_for_join(spark, awkward, written, monkeypatch):
    monkeypatch.setattr(joins, "_BITMAP_WORD_BITS", 1)
    exports = Exports(spark, awkward)
    warehouse = Warehouse.temporary(spark)
    *_, previous_date, latest_date = exports.dates(ORDER_DATASETS)
    apply_export(
        warehouse,
        exports.through(previous_date).raw,
        exports.through(previous_date).raw,
    )
    written.clear()
    apply_export(warehouse, exports.on(latest_date).raw, exports.raw)
    join_plan = next(plan for plan in written.values() if "AS total_item_value" in plan)
    assert join_plan.count("LeftSemi") == 1
    assert_rows(warehouse.gold("fact_sales").read(), Star.of(exports).fact_sales)


def test_late_dimension_repair_does_not_rebalance(spark, awkward, written):
    late_dimension_repair(spark, awkward, dimensions_as_of=date(2000, 1, 1))
    initial_plan, repair_plan = get_write_plans("fact_order_item", written)
    assert "REBALANCE" not in initial_plan + repair_plan


def test_fact_snapshots_are_compared_by_null_aware_hashes(spark):
    schema = f"order_id string, order_item_id int, a string, b string, {MONTH} string"
    unchanged = ("o", None, "x", "y", "jan")
    before = [
        unchanged,
        ("o", 1, "x", None, "jan"),
        ("o", 2, "x", "y", "jan"),
        ("o", 3, "", "", "jan"),
    ]
    after = [unchanged, ("o", 1, None, "x", "jan"), ("o", 2, "x", "y", None)]
    snapshots = (create_literal_df(spark, rows, schema) for rows in (before, after))
    losses_df = monthly_losses(
        *(materialize(df.selectExpr("*", "1 total_item_value")) for df in snapshots)
    )
    assert "FullOuter" not in get_executed_plan(
        losses_df
    ) and "xxhash64" in get_executed_plan(losses_df)
    assert_rows(losses_df, [("jan", 4, 2, 1, 2, 2.0), (None, 0, 1, 0, 0, 1.0)])


def test_product_rank_iterations_shuffle_on_numeric_keys(spark, written):
    sales_df = create_literal_df(
        spark, [("o", "a"), ("o", "b")], "order_id string, product_id string"
    )
    ranked_df = product_centrality(sales_df, iterations=2)
    keys = re.findall(
        r"Exchange hashpartitioning\((?:pool|product_id)#(\w+)",
        get_executed_plan(ranked_df),
    )
    assert keys and all(key.endswith("L") for key in keys)
    assert_rows(ranked_df, [("a", 1, 0.5), ("b", 1, 0.5)])


def test_matching_broadcasts_only_the_batch_bitmap(spark):
    matched_df = joins.matching(spark.range(1_000), materialize(spark.range(10)))
    assert get_executed_plan(matched_df).count("BroadcastExchange") == 1
    assert_rows(matched_df, spark.range(10))


def test_training_unpivots_tags_once(spark, tmp_path, written):
    examples_df = spark.range(4).selectExpr("id", "double(id) AS label")
    details_df = spark.range(8).selectExpr(
        "id % 4 AS id", "nullif(id % 4 div 2, 1) AS shop"
    )
    Regression("id", (), ("shop",)).train(
        Table(spark, tmp_path), examples_df, details_df
    )
    assert sum("Expand" in plan for plan in written.values()) == 1
    assert_rows(Table(spark, tmp_path).read(), [("shop", "0", -2.0, 2)])


def test_product_join_precedes_route_joins(spark, awkward, written):
    models.late_delivery_risk(spark, awkward)
    route_plan = next(plan for plan in written.values() if "AS distance_km" in plan)
    reverse_join_order = re.findall(
        r"Join \[_key_hash#\d+, (customer|seller|product)_id", route_plan
    )
    assert reverse_join_order == ["customer", "seller", "product"]


def test_review_model_training_unpivots_sellers_and_products_once(
    spark, awkward, written
):
    models.negative_review_risk(spark, awkward)
    assert sum("Expand" in plan for plan in written.values()) == 1


def test_review_model_training_shuffles_on_numeric_keys(spark, awkward, written):
    models.negative_review_risk(spark, awkward)
    unpivot_plan = next(plan for plan in written.values() if "Expand" in plan)
    shuffles = " ".join(re.findall(r"Exchange hashpartitioning.*", unpivot_plan))
    keys = re.findall(r"(order_id|tag)#\d+(L?)", shuffles)
    assert set(keys) == {("order_id", "L"), ("tag", "L")}


def test_review_model_compares_only_duplicate_items_and_reviews(
    spark, tmp_path, monkeypatch
):
    row_counts = {}
    original_first_per_key = versions.first_per_key

    def record_row_count(df, key, **options):
        row_counts[key] = df.count()
        return original_first_per_key(df, key, **options)

    monkeypatch.setattr(versions, "first_per_key", record_row_count)
    rows = {
        ORDERS: [make_raw_row(ORDERS, "o", "c", "delivered", "2024-08-01")],
        ITEMS: [make_raw_row(ITEMS, "o", str(i), "p", "s") for i in (*range(20), 0)],
        REVIEWS: [
            make_raw_row(REVIEWS, review_id, "o", score)
            for review_id, score in ("a1", "b5", "b2")
        ],
    }
    [prediction] = models.negative_review_risk(
        spark, write_exports(tmp_path, rows)
    ).collect()
    assert prediction[:2] == ("o", True)
    assert row_counts[ITEMS.key] == row_counts[REVIEWS.key] == 2


@pytest.mark.parametrize("dataset", [ITEMS, ITEMS.narrowed_to(["seller_id"]), REVIEWS])
def test_clean_to_regroup_matches_clean(spark, awkward, dataset):
    read_raw = Exports(spark, awkward).raw
    assert_rows(clean_to_regroup(read_raw, dataset), clean(read_raw, dataset))


def test_id_shortener_preserves_uniqueness_and_nulls(spark):
    ids_df = create_literal_df(spark, [("a",), ("A",), ("",), (None,)], "id string")
    short_ids = dict(
        ids_df.select("id", make_id_shortener(ids_df, "id")("id")).collect()
    )
    assert short_ids.pop(None) is None
    assert len(set(short_ids.values())) == 3 and all(
        isinstance(key, int) for key in short_ids.values()
    )


def test_id_hash_collisions_do_not_change_predictions(spark, awkward, monkeypatch):
    expected = models.negative_review_risk(spark, awkward).collect()
    monkeypatch.setattr(
        "orderloom.operators.keys.hashed_key", partial(hashed_key, bits=1)
    )
    assert expected
    assert_rows(models.negative_review_risk(spark, awkward), expected)


def test_quartile_join_does_not_shuffle_items_by_category(spark, configure, written):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    numeric_columns = (
        "item_price freight_cost total_item_value total_payment_value product_weight_g"
    )
    sales_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS order_id",
        "1 AS order_item_id",
        "string(id % 3) AS english_category",
        *(
            f"double(id) AS {name}"
            for name in (*numeric_columns.split(), "distance_km")
        ),
    )
    plans = [get_executed_plan(anomaly_scores(sales_df)), *written.values()]
    assert not any(
        "hashpartitioning(coalesce(english_category" in plan for plan in plans
    )
