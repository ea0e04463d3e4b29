"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.operators.joins import (
    flag_probable_matches,
    lookup,
    lookup_null_safe,
    matching,
)
from orderloom.operators.keys import assign_keys
from orderloom.operators.ranking import top_k
from orderloom.plans import queries as warehouse_queries
from orderloom.plans.star import DIMENSION_DATASETS, with_dimension_keys
from orderloom.quality.checks import run_checks
from orderloom.reports import queries as report_queries
from orderloom.sources.tables import Table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def final_plan(capsys, configure):
    """Provide a function that executes a DataFrame and returns its final AQE physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 300,000 rows, a third of which share one hot key."""
    df = spark.range(300_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")


@pytest.mark.parametrize("join", [lookup, lookup_null_safe])
def test_skew_join_applies_between_aggregations_on_join_key(
    configure, final_plan, skewed, join
):
    configure(NO_BROADCAST | TINY_PARTITIONS)
    key_counts_df = skewed.groupBy("key").count()

    def summarise(joined_df):
        per_key_df = joined_df.groupBy("key").agg(
            F.max(col("value") % col("count")).alias("most")
        )
        return per_key_df.agg(F.min("most"))

    assert "skew=true" not in final_plan(
        summarise(skewed.join(key_counts_df, "key", "left"))
    )
    assert "skew=true" in final_plan(summarise(join(skewed, key_counts_df, "key")))


def test_orphan_check_deduplicates_parent_keys_before_shuffle(
    configure, final_plan, skewed
):
    configure(NO_BROADCAST)
    customers_df = skewed.select(col("key").alias("customer_sk"))
    fact_df = customers_df.selectExpr("customer_sk + 1 AS customer_sk")
    plan = final_plan(
        run_checks(fact_df, customers_df, None, only=["orphan_customers"])
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2 and all(
        "Aggregate" in node for node in shuffle_inputs
    )


def test_top_k_applies_partial_limit_before_shuffle(final_plan, skewed):
    plan = final_plan(top_k(skewed.filter("key < 9"), ["key"], ["value"], 20, "rank"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, configure, tmp_path, skewed
):
    configure(TINY_PARTITIONS)
    table = Table(spark, tmp_path, partition_by="month")
    table.replace(skewed.withColumn("month", (col("key") == 0).cast("string")))
    assert sum("month=true" in file for file in table.read().inputFiles()) > 1


def test_dedupe_latest_partially_aggregates_before_single_shuffle(
    spark, final_plan, awkward
):
    plan = final_plan(warehouse_queries.dedupe_latest(spark, awkward))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*(partial_min|Partial)", plan)


def test_dimension_key_lookups_use_broadcast_joins_without_shuffle(
    spark, configure, final_plan
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    ids_df = spark.range(20_000, numPartitions=2).selectExpr("md5(string(id)) AS id")
    dimensions = {
        dim: assign_keys(
            ids_df.limit(19_990).toDF(f"{dim}_id"), f"{dim}_id", f"{dim}_sk"
        )
        for dim in DIMENSION_DATASETS
    }
    sales_df = ids_df.selectExpr(
        *(f"id AS {dim}_id" for dim in DIMENSION_DATASETS), "date(NULL) purchase_date"
    )
    plan = final_plan(with_dimension_keys(sales_df, dimensions))
    assert (
        "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 3
    )


def test_key_prefilter_is_selective_and_keeps_all_matches(spark, configure, skewed):
    configure(NO_BROADCAST)
    keys_df = spark.range(1, 1_000, 3).toDF("key")
    assert (
        flag_probable_matches(skewed, keys_df, "likely").filter("likely").count() < 400
    )
    assert matching(skewed, keys_df).count() == keys_df.count()


def test_quarter_query_prunes_partitions_and_columns(spark, final_plan, awkward):
    plan = final_plan(warehouse_queries.partitioned_fact_write(spark, awkward))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2024-10[^\]]*<= 2024-12", plan)
    assert (
        "ReadSchema: struct<order_id:string,purchase_date:date,total_item_value:"
        in plan
    )


def test_view_avoids_unneeded_scans_python_udfs_and_cross_joins(
    spark, final_plan, sample
):
    plan = final_plan(report_queries.seller_late_deliveries(spark, sample))
    assert "ReadSchema: struct<seller_id:string" in plan
    for unwanted in (
        "raw_geolocation",
        "raw_order_payments",
        "Python",
        "Cartesian",
        "NestedLoop",
    ):
        assert unwanted not in plan


def test_unused_tiebreaker_columns_are_pruned(spark, final_plan, awkward):
    plan = final_plan(report_queries.negative_reviews_mom(spark, awkward))
    assert "order_purchase_timestamp" in plan
    for unwanted in (
        "order_approved_at",
        "seller_id",
        "item_price",
        "product_weight_g",
    ):
        assert unwanted not in plan


@pytest.mark.parametrize(
    "name", ["shipping_lane_performance", "anomalous_order_values", "seller_scorecard"]
)
def test_unbounded_inputs_are_not_force_broadcast(
    spark, configure, final_plan, awkward, name
):
    configure(NO_BROADCAST)
    plan = final_plan(getattr(report_queries, name)(spark, awkward))
    for broadcast_input in re.findall(r"- BroadcastExchange.*\n(.*)", plan):
        assert "TakeOrderedAndProject(limit=10000" in broadcast_input
