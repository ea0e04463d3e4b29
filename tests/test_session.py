"""Shuffle partition sizing, and hot key salting when settings prevent AQE skew handling."""

from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import SparkConf
from pyspark.sql.functions import spark_partition_id

from orderloom.operators import baskets, joins
from orderloom.operators.joins import join_null_safe, lookup, lookup_null_safe
from orderloom.reports.queries import shipping_lane_performance
from orderloom.reports.views import ANOMALOUS_ORDER_VALUES
from orderloom.session import (
    STARTUP_SETTINGS,
    dropping_shuffle_files,
    needs_salting,
    configure_shuffle_partitions,
)
from orderloom.sources.scratch import materialize
from tests.support import assert_rows

PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE = "spark.sql.adaptive.enabled"
SKEW_JOIN = "spark.sql.adaptive.skewJoin.enabled"


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({PARTITIONS: "2000"}, False),
        ({PARTITIONS: "2001"}, True),
        ({PARTITIONS: "2001", **STARTUP_SETTINGS}, False),
        ({PARTITIONS: "200", SKEW_JOIN: "false"}, True),
        ({PARTITIONS: "200", ADAPTIVE: "false", **STARTUP_SETTINGS}, True),
        ({PARTITIONS: "8", ADAPTIVE: "false"}, False),
    ],
)
def test_needs_salting_only_when_aqe_cannot_split_skewed_partitions(settings, expected):
    session = SimpleNamespace(conf={ADAPTIVE: "true", SKEW_JOIN: "true", **settings})
    assert needs_salting(session) == expected


@pytest.mark.parametrize(
    ("submitted", "input_bytes", "expected"),
    [({}, 1000, "16"), ({}, 2**40, "8192"), ({PARTITIONS: "7"}, 2**40, None)],
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    submitted, input_bytes, expected
):
    submit_conf = SparkConf(loadDefaults=False).setAll(submitted.items())
    applied = {}
    context = SimpleNamespace(defaultParallelism=16, getConf=lambda: submit_conf)
    session = SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(set=applied.__setitem__)
    )
    configure_shuffle_partitions(session, input_bytes)
    assert applied.get(PARTITIONS) == expected


def test_dropping_shuffle_files_restores_session_config(spark, configure):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with dropping_shuffle_files(spark):
        with dropping_shuffle_files(spark):
            pass
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key, None) is None
    configure({config_key: "false"})
    with dropping_shuffle_files(spark):
        assert spark.conf.get(config_key) == "false"


@pytest.fixture
def needing_salt(configure, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 150)
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    one_file_per_task = {"spark.sql.files.maxPartitionBytes": "4m"}
    return partial(
        configure,
        {PARTITIONS: "100", ADAPTIVE: "false"} | no_broadcast | one_file_per_task,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_matches", [False, True])
def test_salting_distributes_hot_keys_without_changing_results(
    spark, needing_salt, null_matches, how
):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    df = spark.range(6000, numPartitions=10).selectExpr(key_expr)
    dim_df = spark.range(3000, numPartitions=2).selectExpr(
        "nullif(id, 1) AS key", "id AS value"
    )
    unsalted_join = join_null_safe if null_matches else type(df).join
    expected = unsalted_join(df, dim_df, ["key"], how).collect()

    needing_salt()
    joined = (lookup_null_safe if null_matches else lookup)(
        materialize(df), dim_df, "key", how
    )
    actual = joined.withColumn("task", spark_partition_id()).collect()
    assert_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < 600


def test_chained_salted_lookups_are_lazy_and_do_not_repeat_joins(
    spark, configure, awkward, capsys
):
    def inspect_join_plan(num_partitions):
        configure(
            {PARTITIONS: num_partitions, "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
        shipping_lane_performance(spark, awkward).explain()
        plan = capsys.readouterr().out
        return plan.count("SortMergeJoin"), "_salt" in plan

    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=0)
    unsalted_join_count, is_salted = inspect_join_plan("200")
    assert not is_salted and inspect_join_plan("2500") == (unsalted_join_count, True)
    assert max(get_job_ids(), default=0) == last_job_id


def test_page_rank_detects_hot_keys_once(spark, needing_salt, monkeypatch):
    sales = spark.range(8).selectExpr(
        "string(id % 2) AS order_id", "string(id) AS product_id"
    )
    basket_items = baskets.build_baskets(sales)
    checked_keys = []

    def hot_keys_spy(source, key, original_hot_keys=joins.hot_keys):
        checked_keys.append(key)
        return original_hot_keys(source, key)

    needing_salt()
    for module in (joins, baskets):
        monkeypatch.setattr(module, "hot_keys", hot_keys_spy)
    baskets.page_rank(basket_items, iterations=4, damping=0.85)
    assert checked_keys == ["product_id", ["pool", "factor"]]


def test_anomaly_view_distributes_hot_product_key_without_aqe(spark, needing_salt):
    fact = spark.range(6000, numPartitions=4).selectExpr(
        "0 order_id",
        "id order_item_id",
        "if(id % 2 = 0, 0, id) product_sk",
        "id total_item_value",
    )
    products = spark.range(6000, numPartitions=2).selectExpr(
        "id AS product_sk", "'a' english_category"
    )
    needing_salt()
    df = ANOMALOUS_ORDER_VALUES(
        fact, dim_product=products, percentile=0.0, items_per_task=150
    )
    rows_per_partition = Counter(df.select(spark_partition_id()).collect())
    assert rows_per_partition.total() == 5999 and max(rows_per_partition.values()) < 600
