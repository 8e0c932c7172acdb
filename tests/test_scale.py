"""Test that skew handling and scan pruning take effect without changing results."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.core import timeline
from rowtide.core.frames import explode_range, join_lookup
from rowtide.core.timeline import Timeline
from rowtide.operators import bronze, gold
from rowtide.plans import sales, state
from rowtide.plans.common import read_events
from tests.helpers import assert_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key, a fifth have a null key, and most values are null."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 5 < 2 THEN NULL ELSE id % 997 END AS key"
    )
    value_expr = "if(id % 401 = 0, hash(id), NULL) AS value"
    return spark.range(20_000).selectExpr(
        key_expr, "id div 50 AS ms", "id AS seq", value_expr
    )


@pytest.fixture
def settings(spark):
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_matches_native_window_functions(skewed, keys):
    value = F.col("value")
    actual = Timeline(skewed, keys, ["ms", "seq"]).add(
        number=timeline.running_count(),
        total=timeline.running_sum(value),
        least=timeline.running_min(value),
        greatest=timeline.running_max(value),
        before=timeline.previous_non_null(value),
        after=timeline.next_non_null(value),
    )
    window = Window.partitionBy(*keys).orderBy("ms", "seq")
    window_exprs = [F.count("*"), F.sum(value), F.min(value), F.max(value)]
    window_exprs += [F.expr(f"{func}(value) IGNORE NULLS") for func in ("lag", "lead")]
    assert_rows(
        actual.rows,
        skewed.select("*", *[column.over(window) for column in window_exprs]),
    )


def test_timeline_distributes_hot_key_across_partitions(skewed, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = (
        Timeline(skewed, ["key"], ["ms", "seq"])
        .add(number=timeline.running_count())
        .rows
    )
    partitions = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("number").alias("rows"), F.max("number"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < 0.3 * 20_000


@pytest.mark.parametrize("copies, aggregated_first", [(1, False), (10_000, True)])
def test_deduplication_aggregates_before_shuffle_only_for_duplicate_skew(
    spark, copies, aggregated_first
):
    df = (
        spark.range(20_000 + copies)
        .selectExpr("if(id < 20000, id, 77) AS seq")
        .withColumn("key", F.lit(1))
    )
    numbered_df = (
        Timeline.without_repeats(df, ["key"], ["seq"])
        .add(number=timeline.running_count())
        .rows
    )
    assert_rows(numbered_df, [(seq, 1, seq + 1) for seq in range(20_000)])
    assert (
        bool(re.search(r"Aggregate\(keys?=\[[^]]*seq", get_executed_plan(numbered_df)))
        == aggregated_first
    )


@pytest.mark.parametrize("copies, aggregated_first", [(1, False), (5_000, True)])
def test_one_pass_partitioning_splits_hot_key_and_detects_duplicate_skew(
    spark, settings, copies, aggregated_first
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    unbalanced_df = spark.range(0, 100, numPartitions=5).union(
        spark.range(100, 20_000 + copies, numPartitions=1)
    )
    df = unbalanced_df.selectExpr("if(id < 20000, id, 77) AS seq").withColumn(
        "key", F.lit(1)
    )
    deduped_df = Timeline.without_repeats(df, ["key"], ["seq"], one_pass=True).rows
    assert_rows(deduped_df, [(seq, 1) for seq in range(20_000)])
    assert (
        bool(re.search(r"Aggregate\(keys?=\[[^]]*seq", get_executed_plan(deduped_df)))
        == aggregated_first
    )
    assert (
        max(
            row["count"]
            for row in deduped_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 0.3 * 20_000
    )


@pytest.mark.parametrize("span", [10, 400])
def test_as_of_join_returns_max_version_at_or_before_each_position(spark, span):
    rng = random.Random(3)
    versions = [
        (rng.choice([1, 1, 2]), rng.randrange(span), (rng.randrange(10**6),))
        for _ in range(600)
    ]
    probes = [
        (probe_id, rng.choice([1, 1, 2, 3]), rng.choice([7, rng.randrange(400)]))
        for probe_id in range(900)
    ]
    joined_df = timeline.as_of_join(
        spark.createDataFrame(probes, "probe int, key int, at int"),
        spark.createDataFrame(versions, "key int, at int, version struct<age: int>"),
        "key",
        "at",
        "version",
    )
    expected = [
        (
            probe_id,
            key,
            at,
            max(
                (v for k, valid_from, v in versions if k == key and valid_from <= at),
                default=None,
            ),
        )
        for probe_id, key, at in probes
    ]
    assert_rows(joined_df, expected)


def test_join_lookup_allows_aqe_skew_join(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    fact_df = spark.range(40_000, numPartitions=8).selectExpr(
        "hash(id) AS fact", "if(id % 8 = 0, id, 1) AS key"
    )
    lookup_df = spark.range(1000).groupBy(F.col("id").alias("key")).count()
    assert "skew=true" in get_executed_plan(join_lookup(fact_df, lookup_df, "key"))


def test_explode_range_emits_all_values_across_chunks(spark):
    ranges = spark.createDataFrame(
        [(-3, 10_000), (5, 5), (2, 1)], "low bigint, high bigint"
    )
    numbers = explode_range(ranges, F.col("low"), F.col("high"), "number").select(
        "number"
    )
    assert_rows(numbers, [[number] for number in [*range(-3, 10_001), 5]])


def test_sales_by_category_prunes_columns_and_pushes_down_filters(
    spark, sample_dir, settings
):
    settings("spark.sql.maxMetadataStringLength", 2000)
    plan = get_executed_plan(sales.sales_by_category(spark, sample_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "EqualTo(table_name,products)" in plan and "category" in read_schemas
    assert not re.search("user_row|order_row|brand|created_at|msg_key", read_schemas)
    assert set(re.findall(r"before_image:struct<\w+:struct<(.*?)>", read_schemas)) == {
        "id:bigint"
    }
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_current_state_uses_one_shuffle_after_partial_aggregation(spark, sample_dir):
    plan = get_executed_plan(state.silver_products(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_unused_lookup_joins_are_eliminated_from_sales_plan(spark, sample_dir):
    assert "Join" not in get_executed_plan(
        gold.sales(bronze.histories(read_events(spark, sample_dir))).select("quantity")
    )
