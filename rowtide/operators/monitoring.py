"""Feed health metrics: lag, latency, duplicates and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import broadcast_if_small, explode_range, union_by_name
from rowtide.core.scratch import materialize
from rowtide.core.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_max,
    running_min,
    running_sum,
)
from rowtide.functions.images import AFTER, BEFORE, image_field, effective_image_field
from rowtide.functions.times import SECOND_MS, period_number, utc_date
from rowtide.functions.values import fingerprint, coalesce_default, total
from rowtide.operators.bronze import filter_table_events, unrouted
from rowtide.operators.log import deduplicate_by_lsn
from rowtide.shop import ID, TABLES, Table

SKETCH_SALT_BUCKETS = 256


def log_lag(messages: DataFrame, interval_ms: int = 15 * SECOND_MS) -> DataFrame:
    """Sample the backlog of unread log messages every ``interval_ms``, omitting ticks with no backlog.

    To avoid exploding messages by tick, the backlog is a running sum of deltas in reverse time order:
    each message is added at its last pending tick and subtracted just before its first. While the
    backlog is non-empty it still holds the oldest message added, so a running minimum gives its age.
    """
    pending_intervals = deduplicate_by_lsn(
        messages, ["written_ms", "size_bytes"]
    ).select(
        period_number(F.col("received_ms") - 1, interval_ms).alias("joins"),
        period_number(F.col("written_ms") - 1, interval_ms).alias("leaves"),
        F.col("size_bytes").cast("bigint").alias("bytes"),
        "written_ms",
    )
    deltas = pending_intervals.where("joins > leaves").selectExpr(
        "stack(2, -joins, 1, bytes, written_ms, -leaves, -1, -bytes, NULL) AS (back, messages, bytes, written_ms)"
    )
    net_deltas = deltas.groupBy("back").agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("bytes"),
        F.min("written_ms").alias("written_ms"),
    )
    backlog = Timeline(materialize(net_deltas), [], ["back"]).add(
        waiting_messages=running_sum(F.col("messages")),
        waiting_bytes=running_sum(F.col("bytes")),
        oldest_ms=running_min(F.col("written_ms")),
        next_back=next_non_null(F.col("back")),
    )
    ticks = explode_range(
        backlog.rows.where("waiting_messages > 0"),
        1 - F.col("next_back"),
        -F.col("back"),
        "tick",
    )
    tick_ms = F.col("tick") * interval_ms
    return ticks.select(
        tick_ms.alias("tick_ms"),
        "waiting_messages",
        "waiting_bytes",
        (tick_ms - F.col("oldest_ms")).alias("oldest_age_ms"),
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition, including partitions the group has never read.

    Counts records rather than subtracting offsets, because offsets have gaps.
    """
    offsets = commits.groupBy("group_name", "partition_no").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )
    partitions = union_by_name(
        df.select("partition_no") for df in (records, commits)
    ).distinct()
    # Safe to collect: a topic has few partitions regardless of its record count.
    partition_ids = F.lit(
        sorted(row.partition_no for row in partitions.collect())
    ).cast("array<int>")
    group_partitions = (
        commits.select("group_name")
        .distinct()
        .withColumn("partition_no", F.explode(partition_ids))
    )
    positions = group_partitions.join(offsets, ["group_name", "partition_no"], "left")

    record_sizes = records.select(
        "partition_no", "offset_no", "stored_ms", F.length("msg_value").alias("bytes")
    ).distinct()
    is_unread = F.expr("next_offset IS NULL OR offset_no >= next_offset")
    lags = (
        record_sizes.join(broadcast_if_small(positions), "partition_no")
        .groupBy("group_name", "partition_no")
        .agg(
            F.count_if(is_unread).alias("lag_records"),
            total(F.when(is_unread, F.col("bytes"))).alias("lag_bytes"),
            (F.max("stored_ms") - F.min(F.when(is_unread, F.col("stored_ms")))).alias(
                "lag_ms"
            ),
        )
    )
    return positions.join(lags, ["group_name", "partition_no"], "left").fillna(
        0, lags.columns[2:]
    )


def replayed_events(events: DataFrame) -> DataFrame:
    """Find events that duplicate an earlier change under a new ``seq``, e.g. after an ingestor restart.

    Two events are duplicates if their table, operation and all before and after image fields match.
    """

    def fingerprint_changes(table: Table) -> DataFrame:
        fields = [
            image_field(side, table, n).alias(f"{side[0]}_{n}")
            for side in (BEFORE, AFTER)
            for n in table.names
        ]
        change_hash = fingerprint(F.struct("table_name", "operation", *fields)).alias(
            "change"
        )
        row_id = coalesce_default(effective_image_field(table, "id"), ID).alias("id")
        return filter_table_events(events, table).select(
            "seq", "table_name", "operation", row_id, "event_ms", change_hash
        )

    timeline = Timeline.without_repeats(
        union_by_name(map(fingerprint_changes, TABLES)), ["change"], ["seq"]
    )
    replays = timeline.add(
        original=running_min(F.struct("seq", "event_ms"))
    ).rows.where("seq > original.seq")
    comparison_exprs = (
        "original.seq AS original_seq",
        "event_ms - original.event_ms AS shift_ms",
    )
    return replays.selectExpr("seq", "table_name", "operation", "id", *comparison_exprs)


def delivery_quality(events: DataFrame) -> DataFrame:
    """Report duplicate deliveries and events that are out of order within their key, per table and storage date."""
    deliveries = events.select(
        "seq",
        "msg_key",
        "table_name",
        utc_date("stored_ms").alias("stored_day"),
        "event_ms",
    )
    delivery_counts = deliveries.groupBy(*deliveries.columns).count()
    timeline = Timeline(
        deliveries.withColumn("count", F.lit(1)),
        ["msg_key"],
        ["seq"],
        if_crowded=delivery_counts,
    )
    windowed = timeline.add(
        newest_ms=running_max(F.col("event_ms")),
        last_seq=previous_non_null(F.col("seq")),
    ).rows
    is_first = ~F.col("seq").eqNullSafe(F.col("last_seq"))
    lateness_ms = F.when(
        F.col("msg_key").isNotNull(), F.col("newest_ms") - F.col("event_ms")
    ).otherwise(0)
    return windowed.groupBy("table_name", "stored_day").agg(
        F.sum("count").alias("deliveries"),
        F.count_if(is_first).alias("events"),
        F.count_if(is_first & (lateness_ms > 0)).alias("overtaken_events"),
        F.max(lateness_ms).alias("max_behind_ms"),
    )


def unrouted_traffic(events: DataFrame) -> DataFrame:
    """Summarize events from published tables that have no history table, by table and operation."""
    return (
        unrouted(events)
        .groupBy("table_name", "operation")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("seq").alias("events"),
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
        )
    )


def freshness(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute daily percentiles of commit-to-capture and capture-to-storage latency.

    Percentiles are approximated with mergeable sketches, with a rank error of at most 0.05%.
    """
    capture_latency = deduplicate_by_lsn(messages, ["written_ms"]).selectExpr(
        "'capture' AS stage",
        "written_ms AS start_ms",
        "received_ms - written_ms AS delay",
    )
    delivery_latency = (
        events.select("seq", "event_ms", "stored_ms")
        .distinct()
        .selectExpr(
            "'delivery' AS stage",
            "event_ms AS start_ms",
            "stored_ms - event_ms AS delay",
        )
    )
    daily_stats = (
        capture_latency.union(delivery_latency)
        .groupBy("stage", utc_date("start_ms").alias("report_day"))
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("delay", [0.5, 0.95, 0.99], 2000).alias("levels"),
            F.max("delay").alias("max_ms"),
        )
    )
    return daily_stats.selectExpr(
        "stage",
        "report_day",
        "messages",
        "levels[0] AS p50_ms",
        "levels[1] AS p95_ms",
        "levels[2] AS p99_ms",
        "max_ms",
    )


def find_hot_keys(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find message keys with at least ``min_share`` of all keyed rows; keys below half that are never returned.

    Only frequent-item sketches are shuffled, rather than one row per key. Input partitions are merged into
    a fixed number of buckets, whose top-k counts are then summed. The combined error stays under a quarter
    of ``min_share``.
    """
    top_k = int(8 / min_share)
    max_items_tracked = int(24 / min_share)
    buckets = (
        events.where("msg_key IS NOT NULL")
        .groupBy(F.spark_partition_id() % SKETCH_SALT_BUCKETS)
        .agg(
            F.expr(f"approx_top_k(msg_key, {top_k}, {max_items_tracked})").alias(
                "leaders"
            )
        )
    )
    estimates = (
        buckets.select(F.inline("leaders"))
        .groupBy("item")
        .sum("count")
        .toDF("msg_key", "estimated_rows")
    )
    key_counts = estimates.withColumn(
        "total_rows", F.lit(events.where("msg_key IS NOT NULL").count()).cast("bigint")
    )
    return key_counts.where(
        F.col("estimated_rows") >= F.col("total_rows") * min_share * 0.75
    )
