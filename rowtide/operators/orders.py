"""Order lifecycle metrics derived from the order history: placement and status transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.core.frames import first_per_key, last_per_key, join_lookup
from rowtide.core.scratch import materialize
from rowtide.core.timeline import Timeline, running_count
from rowtide.functions.images import is_delete
from rowtide.functions.times import period_number, utc_week_start
from rowtide.functions.values import AMOUNT_TYPE, parse_money, total_amount
from rowtide.operators.bronze import version_order
from rowtide.operators.history import daily_closing_totals, runs
from rowtide.shop import INSERT


def inserts(history: DataFrame) -> DataFrame:
    return history.where(F.col("operation") == INSERT)


def get_first_inserts(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first INSERT for each id, ignoring replays and later changes."""
    sort_cols = version_order(history)
    return first_per_key(
        inserts(history).select("id", *columns, *sort_cols), ["id"], sort_cols
    )


def compute_weekly_cohorts(placed_orders: DataFrame) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by the week of the first order."""
    user_weeks_df = (
        placed_orders.where("user_id <> 0")
        .groupBy("user_id", utc_week_start("timestamp").alias("week"))
        .count()
    )
    cohorts_df = user_weeks_df.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    activity_df = cohorts_df.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_buyers"), F.sum("count").alias("orders")
    )
    # Every buyer is active in the cohort's first week, so the maximum equals the cohort size.
    with_size_df = activity_df.withColumn(
        "cohort_size", F.max("active_buyers").over(Window.partitionBy("cohort_week"))
    )
    return with_size_df.withColumn(
        "retention", F.col("active_buyers") / F.col("cohort_size")
    )


def summarize_status_transitions(order_history: DataFrame) -> DataFrame:
    """Count transitions for each status pair, with the exact minimum, median and maximum duration."""
    status_runs_df = runs(
        order_history, F.when(is_delete(), "DELETED").otherwise(F.col("status"))
    )
    transitions_df = status_runs_df.where("next IS NOT NULL").selectExpr(
        "state AS from_status",
        "next.state AS to_status",
        "next.timestamp - start.timestamp AS took",
        "id",
        "run",
    )
    transitions_df = materialize(transitions_df)
    group_cols = ["from_status", "to_status"]
    totals_df = transitions_df.groupBy(*group_cols).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("id").alias("orders"),
        F.min("took").alias("min_ms"),
        F.max("took").alias("max_ms"),
    )
    ranked_df = (
        Timeline(transitions_df, group_cols, ["took", "id", "run"])
        .add(place=running_count())
        .rows
    )
    medians_df = totals_df.withColumn("place", F.expr("(transitions + 1) div 2")).join(
        ranked_df, [*group_cols, "place"]
    )
    return medians_df.select(
        *group_cols,
        "transitions",
        "orders",
        "min_ms",
        F.col("took").alias("median_ms"),
        "max_ms",
    )


def compute_daily_backlog(order_history: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and total amount for each status."""
    totals_df = daily_closing_totals(
        order_history, "status", {"amount": parse_money("total_amount")}
    )
    return totals_df.withColumnRenamed("rows", "orders").withColumn(
        "amount", F.col("amount").cast(AMOUNT_TYPE)
    )


def get_orders_in_status(
    order_history: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Return orders currently in one of ``statuses``, with the time they last entered it as ``since_ms``.

    The current status run starts after the latest version with any other status. The current status
    and that boundary both come from the latest version per (id, status), which avoids skew from
    orders with many versions.
    """
    sort_cols = version_order(order_history)
    versions_df = order_history.select(
        "id",
        "user_id",
        F.when(~is_delete(), F.col("status")).alias("status"),
        *sort_cols,
    )
    position = F.struct(*sort_cols)
    recency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(position.desc())
    )
    current_status_df = (
        last_per_key(versions_df, ["id", "status"], sort_cols)
        .withColumn("recency", recency_rank)
        .where("recency <= 2")
        .groupBy("id")
        .agg(
            F.min_by(F.struct("user_id", "status"), "recency").alias("last"),
            F.max(F.when(F.col("recency") == 2, position)).alias("broken_at"),
        )
        .where(F.col("last.status").isin(*statuses))
    )
    in_current_run = F.isnull("broken_at") | (position > F.col("broken_at"))
    current_run_df = join_lookup(versions_df, current_status_df, "id", "inner").where(
        in_current_run
    )
    run_starts_df = current_run_df.groupBy("id", "last.user_id", "last.status").agg(
        F.min("timestamp")
    )
    return run_starts_df.toDF("order_id", "user_id", "status", "since_ms")


def sessions(placed_orders: DataFrame, gap_ms: int) -> DataFrame:
    """Sessionize each buyer's orders, starting a new session after more than ``gap_ms`` of inactivity.

    Orders in the same ``gap_ms``-wide time bucket always share a session. They are pre-aggregated,
    so the window processes one row per bucket regardless of how many orders a buyer places.
    """
    buckets_df = (
        placed_orders.where("user_id <> 0")
        .groupBy("user_id", period_number("timestamp", gap_ms).alias("slot"))
        .agg(
            F.min("timestamp").alias("start_ms"),
            F.max("timestamp").alias("end_ms"),
            F.count("*").alias("orders"),
            F.sum(parse_money("total_amount")).alias("amount"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    flagged_df = buckets_df.withColumn(
        "paused", F.col("start_ms") - F.lag("end_ms").over(user_window) > gap_ms
    )
    return (
        flagged_df.withColumn("session", F.count_if("paused").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("orders").alias("orders"),
            total_amount("amount").alias("amount"),
        )
        .drop("session")
    )


def bursts(
    windows: DataFrame, look_back: int, factor: int, least_orders: int
) -> DataFrame:
    """Return windows whose order count reaches both ``least_orders`` and ``factor`` times the trailing mean.

    Input rows hold a ``window`` number and an ``orders`` count. They are partitioned into blocks of
    ``look_back`` windows and replicated into the next block, so each block's rolling sums can be
    computed independently.
    """
    block = F.floor(F.col("window") / look_back)
    replicated_df = windows.withColumn("block", F.explode(F.array(block, block + 1)))
    trailing_window = (
        Window.partitionBy("block").orderBy("window").rangeBetween(-look_back, -1)
    )
    baseline_df = replicated_df.withColumn(
        "earlier_orders", F.coalesce(F.sum("orders").over(trailing_window), F.lit(0))
    )
    is_burst = (F.col("orders") >= least_orders) & (
        F.col("orders") * look_back >= F.col("earlier_orders") * factor
    )
    return baseline_df.where((F.col("block") == block) & is_burst).drop("block")
