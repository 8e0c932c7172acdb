"""Plans that run streaming jobs until all available events are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.warehouse import Warehouse
from rowtide.operators import silver
from rowtide.plans.common import (
    union_all_tables,
    to_row_text,
    read_events,
    get_workspace,
    get_validated_workspace,
)
from rowtide.sources.inputs import Inputs
from rowtide.sources.replay import deliveries, split_by_range
from rowtide.streaming.enrich import CachedEnricher, OrderItemJoiner, SalesEnricher
from rowtide.streaming.ingest import EventLoader
from rowtide.streaming.live_sales import LiveSalesJob
from rowtide.streaming.monitors import (
    BuyerSessions,
    ChangeRates,
    OrderBursts,
    StuckOrders,
)
from rowtide.streaming.state import CategorySales, LowStock, SilverUpserter


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("cdc_events")


def stream_late_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Ingest batches in reverse event-time order and summarize each key's history to show it is complete."""
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, "cdc_events", batches=batches
    )
    warehouse = Warehouse(spark, workspace / "warehouse")
    for stream in deliveries(
        split_by_range(read_events(spark, data_dir), "event_ms", batches)[::-1],
        workspace / "inbox",
    ):
        EventLoader(warehouse).drain(stream)
    count_exprs = F.count("*").alias("history_rows"), F.count_distinct("seq").alias(
        "events"
    )
    return union_all_tables(
        lambda table: silver.last_versions(
            warehouse.table(table).read(), [], *count_exprs
        )
    ).selectExpr(
        "table_name",
        "id",
        "history_rows",
        "events",
        "seq AS last_seq",
        "timestamp AS last_ms",
        "operation AS last_operation",
    )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the event stream into the four Silver tables and return their rows."""
    job = SilverUpserter(spark, get_workspace(spark, work_dir)).drain(
        _read_event_stream(spark, data_dir)
    )
    current_df = union_all_tables(
        lambda table: to_row_text(job.tables.read(table), table.current)
    )
    return current_df.select("table_name", "id", "timestamp", "row_text")


def stream_low_stock(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, threshold: int = 5
) -> DataFrame:
    """Track the products whose stock is at or below ``threshold``."""
    return (
        LowStock(spark, get_workspace(spark, work_dir), threshold)
        .drain(_read_event_stream(spark, data_dir))
        .read()
    )


def stream_category_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by category and status, applying updates and deletes, and return the latest totals."""
    return (
        CategorySales(spark, get_workspace(spark, work_dir))
        .drain(_read_event_stream(spark, data_dir))
        .read()
    )


def stream_enrich_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich each order item event with its order, buyer and product as of arrival time."""
    return (
        SalesEnricher(spark, get_workspace(spark, work_dir))
        .drain(_read_event_stream(spark, data_dir))
        .read()
    )


def stream_enrich_from_timed_cache(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_age_s: int = 60,
    batches: int = 3,
) -> DataFrame:
    """Enrich each order item event from a TTL cache of current orders, users and products.

    Events are replayed into the warehouse in batches. Cache expiry uses ingestion time (``stored_ms``).
    """
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, "cdc_events", batches=batches
    )
    warehouse = Warehouse(spark, workspace / "warehouse")
    batch_dfs = split_by_range(read_events(spark, data_dir), "seq", batches)
    now_ms = 0
    job = CachedEnricher(
        spark,
        workspace / "enricher",
        warehouse.histories,
        max_age_s,
        clock=lambda: now_ms / 1000,
    )
    try:
        for batch_id, (batch_df, stream) in enumerate(
            zip(batch_dfs, deliveries(batch_dfs, workspace / "inbox"))
        ):
            now_ms = batch_df.agg(F.max("stored_ms")).first()[0] or now_ms
            warehouse.load(batch_df, f"portion-{batch_id}")
            job.drain(stream)
        return job.read()
    finally:
        job.release()


def stream_topic_to_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap the sales table from CDC events, apply updates from the topic, and return the table."""
    inputs = Inputs(spark, data_dir)
    job = LiveSalesJob(
        spark, get_validated_workspace(spark, work_dir, data_dir, "cdc_events")
    )
    return (
        job.start_from(inputs.read("cdc_events"))
        .drain(inputs.stream("topic_records"))
        .sales.read()
    )


def stream_order_item_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Left join order item inserts to order inserts, keeping unmatched items."""
    return (
        OrderItemJoiner(spark, get_workspace(spark, work_dir))
        .drain(_read_event_stream(spark, data_dir))
        .read()
    )


def stream_change_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return event count and maximum delay per table and operation, in 1-hour windows sliding every 15 minutes."""
    return (
        ChangeRates(spark, get_workspace(spark, work_dir))
        .drain(_read_event_stream(spark, data_dir))
        .read()
    )


def stream_order_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return 10-minute windows whose new order count is at least ten times the trailing 24-hour average."""
    return (
        OrderBursts(spark, get_workspace(spark, work_dir))
        .drain(_read_event_stream(spark, data_dir))
        .read()
    )


def stream_stuck_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return orders that have been pending or processing for over two days."""
    return (
        StuckOrders(spark, get_workspace(spark, work_dir))
        .drain(_read_event_stream(spark, data_dir))
        .read()
    )


def stream_buyer_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each buyer's orders using a 30-minute inactivity gap."""
    return (
        BuyerSessions(spark, get_workspace(spark, work_dir))
        .drain(_read_event_stream(spark, data_dir))
        .read()
    )
