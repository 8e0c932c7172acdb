"""Ingestion pipelines from the write-ahead log (WAL) through the topic to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.frames import union_by_name
from rowtide.functions.images import image_texts
from rowtide.functions.values import lower_hex
from rowtide.jobs import views
from rowtide.jobs.mirror import Mirror
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators import bronze, log, metrics, silver, transport
from rowtide.plans.common import (
    union_all_tables,
    to_row_text,
    midnight_ms,
    get_workspace,
    get_validated_workspace,
)
from rowtide.shop import TABLES
from rowtide.sources.inputs import Inputs
from rowtide.sources.replay import deliveries
from rowtide.sources.tables import write_if_absent
from rowtide.sources.topic import FolderTopic
from rowtide.streaming.flow import Flow, simulate_outage
from rowtide.streaming.ingest import Ingestor, TopicConsumer

OUTAGE_START_MS = midnight_ms("2025-04-09")


def ingest_log_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the WAL into a three-partition topic and return the topic's records."""
    inputs = Inputs(spark, data_dir)
    workspace = get_workspace(spark, work_dir)
    topic = FolderTopic(spark, workspace / "topic")
    Ingestor(
        spark, inputs.location("wal_relations"), topic, workspace / "ingestor"
    ).drain(inputs.stream("wal_messages"))
    return topic.read().select(
        F.col("source_seq").alias("lsn"),
        F.col("stored_ms").alias("received_ms"),
        F.col("msg_key").cast("string"),
        "partition_no",
        lower_hex("msg_value").alias("value_hex"),
    )


def ingest_topic_to_bronze(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the four bronze tables and return their rows, quarantining all malformed records."""
    warehouse = Warehouse(spark, get_workspace(spark, work_dir))
    TopicConsumer(warehouse, max_broken=None).drain(
        Inputs(spark, data_dir).stream("topic_records")
    )
    history_df = union_all_tables(
        lambda table: to_row_text(warehouse.table(table).read(), table.history)
    )
    return history_df.selectExpr(
        "partition_no",
        "seq AS offset_no",
        "table_name",
        "operation",
        "timestamp",
        "id",
        "row_text",
    )


def _get_consumer_progress(consumer: TopicConsumer, records: DataFrame) -> DataFrame:
    """Return the consumer's committed offset, row counts by sink and lag for each partition."""
    warehouse = consumer.warehouse
    lag = consumer.lag(records)
    sinks = {
        "history_rows": union_by_name(
            df.select("partition_no") for df in warehouse.histories().values()
        ),
        "broken_rows": warehouse.quarantine.read(),
        "unrouted_rows": warehouse.unrouted.read(),
    }
    sink_rows = union_by_name(
        df.select("partition_no", F.lit(name).alias("store"))
        for name, df in sinks.items()
    )
    counts = sink_rows.groupBy("partition_no").pivot("store", list(sinks)).count()
    report = lag.join(counts, "partition_no", "left").fillna(0, list(sinks))
    return report.select(
        "partition_no", "next_offset", *sinks, "lag_records", "lag_bytes", "lag_ms"
    )


def track_consumer_offsets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pause_ms: int = OUTAGE_START_MS,
) -> DataFrame:
    """Consume the topic in two runs and report offsets and lag after each.

    In each partition, the first run stops before the first record stored at or after ``pause_ms``.
    """
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, "topic_records", pause_ms=pause_ms
    )
    records = Inputs(spark, data_dir).read("topic_records")
    warehouse = Warehouse(spark, workspace / "warehouse")
    stop_offsets = (
        records.where(F.col("stored_ms") >= pause_ms)
        .groupBy("partition_no")
        .agg(F.min("offset_no").alias("stop"))
    )
    # Safe to broadcast: at most one stop offset per topic partition.
    joined_df = records.join(F.broadcast(stop_offsets), "partition_no", "left")
    is_before_pause = F.expr("stop IS NULL OR offset_no < stop")
    batches = [
        joined_df.where(condition).drop("stop")
        for condition in (is_before_pause, ~is_before_pause)
    ]
    reports = []
    for run_no, stream in enumerate(deliveries(batches, workspace / "inbox"), start=1):
        progress = _get_consumer_progress(
            TopicConsumer(warehouse, max_broken=None).drain(stream), records
        )
        reports.append(
            write_if_absent(
                progress.select(F.lit(run_no).alias("run_no"), "*"),
                workspace / f"report-{run_no}",
            )
        )
    return union_by_name(reports)


def mirror_published_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate every table in the WAL, regardless of schema, and return the replicated rows as text."""
    inputs = Inputs(spark, data_dir)
    mirror = Mirror(get_workspace(spark, work_dir))
    mirror.merge(inputs.read("wal_messages"), inputs.read("wal_relations"))
    fields_expr = "transform(map_entries(fields), field -> field.key || '=' || coalesce(field.value, '<null>'))"
    return mirror.read().selectExpr(
        "table_name", "row_id", "lsn", f"array_join({fields_expr}, '|') AS row_text"
    )


def log_to_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from the WAL to the sales view, and return the dashboard metrics."""
    inputs = Inputs(spark, data_dir)
    pipeline = Flow(
        spark, get_workspace(spark, work_dir), inputs.location("wal_relations")
    )
    warehouse = pipeline.run(inputs.stream("wal_messages"))
    return metrics.dashboard(warehouse.sql(f"TABLE {views.SALES_NAME}"))


def outage_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate an outage that leaves topic and WAL backlogs, and return the current rows after recovery."""
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, "topic_records", "wal_messages"
    )
    pipeline = simulate_outage(workspace, Inputs(spark, data_dir))
    current_tables = silver.build_current_tables(pipeline.warehouse.histories())
    return union_all_tables(
        lambda table: to_row_text(current_tables[table], table.current).select(
            "id", "timestamp", "row_text"
        )
    )


def _format_events(events: DataFrame, *position_cols: str) -> DataFrame:
    lsn = F.col("seq").alias("lsn")
    return events.select(
        lsn,
        *position_cols,
        "table_name",
        "operation",
        "event_ms",
        "msg_key",
        *image_texts(),
    )


def log_to_change_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an archived WAL as typed, deduplicated change events and return them with row images as text."""
    inputs = Inputs(spark, data_dir)
    events = log.change_events(
        inputs.read("wal_messages"), inputs.read("wal_relations")
    )
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, "wal_messages", "wal_relations"
    )
    return _format_events(write_if_absent(events, workspace / "events"))


def committed_change_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return only committed change events, so readers never see a partial transaction."""
    inputs = Inputs(spark, data_dir)
    events = log.committed_events(
        inputs.read("wal_messages"), inputs.read("wal_relations")
    )
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, "wal_messages", "wal_relations"
    )
    return _format_events(write_if_absent(events, workspace / "events"), "commit_lsn")


def assemble_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return WAL transactions with their sizes, to identify large or uncommitted ones."""
    return log.summarize_transactions(Inputs(spark, data_dir).read("wal_messages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source schema version with its ignored and missing columns relative to the fixed event schema."""
    inputs = Inputs(spark, data_dir)
    return log.schema_drift(inputs.read("wal_messages"), inputs.read("wal_relations"))


def audit_truncated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows from any of the three feeds that remain in the warehouse after their source table was truncated."""
    inputs = Inputs(spark, data_dir)
    id_only_tables = [table.only() for table in TABLES]
    messages = inputs.read("wal_messages")
    relations = inputs.read("wal_relations")
    feeds = [
        bronze.with_feed_position(inputs.read("cdc_events")),
        transport.positioned(
            transport.decode(inputs.read("topic_records"), tables=id_only_tables)
        ),
        bronze.with_feed_position(
            log.change_events(messages, relations), bronze.Feed.LOG
        ),
    ]
    return log.find_truncated_rows(feeds, messages, relations)
