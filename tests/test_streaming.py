"""Streaming jobs match their reference SQL after every batch, for any batch split and across restarts and crashes."""

import random
import threading
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from rowtide.core.folders import Folder
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators.log import filter_row_changes
from rowtide.operators.metrics import dashboard
from rowtide.plans import ingest, ingest_sql, streams, streams_sql
from rowtide.sources.inputs import EVENT_SCHEMA, Inputs, read_stream
from rowtide.sources.replay import deliveries
from rowtide.sources.tables import KeyedTable
from rowtide.sources.topic import FolderTopic
from rowtide.streaming.enrich import CachedEnricher, SalesEnricher
from rowtide.streaming.flow import Flow
from rowtide.streaming.ingest import (
    EventLoader,
    Ingestor,
    TooManyMalformedRecordsError,
    TopicConsumer,
)
from rowtide.streaming.job import OutOfOrderError
from tests.builders import SMALL_SHOP, event, feed
from tests.helpers import assert_rows, assert_same_rows, connect_duckdb

READING_ORDER = [("received_ms", "ascending"), ("lsn", "ascending")]
# Maps each job to the table it writes last, so the injected failure occurs after all other writes succeed.
JOBS = {
    "stream_silver_upsert": "/orders/",
    "stream_category_sales": "/figures/",
    "stream_enrich_sales": "/sales/",
    "stream_order_item_join": "/came_alone/",
    "stream_change_rates": "/rates/",
    "stream_order_bursts": "/counts/",
    "stream_stuck_orders": "/stuck/",
    "stream_buyer_sessions": "/sessions/",
    "stream_low_stock": "/levels/",
}


def copy_in_batches(source_dir, name, target_dir, num_batches, order_by=None):
    """Copy a table to a data directory in batches, yielding after each. Shuffle rows unless order_by is given."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    table = (
        table.sort_by(order_by)
        if order_by
        else table.take(random.Random(0).sample(range(len(table)), len(table)))
    )
    folder = target_dir / f"{name}.parquet"
    folder.mkdir(parents=True)
    batch_size = -(-len(table) // num_batches)
    for batch_id in range(num_batches):
        pq.write_table(
            table.slice(batch_id * batch_size, batch_size),
            folder / f"part-{batch_id}.parquet",
        )
        yield batch_id


def wait_for_stream(query) -> None:
    """Wait for all available input twice, because an in-progress file listing may have missed the newest file."""
    query.processAllAvailable()
    query.processAllAvailable()


@contextmanager
def crashing_at(table: str):
    """Inject a write failure for the given table and assert that the enclosed job raises it."""
    original_staged = Folder.staged

    def stage_or_fail(folder):
        if table in folder.path:
            raise OSError("the test cut the power")
        return original_staged(folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="cut the power"
    ):
        patch.setattr(Folder, "staged", stage_or_fail)
        yield


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_after_each_batch_and_crash_recovery(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(KeyedTable, "MIN_PENDING", 2)
    input_dir = tmp_path / "data"
    work_dir = tmp_path / "work"

    def run_job():
        return getattr(streams, name)(spark, str(input_dir), str(work_dir))

    def assert_matches_sql():
        assert_same_rows(
            run_job(), connect_duckdb(input_dir).sql(getattr(streams_sql, name.upper()))
        )

    for batch_id in copy_in_batches(
        rough_dir,
        "cdc_events",
        input_dir,
        3,
        "seq" if name == "stream_enrich_sales" else None,
    ):
        if batch_id == 2:
            with crashing_at(JOBS[name]):
                run_job()
        assert_matches_sql()
    first_batch = pq.read_table(input_dir / "cdc_events.parquet" / "part-0.parquet")
    pq.write_table(first_batch, input_dir / "cdc_events.parquet" / "again.parquet")
    assert_matches_sql()


def test_pipeline_resumes_after_crash_and_is_idempotent(spark, rough_dir, tmp_path):
    input_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    list(copy_in_batches(rough_dir, "wal_relations", input_dir, 1))
    for batch_id in copy_in_batches(
        rough_dir, "wal_messages", input_dir, 2, READING_ORDER
    ):
        with crashing_at(["/skipped/", "/orders_history/"][batch_id]):
            ingest.log_to_dashboard(spark, str(input_dir), str(work_dir))
    result = ingest.log_to_dashboard(spark, str(input_dir), str(work_dir))
    assert_same_rows(result, connect_duckdb(input_dir).sql(ingest_sql.LOG_TO_DASHBOARD))
    files = set(work_dir.glob("**/*.parquet"))
    assert_rows(ingest.log_to_dashboard(spark, str(input_dir), str(work_dir)), result)
    assert set(work_dir.glob("**/*.parquet")) == files


def test_running_pipeline_propagates_new_wal_files_to_views(
    spark, rough_dir, tmp_path, folder
):
    input_dir = tmp_path / "data"
    list(copy_in_batches(rough_dir, "wal_relations", input_dir, 1))
    inputs = Inputs(spark, str(input_dir))
    wal_batches = copy_in_batches(
        rough_dir, "wal_messages", input_dir, 3, READING_ORDER
    )
    pipeline = Flow(spark, folder / "flow", inputs.location("wal_relations"))
    next(wal_batches)
    queries = [
        pipeline.ingestor.start(
            inputs.stream("wal_messages"), interval="100 milliseconds"
        ),
        TopicConsumer(pipeline.warehouse.set_up()).start(
            pipeline.topic.stream(), interval="100 milliseconds"
        ),
    ]
    try:
        for _ in wal_batches:
            for query in queries:
                wait_for_stream(query)
            dashboard_df = dashboard(spark.table("analytics_sales_obt"))
            assert_same_rows(
                dashboard_df, connect_duckdb(input_dir).sql(ingest_sql.LOG_TO_DASHBOARD)
            )
    finally:
        for query in queries:
            query.stop()


def test_ingestor_preserves_order_across_restarts_and_reports_skipped_changes(
    spark, rough_dir, tmp_path, folder
):
    topic = FolderTopic(spark, folder / "topic")
    source = Inputs(spark, rough_dir)
    for _ in copy_in_batches(
        rough_dir, "wal_messages", tmp_path / "data", 2, READING_ORDER
    ):
        job = Ingestor(
            spark, source.location("wal_relations"), topic, folder / "position"
        )
        job.drain(Inputs(spark, str(tmp_path / "data")).stream("wal_messages"))
    records = sorted(topic.read().collect())
    for partition in range(3):
        sort_keys = [
            (row.stored_ms, row.source_seq)
            for row in records
            if row.partition_no == partition
        ]
        assert sort_keys == sorted(sort_keys)
    skipped_count = job.skipped.read().count()
    assert skipped_count > 0
    assert (
        len(records) + skipped_count
        == source.read("wal_messages")
        .where("kind IN ('INSERT', 'UPDATE', 'DELETE')")
        .count()
    )


def test_no_changes_lost_when_relation_metadata_arrives_during_retry(
    spark, rough_dir, tmp_path, folder
):
    topic = FolderTopic(spark, folder / "topic")
    source = Inputs(spark, rough_dir)
    job = Ingestor(spark, folder / "wal_relations.parquet", topic, folder / "position")
    relation_batches = copy_in_batches(
        rough_dir, "wal_relations", tmp_path, 2, [("lsn", "descending")]
    )
    next(relation_batches)
    with crashing_at("/skipped/"):
        job.drain(source.stream("wal_messages"))
    next(relation_batches)
    job.drain(source.stream("wal_messages"))
    assert (
        topic.read().count() + job.skipped.read().count()
        == filter_row_changes(source.read("wal_messages")).count()
    )


def test_consumer_resumes_after_crash_between_table_writes(spark, rough_dir, tmp_path):
    with crashing_at("/products_history/"):
        ingest.ingest_topic_to_bronze(spark, rough_dir, str(tmp_path))
    assert list(tmp_path.glob("*/users_history/*/batch-*")) and not list(
        tmp_path.glob("*/products_history/*/batch-*")
    )
    resumed_df = ingest.ingest_topic_to_bronze(spark, rough_dir, str(tmp_path))
    assert_rows(resumed_df, ingest.ingest_topic_to_bronze(spark, rough_dir))


def test_consumer_fails_above_malformed_limit_and_resumes_when_limit_is_raised(
    spark, rough_dir, folder
):
    warehouse = Warehouse(spark, folder)
    records = Inputs(spark, rough_dir).stream("topic_records")
    with pytest.raises(TooManyMalformedRecordsError, match="limit 0"):
        TopicConsumer(warehouse).drain(records)
    assert all(history.isEmpty() for history in warehouse.histories().values())
    malformed_count = warehouse.quarantine.read().count()
    TopicConsumer(warehouse, max_broken=malformed_count).drain(records)
    assert warehouse.quarantine.read().count() == malformed_count
    assert not any(history.isEmpty() for history in warehouse.histories().values())


def test_batch_ids_do_not_collide_across_consumers(spark, folder):
    feed(spark, SMALL_SHOP).write.parquet((folder / "events").path)
    warehouse = Warehouse(spark, folder / "warehouse")
    for consumer in ("first", "second"):
        EventLoader(warehouse, folder / consumer).drain(
            read_stream(folder / "events", EVENT_SCHEMA)
        )
    assert warehouse.sql("TABLE users_history").count() == 4


def test_enricher_fails_before_writing_out_of_order_batch(spark, folder):
    events = feed(spark, SMALL_SHOP)
    job = SalesEnricher(spark, folder / "job")
    with pytest.raises(OutOfOrderError, match="batch 1 brings seq 1"):
        for stream in deliveries(
            [events.where("seq > 8"), events.where("seq <= 8")], folder / "inbox"
        ):
            job.drain(stream)
    assert_rows(job.read().select("seq"), [[11], [13]])


def test_ingestor_fails_before_publishing_out_of_order_batch(
    spark, rough_dir, tmp_path, folder
):
    topic = FolderTopic(spark, folder / "topic")
    offsets_per_batch = []
    job = Ingestor(
        spark,
        Inputs(spark, rough_dir).location("wal_relations"),
        topic,
        folder / "position",
    )
    with pytest.raises(OutOfOrderError):
        for _ in copy_in_batches(rough_dir, "wal_messages", tmp_path / "data", 2):
            job.drain(Inputs(spark, str(tmp_path / "data")).stream("wal_messages"))
            offsets_per_batch.append(topic.end_offsets())
    assert offsets_per_batch == [topic.end_offsets()]


@pytest.mark.parametrize("max_bytes", [2**20, 0], ids=["in memory", "by id"])
def test_running_enricher_uses_cache_until_ttl_expires(spark, folder, max_bytes):
    warehouse = Warehouse(spark, folder / "warehouse")
    input_dir = (folder / "inbox").make()
    expired = threading.Event()
    warehouse.load(feed(spark, SMALL_SHOP), "first")
    job = CachedEnricher(
        spark,
        folder / "job",
        warehouse.histories,
        60,
        lambda: 60 * expired.is_set(),
        max_bytes,
    )
    query = job.start(read_stream(input_dir, EVENT_SCHEMA), interval="100 milliseconds")

    def ingest_sale(item_id: int):
        with (input_dir / f"sale-{item_id}").staged() as staging:
            feed(
                spark,
                [event(9000, "order_items", "INSERT", item_id, 1, 1, 1, "5")],
                item_id,
            ).write.parquet(staging.path)
        wait_for_stream(query)

    try:
        ingest_sale(101)
        warehouse.load(
            feed(spark, [event(9000, "products", "UPDATE", 1, "Notebook")], 50),
            "rename",
        )
        ingest_sale(102)
        expired.set()
        ingest_sale(103)
    finally:
        query.stop()
        job.release()
    sales_df = job.read().select("order_item_id", "user_full_name", "product_name")
    assert_rows(
        sales_df,
        [(101, "Ana", "Laptop"), (102, "Ana", "Laptop"), (103, "Ana", "Notebook")],
    )
