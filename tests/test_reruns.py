"""Tests for consistency across reruns, multiple writers and pipeline stages."""

import pytest

from rowtide.cli import main, plans
from rowtide.core import folders
from rowtide.functions.times import DAY_MS
from rowtide.jobs import catalog, views
from rowtide.jobs.mirror import Mirror
from rowtide.jobs.sketch_table import SketchTable
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators import transport
from rowtide.plans import ingest_sql, streams_sql
from rowtide.plans.common import InputChangedError
from rowtide.shop import USERS
from rowtide.sources.inputs import EVENT_SCHEMA, SCHEMAS, read_stream
from rowtide.streaming.state import LowStock
from tests.builders import SMALL_SHOP, event, feed
from tests.helpers import assert_rows, assert_same_rows, connect_duckdb

PLANS = plans()
USER_DELETE_EVENTS = [event(9000, "users", "DELETE", 1, "a@example.test", "Ana")]


class PlanHarness:
    """Runs plans against a data folder populated by the test, and provides a work folder for them."""

    def __init__(self, folder):
        self.spark = folder.spark
        self.folder = folder / "data"
        self.work = folder / "work"
        for name in SCHEMAS:
            (self.folder / f"{name}.parquet").make()

    def add(self, name, rows):
        rows = (
            self.spark.createDataFrame(rows, SCHEMAS[name])
            if isinstance(rows, list)
            else rows
        )
        rows.coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}.parquet")

    def add_records(self, events):
        records = transport.encode(feed(self.spark, events))
        self.add(
            "topic_records",
            records.selectExpr("*", "seq AS offset_no", "0 AS partition_no"),
        )

    def add_log(self, *messages):
        rows = [
            (lsn, kind, None, relation, old, new, 1, 1, 1)
            for lsn, kind, relation, old, new in messages
        ]
        self.add("wal_messages", rows)

    def run(self, name, **params):
        return PLANS[name](self.spark, self.folder.path, **params)


@pytest.fixture
def data(folder):
    return PlanHarness(folder)


@pytest.mark.parametrize(
    "name", ["serve_sql_views", "backfill_bronze", "publish_change_events"]
)
def test_rerun_in_same_work_dir_rejects_changed_input(spark, data, name):
    data.add("cdc_events", feed(spark, SMALL_SHOP))
    assert_rows(
        data.run(name, work_dir=data.work.path), data.run(name, work_dir=data.work.path)
    )
    data.add("cdc_events", feed(spark, USER_DELETE_EVENTS, 100))
    with pytest.raises(InputChangedError, match="16 rows"):
        data.run(name, work_dir=data.work.path)


def test_sketches_update_incrementally_for_new_days_and_deletes(spark, data):
    data.add("cdc_events", feed(spark, SMALL_SHOP))
    data.run("approx_distinct_orders", work_dir=data.work.path)
    new_events = [
        event(DAY_MS, "order_items", "INSERT", 5, 7, 1),
        event(DAY_MS, "order_items", "DELETE", 2),
    ]
    data.add("cdc_events", feed(spark, new_events, 100))
    estimates = data.run("approx_distinct_orders", work_dir=data.work.path)
    assert_rows(
        estimates, [("Electronics", period, 3, 3, 1) for period in ("1970-01", "all")]
    )
    rewritten_df = SketchTable(data.work / "daily_sketches").stored.batch(1)
    assert_rows(
        rewritten_df.selectExpr("product_category", "day(sales_day)"),
        [("Electronics", 2), ("Peripherals", 1)],
    )


def test_catalog_reflects_second_writer_erasure_and_cleanup(spark, folder, monkeypatch):
    catalog.publish(
        Warehouse(spark, folder).load(feed(spark, SMALL_SHOP), "first").set_up(),
        "served",
    )
    assert spark.table("served.users_history").count() == 2
    Warehouse(spark, folder).load(feed(spark, USER_DELETE_EVENTS, 100), "second")
    assert (
        spark.table("users_history").count()
        == spark.table("served.users_history").count()
        == 3
    )
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    with pytest.raises(SystemExit, match="erasure is incomplete"):
        main(["erase", folder.path])
    assert_rows(
        spark.table("served.users_history").select("email"),
        [[""], [""], ["b@example.test"]],
    )
    Warehouse(spark, folder).clean()
    assert not any(spark.catalog.tableExists(f"served.{name}") for name in views.NAMES)


def test_archiving_is_idempotent_and_erasure_covers_archived_versions(spark, data):
    data.add("cdc_events", feed(spark, SMALL_SHOP + USER_DELETE_EVENTS))
    for horizon_ms, archived_seqs in [
        (4000, [5, 8]),
        (4000, [5, 8]),
        (9001, [1, 4, 5, 8, 12, 13]),
    ]:
        history = data.run(
            "archive_old_history", work_dir=data.work.path, horizon_ms=horizon_ms
        )
        assert_rows(
            history.select("seq", "archived"),
            [(seq, seq in archived_seqs) for seq in [*range(1, 16), 17]],
        )
    warehouse = Warehouse(spark, data.work)
    assert warehouse.erase_deleted_users() == []
    assert_rows(warehouse.table(USERS).archived().select("id", "email"), [(1, "")])


def test_truncate_audit_covers_cdc_events_topic_and_wal(spark, data):
    data.add("cdc_events", feed(spark, SMALL_SHOP))
    data.add_records([event(9000, "orders", "INSERT", 5)])
    data.add("wal_relations", [(1, 7, "orders", ["id"])])
    data.add_log(
        (2, "INSERT", 7, None, ["6"]),
        (3, "TRUNCATE", 7, None, None),
        (4, "INSERT", 7, None, ["8"]),
    )
    assert_rows(
        data.run("audit_truncated_rows"),
        [("orders", 1, None, 3), ("orders", 5, None, 3), ("orders", 6, 2, 3)],
    )


def test_truncated_wal_rows_match_sql(spark, data_dir):
    truncated_df = PLANS["audit_truncated_rows"](spark, data_dir).where(
        "last_lsn IS NOT NULL"
    )
    assert_same_rows(
        truncated_df, connect_duckdb(data_dir).sql(ingest_sql.TRUNCATED_LOG_ROWS)
    )


def test_warehouse_audit_distinguishes_delayed_from_lost_changes(spark, data):
    stored_events = [event(10, "users", "INSERT", key, "old", "") for key in (1, 2, 3)]
    backlog = [
        event(105, "users", "UPDATE", 1, "new", ""),
        event(107, "users", "DELETE", 3),
    ]
    stale_event = event(5, "users", "UPDATE", 2, "new", "") | {"stored_ms": 101}
    data.add("cdc_events", feed(spark, [*stored_events, *backlog, stale_event]))
    data.add("src_users", [(key, "new", None, None, None) for key in (1, 2, 4)])
    expected = [
        (1, "different", "delayed", "new|", "old|", 1, 5),
        (2, "different", "lost", "new|", "old|", 1, None),
        (3, "extra", "delayed", None, "old|", 1, 7),
        (4, "missing", "never_loaded", "new|", None, 0, None),
    ]
    assert_rows(
        data.run("audit_stored_warehouse", snapshot_ms=100).drop("table_name"), expected
    )


def test_consumer_reports_offsets_and_lag(data):
    data.add_records(
        [event(10, "users", "INSERT", 1), event(11, "audit_log", "INSERT")]
    )
    # These payloads are intentionally malformed.
    data.add(
        "topic_records",
        [
            (7, 0, 30, None, b"\xff"),
            (9, 0, 15, None, b"\xff\xff"),
            (4, 1, 25, None, None),
        ],
    )
    first_run = [(1, 0, 3, 1, 0, 1, 2, 3, 15), (1, 1, None, 0, 0, 0, 1, 0, 0)]
    second_run = [(2, 0, 10, 1, 2, 1, 0, 0, 0), (2, 1, 5, 0, 1, 0, 0, 0, 0)]
    assert_rows(data.run("track_consumer_offsets", pause_ms=20), first_run + second_run)


def test_topic_events_update_existing_sales_and_feed_downstream_jobs(spark, data):
    data.add("cdc_events", feed(spark, SMALL_SHOP))
    rename = event(1000, "products", "UPDATE", 1, "Notebook", "", "", "", 2)
    data.add_records(
        [
            rename,
            event(6500, "order_items", "UPDATE", 4, 2, 2),
            event(9000, "order_items", "DELETE", 2),
        ]
    )
    sales = data.run("stream_topic_to_sales", work_dir=data.work.path)
    assert_rows(
        sales.select("order_item_id", "product_name"),
        [(1, "Notebook"), (3, "Notebook")],
    )
    monitor = LowStock(spark, data.work / "follower").drain(
        read_stream(data.work / "events", EVENT_SCHEMA)
    )
    assert_rows(monitor.read(), [(1, "Notebook", 2, 1000)])


def test_single_batch_cache_enrichment_matches_sql(spark, data_dir):
    sales = PLANS["stream_enrich_from_timed_cache"](spark, data_dir, batches=1)
    assert_same_rows(
        sales, connect_duckdb(data_dir).sql(streams_sql.ENRICHED_FROM_FULL_CACHE)
    )


def test_cache_refreshes_during_replay_without_reading_future_batches(spark, data):
    first_batch = [
        event(1, "products", "INSERT", 1, "Laptop"),
        event(2, "order_items", "INSERT", 1, 1, 1),
    ]
    second_batch = [
        event(90_000, "products", "UPDATE", 1, "Notebook"),
        event(90_001, "order_items", "INSERT", 2, 1, 1),
    ]
    data.add("cdc_events", feed(spark, first_batch + second_batch))
    sales = data.run("stream_enrich_from_timed_cache", batches=2)
    assert_rows(
        sales.select("order_item_id", "product_name"), [(1, "Laptop"), (2, "Notebook")]
    )


def test_mirror_handles_schema_evolution_renames_and_truncates(data):
    data.add(
        "wal_relations",
        [(1, 7, "notes", ["id", "body", "body"]), (2, 8, "tags", ["id"])],
    )
    data.add_log(
        (3, "INSERT", 7, None, ["1", "x", "a"]),
        (4, "INSERT", 7, None, ["2"]),
        (5, "INSERT", 8, None, ["1"]),
    )
    assert data.run("mirror_published_tables", work_dir=data.work.path).count() == 3
    data.add("wal_relations", [(6, 7, "memos", ["Tag", None, "id"])])
    data.add_log(
        (7, "UPDATE", 7, [None, None, "2"], ["t", "y", "3"]),
        (8, "TRUNCATE", 8, None, None),
        (9, "UPDATE", 8, ["5"], ["5"]),
        (10, "INSERT", 9, None, ["1"]),
    )
    memos = [
        ("memos", "1", 3, "Tag=<null>|body=a|id=1"),
        ("memos", "3", 7, "Tag=t|body=<null>|id=3"),
    ]
    assert_rows(
        data.run("mirror_published_tables", work_dir=data.work.path),
        [*memos, ("tags", "5", 9, "id=5")],
    )
    assert Mirror(data.work).table("memos").columns == ["Tag", "body", "id"]


def test_single_buyer_forms_one_segment(spark, data):
    data.add("cdc_events", feed(spark, SMALL_SHOP))
    assert_rows(data.run("segment_customers").select("user_id", "segment"), [(1, 0)])
