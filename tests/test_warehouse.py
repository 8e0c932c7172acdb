"""Tests for the persisted warehouse lifecycle and incrementally merged tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowtide.core import folders
from rowtide.functions.times import DAY_MS
from rowtide.jobs import catalog, views
from rowtide.jobs.current_tables import BootstrappedTable
from rowtide.jobs.sales_table import SalesTable
from rowtide.jobs.warehouse import Warehouse
from rowtide.operators import audits, bronze, gold, silver
from rowtide.plans import sales_sql, warehouse_sql
from rowtide.plans.audits import repair_warehouse_drift
from rowtide.plans.common import SNAPSHOT_MS, read_events
from rowtide.shop import ORDERS, PRODUCTS, USERS
from rowtide.sources.inputs import EVENT_SCHEMA, Inputs
from rowtide.sources.replay import split_by_range
from tests.builders import SMALL_SHOP, event, feed
from tests.helpers import assert_rows, assert_same_rows, connect_duckdb


@pytest.fixture
def warehouse(spark, folder):
    yield Warehouse(spark, folder).set_up()
    views.drop(spark)


def list_parquet_files(table):
    return sorted(Path(table.root.path).glob("**/*.parquet"))


def test_views_start_empty_and_reflect_appends(spark, warehouse):
    assert all(spark.table(name).isEmpty() for name in views.NAMES)
    assert spark.table("vw_current_users").columns == ["id", "email", "full_name"]
    events = feed(spark, SMALL_SHOP)
    warehouse.load(events.where("seq < 8"), "early").load(
        events.where("seq >= 8"), "late"
    )
    assert_rows(
        spark.sql("SELECT * FROM analytics_sales_obt"),
        gold.sales(bronze.histories(events)),
    )


@pytest.mark.parametrize("ignore_deletes", [False, True])
def test_published_views_match_session_views_after_compaction(
    spark, rough_dir, folder, ignore_deletes
):
    warehouse = Warehouse(spark, folder).set_up(ignore_deletes)
    catalog.publish(warehouse, "shop")
    warehouse.load(read_events(spark, rough_dir), "all").compact()
    catalog.publish(warehouse.set_up(), "shop")
    client_session = spark.newSession()
    for name in views.NAMES:
        assert client_session.table(f"shop.{name}").dtypes == spark.table(name).dtypes
        assert_rows(client_session.table(f"shop.{name}"), spark.table(name))


def test_ignore_deletes_persists_across_jobs_until_reset(spark, warehouse, folder):
    def load_and_get_order_item_ids():
        loaded_warehouse = Warehouse(spark, folder).load(feed(spark, SMALL_SHOP), "all")
        return loaded_warehouse.sql("SELECT order_item_id FROM analytics_sales_obt")

    warehouse.set_up(ignore_deletes=True)
    assert_rows(load_and_get_order_item_ids(), [[0], [1], [2], [3], [4]])
    warehouse.reset()
    assert_rows(load_and_get_order_item_ids(), [[1], [2], [3]])
    with pytest.raises(ValueError, match="reset the warehouse first"):
        warehouse.set_up(ignore_deletes=True)


def test_setup_and_load_are_idempotent(spark, warehouse):
    for _ in range(2):
        warehouse.set_up().load(feed(spark, SMALL_SHOP), "all")
    stored_dfs = [*warehouse.histories().values(), warehouse.unrouted.read()]
    assert sum(df.count() for df in stored_dfs) == len(SMALL_SHOP)
    assert pq.read_schema(list_parquet_files(warehouse.table(ORDERS))[0]).names[:5] == [
        "id",
        *ORDERS.history,
        "operation",
    ]


def test_clean_removes_tables_views_and_checkpoints_and_is_idempotent(
    spark, warehouse, tmp_path
):
    warehouse.load(feed(spark, SMALL_SHOP), "all").position("topic").make()
    assert warehouse.clean() == warehouse.clean() == []
    assert not any(spark.catalog.tableExists(name) for name in views.NAMES)
    assert list(tmp_path.glob("*/*")) == []


def test_reset_leaves_files_from_previous_run_for_manual_cleanup(
    spark, warehouse, monkeypatch
):
    previous_dir = warehouse.load(feed(spark, SMALL_SHOP), "all").home
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    assert warehouse.reset() == [previous_dir.path]
    assert previous_dir.exists() and spark.table("users_history").isEmpty()


def test_compaction_preserves_rows_in_fewer_sorted_files(spark, rough_dir, warehouse):
    batches = split_by_range(read_events(spark, rough_dir), "seq", 4)
    for batch_id, batch_df in enumerate(batches):
        warehouse.load(batch_df.repartition(3), f"2025/03 [{batch_id}]")
    table = warehouse.table(PRODUCTS)
    rows = table.read().collect()
    original_file_count = len(list_parquet_files(table))
    warehouse.compact()
    assert 1 < len(list_parquet_files(table)) < original_file_count
    sort_keys = [
        (row["id"], row["timestamp"])
        for file in list_parquet_files(table)
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    warehouse.load(batches[0], "2025/03 [0]")
    assert_rows(spark.table("products_history"), rows)


def test_compaction_skips_history_table_until_rows_are_appended(spark, warehouse):
    table = warehouse.load(feed(spark, SMALL_SHOP), "first").table(USERS)
    warehouse.compact()
    compacted_files = list_parquet_files(table)
    warehouse.compact()
    assert list_parquet_files(table) == compacted_files
    warehouse.load(feed(spark, SMALL_SHOP, 100), "second").compact()
    assert (
        len(list_parquet_files(table)) == 1
        and list_parquet_files(table) != compacted_files
        and table.read().count() == 4
    )


def test_as_of_query_prunes_later_day_partitions(spark, folder):
    warehouse = Warehouse(spark, folder, period_days=1)
    assert warehouse.state_as_of(ORDERS, 0).isEmpty()
    days, ids = (3, -1, 0, 2, 1), (2, 1)
    changes = [
        event(day * DAY_MS, "orders", "UPDATE", key, 1, "5.00", f"day {day}")
        for day in days
        for key in ids
    ]
    table = warehouse.load(feed(spark, changes).coalesce(1), "all").table(ORDERS)
    assert [
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in list_parquet_files(table)
    ] == [[1, 2]] * 5

    pruned_df = table.read_until(DAY_MS - 1)
    assert len(pruned_df.collect()) == 4
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2

    assert_rows(
        warehouse.state_as_of(ORDERS, DAY_MS).select("id", "status"),
        [(1, "day 1"), (2, "day 1")],
    )
    warehouse.compact()
    assert_rows(
        warehouse.state_as_of(ORDERS, -1).select("id", "status"),
        [(1, "day -1"), (2, "day -1")],
    )


def test_rewrite_fails_on_row_loss_and_preserves_existing_history(spark, warehouse):
    table = warehouse.load(feed(spark, SMALL_SHOP), "all").table(USERS)
    original_files = list_parquet_files(table)
    with pytest.raises(RuntimeError, match="1 rows instead of 2"):
        table.rewrite(lambda df: df.where("id = 1"))
    assert list_parquet_files(table) == original_files and table.read().count() == 2


def test_erasure_removes_deleted_user_pii_from_all_files(spark, warehouse):
    delete_events = [event(9000, "users", "DELETE", 1, "a@example.test", "Ana")]
    table = warehouse.load(feed(spark, SMALL_SHOP + delete_events), "all").table(USERS)
    assert warehouse.erase_deleted_users() == []
    files = list_parquet_files(table)
    stored_rows = [
        row.values()
        for file in files
        for row in pq.read_table(file, columns=["id", *USERS.current]).to_pylist()
    ]
    assert_rows(stored_rows, [(1, "", ""), (1, "", ""), (2, "b@example.test", "")])
    warehouse.erase_deleted_users()
    assert list_parquet_files(table) == files


def test_loading_repair_events_resolves_all_drift(spark, rough_dir, warehouse, folder):
    assert not repair_warehouse_drift(
        spark, rough_dir, (folder / "repair").path
    ).isEmpty()
    warehouse.load(
        read_events(spark, rough_dir).where(f"event_ms < {SNAPSHOT_MS}"), "feed"
    )
    warehouse.load((folder / "repair").read(EVENT_SCHEMA), "repair")
    current_tables = silver.build_current_tables(warehouse.histories())
    for table, snapshot_df in Inputs(spark, rough_dir).snapshot().items():
        assert audits.reconcile(snapshot_df, current_tables[table], table).isEmpty()


def test_bootstrapped_table_merges_out_of_order_and_duplicate_batches(
    spark, rough_dir, folder
):
    orders = BootstrappedTable(spark, folder, ORDERS, SNAPSHOT_MS)
    orders.start(Inputs(spark, rough_dir).read("src_orders"))
    batches = split_by_range(read_events(spark, rough_dir), "event_ms", 6)
    for batch_df in [*reversed(batches), batches[4]]:
        orders.merge(batch_df)
    assert_same_rows(
        orders.read(),
        connect_duckdb(rough_dir).sql(warehouse_sql.BOOTSTRAP_THEN_MERGE_ORDERS),
    )


def test_incremental_sales_refresh_matches_full_rebuild_and_is_idempotent(
    spark, rough_dir, folder
):
    sales = SalesTable(spark, folder)
    batches = split_by_range(read_events(spark, rough_dir), "seq", 3)
    for batch_id, batch_df in enumerate(batches):
        sales.refresh(batch_df, batch_id)
    assert sales.refresh(batches[1], 3).isEmpty()
    assert_same_rows(sales.read(), connect_duckdb(rough_dir).sql(sales_sql.GOLD_SALES))
    with pytest.raises(ValueError, match="batch 4 must be refreshed"):
        sales.refresh(batches[0], 9)


def test_product_rename_updates_existing_sales_but_price_change_does_not(spark, folder):
    sales = SalesTable(spark, folder)
    sales.refresh(feed(spark, SMALL_SHOP), 0)
    updates = [
        event(
            9000,
            "products",
            "UPDATE",
            1,
            "Notebook",
            "Electronics",
            "Acme",
            "1999.99",
            50,
        ),
        event(
            9000, "products", "UPDATE", 2, "Keyboard", "Peripherals", "Bolt", "5.00", 0
        ),
    ]
    changes = sales.refresh(feed(spark, updates, 100), 1).select(
        "change_type", "order_item_id", "product_name"
    )
    assert_rows(changes, [("UPDATE", 1, "Notebook"), ("UPDATE", 3, "Notebook")])


def test_refresh_joins_orphan_order_item_to_user_zero_like_full_rebuild(spark, folder):
    sales = SalesTable(spark, folder)
    sales.refresh(feed(spark, [event(1, "users", "INSERT", None, "", "No Id")]), 0)
    changes = sales.refresh(
        feed(spark, [event(2, "order_items", "INSERT", 1, 9)], 100), 1
    )
    assert_rows(changes.select("user_id", "user_full_name"), [(0, "No Id")])
