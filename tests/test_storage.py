"""Tests for atomic folder writes, scratch storage, keyed table merges and the JDBC export."""

import uuid
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest

from rowtide.core.folders import Folder
from rowtide.core.scratch import materialize, create_scratch_folder, scratch_scope
from rowtide.shop import ORDERS, TABLES, USERS
from rowtide.sources.database import Database, ExportLsnRange
from rowtide.sources.inputs import Inputs
from rowtide.sources.tables import (
    PAGE_ROWS,
    KeyedTable,
    KeySet,
    compute_covering_ranges,
)
from tests.helpers import assert_rows


def test_failed_staged_write_is_not_visible(folder):
    with pytest.raises(OSError), (folder / "table").staged() as staging_dir:
        staging_dir.write_text("note", "half done")
        raise OSError
    assert folder.names() == []


def test_staged_write_does_not_overwrite_existing_folder(folder):
    (folder / "table").write_text("note", "first")
    with pytest.raises(FileExistsError), (folder / "table").staged() as staging_dir:
        staging_dir.write_text("note", "second")
    assert (folder / "table").read_text("note") == "first"


def test_discard_removes_only_folders_created_by_current_run(folder, tmp_path):
    (tmp_path / "theirs").mkdir()
    assert not (folder / "theirs").make().discard()
    assert (folder / "ours").make().discard()
    assert folder.names() == ["theirs"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(file_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_keyed_table_compaction_keeps_previous_version_readable(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MIN_PENDING", 2)
    table = KeyedTable(folder, "id bigint, version bigint", ["id"], ["version"])
    for batch_id in range(9):
        table.merge(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS version"
            ),
            batch_id,
        )
    table.merge(spark.range(3).selectExpr("id", "99 AS version"), 2)
    assert_rows(table.read(), [(key, min(key, 8)) for key in range(10)])
    assert_rows(table.read(7, KeySet(spark.range(7, 20))), [(7, 7), (8, 7)])
    assert_rows(
        table.changes(8).select("id", "operation"), [(8, "UPDATE"), (9, "INSERT")]
    )
    assert len(folder.names()) <= 5


def test_small_batches_are_compacted_without_rewriting_base(spark, folder, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MIN_PENDING", 2)
    monkeypatch.setattr(KeyedTable, "MAX_PENDING", 2)
    table = KeyedTable(folder, "id bigint, version bigint", ["id"], ["version"])
    for batch_id in range(7):
        ids = spark.range(batch_id, batch_id + 1 if batch_id else 20_000)
        table.merge(ids.selectExpr("id", f"{batch_id} AS version"), batch_id)
    assert (table.bases.numbers(), table.deltas.numbers()) == ([1], [3, 5])
    assert_rows(table.read(5).where("version > 0"), [(key, key) for key in range(1, 6)])
    assert_rows(table.read().selectExpr("count(*)", "sum(version)"), [(20_000, 21)])


def test_covering_ranges_exclude_largest_gaps():
    min_key, max_key = -(2**63), 2**63 - 1
    keys = np.array([max_key, 5, 1, 2, min_key])
    assert compute_covering_ranges(keys, 3) == [
        (min_key, min_key),
        (1, 5),
        (max_key, max_key),
    ]
    assert compute_covering_ranges(keys[1:4], 9) == [(1, 2), (5, 5)]
    assert compute_covering_ranges(keys[:0], 9) == []


def count_scanned_rows(df) -> int:
    """Return the total rows output by a query's scans. The query must already have run with AQE disabled."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_lookups_scan_few_pages_regardless_of_table_size(spark, tmp_path, size):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = KeyedTable(
        Folder(session, str(tmp_path)),
        "id bigint, owner bigint",
        ["id"],
        ["owner"],
        indexes=["owner"],
    )
    table.merge(
        session.range(size).selectExpr("id", f"id * 7919 % {size} AS owner"),
        0,
        one_per_key=True,
    )
    sparse_keys = KeySet(session.sql(f"VALUES (3L), ({size - 1}L)"))
    for result_df in (
        table.read(among=sparse_keys),
        table.keys_near(sparse_keys, "owner"),
    ):
        assert len(result_df.collect()) == 2
        assert 0 < count_scanned_rows(result_df) < 3 * PAGE_ROWS


def test_export_copies_tables_with_declared_schemas(spark, folder):
    # Derby runs embedded in the Spark JVM, so no server or port is needed.
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true"
    spark._jvm.System.setProperty(
        "derby.stream.error.file", (folder / "derby.log").path
    )
    snapshot = {table: [] for table in TABLES}
    snapshot[USERS] = [
        (key, f"user{key}@example.test", None, None, None) for key in (1, 2, 50, 2**40)
    ]
    snapshot[ORDERS] = [
        (
            7,
            None,
            Decimal("9.50"),
            "PENDING",
            datetime(2025, 3, 1, 9, 5, 0, 250000),
            None,
        )
    ]
    for table, rows in snapshot.items():
        schema = ", ".join(
            f"{field.name.upper()} {field.type}" for field in table.fields
        )
        spark.createDataFrame(rows, schema).coalesce(1).write.jdbc(url, table.name)

    lsn_range = Database(spark, {"url": url}, connections=3).export(
        folder / "export", "SELECT COUNT(*) AS n FROM users"
    )
    assert lsn_range == ExportLsnRange(4, 4)
    for table, rows in Inputs(spark, (folder / "export").path).snapshot().items():
        assert_rows(rows, snapshot[table])
