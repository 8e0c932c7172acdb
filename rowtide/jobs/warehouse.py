"""Warehouse storage: four history tables, unrouted and quarantined records, and the views over them."""

from __future__ import annotations

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder, Versions
from rowtide.core.frames import get_shuffle_partitions, union_by_name
from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.jobs import catalog, views
from rowtide.operators import bronze, silver
from rowtide.operators.history import (
    PERSONAL_COLUMNS,
    with_erasure_flag,
    redact_erased_users,
)
from rowtide.shop import TABLES, USERS, Table
from rowtide.sources.inputs import RECORD_SCHEMA
from rowtide.sources.tables import AppendTable, HistoryTable

UNROUTED_SCHEMA = "table_name string, operation string, timestamp bigint, feed int, seq bigint, partition_no int"
FILE_BYTES = 256 * 2**20
PERIOD_DAYS = 30
IGNORES_DELETES = "ignores_deletes"
# Session config key holding the root of the warehouse whose views are currently registered.
SERVED_ROOT = "rowtide.servedWarehouse"

logger = logging.getLogger(__name__)


class Warehouse:
    """A warehouse stored under a single root folder.

    Tables and consumer checkpoints share the root's latest ``install`` folder. :meth:`clean` starts
    a new one, so a checkpoint can never outlive the data it refers to.

    Appended versions are partitioned into periods of ``period_days``; use 1 once a day's changes fill whole files.
    """

    def __init__(
        self, spark: SparkSession, root: str | Folder, period_days: int = PERIOD_DAYS
    ):
        if period_days < 1:
            raise ValueError("period_days must be at least 1")
        self.spark, self.period_days = spark, period_days
        self._installs = Versions(Folder(spark, root), "install")

    @property
    def _serving(self) -> bool:
        return self.spark.conf.get(SERVED_ROOT, None) == self._installs.folder.uri

    @property
    def home(self) -> Folder:
        return self._installs[self._installs.newest() or 0].make()

    @property
    def apply_deletes(self) -> bool:
        return not (self.home / IGNORES_DELETES).exists()

    @property
    def deletes(self) -> bronze.DeleteMode:
        return (
            bronze.DeleteMode.WHOLE if self.apply_deletes else bronze.DeleteMode.IGNORED
        )

    def table(self, table: Table) -> HistoryTable:
        schema = bronze.version_schema(table, table.history)
        return HistoryTable(
            self.home / views.HISTORY_NAMES[table], schema, self.period_days
        )

    @property
    def unrouted(self) -> AppendTable:
        """Events from source tables that have no history table."""
        return AppendTable(self.home / "unrouted", UNROUTED_SCHEMA)

    @property
    def quarantine(self) -> AppendTable:
        """Topic records that could not be decoded."""
        return AppendTable(self.home / "quarantine", RECORD_SCHEMA)

    def position(self, consumer: str) -> Folder:
        """Return the folder where the given consumer checkpoints its read position."""
        return self.home / "positions" / consumer

    def histories(self) -> dict[Table, DataFrame]:
        return {table: self.table(table).read() for table in TABLES}

    def state_as_of(self, table: Table, timestamp_ms: int) -> DataFrame:
        """Return a snapshot of the table as of ``timestamp_ms``, which must not precede an archive cutoff."""
        return silver.current(self.table(table).read_until(timestamp_ms), table.history)

    def set_up(self, ignore_deletes: bool = False) -> Warehouse:
        """Create any missing tables and register the views, preserving existing rows.

        With ``ignore_deletes``, delete events have no effect. History tables and views must agree on this,
        so it can only be enabled while the warehouse is empty, and persists for all jobs until :meth:`clean`.
        """
        if ignore_deletes and self.apply_deletes:
            if any(self.table(table).folder.names() for table in TABLES):
                raise ValueError(
                    "the histories were loaded with deletes applied; reset the warehouse first"
                )
            self.home.write_text(IGNORES_DELETES, "")
        for table in TABLES:
            self.table(table).folder.make()
        views.register_views(self.histories(), apply_deletes=self.apply_deletes)
        self.spark.conf.set(SERVED_ROOT, self._installs.folder.uri)
        return self

    def clean(self) -> list[str]:
        """Drop tables, views, catalog entries and checkpoints. Returns obsolete folders that still need deleting."""
        views.drop(self.spark)
        self.spark.conf.unset(SERVED_ROOT)
        for database in catalog.published(self):
            catalog.unpublish(self, database)
        if self.home.names():
            self._installs.next().make()
        return _report_leftovers(self._installs.retire(self._installs.newest()))

    def reset(self, ignore_deletes: bool = False) -> list[str]:
        """Drop and recreate the warehouse so that consumers replay their feeds from the start."""
        leftover_paths = self.clean()
        self.set_up(ignore_deletes)
        return leftover_paths

    def flatten(self, events: DataFrame) -> DataFrame:
        """Flatten batch or streaming events into the schema that :meth:`append` expects."""
        return bronze.flatten(bronze.with_feed_position(events), TABLES, self.deletes)

    def append(self, flat_df: DataFrame, batch_id: str) -> None:
        """Append flattened events to each table that does not already contain ``batch_id``."""
        writes = [
            partial(
                self.table(table).append,
                bronze.route_to_table(flat_df, table),
                batch_id,
            )
            for table in TABLES
        ]
        run_concurrently(
            self.spark,
            [
                *writes,
                partial(self.unrouted.append, bronze.unrouted(flat_df), batch_id),
            ],
        )
        if self._serving:
            views.refresh(self.spark)
        catalog.refresh(self)

    def load(self, events: DataFrame, batch_id: str) -> Warehouse:
        """Append a batch of decoded events. Idempotent for a given ``batch_id``."""
        self.append(self.flatten(events), batch_id)
        return self

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the views, refreshed to include data written by any job."""
        return self.set_up().spark.sql(query)

    def census(self) -> DataFrame:
        """Return the row count, distinct id count and id range of each table and view."""
        self.set_up()

        def compute_stats(name: str) -> DataFrame:
            key = "order_item_id" if name == views.SALES_NAME else "id"
            return self.spark.table(name).agg(
                F.lit(name).alias("object_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(key).alias("distinct_ids"),
                F.min(key).alias("min_id"),
                F.max(key).alias("max_id"),
            )

        return union_by_name(map(compute_stats, views.NAMES))

    def compact(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Compact each history table into files sorted by id and time, so that id filters can skip most files.

        Tables that are already compact are not rewritten. Pause consumers while this runs. Returns
        superseded folders that still need deleting.
        """

        def compact_table(table: HistoryTable) -> None:
            def repartition_and_sort(df: DataFrame) -> DataFrame:
                parallelism = min(get_shuffle_partitions(df), len(df.inputFiles()) // 4)
                num_files = max(
                    math.ceil(table.folder.make().size() / file_bytes), parallelism, 1
                )
                sort_keys = ["id", *bronze.VERSION_ORDER]
                # A unique tiebreaker lets range partitioning split a long run of identical rows across files.
                numbered_df = df.withColumn("_serial", F.monotonically_increasing_id())
                return numbered_df.repartitionByRange(
                    num_files, *sort_keys, "_serial"
                ).sortWithinPartitions(*sort_keys)

            table.compact(repartition_and_sort)

        run_concurrently(
            self.spark, [partial(compact_table, self.table(table)) for table in TABLES]
        )
        return self._switch_over()

    def archive(self, cutoff_ms: int) -> list[str]:
        """Move versions superseded before ``cutoff_ms`` from the history tables to the archive.

        Snapshots at or after the cutoff are unaffected. Pause consumers while this runs. Returns
        superseded folders that still need deleting.
        """

        def archive_table(table: HistoryTable) -> None:
            flagged_df = silver.with_superseded_flag(table.read(), cutoff_ms)
            sorted_df = materialize(
                flagged_df.sortWithinPartitions("superseded", "id", "timestamp")
            )
            if not sorted_df.where("superseded").isEmpty():
                table.replace(
                    sorted_df.where("NOT superseded"), sorted_df.where("superseded")
                )

        with scratch_scope():
            run_concurrently(
                self.spark,
                [partial(archive_table, self.table(table)) for table in TABLES],
            )
        return self._switch_over()

    def erase_deleted_users(self) -> list[str]:
        """Redact any remaining personal data of deleted users from the user history and its archive.

        Returns superseded folders that still need deleting; erasure is complete only once they are deleted.
        """
        table = self.table(USERS)
        versions = union_by_name(
            [table.read(), table.archived().withColumn("archived", F.lit(True))]
        )
        unredacted_df = with_erasure_flag(versions).where(
            F.col("erased") & (F.concat(*PERSONAL_COLUMNS) != "")
        )
        if not unredacted_df.isEmpty():
            redacted_df = redact_erased_users(versions)
            table.replace(
                redacted_df.where("archived IS NULL"),
                redacted_df.where("archived"),
                whole_archive=True,
            )
        return self._switch_over()

    def _switch_over(self) -> list[str]:
        if self._serving:
            self.set_up()
        for database in catalog.published(self):
            catalog.publish(self, database)
        return _report_leftovers(
            [path for table in TABLES for path in self.table(table).retire()]
        )


def _report_leftovers(paths: list[str]) -> list[str]:
    for path in paths:
        logger.warning("%s is no longer part of the warehouse and can be removed", path)
    return paths
