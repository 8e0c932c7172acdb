"""Persisted Silver layer: current-state tables maintained by merging batches of row versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.runtime import run_concurrently
from rowtide.operators import bronze, capture, silver
from rowtide.operators.bronze import DeleteMode, Feed
from rowtide.shop import TABLES, Table
from rowtide.sources.tables import KeyedTable, KeySet


class CurrentTables:
    """The latest version of every row, for the given columns of each table (the Silver columns by default).

    Deleted rows are retained as tombstones, so a late-arriving older event can never reinsert them.
    ``indexes`` maps each table to its secondary index columns, used for lookups other than by id.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Folder,
        columns: Mapping[Table, Sequence[str]] | None = None,
        indexes: Mapping[Table, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.columns = dict(columns or {table: table.current for table in TABLES})
        self.stored = {
            table: KeyedTable(
                Folder(spark, root) / table.name,
                bronze.version_schema(table, tracked_columns),
                ["id"],
                bronze.VERSION_ORDER,
                indexes=(indexes or {}).get(table, ()),
            )
            for table, tracked_columns in self.columns.items()
        }

    def flatten(self, events_df: DataFrame) -> DataFrame:
        """Filter batch or streaming events to these tables and flatten them to the columns :meth:`merge` needs."""
        filtered_df = events_df.where(
            F.col("table_name").isin([table.name for table in self.columns])
        )
        tracked_columns = dict.fromkeys(
            name for names in self.columns.values() for name in names
        )
        flat_df = bronze.flatten(
            bronze.with_feed_position(filtered_df),
            list(self.columns),
            DeleteMode.KEY_ONLY,
        )
        return flat_df.select(
            "table_name", "id", *tracked_columns, "operation", *bronze.VERSION_ORDER
        )

    def versions(self, flat_df: DataFrame, table: Table) -> DataFrame:
        return bronze.route_to_table(flat_df, table, self.columns[table])

    def merge(self, flat_df: DataFrame, batch: int) -> None:
        merge_tasks = [
            partial(target.merge, self.versions(flat_df, table), batch)
            for table, target in self.stored.items()
        ]
        run_concurrently(self.spark, merge_tasks)

    def read(
        self, table: Table, max_batch: int | None = None, among: KeySet | None = None
    ) -> DataFrame:
        return silver.live(self.stored[table].read(max_batch, among))

    def changes(self, table: Table, batch: int) -> DataFrame:
        """Return the rows a merged batch inserted, deleted or updated in a tracked column, as ``old`` and ``new``."""
        return self.stored[table].changes(
            batch, lambda df: silver.live(df).select("id", *self.columns[table])
        )


class BootstrappedTable:
    """A current-state table initialized from a database snapshot and then updated from change events."""

    def __init__(
        self, spark: SparkSession, root: str | Folder, table: Table, snapshot_ms: int
    ):
        self.table, self.snapshot_ms = table, snapshot_ms
        self._tables = CurrentTables(spark, root, {table: table.current})

    def start(self, snapshot_df: DataFrame) -> None:
        """Load the snapshot rows as versions that any event at or after ``snapshot_ms`` supersedes."""
        self.merge(
            bronze.with_feed_position(
                capture.capture_inserts(snapshot_df, self.table, self.snapshot_ms),
                Feed.SNAPSHOT,
            )
        )

    def merge(self, events_df: DataFrame) -> None:
        """Merge the events not already reflected in the snapshot. Idempotent and order-independent."""
        post_snapshot_df = events_df.where(F.col("event_ms") >= self.snapshot_ms)
        self._tables.merge(
            self._tables.flatten(post_snapshot_df),
            self._tables.stored[self.table].next_batch(),
        )

    def read(self) -> DataFrame:
        origin = F.when(F.col("feed") == int(Feed.SNAPSHOT), "snapshot").otherwise(
            "event"
        )
        return self._tables.read(self.table).select(
            "id", *self.table.current, origin.alias("origin"), "timestamp"
        )
