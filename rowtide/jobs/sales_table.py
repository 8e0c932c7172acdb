"""Persisted Gold layer: a sales table that is refreshed incrementally from new events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import diff_by_key, union_by_name
from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.jobs.current_tables import CurrentTables
from rowtide.operators import gold
from rowtide.shop import DELETE, ORDER_ITEMS, Table
from rowtide.sources.tables import KeyedTable, KeySet

SCHEMA = "change_type string, batch bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in gold.SALES_TYPES.items()
)


class SalesTable:
    """The sales table, persisted together with the current-state tables that it is built from."""

    def __init__(self, spark: SparkSession, root: str | Folder):
        self.spark = spark
        self._inputs = CurrentTables(
            spark, Folder(spark, root) / "current", gold.SALES_INPUTS
        )
        foreign_keys = [column for column, _ in gold.LOOKUPS.values()]
        self._lines = KeyedTable(
            Folder(spark, root) / "sales",
            SCHEMA,
            ["order_item_id"],
            ["batch"],
            indexes=foreign_keys,
        )

    def is_started(self) -> bool:
        return self._lines.next_batch() > 0

    def read(self, among: KeySet | None = None) -> DataFrame:
        return (
            self._lines.read(among=among)
            .where(F.col("change_type") != DELETE)
            .select(*gold.SALES_COLUMNS)
        )

    def refresh(self, events_df: DataFrame, batch: int) -> DataFrame:
        """Merge a batch of events and return the changed sales lines with their ``change_type``.

        Batches are numbered consecutively from 0. Retrying the last batch completes it, or skips it if already done.
        """
        if batch > self._lines.next_batch():
            raise ValueError(
                f"batch {self._lines.next_batch()} must be refreshed before batch {batch}"
            )
        if batch == self._lines.next_batch():
            with scratch_scope():
                self._inputs.merge(self._inputs.flatten(events_df), batch)
                affected_keys = self._affected_lines(batch) if batch else None
                diff_df = diff_by_key(
                    self.read(affected_keys), self._join(affected_keys), "order_item_id"
                )
                changes_df = diff_df.select(
                    F.col("operation").alias("change_type"),
                    F.coalesce("new", "old").alias("line"),
                )
                batch_df = changes_df.select(
                    "change_type", F.lit(batch).alias("batch"), "line.*"
                )
                self._lines.merge(batch_df, batch, one_per_key=True)
        return self._lines.batch(batch).drop("batch")

    def _affected_lines(self, batch: int) -> KeySet:
        """Return the keys of the batch's items and of lines whose order, buyer or product changed in a sales column."""

        def find_referencing_keys(table: Table) -> DataFrame:
            changed_keys = KeySet(self._inputs.changes(table, batch).select("id"))
            return self._lines.keys_near(changed_keys, gold.LOOKUPS[table][0])

        key_dfs = run_concurrently(
            self.spark,
            [partial(find_referencing_keys, table) for table in gold.LOOKUPS],
        )
        return KeySet(
            union_by_name(
                [
                    *key_dfs,
                    self._inputs.stored[ORDER_ITEMS]
                    .batch(batch)
                    .selectExpr("id AS order_item_id"),
                ]
            )
        )

    def _join(self, item_keys: KeySet | None) -> DataFrame:
        """Build sales lines for the given items, reading only the rows they reference, or for all items if None."""
        if item_keys is None:
            return gold.join_current(
                {table: self._inputs.read(table) for table in gold.SALES_INPUTS}
            )
        current_tables = {
            ORDER_ITEMS: materialize(self._inputs.read(ORDER_ITEMS, among=item_keys))
        }
        for table, child in gold.REFERENCED_BY.items():
            current_tables[table] = self._inputs.read(
                table,
                among=KeySet(gold.get_referenced_ids(current_tables[child], table)),
            )
        return gold.join_current(current_tables)
