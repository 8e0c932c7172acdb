"""Streaming jobs that maintain current-state tables and dashboard metrics from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import union_by_name
from rowtide.core.scratch import materialize
from rowtide.functions.values import AMOUNT_TYPE
from rowtide.jobs.current_tables import CurrentTables
from rowtide.operators import bronze, gold, metrics, silver
from rowtide.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from rowtide.sources.tables import KeySet, SnapshotTable
from rowtide.streaming.job import StreamJob


class SilverUpserter(StreamJob):
    """Upserts each micro-batch of events into the four current-state tables."""

    def __init__(self, spark: SparkSession, folder: str | Folder):
        super().__init__(spark, folder)
        self.tables = CurrentTables(spark, self.folder / "current")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.tables.flatten(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.merge(materialize(batch_df), batch_id)


class LowStock(StreamJob):
    """Tracks products whose stock is at or below a threshold.

    Spark's state store holds the latest version of each product, so a batch emits at most one row
    per product, which is final unless a newer event arrives.
    """

    OUTPUT_MODE = "update"

    def __init__(self, spark: SparkSession, folder: str | Folder, threshold: int = 5):
        super().__init__(spark, folder)
        self.threshold = threshold
        schema = "product_id bigint, name string, stock_quantity int, timestamp bigint"
        self._levels = SnapshotTable(self.folder / "levels", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        versions_df = bronze.history(stream_df, PRODUCTS, bronze.DeleteMode.KEY_ONLY)
        return silver.last_versions(versions_df, ["name", "stock_quantity"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state as the batch is consumed, so materialize it even if its output was already written.
        updated_df = materialize(batch_df.withColumnRenamed("id", "product_id"))
        low_stock_df = silver.live(updated_df).where(
            F.col("stock_quantity") <= self.threshold
        )
        self._levels.write(
            union_by_name(
                [
                    self._levels.read(batch_id - 1).join(
                        updated_df, "product_id", "left_anti"
                    ),
                    low_stock_df,
                ]
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._levels.read()


class CategorySales(StreamJob):
    """Maintains line count, order count, units and revenue per product category and order status.

    Every metric, including the distinct order count, is additive across orders. Each batch therefore
    retracts the previous contribution of the affected orders and adds their current contribution.
    """

    GROUP = ("product_category", "order_status")
    FIGURES = ("lines", "orders", "units", "revenue")

    def __init__(self, spark: SparkSession, folder: str | Folder):
        super().__init__(spark, folder)
        columns = {
            ORDER_ITEMS: ORDER_ITEMS.current,
            ORDERS: ["status"],
            PRODUCTS: ["category"],
        }
        self._tables = CurrentTables(
            spark,
            self.folder / "current",
            columns,
            {ORDER_ITEMS: ["order_id", "product_id"]},
        )
        self._figures = SnapshotTable(
            self.folder / "figures",
            "product_category string, order_status string, "
            f"lines bigint, orders bigint, units bigint, revenue {AMOUNT_TYPE}",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._tables.flatten(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tables.merge(materialize(batch_df), batch_id)
        if batch_id == 0:
            self._figures.write(self._contribution(batch_id), batch_id)
            return
        order_ids = self._affected_orders(batch_id)
        item_ids = KeySet(
            self._tables.stored[ORDER_ITEMS].keys_near(order_ids, "order_id")
        )
        product_ids = KeySet(
            item_ids.filter(self._tables.stored[ORDER_ITEMS].candidates(), "id").select(
                "product_id"
            )
        )
        before_df, after_df = (
            self._contribution(as_of, order_ids, item_ids, product_ids)
            for as_of in (batch_id - 1, batch_id)
        )
        retractions_df = before_df.withColumns(
            {name: -F.col(name) for name in self.FIGURES}
        )
        combined_df = union_by_name(
            [self._figures.read(batch_id - 1), retractions_df, after_df]
        )
        totals_df = combined_df.groupBy(*self.GROUP).agg(
            *[F.sum(name).alias(name) for name in self.FIGURES]
        )
        self._figures.write(totals_df.where("lines > 0"), batch_id)

    def _affected_orders(self, batch_id: int) -> KeySet:
        """Return IDs of orders with a status change, an inserted, updated or deleted line, or a recategorized product."""
        recategorized_ids = KeySet(
            self._tables.changes(PRODUCTS, batch_id).select("id")
        )
        order_id_dfs = [
            self._tables.changes(ORDERS, batch_id).select("id"),
            self._tables.changes(ORDER_ITEMS, batch_id).select(
                F.explode(F.array("old.order_id", "new.order_id"))
            ),
            self._tables.stored[ORDER_ITEMS]
            .near(recategorized_ids, "product_id")
            .select("order_id"),
        ]
        return KeySet(union_by_name(df.toDF("order_id") for df in order_id_dfs))

    def _contribution(
        self,
        batch_id: int,
        order_ids: KeySet | None = None,
        item_ids: KeySet | None = None,
        product_ids: KeySet | None = None,
    ) -> DataFrame:
        """Compute the metrics as of a batch, optionally limited to the given orders and their candidate items and products."""
        items_df = self._tables.read(ORDER_ITEMS, batch_id, item_ids)
        current_tables = {
            ORDER_ITEMS: (
                items_df
                if order_ids is None
                else order_ids.filter(items_df, "order_id")
            ),
            ORDERS: self._tables.read(ORDERS, batch_id, order_ids),
            PRODUCTS: self._tables.read(PRODUCTS, batch_id, product_ids),
        }
        grouped = gold.join_current(current_tables).groupBy(*self.GROUP)
        return grouped.agg(
            F.count("*").alias("lines"),
            metrics.orders(),
            metrics.units(),
            metrics.revenue(),
        )

    def read(self) -> DataFrame:
        return self._figures.read()
