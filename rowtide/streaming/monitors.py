"""Streaming monitors for the change feed and order activity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import first_per_key, union_by_name
from rowtide.core.runtime import run_concurrently
from rowtide.functions.times import DAY_MS, MINUTE_MS, period_number
from rowtide.functions.values import AMOUNT_TYPE
from rowtide.operators import bronze, orders
from rowtide.operators.bronze import DeleteMode
from rowtide.shop import ORDERS
from rowtide.sources.tables import AppendTable, KeyedTable, KeySet, SnapshotTable
from rowtide.streaming.job import StreamJob


class ChangeRates(StreamJob):
    """Tracks the distinct event count and maximum delay per table and operation over sliding windows.

    Each window spans ``slides_per_window`` intervals of ``slide_ms``. Events are pre-aggregated per
    interval, so only the partial aggregates are exploded into the overlapping windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        slide_ms: int = 15 * MINUTE_MS,
        slides_per_window: int = 4,
    ):
        super().__init__(spark, folder)
        self.slide_ms = slide_ms
        self.slides = slides_per_window
        group_ddl = "table_name string, operation string"
        self._seen = AppendTable(
            self.folder / "seen",
            f"seq bigint, {group_ddl}, step bigint, delay_ms bigint",
        )
        self._rates = SnapshotTable(
            self.folder / "rates",
            f"window_start_ms bigint, {group_ddl}, events bigint, max_delay_ms bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        step_col = period_number("event_ms", self.slide_ms).alias("step")
        return stream_df.select(
            "seq",
            "table_name",
            "operation",
            step_col,
            F.expr("stored_ms - event_ms AS delay_ms"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.append(self._seen.unseen(batch_df), batch_id)
        step_stats_df = (
            self._seen.batch(batch_id)
            .groupBy("step", "table_name", "operation")
            .agg(F.count("*").alias("events"), F.max("delay_ms").alias("max_delay_ms"))
        )
        windows_df = step_stats_df.withColumn(
            "step", F.explode(F.sequence(F.col("step") - (self.slides - 1), "step"))
        )
        deltas_df = windows_df.withColumn(
            "window_start_ms", F.col("step") * self.slide_ms
        )
        rates_df = (
            union_by_name([self._rates.read(batch_id - 1), deltas_df])
            .groupBy("window_start_ms", "table_name", "operation")
            .agg(
                F.sum("events").alias("events"),
                F.max("max_delay_ms").alias("max_delay_ms"),
            )
        )
        self._rates.write(rates_df, batch_id)

    def read(self) -> DataFrame:
        return self._rates.read()


class _PlacedOrdersJob(StreamJob):
    """Base job that stores each order's earliest INSERT, replacing it if an earlier one arrives late."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        columns: Sequence[str],
        indexes: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        schema = bronze.version_schema(ORDERS, columns)
        self._placed = KeyedTable(
            self.folder / "placed",
            schema,
            ["id"],
            bronze.VERSION_ORDER,
            first_per_key,
            indexes,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        versions_df = bronze.history(
            bronze.with_feed_position(stream_df), ORDERS, DeleteMode.KEY_ONLY
        )
        return orders.inserts(versions_df).select(*self._placed.schema.names)


class OrderBursts(_PlacedOrdersJob):
    """Detects flash sales: windows whose new order count is many times the trailing average."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        window_ms: int = 10 * MINUTE_MS,
        look_back: int = 144,
        factor: int = 10,
        least_orders: int = 3,
    ):
        super().__init__(spark, folder, [])
        self.window_ms = window_ms
        self._bursts_in = partial(
            orders.bursts, look_back=look_back, factor=factor, least_orders=least_orders
        )
        self._counts = SnapshotTable(
            self.folder / "counts", "window bigint, orders bigint"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._placed.merge(batch_df, batch_id)
        changes_df = self._placed.changes(batch_id).selectExpr(
            "stack(2, new.timestamp, 1, old.timestamp, -1) AS (ms, orders)"
        )
        deltas_df = changes_df.where("ms IS NOT NULL").select(
            period_number("ms", self.window_ms).alias("window"), "orders"
        )
        counts_df = (
            union_by_name([self._counts.read(batch_id - 1), deltas_df])
            .groupBy("window")
            .agg(F.sum("orders").alias("orders"))
        )
        self._counts.write(counts_df.where("orders > 0"), batch_id)

    def read(self) -> DataFrame:
        window_start_col = (F.col("window") * self.window_ms).alias("window_start_ms")
        return self._bursts_in(self._counts.read()).select(
            window_start_col, "orders", "earlier_orders"
        )


class BuyerSessions(_PlacedOrdersJob):
    """Maintains shopping sessions per buyer. Each batch re-sessionizes only buyers whose orders changed."""

    def __init__(
        self, spark: SparkSession, folder: str | Folder, gap_ms: int = 30 * MINUTE_MS
    ):
        super().__init__(
            spark, folder, ["user_id", "total_amount"], indexes=["user_id"]
        )
        self.gap_ms = gap_ms
        schema = f"user_id bigint, start_ms bigint, end_ms bigint, orders bigint, amount {AMOUNT_TYPE}, batch bigint"
        self._sessions = KeyedTable(
            self.folder / "sessions",
            schema,
            ["user_id", "start_ms"],
            ["batch", "orders"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._placed.merge(batch_df, batch_id)
        sessions_df = (
            self._regrouped(batch_id)
            if batch_id
            else orders.sessions(self._placed.read(), self.gap_ms)
        )
        self._sessions.merge(sessions_df.withColumn("batch", F.lit(batch_id)), batch_id)

    def _regrouped(self, batch_id: int) -> DataFrame:
        """Return recomputed sessions for the affected buyers, plus tombstones for their previous sessions.

        Tombstones have zero orders, so a recomputed session with the same key takes precedence in the merge.
        """
        buyer_ids = KeySet(
            self._placed.changes(batch_id).select(
                F.explode(F.array("old.user_id", "new.user_id"))
            )
        )
        candidates_df = self._placed.read(
            among=KeySet(self._placed.keys_near(buyer_ids, "user_id"))
        )
        tombstones_df = self._sessions.read(batch_id - 1, buyer_ids).withColumn(
            "orders", F.lit(0)
        )
        return union_by_name(
            [
                tombstones_df,
                orders.sessions(
                    buyer_ids.filter(candidates_df, "user_id"), self.gap_ms
                ),
            ]
        )

    def read(self) -> DataFrame:
        return self._sessions.read().where("orders > 0").drop("batch")


class StuckOrders(StreamJob):
    """Tracks orders that have been in an open status for longer than ``max_wait_ms``, in event time.

    A late event can reset or extend the wait, so orders affected by a batch are recomputed from their
    full version history. For other open orders, only the wait time is updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        statuses: Sequence[str] = ("PENDING", "PROCESSING"),
        max_wait_ms: int = 2 * DAY_MS,
    ):
        super().__init__(spark, folder)
        self.statuses = statuses
        self.patience_ms = max_wait_ms
        open_orders_schema = (
            "order_id bigint, user_id bigint, status string, since_ms bigint"
        )
        self._versions = AppendTable(
            self.folder / "versions",
            bronze.version_schema(ORDERS, ["user_id", "status"]),
        )
        self._clock = SnapshotTable(self.folder / "clock", "timestamp bigint")
        self._open = SnapshotTable(self.folder / "open", open_orders_schema)
        self._stuck = SnapshotTable(
            self.folder / "stuck", f"{open_orders_schema}, waiting_ms bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flattened_df = bronze.flatten(
            bronze.with_feed_position(stream_df), [ORDERS], DeleteMode.KEY_ONLY
        )
        return flattened_df.select("table_name", *self._versions.schema.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        max_timestamp_df = union_by_name(
            [self._clock.read(batch_id - 1), batch_df]
        ).agg(F.max("timestamp").alias("timestamp"))
        append_versions = partial(
            self._versions.append,
            bronze.filter_table_events(batch_df, ORDERS).sortWithinPartitions("id"),
            batch_id,
        )
        run_concurrently(
            self.spark,
            [append_versions, partial(self._clock.write, max_timestamp_df, batch_id)],
        )

        affected_ids_df = self._versions.batch(batch_id).selectExpr("id AS order_id")
        versions_df = (
            KeySet(affected_ids_df).filter(self._versions.read(), "id")
            if batch_id
            else self._versions.read()
        )
        unaffected_df = self._open.read(batch_id - 1).join(
            affected_ids_df.distinct(), "order_id", "left_anti"
        )
        self._open.write(
            unaffected_df.unionByName(
                orders.get_orders_in_status(versions_df, self.statuses)
            ),
            batch_id,
        )

        wait_times_df = self._open.read().withColumn(
            "waiting_ms", self._clock.read().scalar() - F.col("since_ms")
        )
        self._stuck.write(
            wait_times_df.where(F.col("waiting_ms") > self.patience_ms), batch_id
        )

    def read(self) -> DataFrame:
        return self._stuck.read()
