"""Streaming enrichment of sales rows. Rows are enriched on arrival and never corrected afterwards."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import BROADCAST_MAX_ROWS, estimate_size_bytes, union_by_name
from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize, materialize_partitioned
from rowtide.functions.times import MINUTE_MS, period_number
from rowtide.jobs.current_tables import CurrentTables
from rowtide.operators import bronze, gold, silver
from rowtide.operators.bronze import DeleteMode, Tables
from rowtide.operators.orders import inserts
from rowtide.shop import ORDER_ITEMS, ORDERS, TABLE_NAMES, Table
from rowtide.sources.tables import AppendTable, KeySet
from rowtide.streaming.job import OutOfOrderError, StreamJob

ARRIVAL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in gold.ARRIVAL_TYPES.items()
)
LOOKUP_COLUMNS = {
    table: list(columns) for table, (_, columns) in gold.ARRIVAL_LOOKUPS.items()
}
BROADCAST_BYTES = 64 * 2**20


class SalesEnricher(StreamJob):
    """Appends a sales row for each item event, enriched with the order, buyer and product as of its arrival.

    Batches must arrive in ``seq`` order, except for duplicates. Within a batch each item is joined only
    to events with a lower ``seq``, so the result is independent of batch boundaries. An out-of-order
    batch fails the job before anything is written.
    """

    ORDERED = True

    def __init__(self, spark: SparkSession, folder: str | Folder):
        super().__init__(spark, folder)
        self._lookups = CurrentTables(spark, self.folder / "lookups", LOOKUP_COLUMNS)
        self._seen = AppendTable(self.folder / "seen", "seq bigint")
        self._sales = AppendTable(self.folder / "sales", ARRIVAL_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = bronze.with_feed_position(
            stream.where(F.col("table_name").isin(TABLE_NAMES))
        )
        flat_df = bronze.flatten(events, deletes=DeleteMode.KEY_ONLY)
        lookup_cols = [
            column for columns in LOOKUP_COLUMNS.values() for column in columns
        ]
        return flat_df.select(
            "table_name",
            "id",
            *ORDER_ITEMS.current,
            *lookup_cols,
            "operation",
            *bronze.VERSION_ORDER,
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        df = materialize_partitioned(df, F.col("table_name"))
        if batch_id and not self._seen.has(batch_id):
            min_new_seq = (
                self._seen.unseen(df.select("seq")).agg(F.min("seq")).first()[0]
            )
            if not self._seen.read().where(F.col("seq") > F.lit(min_new_seq)).isEmpty():
                raise OutOfOrderError(
                    f"batch {batch_id} brings seq {min_new_seq} after higher ones; start anew in a new folder"
                )
        steps = (self._enrich, self._lookups.merge, self._seen.append)
        run_concurrently(self.spark, [partial(step, df, batch_id) for step in steps])

    def _enrich(self, df: DataFrame, batch_id: int) -> None:
        if self._sales.has(batch_id):
            return
        items = silver.live(bronze.route_to_table(df, ORDER_ITEMS))
        versions = {ORDER_ITEMS: items} | {
            table: self._lookups.versions(df, table) for table in LOOKUP_COLUMNS
        }
        if batch_id:
            for table, child in gold.REFERENCED_BY.items():
                lookup_keys = KeySet(gold.get_referenced_ids(versions[child], table))
                stored_df = lookup_keys.filter(
                    self._lookups.stored[table].candidates(batch_id - 1), "id"
                )
                versions[table] = versions[table].unionByName(stored_df)
        self._sales.append(
            gold.sales_on_arrival(self._sales.unseen(items), versions), batch_id
        )

    def read(self) -> DataFrame:
        return self._sales.read()


class CachedEnricher(StreamJob):
    """Appends a sales row for each item event, using cached current tables that are refreshed periodically.

    Trades freshness for low latency: a batch needs three in-memory lookups, whose results may be stale
    by up to ``cache_ttl_s``. ``load_histories``, such as ``Warehouse.histories``, is called on every refresh.

    A table is cached only while it fits in ``max_bytes``. For a larger table, each batch reads just the
    ids it references from the history as of the last refresh. Both paths give the same results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        load_histories: Callable[[], Tables],
        cache_ttl_s: float = 60,
        clock: Callable[[], float] = time.monotonic,
        max_bytes: int = BROADCAST_BYTES,
    ):
        super().__init__(spark, folder)
        self._histories = load_histories
        self._max_age_s = cache_ttl_s
        self._clock = clock
        self._max_bytes = max_bytes
        self._sales = AppendTable(self.folder / "sales", ARRIVAL_SCHEMA)
        self._loaded: Tables = {}
        self._cache: dict[Table, DataFrame] = {}
        self._loaded_at = 0.0

    def prepare(self, stream: DataFrame) -> DataFrame:
        items = silver.live(bronze.history(stream, ORDER_ITEMS, DeleteMode.KEY_ONLY))
        return items.withColumnRenamed("id", "order_item_id")

    def process(self, df: DataFrame, batch_id: int) -> None:
        if not self._loaded or self._clock() - self._loaded_at >= self._max_age_s:
            self._reload()
        sales_df = self._sales.unseen(df)
        for table, columns in LOOKUP_COLUMNS.items():
            if table in self._cache:
                lookup_df = F.broadcast(self._cache[table])
            else:
                sales_df = materialize(sales_df)
                lookup_keys = KeySet(gold.get_referenced_ids(sales_df, table))
                lookup_df = silver.current(
                    lookup_keys.filter(self._loaded[table], "id"), columns
                )
            sales_df = gold.enrich(sales_df, table, lookup_df)
        self._sales.append(sales_df, batch_id)

    def _reload(self) -> None:
        self.release()
        self._loaded, self._loaded_at = self._histories(), self._clock()
        run_concurrently(
            self.spark,
            [partial(self._cache_if_small, table) for table in LOOKUP_COLUMNS],
        )

    def _cache_if_small(self, table: Table) -> None:
        history = self._loaded[table]
        # Orders only grow, so skip deduplicating a long history whose result would be too large to cache.
        if table == ORDERS and history.count() > BROADCAST_MAX_ROWS:
            return
        # Add the load time to the plan so that Spark does not serve other current-row queries from this stale cache.
        lookup_df = silver.current(history, LOOKUP_COLUMNS[table]).withColumn(
            "loaded_at", F.lit(self._loaded_at)
        )
        self._cache[table] = lookup_df.persist()
        if estimate_size_bytes(lookup_df) > self._max_bytes:
            self._cache.pop(table).unpersist()

    def release(self) -> None:
        """Unpersist the cached tables."""
        for df in self._cache.values():
            df.unpersist()
        self._loaded, self._cache = {}, {}

    def read(self) -> DataFrame:
        return self._sales.read()


class OrderItemJoiner(StreamJob):
    """Joins item inserts to order inserts, whichever arrives first, and retains unmatched items.

    Two INSERTs match if their capture times are within ``tolerance_ms``, regardless of arrival time.
    """

    ITEM = "item_seq bigint, order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price string"
    ORDER = "order_seq bigint, user_id bigint, order_status string"

    def __init__(
        self, spark: SparkSession, folder: str | Folder, tolerance_ms: int = MINUTE_MS
    ):
        super().__init__(spark, folder)
        self.tolerance_ms = tolerance_ms
        self._items = AppendTable(self.folder / "items", f"{self.ITEM}, item_ms bigint")
        self._orders = AppendTable(
            self.folder / "orders", f"{self.ORDER}, order_id bigint, order_ms bigint"
        )
        self._pairs = AppendTable(
            self.folder / "pairs", f"{self.ITEM}, {self.ORDER}, order_was_late boolean"
        )
        self._came_alone = AppendTable(self.folder / "came_alone", self.ITEM)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = inserts(stream).where(
            F.col("table_name").isin(ORDERS.name, ORDER_ITEMS.name)
        )
        return bronze.flatten(events, [ORDERS, ORDER_ITEMS], DeleteMode.KEY_ONLY)

    def process(self, df: DataFrame, batch_id: int) -> None:
        item_renames = {
            "seq": "item_seq",
            "id": "order_item_id",
            "timestamp": "item_ms",
        }
        order_renames = {
            "seq": "order_seq",
            "id": "order_id",
            "timestamp": "order_ms",
            "status": "order_status",
        }
        df = materialize_partitioned(df, F.col("table_name"))
        join_sides = [
            (
                self._items,
                bronze.route_to_table(df, ORDER_ITEMS).withColumnsRenamed(item_renames),
                "item_seq",
            ),
            (
                self._orders,
                bronze.route_to_table(df, ORDERS).withColumnsRenamed(order_renames),
                "order_seq",
            ),
        ]
        run_concurrently(
            self.spark,
            [
                partial(table.append, table.unseen(new_df, key), batch_id)
                for table, new_df, key in join_sides
            ],
        )
        bounds = df.agg(
            F.min("timestamp") - self.tolerance_ms,
            F.max("timestamp") + self.tolerance_ms,
        ).first()

        items = self._items.batch(batch_id)
        orders = self._orders.batch(batch_id)
        new_item_matches = self._match(
            items, self._orders.read().where(F.col("order_ms").between(*bounds))
        )
        late_matches = self._match(
            self._items.read_without(batch_id).where(F.col("item_ms").between(*bounds)),
            orders,
        )
        matched_df = union_by_name(
            [new_item_matches, late_matches.withColumn("order_was_late", F.lit(True))]
        )
        self._pairs.append(matched_df.fillna({"order_was_late": False}), batch_id)
        self._came_alone.append(
            items.join(self._pairs.batch(batch_id), "item_seq", "left_anti"), batch_id
        )

    def _match(self, items: DataFrame, orders: DataFrame) -> DataFrame:
        """Join on order id and time bucket, so that only events close in time are compared."""
        bucket_ms = 2 * self.tolerance_ms + 1
        bounds = [
            period_number(F.col("order_ms") + shift, bucket_ms)
            for shift in (-self.tolerance_ms, self.tolerance_ms)
        ]
        bucketed_orders = orders.withColumn("slot", F.explode(F.sequence(*bounds)))
        joined_df = items.withColumn("slot", period_number("item_ms", bucket_ms)).join(
            bucketed_orders, ["order_id", "slot"]
        )
        return joined_df.where(
            F.abs(F.col("item_ms") - F.col("order_ms")) <= self.tolerance_ms
        )

    def read(self) -> DataFrame:
        """Return all matched pairs, plus the items that are still unmatched, with null order columns."""
        matched_df = self._pairs.read()
        item_columns = self._came_alone.schema.names[1:]
        df = union_by_name(
            [
                matched_df,
                self._came_alone.read().join(
                    matched_df.where("order_was_late"), "item_seq", "left_anti"
                ),
            ]
        )
        return df.select(
            "item_seq", "order_seq", *item_columns, "user_id", "order_status"
        )
