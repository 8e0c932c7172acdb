"""Bulk writes to the shop's source tables: checkouts, inserts and partial updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder, Versions
from rowtide.core.frames import last_per_key, join_lookup, union_by_name
from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.operators import capture, checkout, writes
from rowtide.operators.bronze import Tables
from rowtide.shop import ORDER_ITEMS, ORDERS, PRODUCTS, USERS, Table


class ShopTables:
    """A database snapshot plus the changes committed by subsequent runs.

    Each run commits its outputs atomically. The outputs record which requests were processed, and
    later runs skip those requests, so nothing is applied twice. If ``capture_ms`` is set, a checkout
    also publishes its change ``events`` with that timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Folder,
        snapshot: Tables,
        capture_ms: int | None = None,
    ):
        self.spark = spark
        self._snapshot = snapshot
        self._capture_ms = capture_ms
        self._runs = Versions(Folder(spark, root), "run")

    def _runs_with(self, name: str) -> list[int]:
        return [
            run_id
            for run_id in self._runs.numbers()
            if (self._runs[run_id] / name).exists()
        ]

    def _read(self, name: str, run_ids: list[int]) -> DataFrame:
        return self.spark.read.parquet(
            *[(self._runs[run_id] / name).path for run_id in run_ids]
        )

    def output(self, name: str) -> DataFrame:
        """Read a named output, such as ``rejected_carts``, across all runs."""
        return self._read(name, self._runs_with(name))

    def table(self, table: Table) -> DataFrame:
        """Read a table's current state: its latest full snapshot plus the rows appended by later runs."""
        snapshot_runs = self._runs_with(table.name)[-1:]
        base_df = (
            self._read(table.name, snapshot_runs)
            if snapshot_runs
            else self._snapshot[table]
        )
        append_runs = [
            run_id
            for run_id in self._runs_with(f"new_{table.name}")
            if run_id > max(snapshot_runs, default=-1)
        ]
        return (
            base_df.unionByName(
                self._read(f"new_{table.name}", append_runs).select(*table.names)
            )
            if append_runs
            else base_df
        )

    def _undecided(
        self, requests_df: DataFrame, key: str, *output_names: str
    ) -> DataFrame | None:
        """Return the unprocessed requests, or None if earlier runs exist and no requests remain."""
        if not self._runs_with(output_names[0]):
            return requests_df
        processed_df = union_by_name(
            self.output(name).select(key) for name in output_names
        )
        pending_df = join_lookup(requests_df, processed_df, key, "left_anti")
        return None if pending_df.isEmpty() else pending_df

    def _commit(self, outputs: dict[str, DataFrame]) -> None:
        with self._runs.next().staged() as staging:
            write_tasks = [
                partial(df.write.parquet, (staging / name).path)
                for name, df in outputs.items()
            ]
            run_concurrently(self.spark, write_tasks)

    def place_orders(self, cart_lines_df: DataFrame) -> DataFrame:
        """Create orders and items from carts and decrement stock. Return the outcome of every cart processed so far."""
        if self._capture_ms is not None and self._runs_with(
            "new_orders"
        ) != self._runs_with("events"):
            raise ValueError(
                "earlier checkouts were not captured, so their events would be missing"
            )
        pending_df = self._undecided(
            cart_lines_df, "cart_id", "placed_carts", "rejected_carts"
        )
        if pending_df is not None:
            with scratch_scope():
                products_df = self.table(PRODUCTS)
                lines_df = materialize(checkout.price_lines(pending_df, products_df))
                carts_df = materialize(
                    checkout.validate_carts(lines_df, self.table(USERS))
                )
                placed_lines_df = materialize(
                    checkout.assign_line_ids(
                        lines_df, carts_df, *self._id_bases(lines_df.count())
                    )
                )
                outcomes_df = carts_df.drop("first_line")
                is_placed = F.col("outcome") == checkout.PLACED
                orders_df = checkout.new_orders(placed_lines_df)
                items_df = checkout.build_order_items(placed_lines_df)
                updated_products_df, overflows_df = checkout.decrement_stock(
                    products_df, placed_lines_df
                )
                outputs = {
                    "placed_carts": outcomes_df.where(is_placed),
                    "rejected_carts": outcomes_df.where(~is_placed),
                    "new_orders": orders_df,
                    "new_order_items": items_df,
                    "products": updated_products_df,
                    "stock_overflows": overflows_df,
                }
                if self._capture_ms is not None:
                    events_df, held_moves_df = checkout.build_checkout_events(
                        orders_df,
                        items_df,
                        products_df,
                        self._capture_ms,
                        self._next_seq(),
                    )
                    outputs |= {"events": events_df, "held_stock_moves": held_moves_df}
                self._commit(outputs)
        return self.output("placed_carts").unionByName(self.output("rejected_carts"))

    def _next_seq(self) -> int:
        return (
            self.output("events").selectExpr("nvl(max(seq) + 1, 0)").first()[0]
            if self._runs_with("events")
            else 0
        )

    def _id_bases(self, count: int) -> list[int]:
        """Return the offsets for new order and item ids. Order ids referenced by orphaned items are not reused."""
        items_df = self.table(ORDER_ITEMS)
        used_id_dfs = [
            self.table(ORDERS).select("id").union(items_df.select("order_id")),
            items_df.select("id"),
        ]
        return run_concurrently(
            self.spark,
            [partial(checkout.free_ids_after, ids_df, count) for ids_df in used_id_dfs],
        )

    def insert(self, table: Table, requests_df: DataFrame) -> DataFrame:
        """Apply valid INSERT requests and quarantine the rest. Return the rows inserted across all runs."""
        applied_output = f"{table.name}_inserts"
        rejected_output = f"{table.name}_refused_inserts"
        pending_df = self._undecided(
            requests_df.where("operation = 'INSERT'"),
            "write_id",
            applied_output,
            rejected_output,
        )
        if pending_df is not None:
            with scratch_scope():
                existing_df = self.table(table)
                validated_df = materialize(
                    writes.validate_inserts(pending_df, table, existing_df)
                )
                inserted_df = writes.build_inserted_rows(
                    validated_df.where("refusal IS NULL"), table
                )
                combined_df = existing_df.unionByName(inserted_df.drop("write_id"))
                self._commit(
                    {
                        applied_output: inserted_df,
                        rejected_output: _get_rejected_writes(pending_df, validated_df),
                        table.name: combined_df,
                    }
                )
        return self.output(applied_output)

    def update(self, table: Table, requests_df: DataFrame) -> DataFrame:
        """Apply valid UPDATE requests and quarantine the rest. Return every update's ``old`` and ``new`` row.

        The change events are written to the ``<table>_update_events`` output, ready to be published or loaded.
        """
        applied_output = f"{table.name}_updates"
        rejected_output = f"{table.name}_refused_updates"
        pending_df = self._undecided(
            requests_df.where("operation = 'UPDATE'"),
            "write_id",
            applied_output,
            rejected_output,
        )
        if pending_df is not None:
            with scratch_scope():
                existing_df = self.table(table)
                validated_df = materialize(
                    writes.validate_updates(pending_df, table, existing_df)
                )
                updates_df = materialize(
                    writes.apply_partial_updates(
                        validated_df.where("refusal IS NULL"), table, existing_df
                    )
                )
                latest_df = last_per_key(
                    updates_df.select("id", "write_id", "new"), ["id"], ["write_id"]
                )
                merged_df = existing_df.join(latest_df, "id", "left").select(
                    F.coalesce("new", F.struct(*table.names)).alias("row")
                )
                outputs = {
                    applied_output: updates_df,
                    rejected_output: _get_rejected_writes(pending_df, validated_df),
                    table.name: merged_df.select("row.*"),
                }
                events_df = capture.capture_updates(
                    updates_df.withColumnRenamed("write_id", "seq"),
                    table,
                    self._capture_ms,
                )
                self._commit(outputs | {f"{table.name}_update_events": events_df})
        return self.output(applied_output)


def _get_rejected_writes(requests_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return rejected requests unmodified, with the rejection reason, so they can be corrected and resubmitted."""
    return requests_df.distinct().join(
        validated_df.where("refusal IS NOT NULL").select("write_id", "refusal"),
        "write_id",
    )
