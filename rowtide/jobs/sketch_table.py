"""Persisted daily sketches, kept in sync with sales as days are added or restated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import union_by_name
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.operators import metrics
from rowtide.sources.tables import KeyedTable

KEYS = ["sales_day", "product_category"]
SCHEMA = (
    "sales_day date, product_category string, lines bigint, orders binary, buyers binary, "
    "checksum decimal(38, 0), batch bigint"
)


class SketchTable:
    """One sketch per category and day. Sketches do not support deletes, so each is replaced when its lines change."""

    def __init__(self, folder: Folder):
        self.stored = KeyedTable(folder, SCHEMA, KEYS, ["batch"])

    @scratch_scope()
    def refresh(self, sales_df: DataFrame) -> None:
        """Given all sales, upsert new or changed sketches and write tombstones for those with no lines left."""
        checksum = F.sum(
            F.xxhash64("order_id", "user_id").cast("decimal(38, 0)")
        ).alias("checksum")
        sketches_df = materialize(metrics.daily_sketches(sales_df, checksum))
        existing_df = self.read()
        tombstones_df = existing_df.join(sketches_df, KEYS, "left_anti").selectExpr(
            *KEYS, "0L AS lines"
        )
        changes_df = union_by_name(
            [
                sketches_df.join(
                    existing_df, [*KEYS, "lines", "checksum"], "left_anti"
                ),
                tombstones_df,
            ]
        )
        batch = self.stored.next_batch()
        self.stored.merge(
            changes_df.withColumn("batch", F.lit(batch)), batch, one_per_key=True
        )

    def read(self) -> DataFrame:
        return self.stored.read().where("lines > 0").drop("batch")
