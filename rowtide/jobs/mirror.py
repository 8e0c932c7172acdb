"""Replicate every table that the database publishes, using only the relation metadata in its log for schemas."""

from __future__ import annotations

import hashlib
import json
import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.folders import Folder, Versions
from rowtide.core.frames import broadcast_if_small, last_per_key, union_by_name
from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.operators import log
from rowtide.shop import ROW_OPERATIONS

# A row without fields is a tombstone, and a row without an id marks a TRUNCATE.
ROW_SCHEMA = "relation_id bigint, row_id string, lsn bigint, names array<string>, texts array<string>"

logger = logging.getLogger(__name__)


def _folder_name(table: str) -> str:
    """Hash the table name into a folder name, since table names are not always valid in file paths."""
    return f"table-{hashlib.sha256(table.encode()).hexdigest()[:32]}"


class Mirror:
    """A replica that stores raw values in one folder per table. Each merge publishes all tables atomically.

    The latest change per relation and row is stored, including tombstones. Merges are therefore
    idempotent and order-independent, and a renamed relation keeps its rows.
    """

    def __init__(self, folder: Folder):
        self._versions = Versions(folder, "version")

    @property
    def _newest(self) -> Folder:
        return self._versions[self._versions.newest() or 0]

    def columns(self) -> dict[str, list[str]]:
        """Map each table name to all the columns that the table has ever had."""
        return json.loads(self._newest.read_text("columns.json") or "{}")

    def _steps(self, tables: list[str]) -> DataFrame:
        return self._newest.read(ROW_SCHEMA, list(map(_folder_name, tables)))

    def _rows(self, table: str, columns: list[str]) -> DataFrame:
        changes_df = self._steps([table])
        truncate_lsn = changes_df.where("row_id IS NULL").agg(F.max("lsn")).scalar()
        post_truncate_df = changes_df.where(
            F.isnotnull("row_id") & F.coalesce(F.col("lsn") > truncate_lsn, F.lit(True))
        )
        latest_df = last_per_key(post_truncate_df, ["row_id"], ["lsn", "names"]).where(
            "names IS NOT NULL"
        )
        raw_values = F.map_from_arrays("names", "texts")
        column_names = F.lit(columns).cast("array<string>")
        fields = F.map_from_arrays(
            column_names, F.transform(column_names, lambda name: raw_values[name])
        )
        return latest_df.select(
            F.lit(table).alias("table_name"), "row_id", "lsn", fields.alias("fields")
        )

    def table(self, name: str) -> DataFrame:
        """Read one table, with its fields expanded into columns."""
        columns = self.columns()[name]
        return self._rows(name, columns).select(
            *[F.col("fields")[column].alias(column) for column in columns]
        )

    def read(self) -> DataFrame:
        """Read the rows of all tables, each with the ``lsn`` of its latest change and a map of its ``fields``."""
        empty_df = self._newest.read(
            "table_name string, row_id string, lsn bigint, fields map<string, string>",
            [],
        )
        return union_by_name(
            [
                empty_df,
                *(
                    self._rows(table, columns)
                    for table, columns in self.columns().items()
                ),
            ]
        )

    @scratch_scope()
    def merge(self, messages_df: DataFrame, relations_df: DataFrame) -> None:
        """Apply log messages, given all relation metadata so far. Skip and report changes without metadata or an id."""
        deduplicated_df = log.deduplicate_by_lsn(
            messages_df, ["kind", "relation_id", "old_values", "new_values"]
        )
        named_values_df = log.with_named_values(
            deduplicated_df.where(F.col("kind").isin(*ROW_OPERATIONS, log.TRUNCATE)),
            relations_df,
        )
        changes_df = named_values_df.selectExpr(
            "relation_id",
            "lsn",
            "kind = 'TRUNCATE' AND new IS NOT NULL AS truncates",
            "if(kind IN ('UPDATE', 'DELETE'), old['id'], NULL) AS removed_id",
            "if(kind IN ('INSERT', 'UPDATE'), new['id'], NULL) AS row_id",
            "map_keys(new) AS names",
            "map_values(new) AS texts",
        )
        changes_df = materialize(changes_df)
        existing_df = self._steps(list(self.columns()))
        tombstones_df = changes_df.where("removed_id IS NOT NULL").selectExpr(
            "relation_id", "removed_id AS row_id", "lsn"
        )
        all_changes_df = union_by_name(
            [
                existing_df,
                tombstones_df,
                changes_df.where("truncates OR row_id IS NOT NULL").select(
                    *existing_df.columns
                ),
            ]
        )
        # These aggregates have one row per relation and per table, so they scale with the schema, not the data volume.
        relation_columns = F.array_compact(
            F.flatten(F.collect_set("column_names"))
        ).alias("columns")
        relation_tables_df = relations_df.groupBy("relation_id").agg(
            F.max_by("table_name", "lsn").alias("table_name"), relation_columns
        )
        table_columns = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("columns")))
        )
        columns_by_table = dict(
            relation_tables_df.groupBy("table_name").agg(table_columns).collect()
        )
        latest_df = last_per_key(
            all_changes_df, ["relation_id", "row_id"], ["lsn", "names"]
        )
        latest_df = latest_df.join(
            broadcast_if_small(relation_tables_df.drop("columns")), "relation_id"
        )
        latest_df = materialize(latest_df.sortWithinPartitions("table_name"))
        skipped_df = changes_df.where(
            "NOT truncates AND removed_id IS NULL AND row_id IS NULL"
        ).select("relation_id", "lsn")
        with self._versions.next().staged() as staging:
            outputs = {
                _folder_name(name): latest_df.where(F.col("table_name") == name)
                for name in columns_by_table
            }
            write_tasks = [
                partial(df.write.parquet, (staging / name).path)
                for name, df in outputs.items()
            ]
            run_concurrently(
                staging.spark,
                [
                    *write_tasks,
                    partial(skipped_df.write.parquet, (staging / "skipped").path),
                ],
            )
            staging.write_text("columns.json", json.dumps(columns_by_table))
        if skipped_count := skipped_df.count():
            logger.warning(
                "%d changes lack a description or an id; see %s",
                skipped_count,
                self._newest / "skipped",
            )
        self._versions.retire(self._versions.newest() - 1)
