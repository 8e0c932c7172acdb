"""Input readers, default timestamps and formatting helpers shared by the plans."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.core.frames import union_by_name
from rowtide.core.scratch import create_scratch_folder
from rowtide.functions.values import row_text
from rowtide.operators import bronze, gold, silver
from rowtide.operators.bronze import DeleteMode
from rowtide.shop import TABLES, Table
from rowtide.sources.inputs import Inputs


def midnight_ms(day: str) -> int:
    """Return the start of a UTC day, given as ``YYYY-MM-DD``, in epoch milliseconds."""
    return int(datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp()) * 1000


# Default timestamp of the database snapshot in the ``src_`` tables; callers can override it.
SNAPSHOT_MS = midnight_ms("2025-03-15")


def get_workspace(spark: SparkSession, work_dir: str | None) -> Folder:
    return Folder(spark, work_dir) if work_dir else create_scratch_folder(spark, "job")


class InputChangedError(RuntimeError):
    """Raised when a work directory holds results built from different inputs or settings."""


def get_validated_workspace(
    spark: SparkSession,
    work_dir: str | None,
    data_dir: str,
    *tables: str,
    **settings: int,
) -> Folder:
    """Return the workspace for a one-off batch plan, verifying that a rerun has the same inputs and settings.

    A rerun skips output that already exists, so changed data or settings would produce stale results.
    A mismatch raises ``InputChangedError``.
    """
    folder = get_workspace(spark, work_dir)
    if work_dir:
        manifest = {
            name: Inputs(spark, data_dir).fingerprint(name) for name in tables
        } | settings
        if not (folder / "_input").exists():
            with (folder / "_input").staged() as staging_folder:
                staging_folder.write_text("consumed.json", json.dumps(manifest))
        if (
            stored_manifest := json.loads(
                (folder / "_input").read_text("consumed.json")
            )
        ) != manifest:
            raise InputChangedError(
                f"{folder} was made from {stored_manifest}, not from {manifest}; use a new work folder"
            )
    return folder


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("cdc_events")


def read_histories(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read histories with key-only deletes, which suffice for current-state and point-in-time queries."""
    return bronze.histories(read_events(spark, data_dir), DeleteMode.KEY_ONLY)


def read_history(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return bronze.history(read_events(spark, data_dir), table, DeleteMode.KEY_ONLY)


def read_current_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return silver.current(read_history(spark, data_dir, table), table.current)


def read_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return gold.sales(read_histories(spark, data_dir), *columns)


def read_product_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .read("product_writes")
        .withColumnRenamed("product_id", "id")
    )


def union_all_tables(build_df: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for all four tables, with a leading ``table_name`` column."""
    return union_by_name(
        build_df(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in TABLES
    )


def to_row_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace table-specific columns with a single ``row_text`` column so that tables share a schema."""
    return df.select(
        *[name for name in df.columns if name not in columns],
        row_text(columns).alias("row_text"),
    )


def struct_to_text(struct_col: str, fields: Sequence[str]) -> Column:
    """Concatenate the given struct fields into one string, or return null if the struct is null."""
    return F.when(
        F.col(struct_col).isNotNull(),
        row_text(f"{struct_col}.{name}" for name in fields),
    )
