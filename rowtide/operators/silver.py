"""Silver layer: current and point-in-time table state derived from change histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import last_per_key, join_lookup
from rowtide.functions.images import is_delete
from rowtide.operators.bronze import Tables, version_order
from rowtide.shop import ORDER_ITEMS, Table


def last_versions(
    history: DataFrame, columns: Sequence[str], *extras: Column
) -> DataFrame:
    """Return the latest version of each id, including DELETEs, regardless of arrival order or duplicates."""
    sort_cols = version_order(history)
    return last_per_key(
        history.select("id", *columns, "operation", *sort_cols),
        ["id"],
        sort_cols,
        *extras,
    )


def live(versions: DataFrame) -> DataFrame:
    """Filter out DELETEs. Apply this after selecting the latest version, or deleted rows will reappear."""
    return versions.where(~is_delete())


def current(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns and the position of the latest version for each non-deleted id."""
    return live(last_versions(history, columns))


def build_current_tables(
    histories: Tables, *, apply_deletes: bool = True
) -> dict[Table, DataFrame]:
    """Return the current rows of every table. Use ``apply_deletes=False`` for histories that ignore deletes."""
    deduplicate = current if apply_deletes else last_versions
    return {
        table: deduplicate(history, table.current)
        for table, history in histories.items()
    }


def state_as_of(history: DataFrame, table: Table, as_of_ms: int) -> DataFrame:
    """Return the table state after applying all changes captured at or before ``as_of_ms``."""
    return current(history.where(F.col("timestamp") <= as_of_ms), table.history)


def with_superseded_flag(history: DataFrame, cutoff_ms: int) -> DataFrame:
    """Add a ``superseded`` flag, true when the id has a later version captured before ``cutoff_ms``."""
    position = F.struct(*version_order(history))
    latest_df = (
        history.where(F.col("timestamp") < cutoff_ms)
        .groupBy("id")
        .agg(F.max(position).alias("newest"))
    )
    is_superseded = F.coalesce(position < F.col("newest"), F.lit(False))
    return (
        join_lookup(history, latest_df, "id")
        .withColumn("superseded", is_superseded)
        .drop("newest")
    )


def to_analyst_view(df: DataFrame, table: Table) -> DataFrame:
    """Project current rows to the analyst-facing schema. Only order items include ``event_timestamp``."""
    timestamp_cols = (
        [F.col("timestamp").alias("event_timestamp")] if table == ORDER_ITEMS else []
    )
    return df.select("id", *table.current, *timestamp_cols)
