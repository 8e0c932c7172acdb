"""Build CDC events from database rows for bootstraps, snapshot comparisons and purges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import diff_by_key, union_by_name
from rowtide.functions.images import AFTER, BEFORE, build_image
from rowtide.functions.times import now_ms
from rowtide.functions.values import to_image_value
from rowtide.operators.bronze import Tables
from rowtide.shop import DELETE, INSERT, UPDATE, Table


def _to_image_row(table: Table, column: str) -> Column:
    """Convert a struct column of database values to the event image format. A null struct stays null."""
    fields = [
        to_image_value(F.col(f"{column}.{field.name}"), field).alias(field.name)
        for field in table.fields
    ]
    return F.when(F.col(column).isNotNull(), F.struct(*fields))


def capture(
    changes: DataFrame, table: Table, event_ms: int | Column | None = None
) -> DataFrame:
    """Build change events from rows with an ``operation`` and an ``old`` struct, a ``new`` struct or both.

    Events for all tables share one schema, so :func:`~rowtide.core.frames.union_by_name` can combine
    them into one feed. ``event_ms`` defaults to the current time, and a ``seq`` column is preserved
    if present.
    """
    sides = [name for name in ("new", "old") if name in changes.columns]
    before, after = (
        _to_image_row(table, name) if name in sides else None for name in ("old", "new")
    )
    row_id = F.coalesce(*[f"{name}.id" for name in sides], F.lit(0))
    return changes.select(
        *(["seq"] if "seq" in changes.columns else []),
        F.concat(F.lit(f"{table.name}:"), row_id.cast("string")).alias("msg_key"),
        F.lit(table.name).alias("table_name"),
        "operation",
        (now_ms() if event_ms is None else F.lit(event_ms))
        .cast("bigint")
        .alias("event_ms"),
        build_image(table, before).alias(BEFORE),
        build_image(table, after).alias(AFTER),
    )


def capture_inserts(
    df: DataFrame, table: Table, event_ms: int | Column | None = None
) -> DataFrame:
    """Build one INSERT event per row, with an after image only."""
    return capture(
        df.withColumns({"operation": F.lit(INSERT), "new": F.struct(*table.names)}),
        table,
        event_ms,
    )


def capture_updates(
    pairs: DataFrame, table: Table, event_ms: int | Column | None = None
) -> DataFrame:
    """Build one UPDATE event per pair of ``old`` and ``new``, even if they are equal."""
    return capture(pairs.withColumn("operation", F.lit(UPDATE)), table, event_ms)


def capture_deletes(
    df: DataFrame, table: Table, event_ms: int | Column | None = None
) -> DataFrame:
    """Build one DELETE event per row, with a before image only."""
    return capture(
        df.withColumns({"operation": F.lit(DELETE), "old": F.struct(*table.names)}),
        table,
        event_ms,
    )


def snapshot_events(snapshot: Tables, event_ms: int | None = None) -> DataFrame:
    """Build an INSERT event for every snapshot row, to backfill rows that predate the change log."""
    return union_by_name(
        capture_inserts(df, table, event_ms) for table, df in snapshot.items()
    )


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the net changes between two snapshots of a table, as input for :func:`capture`.

    This is a fallback for sources without a change log, and cannot detect intermediate versions.
    """
    return diff_by_key(old, new, "id")


def cascade_deletes(
    snapshot: Tables,
    table: Table,
    rows_to_delete: DataFrame,
    event_ms: int | None = None,
) -> DataFrame:
    """Build DELETE events for ``rows_to_delete`` and, recursively, for child rows with cascading foreign keys."""
    events = [capture_deletes(rows_to_delete, table, event_ms)]
    for child, child_df in snapshot.items():
        for field in child.fields:
            if field.cascades and field.parent == table.name:
                dependents = child_df.join(
                    rows_to_delete.select(F.col("id").alias(field.name)),
                    field.name,
                    "left_semi",
                )
                events.append(cascade_deletes(snapshot, child, dependents, event_ms))
    return union_by_name(events)
