"""Bronze layer: change events flattened into one append-only history per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from enum import Enum, IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import (
    AFTER,
    BEFORE,
    image_field,
    case_by_table,
    effective_image_sql,
)
from rowtide.shop import DELETE, TABLE_NAMES, TABLES, UPDATE, Table

Tables = Mapping[Table, DataFrame]

# Sort key for a row's versions: capture time, then source feed and position within that feed.
VERSION_ORDER = ("timestamp", "feed", "seq", "partition_no")


class Feed(IntEnum):
    """The source of a version, oldest stage first. Used to break ties in capture time."""

    SNAPSHOT = 0
    ARCHIVE = 1
    TOPIC = 2
    LOG = 3


class DeleteMode(Enum):
    """Controls which before-image fields are stored for a DELETE.

    ``WHOLE`` keeps the deleted row. ``KEY_ONLY`` is enough to track which rows exist, and lets a scan
    skip nearly all before-image fields. ``IGNORED`` keeps nothing, so the DELETE becomes a blank row
    with id 0 and the deleted row stays active; this reproduces warehouses that do not apply deletes.
    """

    WHOLE = "whole"
    KEY_ONLY = "key only"
    IGNORED = "ignored"

    def read(self, path: str) -> str:
        """Return the SQL expression that reads ``path`` from the image this mode stores for an event."""
        from_before = self is DeleteMode.WHOLE or (
            self is DeleteMode.KEY_ONLY and path.endswith(".id")
        )
        return effective_image_sql(path) if from_before else f"{AFTER}.{path}"


def version_order(history: DataFrame) -> list[str]:
    """Return the version sort columns present in the history. A single-feed history needs only two."""
    return [name for name in VERSION_ORDER if name in history.columns]


def version_schema(table: Table, columns: Sequence[str]) -> str:
    """Return the DDL schema for stored versions with the given table columns."""
    fields = "".join(
        f"{name} {table.field(name).image_type}, " for name in ("id", *columns)
    )
    return (
        fields
        + "operation string, timestamp bigint, feed int, seq bigint, partition_no int"
    )


def with_feed_position(events: DataFrame, feed: Feed = Feed.ARCHIVE) -> DataFrame:
    """Fill missing or null ``feed``, ``seq`` and ``partition_no`` columns with defaults."""
    defaults = {
        "feed": F.lit(int(feed)),
        "seq": F.lit(0).cast("bigint"),
        "partition_no": F.lit(0),
    }
    existing = {
        name: F.coalesce(name, default)
        for name, default in defaults.items()
        if name in events.columns
    }
    return events.withColumns(defaults | existing)


def filter_table_events(events: DataFrame, table: Table) -> DataFrame:
    return events.where(f"table_name = '{table.name}'")


def unrouted(events: DataFrame) -> DataFrame:
    """Return events for tables that the warehouse does not model."""
    return events.where(~F.col("table_name").isin(TABLE_NAMES))


def _history_columns(
    tables: Sequence[Table], path_to_sql: Callable[[str], str], zero_fill: bool = True
) -> list[str]:
    """Build SQL expressions for the tables' history columns; ``path_to_sql`` maps an image field path to SQL."""
    exprs: dict[str, dict[str, str]] = {}
    for table in tables:
        for name in ("id", *table.history):
            field_expr = path_to_sql(f"{table.member}.{name}")
            column_expr = (
                f"coalesce({field_expr}, {table.field(name).blank!r})"
                if zero_fill
                else field_expr
            )
            exprs.setdefault(name, {})[table.name] = column_expr
    if len(tables) == 1:
        return [
            f"{by_table[tables[0].name]} AS {name}" for name, by_table in exprs.items()
        ]
    cases = {
        name: " ".join(f"WHEN '{t}' THEN {v}" for t, v in by_table.items())
        for name, by_table in exprs.items()
    }
    return [
        f"CASE table_name {branches} END AS {name}" for name, branches in cases.items()
    ]


def _version_columns(events: DataFrame) -> list[str]:
    return ["operation", "event_ms AS timestamp", *version_order(events)]


def history(
    events: DataFrame,
    table: Table,
    deletes: DeleteMode = DeleteMode.WHOLE,
    *,
    zero_fill: bool = True,
) -> DataFrame:
    """Return a table's history: one version per event, including duplicates. ``zero_fill=False`` preserves nulls."""
    columns = _history_columns([table], deletes.read, zero_fill)
    return filter_table_events(events, table).selectExpr(
        *columns, *_version_columns(events)
    )


def flatten(
    events: DataFrame,
    tables: Sequence[Table] = TABLES,
    deletes: DeleteMode = DeleteMode.WHOLE,
    *,
    keep: Sequence[str] = (),
    prune: bool = True,
) -> DataFrame:
    """Flatten events for all tables in one pass: one row per event, with nulls in other tables' columns.

    Selecting the image per field allows column pruning in file scans. Freshly decoded events have
    nothing to prune, so ``prune=False``, which selects the image once per row, is faster for them.
    """
    if prune or deletes is DeleteMode.KEY_ONLY:
        columns = _history_columns(tables, deletes.read)
    else:
        events = events.withColumns(
            {table.member: F.expr(deletes.read(table.member)) for table in tables}
        )
        columns = _history_columns(tables, lambda path: path)
    return events.selectExpr("table_name", *columns, *_version_columns(events), *keep)


def route_to_table(
    flat_events: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select one table's versions from flattened events."""
    data_columns = table.history if columns is None else columns
    return filter_table_events(flat_events, table).selectExpr(
        "id", *data_columns, "operation", *version_order(flat_events)
    )


def histories(
    events: DataFrame, deletes: DeleteMode = DeleteMode.WHOLE, *, zero_fill: bool = True
) -> dict[Table, DataFrame]:
    return {
        table: history(events, table, deletes, zero_fill=zero_fill) for table in TABLES
    }


def key_changes(events: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return UPDATE events that change the primary key, with added ``old_id`` and ``new_id`` columns."""
    id_columns = {
        "old_id": case_by_table(lambda table: image_field(BEFORE, table, "id"), tables),
        "new_id": case_by_table(lambda table: image_field(AFTER, table, "id"), tables),
    }
    return (
        events.where(F.col("operation") == UPDATE)
        .withColumns(id_columns)
        .where("old_id <> new_id")
    )


def history_with_key_changes(events: DataFrame, table: Table) -> DataFrame:
    """Return a history in which a primary key change also deletes the old id, as it does in the database."""
    tombstones = key_changes(events, [table]).withColumn("operation", F.lit(DELETE))
    return history(events, table, DeleteMode.KEY_ONLY).unionByName(
        history(tombstones, table, DeleteMode.KEY_ONLY)
    )
