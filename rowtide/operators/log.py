"""Derive typed change events, transactions and schema versions from the parsed database log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.core.frames import (
    broadcast_if_small,
    first_per_key,
    last_per_key,
    join_lookup,
    union_by_name,
)
from rowtide.core.scratch import materialize
from rowtide.core.timeline import Timeline, previous_non_null
from rowtide.functions.images import (
    AFTER,
    BEFORE,
    case_by_table,
    routing_key,
    effective_image_field,
)
from rowtide.functions.values import integer, coalesce_default
from rowtide.operators.bronze import Feed
from rowtide.shop import (
    DELETE,
    INSERT,
    ROW_OPERATIONS,
    TABLE_NAMES,
    TABLES,
    UPDATE,
    Table,
)

BEGIN = "BEGIN"
COMMIT = "COMMIT"
TRUNCATE = "TRUNCATE"


def filter_row_changes(messages: DataFrame) -> DataFrame:
    """Keep only row-level changes; transaction markers and TRUNCATE produce no events."""
    return messages.where(F.col("kind").isin(*ROW_OPERATIONS))


def deduplicate_by_lsn(
    messages: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first message received for each LSN, since a restart replays part of the log."""
    projected = (
        messages if columns is None else messages.select("lsn", "received_ms", *columns)
    )
    return first_per_key(projected, ["lsn"], ["received_ms"])


def get_schema_versions(relations: DataFrame) -> DataFrame:
    """Return each relation's schema versions, valid over ``(from_lsn, to_lsn]``; a null ``to_lsn`` is open-ended."""
    lsn_window = Window.partitionBy("relation_id").orderBy("lsn")
    schema = F.struct("table_name", "column_names")
    flagged = relations.distinct().withColumn(
        "is_new", ~schema.eqNullSafe(F.lag(schema).over(lsn_window))
    )
    return flagged.where("is_new").select(
        "relation_id",
        F.col("lsn").alias("from_lsn"),
        F.lead("lsn").over(lsn_window).alias("to_lsn"),
        "table_name",
        "column_names",
    )


def _with_schema_version(changes: DataFrame, schemas: DataFrame) -> DataFrame:
    """Join each change to the schema version in effect at its LSN, leaving nulls if there is none yet."""
    schema_lookup = broadcast_if_small(
        schemas.withColumnRenamed("relation_id", "_relation")
    )
    join_condition = F.expr(
        "relation_id = _relation AND lsn > from_lsn AND (to_lsn IS NULL OR lsn <= to_lsn)"
    )
    return changes.join(schema_lookup, join_condition, "left").drop("_relation")


def _expected_columns() -> Column:
    return F.coalesce(
        case_by_table(lambda table: F.lit(table.names)), F.array().cast("array<string>")
    )


def bind_changes(changes: DataFrame, relations: DataFrame) -> DataFrame:
    """Convert row changes to events with typed row images; ``table_name`` is null if the schema is unknown.

    Values map to fields by name, so columns may be added, dropped or reordered. Names are resolved to positions
    once per schema version, so each change needs only array indexing. Log metadata columns are preserved.
    """
    names = F.col("column_names")

    def find_last_position(name: Column) -> Column:
        from_end = F.nullif(F.array_position(F.reverse(names), name), F.lit(0))
        return (F.size(names) + 1 - from_end).cast("int")

    def build_row(table: Table, values: Column) -> Column:
        fields = []
        for index, field in enumerate(table.fields):
            text = F.try_element_at(values, F.get("places", index))
            fields.append(
                coalesce_default(
                    integer(text, field.type) if field.is_integer else text, field
                ).alias(field.name)
            )
        return F.when(F.col("table_name") == table.name, F.struct(*fields)).alias(
            table.member
        )

    def build_image(values: Column) -> Column:
        has_image = values.isNotNull() & F.col("table_name").isin(TABLE_NAMES)
        return F.when(
            has_image, F.struct(*[build_row(table, values) for table in TABLES])
        )

    schemas = get_schema_versions(relations).withColumn(
        "places", F.transform(_expected_columns(), find_last_position)
    )
    kind = F.col("kind")
    raw_images = F.array(
        F.when(kind != INSERT, F.col("old_values")),
        F.when(kind != DELETE, F.col("new_values")),
    )
    # Use transform: inlining the expression for both images generates code too large for the JVM to compile.
    typed = _with_schema_version(changes, schemas.drop("column_names")).withColumn(
        "images", F.transform(raw_images, build_image)
    )
    events = typed.selectExpr(
        *[
            name
            for name in changes.columns
            if name not in ("kind", "old_values", "new_values")
        ],
        "table_name",
        "kind AS operation",
        "received_ms AS event_ms",
        f"images[0] AS {BEFORE}",
        f"images[1] AS {AFTER}",
    )
    return events.withColumn("msg_key", routing_key())


def find_changes_without_schema(changes: DataFrame, relations: DataFrame) -> DataFrame:
    """Find changes that cannot be typed because no schema for their relation precedes them."""
    lsn_ranges = get_schema_versions(relations).select(
        "relation_id", "from_lsn", "to_lsn"
    )
    return (
        _with_schema_version(changes, lsn_ranges)
        .where("from_lsn IS NULL")
        .select(*changes.columns)
    )


def change_events(messages: DataFrame, relations: DataFrame) -> DataFrame:
    """Convert an archived log to one event per change with a known schema, using the LSN as ``seq``."""
    changes = deduplicate_by_lsn(
        filter_row_changes(messages),
        ["kind", "relation_id", "old_values", "new_values"],
    )
    events = bind_changes(changes, relations).where("table_name IS NOT NULL")
    return events.selectExpr(
        "lsn AS seq",
        "msg_key",
        "received_ms AS stored_ms",
        "table_name",
        "operation",
        "event_ms",
        BEFORE,
        AFTER,
    )


def schema_drift(messages: DataFrame, relations: DataFrame) -> DataFrame:
    """Report the ignored columns, missing columns and row change count for each schema version."""
    schemas = get_schema_versions(relations)
    changes = filter_row_changes(messages).select("relation_id", "lsn").distinct()
    counts = (
        _with_schema_version(
            changes, schemas.select("relation_id", "from_lsn", "to_lsn")
        )
        .groupBy("from_lsn")
        .count()
    )
    actual = F.array_compact("column_names")
    expected = _expected_columns()
    return schemas.join(counts, "from_lsn", "left").select(
        "relation_id",
        "from_lsn",
        "to_lsn",
        "table_name",
        F.array_join(F.sort_array(F.array_except(actual, expected)), ",").alias(
            "ignored_columns"
        ),
        F.array_join(F.sort_array(F.array_except(expected, actual)), ",").alias(
            "missing_columns"
        ),
        F.coalesce("count", F.lit(0)).alias("changes"),
    )


def assign_transactions(messages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated messages that belong to a transaction, tagged with its ``begin_lsn``.

    A message belongs to a transaction if it is a BEGIN or the nearest preceding marker is a BEGIN.
    """
    marker = F.when(F.col("kind").isin(BEGIN, COMMIT), F.struct("kind", "lsn"))
    timeline = Timeline(
        deduplicate_by_lsn(messages, ["kind", *columns]), [], ["lsn"], like=messages
    )
    timeline = timeline.add(marker=previous_non_null(marker))
    begin_lsn = F.when(F.col("kind") == BEGIN, F.col("lsn")).when(
        F.col("marker.kind") == BEGIN, F.col("marker.lsn")
    )
    return (
        timeline.rows.withColumn("begin_lsn", begin_lsn)
        .where("begin_lsn IS NOT NULL")
        .drop("marker")
    )


def summarize_transactions(messages: DataFrame) -> DataFrame:
    """Return size metrics for each transaction; ``commit_lsn`` is null for uncommitted transactions."""
    kind = F.col("kind")
    changed_relation = F.when(kind.isin(*ROW_OPERATIONS), F.col("relation_id"))
    return (
        assign_transactions(messages, ["xid", "relation_id", "size_bytes"])
        .groupBy("begin_lsn")
        .agg(
            F.max(F.when(kind == BEGIN, F.col("xid"))).alias("xid"),
            F.max(F.when(kind == COMMIT, F.col("lsn"))).alias("commit_lsn"),
            F.count_if(kind == INSERT).alias("inserts"),
            F.count_if(kind == UPDATE).alias("updates"),
            F.count_if(kind == DELETE).alias("deletes"),
            F.count_distinct(changed_relation).alias("relations"),
            F.sum("size_bytes").alias("total_bytes"),
            (F.max("received_ms") - F.min("received_ms")).alias("read_span_ms"),
        )
    )


def committed_events(messages: DataFrame, relations: DataFrame) -> DataFrame:
    """Return committed events with their ``commit_lsn``, so each transaction can be applied atomically."""
    txn_messages = materialize(
        assign_transactions(messages).select("lsn", "kind", "begin_lsn")
    )
    commits = txn_messages.where(F.col("kind") == COMMIT).selectExpr(
        "begin_lsn", "lsn AS commit_lsn"
    )
    committed = join_lookup(
        filter_row_changes(txn_messages), commits, "begin_lsn", "inner"
    ).selectExpr("lsn AS seq", "commit_lsn")
    return change_events(messages, relations).join(committed, "seq")


def find_truncated_rows(
    feeds: Sequence[DataFrame], messages: DataFrame, relations: DataFrame
) -> DataFrame:
    """Find rows that appear live in the feeds but were removed by a later TRUNCATE, which emits no event.

    The other feeds predate the log, so ``last_lsn`` is null for rows last changed in one of them.
    """
    truncates = _with_schema_version(
        messages.where(F.col("kind") == TRUNCATE),
        get_schema_versions(relations).drop("column_names"),
    )
    last_truncates = truncates.groupBy("table_name").agg(
        F.max("lsn").alias("truncate_lsn")
    )
    row_id = case_by_table(lambda table: effective_image_field(table, "id")).alias("id")
    last_lsn = F.when(F.col("feed") == int(Feed.LOG), F.col("seq")).alias("last_lsn")
    order_by = ["event_ms", "feed", "seq", "partition_no"]
    changes = materialize(
        union_by_name(
            feed.select("table_name", row_id, last_lsn, "operation", *order_by)
            for feed in feeds
        )
    )
    last_changes = last_per_key(
        changes.where("id IS NOT NULL"), ["table_name", "id"], ["last_lsn", *order_by]
    )
    live_rows = last_changes.where(F.col("operation") != DELETE).drop(
        "operation", *order_by
    )
    candidates = join_lookup(
        live_rows, broadcast_if_small(last_truncates), "table_name", "inner"
    )
    return candidates.where("last_lsn IS NULL OR last_lsn < truncate_lsn")


def with_named_values(messages: DataFrame, relations: DataFrame) -> DataFrame:
    """Add ``old`` and ``new`` maps of column name to string value; both are null if no schema is in effect."""
    names = F.col("column_names")
    unique_names = F.array_distinct(F.array_compact(names))
    indices = F.transform(
        unique_names,
        lambda name: (F.size(names) - F.array_position(F.reverse(names), name)).cast(
            "int"
        ),
    )
    schemas = get_schema_versions(relations).withColumn(
        "places", F.map_from_arrays(unique_names, indices)
    )
    joined = _with_schema_version(
        messages, schemas.select("relation_id", "from_lsn", "to_lsn", "places")
    )
    map_exprs = [
        f"transform_values(places, (name, at) -> get({side}_values, at)) AS {side}"
        for side in ("old", "new")
    ]
    return joined.selectExpr(*messages.columns, *map_exprs)
