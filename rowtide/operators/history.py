"""Change history queries over the Bronze history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.core.frames import last_per_key, join_lookup, classify_changes
from rowtide.core.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_count,
)
from rowtide.functions.images import (
    AFTER,
    BEFORE,
    image_field_or_default,
    is_complete_update,
    is_delete,
)
from rowtide.functions.times import day_number_to_date, day_number
from rowtide.operators import silver
from rowtide.operators.bronze import filter_table_events, version_order
from rowtide.shop import DELETE, ID, UPDATED_AT, Field, Table

PERSONAL_COLUMNS = ("email", "full_name")


def build_version_timeline(
    history: DataFrame, keys: Sequence[str] = ("id",)
) -> Timeline:
    """Build an ordered timeline of versions per key, dropping duplicate deliveries."""
    return Timeline.without_repeats(history, keys, version_order(history))


def versions(history: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Number each key's versions and assign contiguous, non-overlapping validity intervals."""
    numbered = build_version_timeline(history, keys).add(
        version=running_count(), valid_to=next_non_null(F.col("timestamp"))
    )
    is_current = F.col("valid_to").isNull() & ~is_delete()
    return numbered.rows.withColumnRenamed("timestamp", "valid_from").withColumn(
        "is_current", is_current
    )


def runs(history: DataFrame, state: Column, **min_columns: Column) -> DataFrame:
    """Group each id's consecutive versions with the same ``state`` into runs (gaps and islands).

    Versions with a null state belong to no run. Each run has its number within the id (``run``), its
    version count (``events``), its first version's position (``start``), the following version's
    ``timestamp`` and ``state`` (``next``), and the minimum of each of ``min_columns``.
    """
    order_by = version_order(history)
    measures = [value.alias(name) for name, value in min_columns.items()]
    numbered = (
        build_version_timeline(
            history.select("id", *order_by, state.alias("state"), *measures)
        )
        .add(
            state_before=previous_non_null(F.struct("state")),
            next=next_non_null(F.struct("timestamp", "state")),
        )
        .add(
            run=running_count(
                F.expr("state IS NOT NULL AND NOT state <=> state_before.state")
            )
        )
    )
    position = F.struct(*order_by)
    return (
        numbered.rows.where("state IS NOT NULL")
        .groupBy("id", "run", "state")
        .agg(
            F.count("*").alias("events"),
            F.min(position).alias("start"),
            F.max_by("next", position).alias("next"),
            *[F.min(name).alias(name) for name in min_columns],
        )
    )


def build_scd2(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 dimension with one interval per change to ``columns``; a DELETE closes an interval."""
    return runs(history, F.when(~is_delete(), F.struct(*columns))).selectExpr(
        "id",
        "run AS version",
        "state.*",
        "start.timestamp AS valid_from",
        "next.timestamp AS valid_to",
        "events",
    )


def net_changes(
    history: DataFrame, table: Table, start_ms: int, end_ms: int
) -> DataFrame:
    """Compute the net change per id over ``[start_ms, end_ms)`` in a single pass.

    Unchanged ids are omitted. ``old`` or ``new`` is null if the row did not exist at that point.
    """
    version = F.struct(
        *version_order(history),
        F.when(~is_delete(), F.struct(*table.history)).alias("row"),
    )
    before_start = F.when(F.col("timestamp") < start_ms, version)
    boundary_states = (
        history.where(F.col("timestamp") < end_ms)
        .groupBy("id")
        .agg(
            F.max(before_start)["row"].alias("old"), F.max(version)["row"].alias("new")
        )
    )
    return classify_changes(boundary_states)


def column_changes(events: DataFrame, table: Table) -> DataFrame:
    """Return one row per field changed by an UPDATE, except ``updated_at``, with old and new values as strings."""

    def diff_field(field: Field) -> Column:
        old, new = (
            image_field_or_default(side, table, field).cast("string")
            for side in (BEFORE, AFTER)
        )
        diff_columns = (
            F.lit(field.name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(old != new, F.struct(*diff_columns))

    changes = F.explode(
        F.array(*[diff_field(field) for field in table.fields if field != UPDATED_AT])
    ).alias("change")
    row_id = image_field_or_default(AFTER, table, ID).alias("id")
    return (
        filter_table_events(events, table)
        .where(is_complete_update(table))
        .select("seq", "table_name", row_id, "event_ms", changes)
        .where("change IS NOT NULL")
        .select(
            "seq",
            "change.column_name",
            "table_name",
            "id",
            "event_ms",
            "change.old_value",
            "change.new_value",
        )
        .distinct()
    )


def daily_closing_totals(
    history: DataFrame, group_by: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute the end-of-day row count (``rows``) and measure sums for each ``group_by`` value.

    To avoid exploding source rows by day, each row's last version of a day is added to its group on that day
    and subtracted on the day of the next version. Only the groups' running totals are expanded to every date.
    Both windows process at most one row per day in each partition.
    """
    order_by = version_order(history)
    amounts = {"rows": F.lit(1), **measures}
    state = F.when(
        ~is_delete(),
        F.struct(group_by, *[value.alias(name) for name, value in amounts.items()]),
    )
    dated = history.select(
        "id", day_number("timestamp").alias("day"), *order_by, state.alias("state")
    )
    next_day = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    intervals = (
        last_per_key(dated, ["id", "day"], order_by)
        .withColumn("until", next_day)
        .where("state IS NOT NULL")
    )

    deltas = intervals.selectExpr(
        "state.*", "stack(2, day, 1L, until, -1L) AS (day, sign)"
    ).where("day IS NOT NULL")
    net_deltas = deltas.groupBy(group_by, "day").agg(
        *[F.sum(F.col(name) * F.col("sign")).alias(name) for name in amounts]
    )
    day_window = Window.partitionBy(group_by).orderBy("day")
    last_day = history.agg(day_number(F.max("timestamp"))).scalar()
    running_totals = net_deltas.select(
        "day",
        F.coalesce(F.lead("day").over(day_window) - 1, last_day).alias("through"),
        group_by,
        *[F.sum(name).over(day_window).alias(name) for name in amounts],
    )
    daily_totals = running_totals.where("rows > 0").withColumn(
        "day", F.explode(F.sequence("day", "through"))
    )
    return daily_totals.select(
        day_number_to_date("day").alias("report_day"), group_by, *amounts
    )


def with_erasure_flag(user_history: DataFrame) -> DataFrame:
    """Add an ``erased`` flag that is true if the account's latest version is a DELETE."""
    deleted_users = silver.last_versions(user_history, []).where(
        F.col("operation") == DELETE
    )
    flagged = join_lookup(
        user_history, deleted_users.select("id", F.lit(True).alias("erased")), "id"
    )
    return flagged.fillna({"erased": False})


def redact_erased_users(user_history: DataFrame) -> DataFrame:
    """Replace PII with empty strings in every version of a deleted account."""
    redacted_columns = {
        name: F.when(F.col("erased"), "").otherwise(F.col(name))
        for name in PERSONAL_COLUMNS
    }
    return with_erasure_flag(user_history).withColumns(redacted_columns).drop("erased")
