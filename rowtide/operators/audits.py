"""Data quality checks that validate database constraints and reconcile the warehouse with its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import diff_by_key, join_lookup, union_by_name
from rowtide.core.scratch import materialize
from rowtide.core.timeline import previous_non_null
from rowtide.functions.images import (
    AFTER,
    BEFORE,
    image_field_or_default,
    image,
    is_complete_update,
    is_delete,
    effective_image_field,
)
from rowtide.functions.values import (
    AMOUNT_TYPE,
    to_image_value,
    parse_money,
    coalesce_default,
    total,
)
from rowtide.operators import bronze, capture, silver
from rowtide.operators.bronze import Tables
from rowtide.operators.history import build_version_timeline
from rowtide.operators.metrics import order_totals
from rowtide.operators.orders import get_first_inserts
from rowtide.operators.writes import get_violated_rule
from rowtide.shop import (
    DELETE,
    ID,
    INSERT,
    ORDER_ITEMS,
    PRODUCTS,
    TABLES,
    UPDATE,
    Field,
    Table,
    get_table,
)


def find_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per id and column that violates a NOT NULL, length or numeric constraint."""

    def check_field(field: Field) -> Column:
        text = F.col(field.name).cast("string")
        rule = get_violated_rule(field, text, is_set=F.lit(True))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            rule.alias("rule"),
            text.alias("value"),
        )

    checks = [
        check_field(field) for field in table.writable if field.name in df.columns
    ]
    return df.select("id", F.inline(F.array(*checks))).where("rule IS NOT NULL")


def find_duplicates(df: DataFrame, table: Table, column: str) -> DataFrame:
    """Return the duplicate values in a unique column, ignoring nulls."""
    counts = (
        df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    )
    return counts.select(
        F.lit(f"{table.name}.{column}").alias("rule"),
        F.col(column).cast("string").alias("key_value"),
        F.col("count").alias("occurrences"),
    )


def find_orphans(histories: Tables) -> DataFrame:
    """Return current rows whose foreign key references a deleted or missing row. A key of 0 is treated as null."""

    def check_foreign_key(child: Table, field: Field) -> DataFrame:
        children = (
            silver.current(histories[child], [field.name])
            .select("id", field.name)
            .toDF("child_id", "parent_id")
        )
        parents = silver.last_versions(
            histories[get_table(field.parent)], []
        ).withColumnRenamed("id", "parent_id")
        reason = F.when(F.col("operation").isNull(), "never_seen").when(
            is_delete(), "deleted"
        )
        joined = join_lookup(
            children.where("parent_id <> 0"), parents, "parent_id"
        ).select(
            F.lit(f"{child.name}.{field.name}").alias("foreign_key"),
            "child_id",
            "parent_id",
            reason.alias("reason"),
        )
        return joined.where("reason IS NOT NULL")

    return union_by_name(
        check_foreign_key(table, field)
        for table in histories
        for field in table.fields
        if field.parent
    )


def reconcile(source: DataFrame, current: DataFrame, table: Table) -> DataFrame:
    """Return the ids that differ between a database snapshot and Silver, with both rows and a ``finding``."""
    image_columns = [
        to_image_value(F.col(name), table.field(name)).alias(name)
        for name in table.current
    ]
    changes = diff_by_key(
        current.select("id", *table.current), source.select("id", *image_columns), "id"
    )
    finding = (
        F.when(F.col("old").isNull(), "missing")
        .when(F.col("new").isNull(), "extra")
        .otherwise("different")
    )
    return changes.select(
        "id",
        finding.alias("finding"),
        F.col("new").alias("source"),
        F.col("old").alias("warehouse"),
    )


def explain_drift(
    source: DataFrame, history: DataFrame, backlog: DataFrame, table: Table
) -> DataFrame:
    """Run :func:`reconcile` on a stored history, adding ``history_rows``, ``cause`` and ``mended_ms`` per id.

    A ``backlog`` version resolves a mismatch if applying it alone would make the row match the source.
    ``mended_ms`` is the earliest ``stored_ms`` of such a version.
    """
    position = F.struct(*bronze.VERSION_ORDER)
    latest = materialize(
        silver.last_versions(history, table.current, F.count("*").alias("history_rows"))
    )
    stored_positions = latest.select("id", "history_rows", position.alias("position"))
    findings = materialize(
        reconcile(source, silver.live(latest), table).join(
            stored_positions, "id", "left"
        )
    )
    is_match = F.struct(*table.current) == F.struct(
        *[f"source.{name}" for name in table.current]
    )
    resolves_drift = F.when(F.col("operation") == DELETE, F.isnull("source")).otherwise(
        F.isnotnull("source") & is_match
    )
    is_newer = F.isnull("position") | (position > F.col("position"))
    resolving_versions = join_lookup(backlog, findings, "id", "inner").where(
        is_newer & resolves_drift
    )
    resolution_times = resolving_versions.groupBy("id").agg(
        F.min("stored_ms").alias("mended_ms")
    )
    cause = (
        F.when(F.isnotnull("mended_ms"), "delayed")
        .when(F.isnull("position"), "never_loaded")
        .otherwise("lost")
    )
    return (
        findings.join(resolution_times, "id", "left")
        .withColumn("cause", cause)
        .fillna({"history_rows": 0})
    )


def build_repair_events(
    source: DataFrame, current: DataFrame, table: Table, event_ms: int
) -> DataFrame:
    """Build the events that sync Silver with a snapshot. Before images contain only the columns stored in Silver."""
    findings = reconcile(source, current, table).join(
        source.selectExpr("id", "struct(*) AS new"), "id", "left"
    )
    old_values = dict.fromkeys(table.names, F.lit(None)) | {
        n: F.col(f"warehouse.{n}") for n in ("id", *table.current)
    }
    old = F.when(
        F.col("warehouse").isNotNull(),
        F.struct(*[value.alias(name) for name, value in old_values.items()]),
    )
    operation = (
        F.when(F.isnull("warehouse"), INSERT)
        .when(F.isnull("new"), DELETE)
        .otherwise(UPDATE)
    )
    return capture.capture(
        findings.select(operation.alias("operation"), old.alias("old"), "new"),
        table,
        event_ms,
    )


def find_continuity_breaks(events: DataFrame) -> DataFrame:
    """Summarize events inconsistent with the row's previous event, which indicates lost or duplicated changes."""

    def get_image_values(side: str, table: Table) -> Column:
        return F.array(
            *[
                image_field_or_default(side, table, field).cast("string")
                for field in table.fields
            ]
        )

    def normalize_events(table: Table) -> DataFrame:
        return bronze.filter_table_events(events, table).select(
            "table_name",
            coalesce_default(effective_image_field(table, "id"), ID).alias("id"),
            "operation",
            F.col("event_ms").alias("timestamp"),
            "seq",
            F.when(
                image(BEFORE, table).isNotNull(), get_image_values(BEFORE, table)
            ).alias("before"),
            get_image_values(AFTER, table).alias("after"),
        )

    timeline = build_version_timeline(
        union_by_name(map(normalize_events, TABLES)), ["table_name", "id"]
    )
    is_insert = F.col("operation") == INSERT
    finding = (
        F.when(F.col("last").isNull(), F.when(~is_insert, "no_insert"))
        .when(
            F.col("last.operation") == DELETE, F.when(~is_insert, "change_after_delete")
        )
        .when(is_insert, "insert_on_live")
        .when(F.col("before") != F.col("last.after"), "stale_before")
    )
    return (
        timeline.add(last=previous_non_null(F.struct("operation", "after")))
        .rows.where(finding.isNotNull())
        .groupBy("table_name", "id", finding.alias("finding"))
        .agg(
            F.count("*").alias("events"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def find_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return current orders that have no line items, or whose stored total differs from the sum of their items."""
    stated_totals = orders.select(
        F.col("id").alias("order_id"), parse_money("total_amount").alias("stated_total")
    )
    difference = F.col("stated_total") - F.col("lines_total")
    finding = F.when(F.col("items_count") == 0, "no_lines").when(
        difference != 0, "mismatch"
    )
    joined = stated_totals.join(order_totals(items), "order_id", "left").fillna(
        0, ["lines_total", "items_count"]
    )
    return joined.where(finding.isNotNull()).select(
        "order_id",
        finding.alias("finding"),
        F.col("stated_total").cast(AMOUNT_TYPE),
        "lines_total",
        "items_count",
        difference.cast(AMOUNT_TYPE).alias("difference"),
    )


def find_stock_discrepancies(events: DataFrame) -> DataFrame:
    """Return products whose stock decrements differ from units sold, e.g. after lost updates at checkout."""
    sales = get_first_inserts(
        bronze.history(events, ORDER_ITEMS), ["product_id", "quantity"]
    )
    images = [
        F.struct(
            *[
                image_field_or_default(side, PRODUCTS, field).alias(field.name)
                for field in PRODUCTS.fields
            ]
        ).alias(name)
        for side, name in ((BEFORE, "old"), (AFTER, "new"))
    ]
    decrements = (
        bronze.filter_table_events(events, PRODUCTS)
        .where(is_complete_update(PRODUCTS))
        .select(*images)
        .where("new.stock_quantity < old.stock_quantity")
        .distinct()
        .selectExpr(
            "new.id AS product_id",
            "CAST(old.stock_quantity AS bigint) - new.stock_quantity AS fall",
        )
    )
    by_product = (
        union_by_name([sales, decrements])
        .where("product_id <> 0")
        .groupBy("product_id")
    )
    totals = by_product.agg(
        total("quantity").alias("units_sold"), total("fall").alias("units_removed")
    )
    return totals.withColumn(
        "difference", F.col("units_sold") - F.col("units_removed")
    ).where("difference <> 0")
