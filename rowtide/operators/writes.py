"""Apply database rules to unvalidated writes: constraints, defaults, unique ids and row timestamps.

A write has a ``write_id``, the target row's ``id``, an ``operation``, ``submitted_at`` and a list of
``assignments`` pairing field names with text values. An unlisted field is omitted, which is not the
same as being set to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import join_lookup
from rowtide.core.timeline import Timeline, previous_non_null
from rowtide.functions.values import DECIMAL_PATTERN, INTEGER_PATTERN
from rowtide.shop import CREATED_AT, INSERT, UPDATE, UPDATED_AT, Field, Table


def get_violated_rule(field: Field, raw_value: Column, is_set: Column) -> Column:
    """Return the name of the rule that a field's raw value violates, or null if it is valid."""
    rule = F.when(is_set & raw_value.isNull() & F.lit(field.required), "not_null")
    if field.max_length is not None:
        rule = rule.when(F.length(raw_value) > field.max_length, "too_long")
    if field.type != "string":
        rule = rule.when(
            ~raw_value.rlike(INTEGER_PATTERN if field.is_integer else DECIMAL_PATTERN),
            "not_a_number",
        )
        rule = rule.when(
            raw_value.isNotNull() & raw_value.try_cast(field.type).isNull(),
            "out_of_range",
        )
    return rule


def validate_writes(writes: DataFrame, table: Table) -> DataFrame:
    """Return deduplicated writes with their ``violations`` and one column per writable field.

    A field's column is null if the field is omitted, otherwise a struct with a nullable ``value``.
    """
    last_assignments = {
        field.name: F.expr(
            f"try_element_at(filter(assignments, a -> a.field_name = '{field.name}'), -1)"
        )
        for field in table.writable
    }
    rules = {"id": F.when(F.col("id").isNull(), "not_null")}
    value_cols = []
    for field in table.writable:
        is_assigned = F.col(field.name).isNotNull()
        raw_value = F.col(f"{field.name}.field_text")
        defaults_to_null = (F.col("operation") == INSERT) & F.lit(field.default is None)
        rules[field.name] = get_violated_rule(
            field, raw_value, is_set=is_assigned | defaults_to_null
        )
        value_cols.append(
            F.when(
                is_assigned, F.struct(raw_value.try_cast(field.type).alias("value"))
            ).alias(field.name)
        )
    named_rules = [
        F.struct(F.lit(name).alias("column_name"), rule.alias("rule"))
        for name, rule in rules.items()
    ]
    rule_results = F.array(*named_rules)
    violations = F.filter(
        rule_results, lambda result: result["rule"].isNotNull()
    ).alias("violations")
    parsed_df = writes.withColumns(last_assignments)
    return parsed_df.select(
        "write_id", "id", "operation", "submitted_at", *value_cols, violations
    ).distinct()


def violations(writes: DataFrame, table: Table) -> DataFrame:
    """Return one row per write and column that violates a not-null, length or numeric constraint."""
    return validate_writes(writes, table).select("write_id", F.inline("violations"))


def _validate_operation(
    writes: DataFrame, table: Table, existing_df: DataFrame, operation: str
) -> DataFrame:
    """Validate the writes for one operation, adding ``exists`` and a ``refusal`` reason for violations."""
    validated_df = validate_writes(writes.where(F.col("operation") == operation), table)
    rejection_reason = F.expr(
        "nullif(array_join(transform(violations, v -> v.column_name || ':' || v.rule), ','), '')"
    )
    joined_df = join_lookup(
        validated_df, existing_df.select("id", F.lit(True).alias("exists")), "id"
    )
    return joined_df.withColumn("refusal", rejection_reason).drop("violations")


def validate_inserts(
    writes: DataFrame, table: Table, existing_df: DataFrame
) -> DataFrame:
    """Return every INSERT with its ``refusal`` reason, null for the first valid insert of an unused id."""
    validated_df = _validate_operation(writes, table, existing_df, INSERT)
    validated_df = validated_df.withColumn(
        "refusal", F.coalesce("refusal", F.when(F.col("exists"), "id:taken"))
    ).drop("exists")
    first_valid_df = (
        validated_df.where("refusal IS NULL")
        .groupBy("id")
        .agg(F.min("write_id").alias("winner"))
    )
    rejection_reason = F.coalesce(
        "refusal", F.when(F.col("write_id") != F.col("winner"), "id:duplicate")
    )
    return (
        join_lookup(validated_df, first_valid_df, "id")
        .withColumn("refusal", rejection_reason)
        .drop("winner")
    )


def validate_updates(
    writes: DataFrame, table: Table, existing_df: DataFrame
) -> DataFrame:
    """Return every UPDATE with its ``refusal`` reason, null if it is valid and the target row exists."""
    rejection_reason = F.coalesce(
        "refusal", F.when(F.col("exists").isNull(), "id:unknown")
    )
    return (
        _validate_operation(writes, table, existing_df, UPDATE)
        .withColumn("refusal", rejection_reason)
        .drop("exists")
    )


def build_inserted_rows(accepted_df: DataFrame, table: Table) -> DataFrame:
    """Build rows from accepted INSERTs, keeping ``write_id``. Defaults apply only to omitted fields."""
    value_cols = [
        F.when(F.isnull(field.name), F.lit(field.default))
        .otherwise(F.col(field.name)["value"])
        .alias(field.name)
        for field in table.writable
    ]
    timestamp_cols = [
        F.col("submitted_at").alias(field.name)
        for field in (CREATED_AT, UPDATED_AT)
        if field in table.fields
    ]
    return accepted_df.select("id", "write_id", *value_cols, *timestamp_cols)


def apply_partial_updates(
    accepted_df: DataFrame, table: Table, existing_df: DataFrame
) -> DataFrame:
    """Apply partial UPDATEs per row in ``write_id`` order, returning full ``old`` and ``new`` row images.

    Writes need no sequential processing: a field's old value is its most recent prior assignment,
    falling back to the stored value. Every write also sets ``updated_at`` if the table has it.
    """
    update_cols = [field.name for field in table.writable]
    if UPDATED_AT in table.fields:
        accepted_df = accepted_df.withColumn(
            UPDATED_AT.name, F.struct(F.col("submitted_at").alias("value"))
        )
        update_cols.append(UPDATED_AT.name)
    previous_assignments = {
        f"earlier_{name}": previous_non_null(F.col(name)) for name in update_cols
    }
    with_previous_df = (
        Timeline(accepted_df, ["id"], ["write_id"]).add(**previous_assignments).rows
    )

    def build_row_image(*prefixes: str) -> Column:
        values = {name: F.col(f"stored.{name}") for name in table.names}
        for name in update_cols:
            assignment = F.coalesce(*[prefix + name for prefix in prefixes])
            values[name] = F.when(assignment.isNull(), values[name]).otherwise(
                assignment["value"]
            )
        return F.struct(*[value.alias(name) for name, value in values.items()])

    stored_df = existing_df.select("id", F.struct(*table.names).alias("stored"))
    return join_lookup(with_previous_df, stored_df, "id", "inner").select(
        "write_id",
        "id",
        build_row_image("earlier_").alias("old"),
        build_row_image("", "earlier_").alias("new"),
    )
