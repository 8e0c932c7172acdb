"""Column functions for reading and building the row images of change events.

An event has a ``before_image`` and an ``after_image``. Each is a struct with one member per table,
and only the member matching the event's ``table_name`` is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.shop import DELETE, TABLES, UPDATE, Field, Table

BEFORE, AFTER = "before_image", "after_image"
UNKNOWN_KEY = "unknown:0"


def row_type(table: Table) -> str:
    fields = ", ".join(f"{field.name}: {field.image_type}" for field in table.fields)
    return f"struct<{fields}>"


def image_type(tables: Sequence[Table] = TABLES) -> str:
    members = ", ".join(f"{table.member}: {row_type(table)}" for table in tables)
    return f"struct<{members}>"


def is_delete() -> Column:
    return F.col("operation") == DELETE


def image(side: str, table: Table) -> Column:
    """Return the table's row from the before or after image, or null if it is missing."""
    return F.col(f"{side}.{table.member}")


def image_field(side: str, table: Table, field_name: str) -> Column:
    return F.col(f"{side}.{table.member}.{field_name}")


def image_field_or_default(side: str, table: Table, field: Field) -> Column:
    """Return an image field, defaulting to 0 or '' if the field or the image is null."""
    return F.expr(f"coalesce({side}.{table.member}.{field.name}, {field.blank!r})")


def is_complete_update(table: Table) -> Column:
    """Return whether the event is an UPDATE that has both images."""
    return (
        (F.col("operation") == UPDATE)
        & image(BEFORE, table).isNotNull()
        & image(AFTER, table).isNotNull()
    )


def effective_image_sql(path: str) -> str:
    """Return SQL that reads ``path`` from the before image for a DELETE, otherwise from the after image."""
    return f"if(operation = '{DELETE}', {BEFORE}.{path}, {AFTER}.{path})"


def effective_image_field(table: Table, field_name: str) -> Column:
    return F.expr(effective_image_sql(f"{table.member}.{field_name}"))


def case_by_table(
    build_expr: Callable[[Table], Column], tables: Sequence[Table] = TABLES
) -> Column:
    """Build a CASE on ``table_name`` with one ``build_expr`` branch per table; null for any other table."""
    first_table, *other_tables = tables
    table_name = F.col("table_name")
    case_expr = F.when(table_name == first_table.name, build_expr(first_table))
    for table in other_tables:
        case_expr = case_expr.when(table_name == table.name, build_expr(table))
    return case_expr


def build_image(table: Table, row: Column | None) -> Column:
    """Build a full image struct containing one row of ``table``, or null if there is no row."""
    if row is None:
        return F.lit(None).cast(image_type())
    members = [
        (row if other == table else F.lit(None).cast(row_type(other))).alias(
            other.member
        )
        for other in TABLES
    ]
    return F.when(row.isNotNull(), F.struct(*members))


def routing_key() -> Column:
    """Build the message key ``table:id``, which keeps all changes to a row in one topic partition."""

    def get_row_id(table: Table) -> Column:
        has_image = F.when(is_delete(), image(BEFORE, table).isNotNull()).otherwise(
            image(AFTER, table).isNotNull()
        )
        return F.when(
            has_image, F.coalesce(effective_image_field(table, "id"), F.lit(0))
        )

    key = F.concat("table_name", F.lit(":"), case_by_table(get_row_id).cast("string"))
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def image_values(side: str) -> Column:
    """Return an image's fields as a string array in schema order, or null if the image is missing."""

    def build_values_array(table: Table) -> Column:
        row_path = f"{side}.{table.member}"
        return F.expr(
            f"if({row_path} IS NULL, NULL, array({', '.join(f'string({row_path}.{name})' for name in table.names)}))"
        )

    return case_by_table(build_values_array)


def image_text(side: str, null_as: str = "") -> Column:
    """Return an image's fields as a ``|``-delimited string, or null if the image is missing."""
    return F.array_join(image_values(side), "|", null_as)


def image_texts(null_as: str = "") -> list[Column]:
    """Return the ``before_text`` and ``after_text`` columns."""
    return [
        image_text(BEFORE, null_as).alias("before_text"),
        image_text(AFTER, null_as).alias("after_text"),
    ]
