"""Conversions between event string values and typed values. None of them raises on invalid input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.shop import MONEY_TYPE, Field

AMOUNT_TYPE = "decimal(38,2)"

# Anchored with \A and \z, because $ would also accept a trailing line break.
MONEY_PATTERN = r"\A-?[0-9]{1,8}([.][0-9]{1,2})?\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+([.][0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def coalesce_default(value: Column | str, field: Field) -> Column:
    """Replace null with the field's default, 0 or ''."""
    return F.coalesce(value, F.lit(field.blank))


def to_image_value(value: Column, field: Field) -> Column:
    """A database value as events carry it: ``99.50``, ``2025-01-31 09:05:00.25``, blank for null."""
    return coalesce_default(value.cast(field.image_type), field)


def integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed digits as the given integer type; null on invalid input or overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_money(column_name: str) -> Column:
    """Parse a column of monetary strings as exact decimals, defaulting to 0 for invalid input."""
    text = F.col(column_name)
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY_TYPE)).otherwise(
        F.lit(0).cast(MONEY_TYPE)
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def total_amount(value: Column | str) -> Column:
    """Sum a monetary column exactly and cast the result to a maximum-precision decimal."""
    return total(value).cast(AMOUNT_TYPE)


def row_text(values: Iterable[Column | str]) -> Column:
    """Concatenate non-null values with ``|`` so that rows of different tables fit in one column."""
    return F.concat_ws("|", *values)


def lower_hex(value: Column | str) -> Column:
    return F.lower(F.hex(value))


def fingerprint(row: Column) -> Column:
    """Hash a struct with SHA-256, to compare wide rows while shuffling only 32 bytes per row.

    The struct is hashed as JSON, which preserves field boundaries and distinguishes null from 0 and ''.
    """
    return F.unhex(F.sha2(F.to_json(row), 256))
