"""General-purpose DataFrame helpers that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 500_000
RANGE_CHUNK_SIZE = 4096


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extras: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any extra aggregates over all rows of the key.

    All input columns come from that one row. Partial aggregation reduces a hot key to one row per task
    before the shuffle. Every column is shuffled, so select only the required columns first.
    """
    return _extreme_per_key(F.max, rows, keys, order, extras)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extras: Column
) -> DataFrame:
    """Return the first row per key by ``order``; see :func:`last_per_key`."""
    return _extreme_per_key(F.min, rows, keys, order, extras)


def _extreme_per_key(agg_fn, rows, keys, order, extras) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    agg_df = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*order, *value_cols)).alias("_row"), *extras
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return agg_df.select(*output_cols, *agg_df.columns[len(keys) + 1 :])


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to an aggregated lookup table with skew handling. Join key names and types must match.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
    and a table just grouped by the join key is not reshuffled. Adding the key hash to the join condition
    forces that shuffle without changing the result. Spark can still broadcast a table that is small at
    runtime, and still eliminates a left join whose columns are unused.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = [f"_{key}_match" for key in keys]
    condition = [F.col(key) == F.col(alias) for key, alias in zip(keys, aliases)] + [
        F.hash(*keys) == F.hash(*aliases)
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(dict(zip(keys, aliases))), condition, how
    ).drop(*aliases)


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join if the row count is small enough, otherwise a sort-merge join. Assumes narrow rows."""
    return (
        F.broadcast(rows)
        if (rows.count() if row_count is None else row_count) <= BROADCAST_MAX_ROWS
        else rows.hint("merge")
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of flat rows: string and binary lengths plus eight bytes per value."""
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return rows.agg(F.sum(sum(lengths, F.lit(8 * len(rows.columns))))).first()[0] or 0


def explode_range(
    rows: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, stored in ``output_col``.

    Ranges are chunked and repartitioned first, so a long range never ends up in a single array or task.
    """
    ranges_df = rows.withColumns({"_first": start, "_last": end}).where(
        "_first <= _last"
    )
    chunks_df = ranges_df.withColumn(
        "_first", F.explode(F.sequence("_first", "_last", F.lit(RANGE_CHUNK_SIZE)))
    )
    values = F.sequence(
        "_first", F.least("_last", F.col("_first") + (RANGE_CHUNK_SIZE - 1))
    )
    return (
        chunks_df.repartition(get_shuffle_partitions(rows))
        .withColumn(output_col, F.explode(values))
        .drop("_first", "_last")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two tables, with ``old`` and ``new`` structs (null if absent)."""
    columns = old_df.columns
    before_df = old_df.select(key, F.struct(*columns).alias("old"))
    after_df = new_df.select(key, F.struct(*columns).alias("new"))
    return classify_changes(before_df.join(after_df, key, "full"))


def classify_changes(pairs_df: DataFrame) -> DataFrame:
    """Keep rows whose ``old`` and ``new`` differ, and set ``operation`` to INSERT, UPDATE or DELETE."""
    operation = F.expr(
        "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END"
    )
    return pairs_df.where("NOT old <=> new").withColumn("operation", operation)
