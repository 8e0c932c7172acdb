"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish documents that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join per-document ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, which is null if there is no match.
    ``results`` must have at most one row per ``doc_id`` and ``text_hash``. The join on ``doc_id`` is null-safe.
    """
    name = unique_column_name(docs, "finding")
    result = F.col(name)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        text_hash() == result["text_hash"]
    )
    joined_df = docs.join(
        results.select(F.struct("*").alias(name)), join_condition, "left"
    )
    return joined_df.withColumns(build_columns(result)).drop(name)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by the hash of ``key``."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    # Pre-filter so the final sort receives on the order of max_rows rows, regardless of the number of tasks.
    candidates = df.where(hash_fraction * df.count() < 2 * max_rows + 64)
    return candidates.orderBy(hash_fraction, key).limit(max_rows)
