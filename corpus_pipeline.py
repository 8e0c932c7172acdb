"""Preprocessing pipeline that converts raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns, regardless of their names, and update ``n_chars`` where the text
changed. Null texts and null ids pass through, and an empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.runtime import transient_shuffles
from rowtide.core.scratch import materialize_with_cleanup
from rowtide.llm.corpus import unique_column_name, read_table
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.near_dedup import drop_near_duplicates
from rowtide.llm.pii import mask_personal_data
from rowtide.llm.queries import build_toxicity_lexicon, build_training_sequences
from rowtide.llm.toxicity import THRESHOLD, score_toxicity


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform and keep only its text, so its other outputs cannot overwrite input columns."""
    other_cols = F.struct(
        *[f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"]
    )
    df = transform(
        docs.select(
            "doc_id",
            "text",
            F.length("text").alias("old_length"),
            other_cols.alias("others"),
        )
    )
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(F.col("old_length").isNotNull(), F.col("text"))
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(
            F.length("text") != F.col("old_length"), length
        ).otherwise(columns["n_chars"])
    return df.select(*[column.alias(name) for name, column in columns.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, build_toxicity_lexicon(spark, sf_dir), score_col)
        .where(F.col(score_col) < THRESHOLD)
        .drop(score_col)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but one. Rows are kept even if left empty."""
    return _apply_text_transform(docs, dedup_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping each group's lowest-id row."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped."""
    return _apply_text_transform(docs, mask_personal_data)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token id sequences with power-of-two lengths."""
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("pii", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written to Parquet; only the last is kept."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    with transient_shuffles(spark):
        return materialize_with_cleanup(spark, run_stages)
