"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "finding",
    "fields",
    "choice",
    "node",
    "count",
    "digest",
    "run",
    "task",
    "others",
    "old_length",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "It's  12345 o'clock ,\tisn't   it? \n\n We'll see. ",
    "<|endoftext|> before<|endoftext|>after <|startoftext|> <s>",
    "ÄÖÜ straße İSTANBUL ΟΔΟΣ \u0301e é 你好，世界 🙂🙂 \u00a0 a\u2003b \x1c c\x00d \x85 e",
    "x" * 5_000,
]


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    docs_df = spark.createDataFrame(list(rows), schema).repartition(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def words(seed: int, word_count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 7)))
        for _ in range(word_count)
    ]


def make_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, make_text(1, 30_000)]))
    return [
        *rows,
        (50, "twice over"),
        (50, "twice over"),
        (51, "first text"),
        (51, "second text"),
        (None, "no id"),
    ]
