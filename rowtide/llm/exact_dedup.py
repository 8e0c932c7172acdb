"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Each input partition starts as one run. Each round merges the runs that share the same
``run div fan_in``, as in a binomial tree. Runs stay partitioned by digest, so even the final run is
distributed across tasks. This also limits skew: however many duplicates a text has, at most
``fan_in`` runs contribute its digest to a merge.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import broadcast_if_small, join_lookup
from rowtide.core.runtime import transient_shuffles
from rowtide.core.scratch import materialize, scratch_scope
from rowtide.llm.corpus import text_or_empty

COLLISION_MESSAGE = "different texts have the same digest"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def merge_round(
    runs: DataFrame, fan_in: int, id_agg: Callable[[str], Column]
) -> DataFrame:
    """Merge every ``fan_in`` adjacent runs, keeping one id per digest and failing if its ``witness`` checksums differ.

    Spark uses sort-based aggregation for structs: each task sorts its entries and shuffles them as
    sorted runs, then the reducer sorts its input and aggregates equal digests in a single pass.
    """
    merged_df = runs.groupBy(F.expr(f"run div {fan_in}").alias("run"), "digest").agg(
        id_agg("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("witness").alias("witness"),
        F.max("witness").alias("other_witness"),
    )
    verified_id = F.when(
        F.col("witness") == F.col("other_witness"), F.col("keep_id")
    ).otherwise(F.raise_error(COLLISION_MESSAGE))
    return merged_df.withColumn("keep_id", verified_id).drop("other_witness")


def _tree_merge(
    doc_digests: DataFrame, fan_in: int, id_agg: Callable[[str], Column]
) -> DataFrame:
    max_run = doc_digests.agg(F.max("run")).first()[0] or 0
    runs = doc_digests.selectExpr(
        "run", "digest", "witness", "doc_id AS keep_id", "1L AS group_size"
    )
    while True:
        runs = merge_round(runs, fan_in, id_agg)
        max_run = max_run // fan_in
        if not max_run:
            return runs.select("digest", "keep_id", "group_size")


@scratch_scope()
def _verify_duplicate_texts(texts: DataFrame, groups: DataFrame) -> None:
    """Raise ``ValueError`` unless the texts in each duplicate group are byte-for-byte identical.

    If the duplicate digests can be broadcast, only duplicate texts are shuffled; otherwise all texts are shuffled once.
    """
    duplicate_digests = broadcast_if_small(
        materialize(groups.where("group_size > 1").select("digest"))
    )
    duplicates = join_lookup(texts, duplicate_digests, "digest", "left_semi")
    comparison_df = duplicates.groupBy("digest").agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    if comparison_df.where("differ").count():
        raise ValueError(COLLISION_MESSAGE)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 16,
    digest: Callable[[Column], Column] = sha256,
    compare_texts: bool = True,
) -> DataFrame:
    """Group identical texts and return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Every merge checks for digest collisions using ``witness``, a checksum made of the text's byte length
    and a second, independent hash. ``compare_texts`` also compares the duplicate texts directly, at the
    cost of an extra scan. A collision fails the job rather than dropping a document.

    Null and empty texts are treated as equal. Duplicate rows all count towards ``group_size`` and get
    the same result. A null id is kept only if its group has no non-null id.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    id_agg = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), digest(text_or_empty()).alias("digest")
    )
    checksum = F.struct(
        F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("hash")
    )
    with transient_shuffles(docs.sparkSession):
        doc_digests = materialize(
            texts.withColumns(
                {"witness": checksum, "run": F.spark_partition_id()}
            ).drop("text")
        )
        groups = materialize(_tree_merge(doc_digests, fan_in, id_agg))
        if compare_texts:
            _verify_duplicate_texts(texts, groups)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return join_lookup(doc_digests, groups, "digest").select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )
