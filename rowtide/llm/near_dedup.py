"""Near-duplicate document detection using circulant MinHash, LSH banding and exact verification.

Only the connected components are needed, so the pairs within a bucket are never fully enumerated:

1. Documents with identical shingle sets are collapsed into one node.
2. Every node is compared with the most central node (the pivot) of each of its buckets. This is linear
   in the bucket size and connects most of each group.
3. If a bucket still spans multiple components, its nodes go through an exact prefix filter that emits
   only cross-component pairs that can still meet the threshold. Bucket sizes are therefore not capped,
   and neither large near-duplicate groups nor shared boilerplate incur quadratic cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.core.frames import last_per_key, join_lookup
from rowtide.core.graphs import connected_components
from rowtide.core.runtime import transient_shuffles
from rowtide.core.scratch import materialize_with_cleanup, materialize
from rowtide.llm.batches import to_list_array, make_scalar_udf, slice_by_size
from rowtide.llm.corpus import (
    unique_column_name,
    text_hash,
    text_or_empty,
    with_struct_fields,
    join_doc_results,
)
from rowtide.llm.minhash import MinHash

SLICE_BYTES = 1 << 20


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    sketch_udf = make_scalar_udf(
        docs.sparkSession,
        minhash.sketch,
        "n_shingles bigint, set_digest binary, buckets array<bigint>",
    )
    sketches = with_struct_fields(
        docs.select("doc_id", text_hash(), "text"), sketch_udf(text_or_empty())
    ).drop("text")
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, with the bucket size as ``count``."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    return join_lookup(
        entries, entries.groupBy("bucket").count().where("count > 1"), "bucket", "inner"
    )


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    node_keys = nodes.select("doc_id", "text_hash", "node")
    texts = join_doc_results(
        docs.select("doc_id", "text"),
        node_keys,
        lambda doc_result: {"node": doc_result["node"]},
    )
    return (
        texts.where("node IS NOT NULL").select("node", "text").dropDuplicates(["node"])
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each node with the pivot of each of its buckets: the member with the most bucket collisions."""
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = members.join(centrality, "node").selectExpr(
        "bucket", "centrality", "node AS other"
    )
    pivots = last_per_key(candidates, ["bucket"], ["centrality", "other"])
    return (
        join_lookup(members, pivots, "bucket", "inner")
        .where("node <> other")
        .select("node", "other")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose full texts meet the similarity threshold."""
    is_similar_udf = make_scalar_udf(texts.sparkSession, minhash.similar, "boolean")
    text_pairs = join_lookup(
        join_lookup(pairs, texts, "node", "inner"),
        texts.toDF("other", "other_text"),
        "other",
        "inner",
    )
    return text_pairs.where(is_similar_udf("text", "other_text")).select(*pairs.columns)


def _components_from_pairs(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, omitting each component's smallest node."""
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    return connected_components(edges).toDF("node", "component")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(df, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in multiple components, adding the row count per key as ``holders``."""
    spans_components = (F.min("component") < F.max("component")).alias("several")
    keys = (
        df.groupBy(key)
        .agg(F.count("*").alias("holders"), spans_components)
        .where("several")
        .drop("several")
    )
    return join_lookup(df, keys, key, "inner")


def _get_prefix_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's prefix: shingles that could be the rarest shared with a similar node in another component.

    ``reach`` is the resulting upper bound on their overlap: that shingle plus the node's more frequent ones.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), SLICE_BYTES
            ):
                hash_arrays = list(
                    map(minhash.shingle_hashes, batch["text"][row_slice].to_pylist())
                )
                shingles = to_list_array(
                    np.concatenate(hash_arrays).view(np.int64),
                    list(map(len, hash_arrays)),
                )
                yield batch[row_slice].select(["node", "component"]).append_column(
                    "shingles", shingles
                )

    shingle_sets = materialize(
        texts.mapInArrow(
            hash_shingles, "node bigint, component bigint, shingles array<bigint>"
        )
    )
    with_size = shingle_sets.withColumn("size", F.size("shingles").cast("bigint"))
    shared = _filter_cross_component_keys(
        with_size.select(
            "node", "component", "size", F.explode("shingles").alias("shingle")
        ),
        "shingle",
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("holders"), "shingle"))
        .cast("bigint")
    )
    return (
        shared.withColumn("reach", max_overlap)
        .where(f"100 * reach >= {minhash.percent} * size")
        .drop("holders")
    )


def _pair_across_components(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each node with equal-sized or smaller nodes in other components whose overlap could meet the threshold."""

    def can_match(overlap_col: str, size_col: str, other_size_col: str) -> Column:
        return (100 + threshold_pct) * F.col(overlap_col) >= threshold_pct * (
            F.col(size_col) + F.col(other_size_col)
        )

    def filter_candidates(df: DataFrame) -> DataFrame:
        is_candidate = can_match("reach", "size", "other_size") & can_match(
            "other_reach", "size", "other_size"
        )
        return df.where("component <> other_component AND other_size <= size").where(
            is_candidate
        )

    index_prefixes = prefixes.where(can_match("reach", "size", "size")).selectExpr(
        "shingle",
        "node AS other",
        "component AS other_component",
        "size AS other_size",
        "reach AS other_reach",
    )
    # Test nodes with identical filter inputs as one group, and expand the group only for nodes that pass.
    group_keys = ["shingle", "other_component", "other_size", "other_reach"]
    matches = filter_candidates(
        join_lookup(
            prefixes, index_prefixes.select(*group_keys).distinct(), "shingle", "inner"
        )
    )
    return (
        matches.join(index_prefixes, group_keys)
        .select("node", "other", "component", "other_component")
        .distinct()
    )


def _assign_components(
    nodes: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign every ``node`` to its connected ``component``."""
    members = materialize(_get_bucket_members(nodes))
    texts = materialize(_get_node_texts(nodes.join(members, "node", "left_semi"), docs))
    pivot_components = _components_from_pairs(
        _verify_pairs(_pair_with_pivots(members), texts, minhash)
    )

    # Skip two-node buckets: the pivot pass already compared their only pair.
    large_buckets = _with_component(members.where("count > 2"), pivot_components)
    unresolved_nodes = (
        _filter_cross_component_keys(large_buckets, "bucket")
        .select("node", "component")
        .distinct()
    )
    prefixes = materialize(
        _get_prefix_shingles(texts.join(unresolved_nodes, "node"), minhash)
    )
    edges = _verify_pairs(
        _pair_across_components(prefixes, minhash.percent), texts, minhash
    )
    merged_components = _components_from_pairs(
        edges.select("component", "other_component")
    )

    roots = _with_component(nodes.select("node"), pivot_components).selectExpr(
        "node AS member", "component AS node"
    )
    return _with_component(roots, merged_components).selectExpr(
        "member AS node", "component"
    )


def _build_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the output of :func:`find_near_duplicates` plus each row's ``text_hash`` and ``component``."""

    def compute_groups() -> DataFrame:
        sketches = materialize(_compute_sketches(docs, minhash))
        non_empty = sketches.where("n_shingles > 0")
        min_ids = F.min("node").alias("node"), F.min("doc_id").alias("first_id")
        nodes = materialize(non_empty.groupBy("set_digest").agg(*min_ids))
        nodes = materialize(
            nodes.join(
                _assign_components(
                    non_empty.join(nodes, "node", "left_semi"), docs, minhash
                ),
                "node",
            )
        )
        component_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labels = join_lookup(nodes, component_ids, "component").select(
            "set_digest", "component", "component_id"
        )
        empty = sketches.where("n_shingles = 0").withColumn(
            "component_id", F.col("doc_id")
        )
        labeled_docs = join_lookup(non_empty, labels, "set_digest").unionByName(
            empty, allowMissingColumns=True
        )
        is_retained = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return labeled_docs.select(
            "doc_id",
            "n_shingles",
            "component_id",
            is_retained,
            "text_hash",
            "component",
        )

    with transient_shuffles(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, compute_groups)


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the row's connected component of similar texts; rows with that
    id are kept. Texts that are null or have no words match nothing. Duplicate rows get the same result,
    and sharing an id does not connect rows. ``component_id`` is null only if all ids in the group are null.
    """
    return _build_duplicate_groups(docs, minhash).drop("text_hash", "component")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return exactly one full row per group, chosen from those :func:`find_near_duplicates` flags as ``kept``.

    Texts without words form their own groups, so each is retained once per id.
    """
    retained = _build_duplicate_groups(docs, minhash).where("kept")
    row_counts = retained.groupBy("doc_id", "text_hash", "component").count()
    # Retained rows in a group share an id; if their texts differ, the text hash breaks the tie.
    group_key = F.coalesce("component", "text_hash").alias("group")
    survivors = last_per_key(
        row_counts.select("doc_id", group_key, "text_hash", "count"),
        ["doc_id", "group"],
        ["text_hash"],
    )
    survivors = materialize(survivors.drop("group"))
    match_col = unique_column_name(docs, "choice")

    def select_docs(keys: DataFrame) -> DataFrame:
        return join_doc_results(
            docs, keys, lambda doc_result: {match_col: doc_result}
        ).where(F.col(match_col).isNotNull())

    # Only rows that occur more than once need the extra shuffle for dropDuplicates.
    duplicate_keys = survivors.where("count > 1")
    unique_docs = select_docs(survivors.where("count = 1"))
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(select_docs(duplicate_keys).dropDuplicates([match_col]))
    ).drop(match_col)
