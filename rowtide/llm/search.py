"""Exact top-k inner product search, using a dual-tree traversal whose top level is distributed across the cluster.

Queries and data are partitioned into cells, the balls around a shared set of centres. Each query
first searches its own cell to get a lower bound on its k-th score. It is then routed only to the other
cells whose covering radius allows that score. Within a cell, each pair of a query block and a data
block is processed in a separate task, which traverses their two cover trees together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.core.scratch import materialize_with_cleanup, materialize
from rowtide.llm.batches import make_scalar_udf
from rowtide.llm.corpus import bounded_sample, with_struct_fields
from rowtide.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    score_upper_bounds,
    select_farthest_centres,
    euclidean_distances,
)

# Centres are selected from a sample of SAMPLE_ROWS rows. They affect pruning efficiency, never the results.
MAX_CELLS, SAMPLE_ROWS = 1024, 8192


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which holds ``floor(scale * x)`` for each component of ``embedding``.

    Embeddings that are null or contain a null, infinite or NaN component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _pad_vectors(*dfs: DataFrame) -> list[DataFrame]:
    """Deduplicate vectors by id and zero-pad them to the same length."""
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    vector = F.max(F.col("vector").cast("array<bigint>")).alias("vector")
    ids = F.col("vec_id").cast("bigint").alias("vec_id")
    dfs = [materialize(df.where(is_valid).groupBy(ids).agg(vector)) for df in dfs]
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_dim, max_squared_norm = (
        dfs[0].union(dfs[1]).agg(F.max(F.size("vector")), F.max(squared_norm)).first()
    )
    if (max_squared_norm or 0) >= 2.0**62:
        raise ValueError(
            "the vectors are so long that their inner products may not fit into 64 bits"
        )
    padding = F.array_repeat(F.expr("0L"), (max_dim or 1) - F.size("vector"))
    return [df.withColumn("vector", F.concat("vector", padding)) for df in dfs]


def _search_cells(
    routed_queries: DataFrame, data: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Find each query's top ``k`` matches in every data block of the cell it was routed to."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias(output_col)
        )

    # One row per cell, so at most MAX_CELLS.
    block_counts = materialize(
        count_blocks(routed_queries, "query_block").join(
            count_blocks(data, "data_block"), "cell"
        )
    )

    def group_by_tile(df: DataFrame, hashed_col: str, replicated_col: str):
        block_cols = {
            hashed_col: F.pmod(F.xxhash64("vec_id"), F.col(hashed_col)),
            replicated_col: F.explode(
                F.sequence(F.expr("0L"), F.col(replicated_col) - 1)
            ),
        }
        return (
            df.join(F.broadcast(block_counts), "cell")
            .withColumns(block_cols)
            .groupBy("cell", "query_block", "data_block")
        )

    def search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
        matches = [np.empty(0, np.int64)] * 3
        if len(queries) and len(points):
            query_arrays = (
                queries["vec_id"].to_numpy(),
                _to_matrix(queries["vector"]),
                queries["floor"].to_numpy(),
            )
            matches = DualTreeSearch(
                *query_arrays,
                points["vec_id"].to_numpy(),
                _to_matrix(points["vector"]),
                k,
            ).run()
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    tiles = group_by_tile(routed_queries, "query_block", "data_block").cogroup(
        group_by_tile(data, "data_block", "query_block")
    )
    return tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search(queries: DataFrame, data: DataFrame, k: int, block_rows: int) -> DataFrame:
    spark = data.sparkSession
    queries, data = _pad_vectors(queries, data)
    sample = bounded_sample(data, "vec_id", SAMPLE_ROWS).toArrow()
    if not len(sample):
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    points = _to_matrix(sample["vector"]).astype(float)
    n_cells = min(MAX_CELLS, 1 + math.ceil(data.count() / block_rows))
    centres = spark.sparkContext.broadcast(
        points[select_farthest_centres(points, 0, 0, n_cells)[0]]
    )

    def find_nearest_cell(vector: list[int]) -> tuple[int, float]:
        distances = euclidean_distances(centres.value, np.array(vector, float))
        return int(distances.argmin()), float(distances.min())

    nearest_cell_udf = make_scalar_udf(
        spark, find_nearest_cell, "cell int, distance double"
    )
    queries, data = (
        materialize(with_struct_fields(df, nearest_cell_udf("vector")))
        for df in (queries, data)
    )
    radius_by_cell = dict(data.groupBy("cell").max("distance").collect())
    radii = np.array(
        [radius_by_cell.get(cell, 0.0) for cell in range(len(centres.value))]
    )
    centre_norms = np.linalg.norm(centres.value, axis=1)

    def find_candidate_cells(
        vector: list[int], own_cell: int, min_score: int
    ) -> list[int]:
        candidates = np.flatnonzero(
            score_upper_bounds(
                np.array(vector, float), 0, centres.value, radii, centre_norms
            )
            >= min_score
        )
        return candidates[candidates != own_cell].tolist()

    own_cell_matches = materialize(
        _select_top_matches(
            _search_cells(
                queries.withColumn("floor", F.lit(NO_SCORE)), data, k, block_rows
            ),
            k,
        )
    )
    min_scores = own_cell_matches.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    with_min_score = queries.join(min_scores, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(NO_SCORE))
    )
    routed = with_min_score.withColumn(
        "cell",
        make_scalar_udf(spark, find_candidate_cells, "array<int>")(
            "vector", "cell", "floor"
        ),
    )
    other_cell_matches = _search_cells(
        materialize(routed).withColumn("cell", F.explode("cell")), data, k, block_rows
    )
    return _select_top_matches(
        own_cell_matches.drop("rank").unionByName(other_cell_matches), k
    )


def top_k(
    queries: DataFrame, data: DataFrame, k: int = 20, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, ties
    go to the smaller id, and a query with fewer than ``k`` candidates returns them all. Each task holds
    about ``block_rows`` vectors from each input, even when many vectors are identical or close.

    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded.
    Rows that share an id are deduplicated, keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return materialize_with_cleanup(
        data.sparkSession, lambda: _search(queries, data, k, block_rows)
    )
