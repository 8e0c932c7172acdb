"""Market basket analysis: product co-occurrence and centrality.

A basket is the set of products in one order. Most are small, but one may contain the whole catalogue,
so the pairs in a product's largest basket are never enumerated: that basket's contribution is computed
by lookup or aggregation instead. No basket is skipped or truncated.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import (
    broadcast_if_small,
    join_lookup,
    get_shuffle_partitions,
    union_by_name,
)
from rowtide.core.scratch import iterate_materialized, materialize

SMALL_BASKET = 64
DAMPING = 0.85


def _get_basket_members(items: DataFrame) -> DataFrame:
    """Return one row per basket and product, with the basket's ``size``. An id of 0 is treated as null."""
    members = (
        items.where("order_id <> 0 AND product_id <> 0")
        .select("order_id", "product_id")
        .distinct()
    )
    sizes = members.groupBy("order_id").agg(F.count("*").alias("size"))
    return materialize(join_lookup(members, sizes, "order_id", "inner"))


def _compute_product_stats(members: DataFrame) -> DataFrame:
    """Return each product's number of ``baskets``, ``largest`` basket and weighted degree (``strength``)."""
    return materialize(
        members.groupBy("product_id").agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "order_id")).alias("largest"),
            F.sum(F.col("size") - 1).alias("strength"),
        )
    )


def _exclude_largest_basket(members: DataFrame, products: DataFrame) -> DataFrame:
    """Drop single-product baskets and remove each product from its largest basket."""
    joined = join_lookup(
        members.where("size > 1"),
        products.select("product_id", "largest"),
        "product_id",
        "inner",
    )
    return joined.where("order_id <> largest.order_id").drop("largest")


def _join_cooccurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return (``order_id``, ``product_a``, ``product_b``) for left and right members that share a basket.

    Large baskets use a salted join to avoid skew: they are split into buckets of about ``SMALL_BASKET``
    left members, spread across tasks. A basket with no left members gets no buckets and costs nothing.
    """
    a = left.withColumnRenamed("product_id", "product_a")
    b = right.withColumnRenamed("product_id", "product_b")
    is_large = F.col("size") > SMALL_BASKET
    num_partitions = get_shuffle_partitions(left)
    salt_counts = (
        a.where(is_large)
        .groupBy("order_id")
        .agg(F.ceil(F.count("*") / SMALL_BASKET).alias("tiles"))
    )
    large_a, large_b = (
        join_lookup(side.where(is_large), salt_counts, "order_id", "inner")
        for side in (a, b)
    )
    salted_a = large_a.withColumn("tile", F.pmod(F.xxhash64("product_a"), "tiles"))
    replicated_b = large_b.repartition(num_partitions).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    # The join output is far larger than its input, so prevent partition coalescing and broadcast joins.
    large_pairs = salted_a.repartition(num_partitions, "order_id", "tile").join(
        replicated_b.hint("merge"), ["order_id", "tile"]
    )
    small_pairs = a.where(~is_large).join(b.where(~is_large), "order_id")
    return union_by_name(
        df.select("order_id", "product_a", "product_b")
        for df in (small_pairs, large_pairs)
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Return product pairs that share at least two baskets, with their lift.

    Of the baskets that a pair shares, only one can be the largest of either product. Candidates
    are therefore generated from the other baskets (prefix filtering), and a single lookup per candidate
    adds the one that may be missing: the smaller of the two products' largest baskets.
    """
    members = _get_basket_members(items)
    products = _compute_product_stats(members)
    prefixes = _exclude_largest_basket(members, products)
    pairs = (
        _join_cooccurrences(prefixes, prefixes)
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .count()
    )
    for side in "ab":
        renames = {
            "product_id": f"product_{side}",
            "baskets": f"orders_{side}",
            "largest": f"top_{side}",
        }
        side_stats = products.select(*renames).withColumnsRenamed(renames)
        pairs = join_lookup(pairs, side_stats, f"product_{side}")
    probes = pairs.selectExpr(
        "*",
        "least(top_a, top_b).order_id AS order_id",
        "if(top_a <= top_b, product_b, product_a) AS product_id",
    )
    support_count = F.col("count") + F.col("size").isNotNull().cast("int")
    pair_counts = probes.join(members, ["order_id", "product_id"], "left").withColumn(
        "orders_both", support_count
    )
    num_baskets = members.select("order_id").distinct().count()
    lift = (
        F.col("orders_both").cast("double")
        * num_baskets
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pair_counts.where("orders_both >= 2").select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def _group_by_basket_set(large_baskets: DataFrame) -> DataFrame:
    """Group products by identical basket sets, giving each its representative (``leader``) and group size (``twins``).

    Basket sets are compared by a 128-bit digest to avoid collecting them.
    """
    hashes = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "order_id"))
        for seed in (1, 2)
    }
    digests = large_baskets.groupBy("product_id").agg(
        *[expr.alias(name) for name, expr in hashes.items()]
    )
    groups = digests.groupBy(*hashes).agg(
        F.min("product_id").alias("leader"), F.count("*").alias("twins")
    )
    return materialize(
        join_lookup(digests, groups, list(hashes)).select(
            "product_id", "leader", "twins"
        )
    )


def _count_neighbours(edges: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Count each product's distinct neighbours from distinct small-basket ``edges`` and large-basket members.

    Products in the same set of large baskets share their neighbours there, so these are counted once
    per group representative: the rest of its largest basket, plus the groups it co-occurs with only in
    other large baskets. Small-basket edges add the neighbours not yet counted.
    """
    groups = _group_by_basket_set(large_baskets)
    rep_members = join_lookup(
        large_baskets,
        groups.where("product_id = leader").select("product_id"),
        "product_id",
        "left_semi",
    )
    rep_stats = _compute_product_stats(rep_members)
    largest_baskets = rep_stats.selectExpr("product_id AS leader", "largest.order_id")
    members_b = rep_members.selectExpr("order_id", "product_id AS leader_b")

    def drop_largest_basket_pairs(pairs: DataFrame) -> DataFrame:
        return (
            join_lookup(pairs, largest_baskets, "leader")
            .join(members_b, ["order_id", "leader_b"], "left_anti")
            .drop("order_id")
        )

    rep_pairs = (
        _join_cooccurrences(
            _exclude_largest_basket(rep_members, rep_stats), rep_members
        )
        .drop("order_id")
        .toDF("leader", "leader_b")
    )
    remaining_pairs = materialize(drop_largest_basket_pairs(rep_pairs.distinct()))
    partial_counts = [
        rep_stats.selectExpr("product_id AS leader", "largest.size - 1 AS partners"),
        join_lookup(
            remaining_pairs,
            groups.selectExpr("product_id AS leader_b", "twins AS partners"),
            "leader_b",
        ),
    ]
    large_counts = join_lookup(
        groups,
        union_by_name(partial_counts)
        .groupBy("leader")
        .agg(F.sum("partners").alias("partners")),
        "leader",
    )

    for product_col, rep_col in (("product_id", "leader"), ("product_b", "leader_b")):
        edges = join_lookup(
            edges, groups.drop("twins").toDF(product_col, rep_col), product_col
        )
        edges = edges.withColumn(rep_col, F.coalesce(rep_col, product_col))
    uncounted_edges = drop_largest_basket_pairs(edges).join(
        remaining_pairs, ["leader", "leader_b"], "left_anti"
    )
    all_counts = union_by_name(
        [large_counts, uncounted_edges.withColumn("partners", F.lit(1))]
    )
    return all_counts.groupBy("product_id").agg(F.sum("partners").alias("neighbours"))


def centrality(items: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over products, with edges weighted by the number of shared baskets.

    Small baskets are aggregated into weighted edges once. A large basket acts as a hub instead: its
    members' contributions are summed, and each member receives the total minus its own contribution.
    """
    members = _get_basket_members(items)
    products = _compute_product_stats(members).where("strength > 0")
    num_products = max(products.count(), 1)
    small = members.where(F.col("size").between(2, SMALL_BASKET))
    large = members.where(F.col("size") > SMALL_BASKET)
    strengths = products.select("product_id", "strength")

    weights = (
        _join_cooccurrences(small, small)
        .where("product_a <> product_b")
        .groupBy("product_a", "product_b")
        .count()
    )
    edges = join_lookup(
        weights.withColumnRenamed("product_a", "product_id"), strengths, "product_id"
    )
    edges = materialize(
        edges.selectExpr("product_id", "product_b", "count / strength AS part")
    )
    hub_edges = (
        None
        if large.isEmpty()
        else materialize(join_lookup(large, strengths, "product_id"))
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        scores = broadcast_if_small(scores, num_products)
        contribs = [
            edges.join(scores, "product_id").selectExpr(
                "product_b AS product_id", "score * part AS paid"
            )
        ]
        if hub_edges is not None:
            shares = hub_edges.join(scores, "product_id").withColumn(
                "share", F.col("score") / F.col("strength")
            )
            hub_totals = shares.groupBy("order_id").agg(F.sum("share").alias("pot"))
            contribs.append(
                join_lookup(shares, hub_totals, "order_id").selectExpr(
                    "product_id", "pot - share AS paid"
                )
            )
        score = (1 - DAMPING) / num_products + DAMPING * F.sum("paid")
        return union_by_name(contribs).groupBy("product_id").agg(score.alias("score"))

    initial_scores = products.select(
        "product_id", F.lit(1 / num_products).alias("score")
    )
    return _count_neighbours(edges, large).join(
        next(
            islice(
                iterate_materialized(initial_scores, update_scores), iterations, None
            )
        ),
        "product_id",
    )
