"""Product recommendations based on popularity, weighted by each buyer's category affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.core.frames import (
    broadcast_if_small,
    explode_range,
    join_lookup,
    union_by_name,
)
from rowtide.core.scratch import materialize
from rowtide.core.timeline import Timeline, running_count

# Smoothing prior: the weight, in purchases, of the global category distribution against a buyer's own.
PRIOR_PURCHASES = 2.0


def _compute_popularity(user_products: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count and weight (``telling``), which is low if nearly everyone buys it."""
    num_buyers = user_products.select("user_id").distinct().count()
    weight = (1 - F.count("*") / (num_buyers + 1)) ** 2
    return user_products.groupBy("product_id", "shelf").agg(
        F.count("*").alias("buyers"), weight.alias("telling")
    )


def _compute_category_affinity(
    user_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the product count (``owned``) and affinity (``liking``) per buyer and category.

    Affinity is the total weight of the purchased products divided by the category's global share.
    """
    total_weight = F.sum(F.col("buyers") * F.col("telling"))
    shares = products.groupBy("shelf").agg(
        (total_weight / products.agg(total_weight).scalar()).alias("usual_share")
    )
    weighted = join_lookup(
        user_products, products.select("product_id", "telling"), "product_id"
    )
    totals = weighted.groupBy("user_id", "shelf").agg(
        F.count("*").alias("owned"), F.sum("telling").alias("evidence")
    )
    return join_lookup(totals, shares, "shelf").withColumn(
        "liking", F.col("evidence") / F.col("usual_share")
    )


def _generate_candidates(
    products: DataFrame, affinities: DataFrame, top_n: int
) -> DataFrame:
    """Return the most popular products overall and in each buyer's categories.

    Selects enough candidates to leave ``top_n`` after excluding the buyer's own purchases.
    """
    # The global ranking has the key '', and each category ranking has the key ':<category>'.
    global_key = F.lit("")
    category_key = F.concat(F.lit(":"), "shelf")
    entries = products.withColumns(
        {
            "chart": F.explode(F.array(global_key, category_key)),
            "fewer": -F.col("buyers"),
        }
    )
    rankings = (
        Timeline(entries, ["chart"], ["fewer", "product_id"])
        .add(rank=running_count())
        .rows
    )
    purchase_counts = union_by_name(
        [
            affinities.select("user_id", category_key.alias("chart"), "owned"),
            affinities.groupBy("user_id").agg(
                global_key.alias("chart"), F.sum("owned").alias("owned")
            ),
        ]
    )
    ranks = explode_range(
        purchase_counts, F.lit(1).cast("bigint"), F.col("owned") + top_n, "rank"
    )
    candidates = join_lookup(
        ranks,
        broadcast_if_small(rankings, 2 * products.count()),
        ["chart", "rank"],
        "inner",
    )
    return candidates.select("user_id", "product_id", "shelf", "buyers").distinct()


def suggest(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend the ``top_n`` products each buyer has not purchased, from (user, product, category) rows.

    A product's score is its number of buyers times the buyer's smoothed affinity for its category.
    The ranking within a category is the same for every buyer, so the top results are always among
    the most popular products overall or in the buyer's own categories. Scoring only those candidates
    gives the same result as scoring every buyer-product pair.
    """
    category = F.lower(F.trim("product_category")).alias("shelf")
    purchased = materialize(
        purchases.select("user_id", "product_id", category).distinct()
    )
    products = materialize(_compute_popularity(purchased))
    affinities = materialize(_compute_category_affinity(purchased, products))
    candidates = _generate_candidates(products, affinities, top_n).join(
        purchased, ["user_id", "product_id"], "left_anti"
    )
    with_affinity = join_lookup(
        candidates,
        affinities.select("user_id", "shelf", "liking"),
        ["user_id", "shelf"],
    )
    score = F.col("buyers") * (PRIOR_PURCHASES + F.coalesce("liking", F.lit(0.0)))
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(score.desc(), "product_id")
    )
    return with_affinity.select("user_id", rank.alias("place"), "product_id").where(
        F.col("place") <= top_n
    )
