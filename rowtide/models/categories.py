"""Predict a product's category from other products that share its brand or words in its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import join_lookup
from rowtide.core.scratch import materialize


def _extract_features(products: DataFrame) -> DataFrame:
    """Return one row per product and feature: each name word, the brand, and an empty fallback shared by all."""
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"\p{L}+"), 0)
    extra_features = F.array(
        F.concat(F.lit("brand:"), F.lower(F.trim("brand"))), F.lit("")
    )
    return products.select(
        "id", "category", F.explode(F.array_union(words, extra_features)).alias("clue")
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Return a leave-one-out ``predicted_category`` for each product, ignoring its own label.

    The model is a decision list (Yarowsky, 1994): each feature votes for its most frequent label, and
    a product takes the vote with the highest confidence. Excluding the product from a feature's counts can
    only promote the runner-up, so keeping the top two labels per feature makes leave-one-out exact.
    """
    features = _extract_features(
        materialize(products.select("id", "name", "brand", "category"))
    )
    counts = materialize(
        features.where("category <> ''")
        .groupBy("clue", F.col("category").alias("label"))
        .count()
    )
    count_and_label = F.struct("count", "label")
    top_labels = counts.groupBy("clue").agg(
        F.max(count_and_label).alias("first"), F.sum("count").alias("seen")
    )
    rules = (
        join_lookup(counts, top_labels, "clue")
        .groupBy("clue", "first", "seen")
        .agg(
            F.max(
                F.when(F.col("label") != F.col("first.label"), count_and_label)
            ).alias("second")
        )
    )

    def leave_one_out(rule_col: str):
        adjusted_count = F.col(f"{rule_col}.count") - (
            F.col(f"{rule_col}.label") == F.col("category")
        ).cast("int")
        return F.when(
            adjusted_count > 0,
            F.struct(adjusted_count.alias("count"), F.col(f"{rule_col}.label")),
        )

    votes = join_lookup(features, rules, "clue").withColumn(
        "vote", F.greatest(leave_one_out("first"), leave_one_out("second"))
    )
    adjusted_total = F.col("seen") - (F.col("category") != "").cast("int")
    confidence = F.col("vote.count") / (adjusted_total + 1)
    best_vote = F.max(
        F.when(F.col("vote").isNotNull(), F.struct(confidence, "vote.label"))
    )
    return votes.groupBy("id", "category").agg(
        best_vote["label"].alias("predicted_category")
    )
