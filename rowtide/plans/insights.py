"""Market basket analysis and machine learning on the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.core.scratch import materialize
from rowtide.models import cancellation, categories, demand, segments, suggestions
from rowtide.operators import baskets, metrics
from rowtide.plans.common import (
    read_current_table,
    read_events,
    midnight_ms,
    read_sales,
    get_workspace,
    get_validated_workspace,
)
from rowtide.shop import ORDER_ITEMS, PRODUCTS
from rowtide.sources.tables import write_if_absent

# Models train on data before this cutoff; later data is held out for evaluation.
TRAINING_END_MS = midnight_ms("2025-03-01")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their lift."""
    return baskets.bought_together(read_current_table(spark, data_dir, ORDER_ITEMS))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return baskets.centrality(read_current_table(spark, data_dir, ORDER_ITEMS))


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training_end_ms: int = TRAINING_END_MS,
) -> DataFrame:
    """Train and save a cancellation model if none exists, then score orders placed at or after the training cutoff."""
    order_features = materialize(
        cancellation.build_order_features(read_events(spark, data_dir))
    )
    model_path = get_workspace(spark, work_dir) / "model"
    if not model_path.exists():
        cancellation.train(order_features, training_end_ms, model_path)
    scored_df = cancellation.score(
        order_features.where(F.col("placed_ms") >= training_end_ms), model_path
    )
    return scored_df.selectExpr(
        "order_id", "placed_ms", "cancelled_ms IS NOT NULL AS cancelled", "risk"
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily units per category for ``horizon_days`` days after the last sale."""
    return demand.forecast(
        read_sales(spark, data_dir, "product_category"), horizon_days
    )


def segment_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM), and save the centroids."""
    buyer_totals = metrics.buyer_totals(read_sales(spark, data_dir, "user_id"))
    segmented_df = segments.segment(
        buyer_totals, get_workspace(spark, work_dir) / "centres"
    )
    return segmented_df.select("user_id", "idle_ms", "orders", "revenue", "segment")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training_end_ms: int = TRAINING_END_MS,
) -> DataFrame:
    """Write and return ten recommendations per buyer, based on purchases before ``training_end_ms``."""
    sales = read_sales(spark, data_dir, "user_id", "product_category")
    purchases = sales.where("user_id <> 0 AND product_id <> 0").where(
        F.col("timestamp") < training_end_ms
    )
    workspace = get_validated_workspace(
        spark, work_dir, data_dir, "cdc_events", training_end_ms=training_end_ms
    )
    return write_if_absent(suggestions.suggest(purchases), workspace / "suggestions")


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and brand, to impute missing values and detect mislabelling."""
    predictions = categories.predict_categories(
        read_current_table(spark, data_dir, PRODUCTS)
    )
    return predictions.withColumnRenamed("id", "product_id")
