"""Predict the cancellation risk of new orders."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.folders import Folder
from rowtide.functions.times import HOUR_MS, period_number
from rowtide.functions.values import parse_money
from rowtide.operators import bronze
from rowtide.operators.orders import get_first_inserts
from rowtide.shop import ORDERS


def build_order_features(events: DataFrame) -> DataFrame:
    """Return each placed order with its features and ``cancelled_ms``, the time it was first seen cancelled.

    Features come only from the order's INSERT event, so later data cannot leak into the risk score.
    """
    after_images = bronze.history(events, ORDERS, bronze.DeleteMode.IGNORED)
    cancellations = (
        after_images.where("status = 'CANCELLED'")
        .groupBy("id")
        .agg(F.min("timestamp").alias("cancelled_ms"))
    )
    return (
        get_first_inserts(after_images, ORDERS.history)
        .join(cancellations, "id", "left")
        .select(
            F.col("id").alias("order_id"),
            F.col("timestamp").alias("placed_ms"),
            "cancelled_ms",
            "status",
            F.log1p(F.greatest(parse_money("total_amount"), F.lit(0))).alias("size"),
            F.pmod(period_number("timestamp", 6 * HOUR_MS), F.lit(4))
            .cast("string")
            .alias("time_of_day"),
            (F.col("user_id") == 0).alias("is_guest"),
        )
    )


def train(orders: DataFrame, cutoff_ms: int, folder: Folder) -> None:
    """Fit and save a logistic regression, using only the orders and labels known before ``cutoff_ms``.

    Saves an empty pipeline if there are no orders before the cutoff.
    """
    label = F.coalesce(F.col("cancelled_ms") < cutoff_ms, F.lit(False)).cast("double")
    training_df = orders.where(F.col("placed_ms") < cutoff_ms).withColumn(
        "label", label
    )
    stages = [
        FeatureHasher(
            inputCols=["size", "status", "time_of_day", "is_guest"],
            outputCol="features",
            numFeatures=1024,
        ),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4),
    ]
    model = Pipeline(stages=[] if training_df.isEmpty() else stages).fit(training_df)
    with folder.staged() as staging_folder:
        model.save(staging_folder.path)


def score(orders: DataFrame, folder: Folder) -> DataFrame:
    """Add a ``risk`` column using the saved model. An empty pipeline scores every order as 0.5."""
    model = PipelineModel.load(folder.path)
    risk = vector_to_array(F.col("probability"))[1] if model.stages else F.lit(0.5)
    return model.transform(orders).select(*orders.columns, risk.alias("risk"))
