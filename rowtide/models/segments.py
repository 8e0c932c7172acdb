"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.folders import Folder, Versions
from rowtide.core.runtime import run_concurrently
from rowtide.core.scratch import materialize
from rowtide.functions.times import DAY_MS

FEATURES = ("recency", "frequency", "value")
# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def _standardize_features(buyers: DataFrame) -> DataFrame:
    """Add ``idle_ms`` and the log-transformed RFM features, scaled to zero mean and unit variance."""
    latest_ms = buyers.agg(F.max("last_ms")).first()[0]
    with_idle_ms = buyers.withColumn(
        "idle_ms", F.lit(latest_ms).cast("bigint") - F.col("last_ms")
    )
    rfm_values = [
        F.col("idle_ms") / DAY_MS,
        F.col("orders"),
        F.greatest("revenue", F.lit(0)),
    ]
    unscaled = with_idle_ms.withColumns(
        {name: F.log1p(value) for name, value in zip(FEATURES, rfm_values)}
    )
    stats = unscaled.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.max(name) > F.min(name))
            for name in FEATURES
        ]
    )
    return unscaled.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(FEATURES, stats.first())
        }
    )


def segment(
    buyer_totals: DataFrame, centroid_folder: Folder, num_segments: int = 5
) -> DataFrame:
    """Add ``idle_ms`` and a k-means ``segment`` to each buyer, and save the cluster centroids and sizes."""
    buyers = _standardize_features(materialize(buyer_totals)).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    # If all features are constant there is nothing to fit, and Spark's k-means fails on a single centroid.
    if buyers.where(" OR ".join(f"{name} <> 0" for name in FEATURES)).isEmpty():
        clustered = buyers.withColumn("segment", F.lit(0))
    else:
        estimators = [
            KMeans(
                k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
            )
            for seed in SEEDS
        ]
        models = run_concurrently(
            buyers.sparkSession,
            [partial(estimator.fit, buyers) for estimator in estimators],
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            buyers
        )
    feature_means = [F.avg(name).alias(name) for name in FEATURES]
    centroids = clustered.groupBy("segment").agg(
        F.count("*").alias("buyers"), *feature_means
    )
    with Versions(centroid_folder, "fit").next().staged() as staging_folder:
        centroids.write.parquet(staging_folder.path)
    return clustered.drop("features", *FEATURES)
