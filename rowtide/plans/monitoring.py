"""Lag, freshness and delivery quality monitoring for the CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import monitoring
from rowtide.plans.common import read_events
from rowtide.sources.inputs import Inputs


def log_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestor's WAL lag at 15-second intervals, as message count, bytes and oldest message age."""
    return monitoring.log_lag(Inputs(spark, data_dir).read("wal_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and topic partition, in records, bytes and milliseconds."""
    inputs = Inputs(spark, data_dir)
    return monitoring.consumer_lag(
        inputs.read("topic_records"), inputs.read("consumer_commits")
    )


def find_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change events that were replayed with a new sequence number and timestamp."""
    return monitoring.replayed_events(read_events(spark, data_dir))


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and out-of-order deliveries per table and day."""
    return monitoring.delivery_quality(read_events(spark, data_dir))


def unrouted_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event volume for published source tables that the warehouse does not model."""
    return monitoring.unrouted_traffic(read_events(spark, data_dir))


def approx_freshness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of capture and delivery latency."""
    return monitoring.freshness(
        read_events(spark, data_dir), Inputs(spark, data_dir).read("wal_messages")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys estimated to account for at least 0.1% of the feed."""
    return monitoring.find_hot_keys(read_events(spark, data_dir))
