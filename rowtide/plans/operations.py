"""Order lifecycle and inventory metrics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import inventory, orders
from rowtide.plans.common import read_history
from rowtide.shop import ORDERS, PRODUCTS


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by the week of the first order."""
    return orders.compute_weekly_cohorts(
        orders.get_first_inserts(read_history(spark, data_dir, ORDERS), ["user_id"])
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations for each order status transition."""
    return orders.summarize_status_transitions(read_history(spark, data_dir, ORDERS))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day order count and total amount per status."""
    return orders.compute_daily_backlog(read_history(spark, data_dir, ORDERS))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each product was out of stock or oversold."""
    return inventory.find_stockouts(read_history(spark, data_dir, PRODUCTS))


def daily_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day inventory per category, valued at that day's list prices."""
    return inventory.daily_value(read_history(spark, data_dir, PRODUCTS))
