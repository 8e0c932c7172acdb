"""Inventory levels over time, derived from the product history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import is_delete
from rowtide.functions.values import AMOUNT_TYPE, parse_money
from rowtide.operators.history import daily_closing_totals, runs


def find_stockouts(product_history: DataFrame) -> DataFrame:
    """Find the periods when a product was sold out or oversold, with the minimum stock level in each."""
    stock = F.col("stock_quantity")
    return runs(
        product_history, F.when(~is_delete() & (stock <= 0), True), lowest_stock=stock
    ).selectExpr(
        "id AS product_id",
        "start.seq AS start_seq",
        "start.timestamp AS start_ms",
        "next.timestamp AS end_ms",
        "lowest_stock",
        "events",
    )


def daily_value(product_history: DataFrame) -> DataFrame:
    """Value each category's end-of-day inventory at that day's list prices, treating negative stock as zero."""
    on_hand = F.greatest("stock_quantity", F.lit(0))
    measures = {
        "sold_out": (on_hand == 0).cast("int"),
        "units": on_hand,
        "stock_value": on_hand * parse_money("price"),
    }
    daily_totals = daily_closing_totals(
        product_history, "category", measures
    ).withColumnRenamed("rows", "products")
    return daily_totals.withColumn(
        "stock_value", F.col("stock_value").cast(AMOUNT_TYPE)
    )
