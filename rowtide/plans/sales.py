"""The gold sales table and dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs import views
from rowtide.jobs.sketch_table import SketchTable
from rowtide.operators import bronze, gold, metrics, silver
from rowtide.operators.bronze import DeleteMode
from rowtide.plans.common import (
    read_current_table,
    read_events,
    read_histories,
    read_history,
    midnight_ms,
    read_sales,
    get_workspace,
)
from rowtide.shop import ORDER_ITEMS, PRODUCTS, USERS

REPORT_MS = midnight_ms("2025-03-01")


def gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current order items joined to their current order, buyer and product, and register a temp view."""
    sales = read_sales(spark, data_dir)
    sales.createOrReplaceTempView(views.SALES_NAME)
    return sales


def gold_sales_ignoring_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table without applying deletes, for comparison during a migration."""
    return gold.sales(
        bronze.histories(read_events(spark, data_dir), DeleteMode.IGNORED),
        apply_deletes=False,
    )


def sales_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with its product's name, category, brand and list price as of the time of sale."""
    return gold.sales_at_sale_time(
        read_history(spark, data_dir, ORDER_ITEMS),
        read_history(spark, data_dir, PRODUCTS),
    )


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, distinct orders and units sold."""
    return metrics.sales_by(read_current_table(spark, data_dir, ORDER_ITEMS))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per product category."""
    return metrics.sales_by(
        read_sales(spark, data_dir, "product_category"), "product_category"
    )


def sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per product brand."""
    return metrics.sales_by(
        read_sales(spark, data_dir, "product_brand"), "product_brand"
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total and line count from its current items."""
    return metrics.order_totals(read_current_table(spark, data_dir, ORDER_ITEMS))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for every combination of category, brand and status filters."""
    return metrics.sales_cube(
        read_sales(spark, data_dir, "user_id", *metrics.CUBE_LEVELS.values())
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category, with rolling seven-day and cumulative revenue."""
    return metrics.daily_trend(read_sales(spark, data_dir, "product_category"))


def top_products_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category."""
    products = silver.current(
        read_history(spark, data_dir, PRODUCTS), ["name", "category"]
    )
    return metrics.top_products(
        read_current_table(spark, data_dir, ORDER_ITEMS), products, top_n
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by revenue, with their order count, units and first and last activity timestamps."""
    ranked_df = metrics.rank_by_revenue(
        metrics.buyer_totals(read_sales(spark, data_dir, "user_id"))
    )
    enriched_df = gold.enrich(
        ranked_df,
        USERS,
        silver.current(read_history(spark, data_dir, USERS), ["full_name"]),
    )
    return enriched_df.select("user_id", "user_full_name", *ranked_df.columns[1:])


def sales_restatement(
    spark: SparkSession, data_dir: str, report_ms: int = REPORT_MS
) -> DataFrame:
    """Show how late-arriving events, updates and deletes have changed the daily metrics reported at ``report_ms``."""
    events_as_of_report = read_events(spark, data_dir).where(
        F.col("stored_ms") < report_ms
    )
    reported_items = silver.current(
        bronze.history(events_as_of_report, ORDER_ITEMS, DeleteMode.KEY_ONLY),
        ["quantity", "unit_price"],
    )
    current_items = silver.current(
        read_history(spark, data_dir, ORDER_ITEMS), ["quantity", "unit_price"]
    )
    return metrics.restatement(reported_items, current_items, report_ms)


def enrichment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales rows enriched at ingestion time with those joined at query time."""
    return gold.enrichment_drift(read_histories(spark, data_dir))


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily sketches per category, and estimate distinct orders and buyers per month and overall from them.

    A rerun in the same ``work_dir`` rewrites only the sketches whose sales lines changed.
    """
    sketch_table = SketchTable(get_workspace(spark, work_dir) / "daily_sketches")
    sketch_table.refresh(read_sales(spark, data_dir, "user_id", "product_category"))
    return metrics.estimate_periods(
        sketch_table.read(), F.date_format("sales_day", "yyyy-MM"), F.lit("all")
    )
