"""Dashboard metrics over the sales table. All order statuses are included, and monetary amounts are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.core.frames import join_lookup
from rowtide.core.scratch import materialize
from rowtide.core.timeline import Timeline, running_sum
from rowtide.functions.times import utc_date
from rowtide.functions.values import AMOUNT_TYPE, parse_money, total, total_amount
from rowtide.operators import gold
from rowtide.shop import PRODUCTS

CUBE_LEVELS = {
    "category": "product_category",
    "brand": "product_brand",
    "status": "order_status",
}
# 2**15 HyperLogLog registers: at most 32 kB per sketch, with a standard error under 0.6%.
SKETCH_BITS = 15


def line_total() -> Column:
    return F.col("quantity") * parse_money("unit_price")


def revenue() -> Column:
    """Sum quantity times unit price across order items."""
    return total_amount(line_total()).alias("revenue")


def orders() -> Column:
    """Count distinct orders. The counts are non-additive, since an order may appear in several groups."""
    return F.count_distinct("order_id").alias("orders")


def units() -> Column:
    return total("quantity").alias("units")


def _buyer_id() -> Column:
    """Return the buyer's user id, or null for guests and unknown orders."""
    return F.nullif(F.col("user_id"), F.lit(0))


def sales_by(sales: DataFrame, *dimensions: str) -> DataFrame:
    """Revenue, orders and units per value of the dimensions; without any, one row of totals."""
    return sales.groupBy(*dimensions).agg(revenue(), orders(), units())


def order_totals(items: DataFrame) -> DataFrame:
    """Compute each order's exact total and its number of line items (not units)."""
    return items.groupBy("order_id").agg(
        revenue().alias("lines_total"), F.count("*").alias("items_count")
    )


def dashboard(sales: DataFrame) -> DataFrame:
    """Compute overall, per-category and per-brand metrics in a single pass over sales."""
    category = F.col("product_category")
    brand = F.col("product_brand")
    level = (
        F.when(F.grouping(category) == 0, "category")
        .when(F.grouping(brand) == 0, "brand")
        .otherwise("total")
    )
    aggregated = sales.groupingSets([[], [category], [brand]], category, brand).agg(
        level.alias("level"), revenue(), orders(), units()
    )
    member = F.coalesce(category, brand, F.lit("")).alias("member")
    metrics = aggregated.select("level", member, "revenue", "orders", "units")
    # Grouping sets return no grand total row for empty input, so union in a row of zeros.
    zero_totals = sales.sparkSession.sql("SELECT 'total', '', 0, 0, 0")
    return (
        metrics.union(zero_totals)
        .groupBy("level", "member")
        .agg(
            total_amount("revenue").alias("revenue"),
            total("orders").alias("orders"),
            total("units").alias("units"),
        )
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Compute metrics for every combination of category, brand and status filters.

    Distinct counts cannot be rolled up from a finer grain, and a plain cube would expand every row 24
    times to compute them. An order has one buyer and one status, so this aggregates by order, then by
    buyer, then by combination, expanding each dimension only at the stage that needs it.
    """

    def add_rollup_rows(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, F.explode(F.array(column, F.lit(None))))

    dimensions = list(CUBE_LEVELS.values())
    items = add_rollup_rows(
        add_rollup_rows(sales.withColumn("revenue", line_total()), "product_category"),
        "product_brand",
    )
    sums = [F.sum(name).alias(name) for name in ("revenue", "quantity")]
    per_order = items.groupBy(*dimensions, "user_id", "order_id").agg(*sums)
    by_status = add_rollup_rows(per_order, "order_status")
    per_buyer = by_status.groupBy(*dimensions, "user_id").agg(
        F.count("*").alias("orders"), *sums
    )
    cube = per_buyer.groupBy(*dimensions).agg(
        total_amount("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.count(_buyer_id()).alias("buyers"),
        units(),
    )
    level = F.concat_ws(
        ",",
        *[
            F.when(F.col(column).isNotNull(), label)
            for label, column in CUBE_LEVELS.items()
        ],
    )
    return cube.select(
        F.when(level == "", "total").otherwise(level).alias("level"), "*"
    ).fillna("", dimensions)


def daily_trend(sales: DataFrame) -> DataFrame:
    """Aggregate to one row per category and day, then add rolling 7-day and cumulative revenue."""
    daily = sales_by(
        sales.withColumn("sales_day", utc_date("timestamp")),
        "product_category",
        "sales_day",
    )
    by_day = Window.partitionBy("product_category").orderBy(F.unix_date("sales_day"))
    windows = {
        "revenue_7d": by_day.rangeBetween(-6, 0),
        "revenue_to_date": by_day.rangeBetween(Window.unboundedPreceding, 0),
    }
    return daily.withColumns(
        {
            name: F.sum("revenue").over(window).cast(AMOUNT_TYPE)
            for name, window in windows.items()
        }
    )


def top_products(items: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's ``top_n`` products by revenue, along with the category's total revenue.

    Items are aggregated per product before the product join, and Spark applies the top-N limit within
    each task before the final ranking per category.
    """
    product_sales = gold.enrich(
        items.groupBy("product_id").agg(revenue(), units()), PRODUCTS, products
    )
    product_sales = materialize(product_sales)
    rank_window = Window.partitionBy("product_category").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_ranked = product_sales.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= top_n)
    category_totals = product_sales.groupBy("product_category").agg(
        total_amount("revenue").alias("category_revenue")
    )
    return top_ranked.join(category_totals, "product_category").select(
        "product_category",
        "place",
        "product_id",
        "product_name",
        "revenue",
        "units",
        "category_revenue",
    )


def buyer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and first and last activity times for each known buyer."""
    activity = [
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
    ]
    return (
        sales.where("user_id <> 0")
        .groupBy("user_id")
        .agg(orders(), units(), revenue(), *activity)
    )


def rank_by_revenue(buyers: DataFrame) -> DataFrame:
    """Add a global ``revenue_rank`` without a single-partition sort. Ties share a rank."""
    buyers = materialize(buyers).withColumn("_descending", -F.col("revenue"))
    tie_counts = buyers.groupBy("_descending").count()
    running_counts = (
        Timeline(tie_counts, [], ["_descending"], like=buyers)
        .add(so_far=running_sum(F.col("count")))
        .rows
    )
    ranks = running_counts.select(
        "_descending", F.expr("so_far - count + 1").alias("revenue_rank")
    )
    return join_lookup(buyers, ranks, "_descending").drop("_descending")


def restatement(
    reported_items: DataFrame, current_items: DataFrame, report_ms: int
) -> DataFrame:
    """Compare reported and current item counts and revenue for each day before the report date."""

    def sum_by_day(items: DataFrame, prefix: str) -> DataFrame:
        df = items.withColumn("sales_day", utc_date("timestamp"))
        df = df.where(F.col("sales_day") < utc_date(F.lit(report_ms)))
        return df.groupBy("sales_day").agg(
            F.count("*").alias(f"{prefix}_lines"), revenue().alias(f"{prefix}_revenue")
        )

    return (
        sum_by_day(reported_items, "reported")
        .join(sum_by_day(current_items, "present"), "sales_day", "full")
        .fillna(0)
    )


def daily_sketches(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build bounded-size HLL sketches per category and day, mergeable into distinct counts for any date range."""
    return sales.groupBy(
        "product_category", utc_date("timestamp").alias("sales_day")
    ).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg(_buyer_id(), SKETCH_BITS).alias("buyers"),
        *extra_aggs,
    )


def estimate_periods(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Merge daily sketches into item counts and approximate distinct orders and buyers per category and period.

    Each expression in ``periods`` maps ``sales_day`` to a period label, or to null to exclude the day.
    """
    labelled = sketches.withColumn(
        "period", F.explode(F.array_compact(F.array(*periods)))
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("orders", "buyers")
    ]
    return labelled.groupBy("product_category", "period").agg(
        F.sum("lines").alias("lines"), *estimates
    )
