"""Daily demand forecast per category, based on a linear trend and weekly seasonality."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.core.scratch import materialize
from rowtide.functions.times import day_number_to_date, day_number
from rowtide.functions.values import total

DAYS_PER_WEEK = 7
MIN_HISTORY_DAYS = 2 * DAYS_PER_WEEK
UNITS_EPSILON = 1e-6
FORECAST_SCHEMA = "product_category string, forecast_day date, forecast_units double"


def forecast(sales: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast daily units per category from a least-squares fit of units = slope * day + weekday intercept.

    All categories share one date range, so the fit has a closed form over eight sums per category.
    Days without sales contribute zero. Returns an empty DataFrame for less than two weeks of history.
    """
    dated_sales = sales.withColumn("day", day_number("timestamp"))
    daily_units = materialize(
        dated_sales.groupBy("product_category", "day").agg(
            F.sum("quantity").alias("units")
        )
    )
    first_day, last_day = daily_units.agg(F.min("day"), F.max("day")).first()
    if first_day is None or last_day - first_day + 1 < MIN_HISTORY_DAYS:
        return sales.sparkSession.createDataFrame([], FORECAST_SCHEMA)

    num_days = last_day - first_day + 1
    days_by_weekday = [
        range(offset, num_days, DAYS_PER_WEEK) for offset in range(DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean_day) ** 2
        for days, mean_day in zip(days_by_weekday, mean_days)
        for day in days
    )

    def get_weekday(day: Column) -> Column:
        return (day % DAYS_PER_WEEK).cast("int")

    def demean_day(day: Column) -> Column:
        return day - F.get(F.lit(mean_days), get_weekday(day))

    day = F.col("day") - first_day
    units = F.col("units").cast("double")
    mean_units = [
        total(F.when(get_weekday(day) == i, units)) / len(days)
        for i, days in enumerate(days_by_weekday)
    ]
    coefficients = daily_units.groupBy("product_category").agg(
        (F.sum(demean_day(day) * units) / sum_of_squares).alias("slope"),
        F.array(*mean_units).alias("means"),
    )
    prediction = F.get("means", get_weekday(day)) + F.col("slope") * demean_day(day)
    return coefficients.withColumn(
        "day",
        F.explode(F.sequence(F.lit(last_day + 1), F.lit(last_day + horizon_days))),
    ).select(
        "product_category",
        day_number_to_date("day").alias("forecast_day"),
        F.when(prediction < UNITS_EPSILON, 0.0)
        .otherwise(prediction)
        .alias("forecast_units"),
    )
