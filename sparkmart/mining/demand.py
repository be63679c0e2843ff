"""Forecast the ordered quantity for each supplier category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expr,
    lit,
    make_date,
    map_from_entries,
    month,
    sequence,
    sqrt,
    struct,
    year,
)

from sparkmart.functions.measures import sum_or_zero
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from sparkmart.star.attributes import get_stock_item_attributes

CATEGORY_COLUMN = "supplier_category_id"


def category_demand_forecast(
    spark: SparkSession, source_dir: str, first_year: int = 2017, last_year: int = 2021
) -> DataFrame:
    """Fit a linear trend and monthly seasonality per supplier category and forecast the next year.

    Months without sales are filled with 0. Sales with an unknown category form a separate group.
    """
    if last_year <= first_year:
        raise ValueError(
            "Telling trend from season takes at least two years of history"
        )
    extracts = Extracts(spark, source_dir)
    order_year = year("order_date")
    step = (order_year - first_year) * 12 + month("order_date")
    sales = (
        Sales.of(extracts, order_year.between(first_year, last_year))
        .with_items(get_stock_item_attributes(extracts, CATEGORY_COLUMN))
        .weighted([step.alias("step")], [CATEGORY_COLUMN])
    )
    n_months = (last_year - first_year + 1) * 12
    series = (
        sales.groupBy(CATEGORY_COLUMN, "step")
        .agg(sum_or_zero("quantity").alias("quantity"))
        .groupBy(CATEGORY_COLUMN)
        .agg(
            map_from_entries(collect_list(struct("step", "quantity"))).alias("by_step")
        )
        .withColumn("step", explode(sequence(lit(1), lit(n_months))))
        .selectExpr(
            CATEGORY_COLUMN, "step", "double(coalesce(by_step[step], 0)) AS quantity"
        )
    )
    return _fit_trend_and_season(series).select(
        CATEGORY_COLUMN,
        make_date(lit(last_year + 1), "month", lit(1)).alias("forecast_month"),
        expr(f"intercept + monthly_trend * ({n_months} + month)").alias(
            "forecast_quantity"
        ),
        "monthly_trend",
        "train_rmse",
    )


def _fit_trend_and_season(series: DataFrame) -> DataFrame:
    """Fit least squares with one intercept per calendar month and a shared slope over `step`.

    Centring step and quantity within each calendar month eliminates the intercepts, leaving a
    regression through the origin. Returns one row per category and calendar month.
    """
    category_window = Window.partitionBy(CATEGORY_COLUMN)
    month_window = Window.partitionBy(CATEGORY_COLUMN, "month")
    x = expr("step - mean_step")
    y = expr("quantity - mean_quantity")
    residual = y - col("monthly_trend") * x
    return (
        series.withColumn("month", expr("(step - 1) % 12 + 1"))
        .withColumn("mean_step", avg("step").over(month_window))
        .withColumn("mean_quantity", avg("quantity").over(month_window))
        .withColumn(
            "monthly_trend",
            F.sum(x * y).over(category_window) / F.sum(x * x).over(category_window),
        )
        .withColumn("train_rmse", sqrt(avg(residual * residual).over(category_window)))
        .withColumn("intercept", expr("mean_quantity - monthly_trend * mean_step"))
        .filter("step = month")
    )
