"""Reconciliation of the fact table against its source extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trunc

from sparkmart.functions.dates import date_key_to_date
from sparkmart.functions.measures import line_amount, sum_or_zero
from sparkmart.operators.grouping import union_all
from sparkmart.plans.runs import get_or_build_star
from sparkmart.sources.sales import Sales

CONTROL_METRICS = ("rows", "quantity", "revenue")


def fact_control_totals(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compare the fact table's row count, quantity and revenue with the extracts, per order month.

    Fact totals are too low when days or late-arriving lines have not been loaded, and too high when
    overlapping supplier periods duplicate sales. Builds the star schema first if the lake is empty.
    """
    star = get_or_build_star(spark, source_dir, lake_root)
    source_df = (
        Sales.of(star.extracts)
        .weighted([trunc("order_date", "month").alias("sales_month")])
        .selectExpr(
            "sales_month",
            "sale_count AS source_rows",
            "quantity AS source_quantity",
            "revenue AS source_revenue",
        )
    )
    fact_df = star.fact.read().select(
        trunc(date_key_to_date("order_date_key"), "month").alias("sales_month"),
        lit(1).alias("fact_rows"),
        col("sales_order_quantity").alias("fact_quantity"),
        line_amount("sales_order_quantity", "sales_order_unit_price").alias(
            "fact_revenue"
        ),
    )
    metric_columns = [
        f"{side}_{metric}" for metric in CONTROL_METRICS for side in ("source", "fact")
    ]
    totals_match = " AND ".join(
        f"source_{metric} = fact_{metric}" for metric in CONTROL_METRICS
    )
    return (
        union_all([source_df, fact_df])
        .groupBy("sales_month")
        .agg(*(sum_or_zero(column).alias(column) for column in metric_columns))
        .withColumn("balanced", expr(totals_match))
    )
