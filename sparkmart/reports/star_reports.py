"""Reports on the persisted fact and dimensions. Builds the star schema if the lake is empty."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, desc_nulls_last

from sparkmart.functions.measures import label, line_amount, money_sum
from sparkmart.operators.skew import balanced_lookup
from sparkmart.plans.runs import get_or_build_star

QUANTITY = "sales_order_quantity"
UNIT_PRICE = "sales_order_unit_price"


def sales_by_month(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Report quantity, unit price and distinct orders per calendar year and month."""
    star = get_or_build_star(spark, source_dir, lake_root)
    months = star.dates.read().selectExpr(
        "date_key AS order_date_key",
        "int(year_number) AS sales_year",
        "int(month_number) AS sales_month",
    )
    return (
        star.fact.read()
        .join(months, "order_date_key")
        .groupBy("sales_year", "sales_month")
        .agg(*_sum_measures(), _count_distinct_orders())
        .orderBy("sales_year", "sales_month")
    )


def sales_by_territory(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Report quantity, unit price and distinct orders per territory, largest quantity first."""
    star = get_or_build_star(spark, source_dir, lake_root)
    territories = star.customers.read().select(
        "customer_key", label("delivery_sales_territory")
    )
    return (
        balanced_lookup(star.fact.read(), territories, "customer_key")
        .groupBy("delivery_sales_territory")
        .agg(*_sum_measures(), _count_distinct_orders())
        .orderBy(desc_nulls_last(QUANTITY))
    )


def sales_by_supplier(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Report quantity and unit price per supplier name, largest quantity first.

    Orders are not counted, as one order can span several suppliers (see `suppliers_per_order`).
    """
    star = get_or_build_star(spark, source_dir, lake_root)
    supplier_totals = star.fact.read().groupBy("supplier_key").agg(*_sum_measures())
    return (
        supplier_totals.join(star.suppliers.read(), "supplier_key")
        .groupBy(label("supplier_name"))
        .agg(*_sum_measures())
        .orderBy(desc_nulls_last(QUANTITY))
    )


def quarter_sales_by_weekday(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    year: int = 2021,
    quarter: int = 2,
) -> DataFrame:
    """Report one quarter's sales to known customers by weekday and customer category."""
    star = get_or_build_star(spark, source_dir, lake_root)
    quarter_dates = (
        star.dates.read()
        .filter((col("year_number") == year) & (col("quarter_number") == quarter))
        .selectExpr("date_key AS order_date_key", "int(week_day) AS week_day")
    )
    date_key_range = quarter_dates.agg(
        F.min("order_date_key"), F.max("order_date_key")
    ).first()
    categories = star.customers.read().select(
        "customer_key", label("customer_category_name")
    )
    sales = star.fact.read_ordered(*date_key_range)
    return (
        balanced_lookup(sales, categories, "customer_key")
        .join(quarter_dates, "order_date_key")
        .groupBy("week_day", "customer_category_name")
        .agg(
            F.sum(QUANTITY).alias("total_quantity"),
            money_sum(line_amount(QUANTITY, UNIT_PRICE)).alias("revenue"),
            countDistinct("order_id").alias("order_count"),
            countDistinct("order_date_key").alias("trading_days"),
        )
    )


def _sum_measures() -> list[Column]:
    return [F.sum(QUANTITY).alias(QUANTITY), money_sum(UNIT_PRICE).alias(UNIT_PRICE)]


def _count_distinct_orders() -> Column:
    return countDistinct("order_id").alias("sales_order_total")
