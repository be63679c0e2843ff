"""An order-grain fact table, so that counting orders needs no distinct count over lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, datediff, greatest, lit, struct

from sparkmart.functions.dates import date_key, month_partition_name
from sparkmart.functions.measures import line_amount, money_sum
from sparkmart.operators.grouping import get_latest_per_key
from sparkmart.operators.skew import find_hot_values, salted_join
from sparkmart.plans.fact_upsert import DEDUP_ORDER_COLUMNS
from sparkmart.session import run_concurrently
from sparkmart.star.warehouse import Warehouse, publish_view

ORDER_FACT_SCHEMA = """
    order_id bigint, customer_key bigint, order_date_key int, first_folder_date date,
    days_to_settle int, line_count bigint, total_quantity bigint, revenue decimal(38,2),
    order_month string"""


def fact_orders_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild and publish the order fact: one row per order, totalling its latest line versions.

    `days_to_settle` counts the days from the order's first arrival to the last arrival of the order
    or any of those lines. An order without lines has a line count of 0 and null totals.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    orders = warehouse.extracts.read("sales_orders")
    _, (hot_customers,) = run_concurrently(
        spark,
        lambda: warehouse.ensure_dimensions("dim_customer"),
        lambda: find_hot_values(orders.select("customer_id")),
    )
    totals = _aggregate_line_totals(warehouse.extracts.read("sales_order_lines"))
    orders_with_totals = _get_latest_orders(orders).join(totals, "order_id", "left")
    customers = warehouse.customers.first_keys()
    rows = salted_join(
        orders_with_totals, customers, ["customer_id"], "left", hot_customers
    ).withColumns(
        {
            "order_date_key": date_key("order_date"),
            "days_to_settle": datediff(
                greatest("last_sent", "last_line"), "first_folder_date"
            ),
            "line_count": coalesce("line_count", lit(0)),
            "order_month": month_partition_name("order_date"),
        }
    )
    fact = warehouse.table(
        "star/fact_orders", ORDER_FACT_SCHEMA, partition_by="order_month"
    )
    fact.replace(rows.to(fact.schema))
    return publish_view("fact_orders", fact.read().drop("order_month"))


def _get_latest_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("order_id")
        .agg(
            F.max(struct(*DEDUP_ORDER_COLUMNS, "customer_id", "order_date")).alias(
                "latest"
            ),
            F.min("folder_date").alias("first_folder_date"),
            F.max("folder_date").alias("last_sent"),
        )
        .select("*", "latest.customer_id", "latest.order_date")
    )


def _aggregate_line_totals(lines: DataFrame) -> DataFrame:
    return (
        get_latest_per_key(lines, ["order_line_id"], DEDUP_ORDER_COLUMNS)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            money_sum(line_amount()).alias("revenue"),
            F.max("folder_date").alias("last_line"),
        )
    )
