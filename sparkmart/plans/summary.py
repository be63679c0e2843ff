"""An incrementally refreshed summary table of sales by month and stock item."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from sparkmart.functions.dates import month_partition_name
from sparkmart.functions.measures import money_sum
from sparkmart.operators.grouping import union_all
from sparkmart.operators.merge import get_affected_partitions
from sparkmart.plans.deliveries import SalesLog
from sparkmart.plans.fact_loads import FIRST_DAILY_LOAD
from sparkmart.session import materialize
from sparkmart.sources.lake import Table
from sparkmart.sources.sales import Sales
from sparkmart.star.warehouse import Warehouse

SUMMARY_SCHEMA = """
    sales_month date, stock_item_id bigint, sale_count bigint, total_quantity bigint,
    revenue decimal(38,2), last_folder_date date, month string"""


def monthly_summary_refresh(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    first_daily_load: date = FIRST_DAILY_LOAD,
) -> DataFrame:
    """Refresh the monthly item summary from new files, including late rows for past months.

    On an empty lake, it is first built from the source folders before `first_daily_load`. The
    result matches a full recomputation, but only affected monthly partitions are rewritten.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    summary = get_summary_table(warehouse)
    sales_log = SalesLog(warehouse)
    if not summary.published:
        refresh_summary(summary, sales_log, first_daily_load - timedelta(1))
    refresh_summary(summary, sales_log)
    return summary.read().drop("month")


def get_summary_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "summaries/monthly_item_sales", SUMMARY_SCHEMA, partition_by="month"
    )


def refresh_summary(
    summary: Table, sales_log: SalesLog, through: date = date.max
) -> None:
    """Add sales with an unprocessed line or order from the source folders up to `through`."""
    last_watermark = summary.notes.get("summarised")
    watermark = sales_log.mark(through, after=last_watermark)
    if watermark == last_watermark:
        return
    increment = _totals(
        _select_new_sales(
            Sales.between(*sales_log.of_touched_orders(last_watermark, watermark))
        )
    )
    if last_watermark is None:
        summary.replace(increment, summarised=watermark)
        return
    months = get_affected_partitions(increment := materialize(increment), summary)
    refreshed = _totals(union_all([summary.read(months), increment]))
    summary.publish(summary.stage(refreshed), replacing=months, summarised=watermark)


def _select_new_sales(sales: Sales) -> DataFrame:
    order_columns = [
        trunc("order_date", "month").alias("sales_month"),
        col("folder_date").alias("order_folder_date"),
        "new_order",
    ]
    weighted_sales = sales.weighted(
        order_columns, ["stock_item_id", "folder_date", "new_line"]
    )
    return weighted_sales.filter("new_line OR new_order").selectExpr(
        "sales_month",
        "stock_item_id",
        "sale_count",
        "quantity AS total_quantity",
        "revenue",
        "greatest(folder_date, order_folder_date) AS last_folder_date",
    )


def _totals(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("sales_month", "stock_item_id")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("total_quantity").alias("total_quantity"),
            money_sum("revenue").alias("revenue"),
            F.max("last_folder_date").alias("last_folder_date"),
        )
        .withColumn("month", month_partition_name("sales_month"))
    )
