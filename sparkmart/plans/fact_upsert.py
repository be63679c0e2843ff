"""A deduplicated sales fact holding the latest version of each order line.

Corrections can arrive out of order and lines can arrive before their orders, so the fact alone is
not enough to apply new data. The sales log retains the full history, so each merge finds the lines
affected by new files and recomputes only those from all versions received so far.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.dates import date_key_to_date, month_partition_name
from sparkmart.operators.grouping import get_latest_per_key, union_all
from sparkmart.operators.merge import (
    materialize_distinct_keys,
    get_affected_partitions,
    replace_rows_by_key,
)
from sparkmart.plans.deliveries import SalesLog
from sparkmart.plans.fact_loads import FIRST_DAILY_LOAD
from sparkmart.session import run_concurrently
from sparkmart.sources.lake import Table
from sparkmart.sources.sales import Sales
from sparkmart.star.fact import FACT_SCHEMA
from sparkmart.star.keying import FactKeys
from sparkmart.star.warehouse import Warehouse

# Deduplication keeps the row that sorts highest on these columns. Remaining columns break ties.
DEDUP_ORDER_COLUMNS = ("last_edited_when", "folder_date")


def fact_sales_upsert(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    first_daily_load: date = FIRST_DAILY_LOAD,
) -> DataFrame:
    """Upsert re-sent orders and corrected lines into a fact with one row per order line.

    An empty lake is first loaded from the source folders before `first_daily_load`. A corrected
    order also updates its previously loaded lines. Only affected monthly partitions are rewritten.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    fact = get_current_fact_table(warehouse)
    keys, sales_log = run_concurrently(
        spark, lambda: FactKeys.first_versions(warehouse), lambda: SalesLog(warehouse)
    )
    if not fact.published:
        merge_deliveries(sales_log, keys, fact, first_daily_load - timedelta(1))
    merge_deliveries(sales_log, keys, fact)
    return fact.read().drop("order_month")


def get_current_fact_table(warehouse: Warehouse) -> Table:
    """Return the current-state fact table, partitioned by order month."""
    schema = f"{FACT_SCHEMA}, order_month string"
    return warehouse.table(
        "star/fact_sales_current", schema, partition_by="order_month"
    )


def merge_deliveries(
    sales_log: SalesLog, keys: FactKeys, fact: Table, through: date = date.max
) -> None:
    """Merge unprocessed rows from source folders up to `through` into the fact in one commit."""
    last_watermark = fact.notes.get("merged")
    watermark = sales_log.mark(through, after=last_watermark)
    if last_watermark is None:
        sales = _get_latest_sales(
            sales_log.lines.read(watermark), sales_log.orders.read(watermark)
        )
        fact.replace(_with_order_month(keys.fact_rows(sales)), merged=watermark)
    elif watermark != last_watermark:
        changed_order_ids = materialize_distinct_keys(
            sales_log.orders.added_between(last_watermark, watermark), "order_id"
        )
        affected_lines = [
            sales_log.lines.added_between(last_watermark, watermark),
            sales_log.lines.with_ids(changed_order_ids, watermark),
        ]
        affected_line_ids = materialize_distinct_keys(
            union_all(affected_lines), "order_line_id"
        )
        line_versions = sales_log.lines.with_ids(affected_line_ids, watermark)
        order_versions = sales_log.orders.with_ids(
            materialize_distinct_keys(line_versions, "order_id"), watermark
        )
        rows = _with_order_month(
            keys.fact_rows(_get_latest_sales(line_versions, order_versions), few=True)
        )
        months = order_versions.select(
            month_partition_name("order_date").alias("order_month")
        )
        replace_rows_by_key(
            fact,
            affected_line_ids,
            rows,
            within=get_affected_partitions(months, fact),
            merged=watermark,
        )


def _get_latest_sales(lines: DataFrame, orders: DataFrame) -> Sales:
    return Sales.between(lines, orders).reduced_to(
        get_latest_per_key(lines, ["order_line_id"], DEDUP_ORDER_COLUMNS),
        get_latest_per_key(orders, ["order_id"], DEDUP_ORDER_COLUMNS),
    )


def _with_order_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "order_month", month_partition_name(date_key_to_date("order_date_key"))
    )
