"""Scheduler entry points: the initial build and the daily run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from sparkmart.operators.grouping import union_all
from sparkmart.plans.fact_loads import load_day, load_initial
from sparkmart.session import run_concurrently
from sparkmart.star.keying import FactKeys
from sparkmart.star.warehouse import Warehouse, publish_view

TABLE_KEYS = {
    "dim_customer": "customer_key",
    "dim_stock_item": "stock_item_key",
    "dim_supplier": "supplier_key",
    "dim_date": "date_key",
    "fact_sales": "order_date_key",
}


def star_initial_build(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the four dimensions and the sales fact, publish their views, and return table stats.

    A restart builds only missing tables. The stats give each written table's row count and key
    range. For a dimension, `unmatched_rows` counts fact rows with no match in it; for the fact, it
    counts source lines with no matching order.
    """
    warehouse = get_or_build_star(spark, source_dir, lake_root)
    views = {name: publish_view(name, df) for name, df in warehouse.views().items()}
    table_stats = union_all(
        views[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"bigint(min({key})) AS min_key",
            f"bigint(max({key})) AS max_key",
        )
        for name, key in TABLE_KEYS.items()
    )
    unmatched_counts = union_all(
        [_count_unmatched_dimension_rows(views), _count_orphan_lines(warehouse)]
    )
    return table_stats.join(unmatched_counts, "table_name")


def warehouse_daily_run(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    process_date: date = date(2021, 6, 22),
) -> DataFrame:
    """Apply the day's supplier changes, then load the day's sales against the updated history.

    The two steps are published separately, and a restart between them does not repeat the first.
    Later change folders are ignored, so rerunning a past day reproduces its original rows. Returns
    the day's row count and quantity per supplier version.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    keys_factory = partial(FactKeys.valid_on_order_date, known_on=process_date)
    sales = (
        load_day(warehouse, keys_factory, process_date)
        .groupBy("supplier_key")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("sales_order_quantity").alias("sales_order_quantity"),
        )
    )
    is_new_version = col("batch_number").isin(
        warehouse.suppliers.batches_of(process_date)
    )
    return sales.join(
        warehouse.suppliers.read_numbered(), "supplier_key", "left"
    ).select(
        "supplier_key",
        "supplier_id",
        "valid_from_date",
        when(isnotnull("supplier_key"), is_new_version).alias("new_version"),
        "fact_rows",
        "sales_order_quantity",
    )


def get_or_build_star(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> Warehouse:
    """Return the warehouse after building any missing star schema tables."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    tasks = [lambda: warehouse.ensure_dimensions("dim_date")]
    if not warehouse.fact.table.published:
        tasks.append(lambda: load_initial(warehouse))
    run_concurrently(spark, *tasks)
    return warehouse


def _count_unmatched_dimension_rows(views: dict[str, DataFrame]) -> DataFrame:
    fact_with_dates = views["fact_sales"].join(
        views["dim_date"], expr("order_date_key = date_key"), "left"
    )
    unmatched_counts = fact_with_dates.selectExpr(
        *(f"count_if({key} IS NULL) AS {name}" for name, key in TABLE_KEYS.items())
    ).drop("fact_sales")
    return unmatched_counts.unpivot([], None, "table_name", "unmatched_rows")


def _count_orphan_lines(warehouse: Warehouse) -> DataFrame:
    lines_per_order = (
        warehouse.extracts.read("sales_order_lines").groupBy("order_id").count()
    )
    orders = warehouse.extracts.read("sales_orders").select("order_id").distinct()
    return lines_per_order.join(orders, "order_id", "anti").selectExpr(
        "'fact_sales' AS table_name", "coalesce(sum(count), 0) AS unmatched_rows"
    )
