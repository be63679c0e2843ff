"""Sales fact loads: full, daily and date-range backfill.

Each job first loads any dimensions that are missing from the lake.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    date_add,
    isnull,
    lit,
)

from sparkmart.functions.dates import date_range, build_date_filter
from sparkmart.functions.measures import money_sum
from sparkmart.landing import feeds
from sparkmart.landing.intake import ingest_feed
from sparkmart.operators.grouping import union_all
from sparkmart.operators.merge import materialize_distinct_keys
from sparkmart.session import run_concurrently
from sparkmart.sources.extracts import collect_folder_dates, count_rows_per_folder
from sparkmart.sources.sales import SALES_EXTRACTS, Sales
from sparkmart.star.fact import PATH_DATE
from sparkmart.star.keying import FactKeys
from sparkmart.star.warehouse import Warehouse, publish_view

# Default cutover date from the initial load to daily loads.
FIRST_DAILY_LOAD = date(2021, 4, 18)

# Days that a backfill loads and publishes per Spark job. A failure loses at most one batch.
DAYS_PER_BATCH = 92

# Prepares the dimensions for a load and returns its surrogate key lookup strategy.
FactKeysFactory = Callable[[Warehouse], FactKeys]


def fact_sales_initial_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the full sales fact, joining lines to orders on `order_id` across all source folders.

    Raises an error if the fact is already loaded.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    load_initial(warehouse)
    return warehouse.fact.read()


def fact_sales_full_reload_asof(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the full fact with supplier keys resolved as of each order date.

    The previous version stays readable until the rebuild completes.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.fact.replace_all(
        *_build_fact_history(warehouse, FactKeys.valid_on_order_date)
    )
    return warehouse.fact.read()


def fact_sales_day_load(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    process_date: date = date(2021, 4, 19),
) -> DataFrame:
    """Load one day's orders and lines into that day's fact partition and return its rows.

    A rerun overwrites only that day, even if the result is empty. Lines whose order exists only in
    another source folder are handled by `fact_late_line_repair`; reruns preserve the rows it added.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    return load_day(warehouse, FactKeys.first_versions, process_date)


def fact_sales_day_load_asof(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    process_date: date = date(2021, 6, 22),
) -> DataFrame:
    """Load one day into the fact with supplier keys resolved as of each order date.

    A sale with no matching version gets a null key. Overlapping versions produce one row each.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    return load_day(warehouse, FactKeys.valid_on_order_date, process_date)


def fact_sales_all_loads(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    first_daily_load: date = FIRST_DAILY_LOAD,
) -> DataFrame:
    """Run any pending initial and daily loads, and publish a single view over all loads.

    The view exposes each row's load date as `sales_order_path_date`, null for the initial load.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    if not warehouse.fact.table.published:
        load_initial(warehouse, through=first_daily_load - timedelta(1))
    load_delivered_days(warehouse, since=first_daily_load)
    return publish_view("fact_sales_all_loads", warehouse.fact.read_dated())


def fact_sales_backfill(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    first_date: date = FIRST_DAILY_LOAD,
    last_date: date = date(2021, 12, 31),
) -> DataFrame:
    """Backfill the missing days in a date range, with supplier keys as of each order date.

    Loaded days are skipped, so a restart resumes where the last run stopped. Raises an error if the
    range overlaps the initial load. Returns one row of stats per day, read from the written fact.
    """
    if last_date < first_date:
        raise ValueError(
            f"The range ends on {last_date}, before it starts on {first_date}"
        )
    warehouse = Warehouse(spark, source_dir, lake_root)
    days = date_range(first_date, last_date)
    warehouse.fact.require_after_initial(days)
    if missing_days := warehouse.fact.not_loaded(days):
        keys = FactKeys.valid_on_order_date(warehouse)
        for batch in batched(missing_days, DAYS_PER_BATCH):
            _overwrite_daily_partitions(warehouse, keys, batch)
    return _compute_daily_stats(warehouse, days)


def landed_fact_load(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    folder_date: date | None = None,
) -> DataFrame:
    """Ingest order and order line text files from the landing zone into daily fact partitions.

    Processes all available days, or only `folder_date` if given. Malformed records are
    quarantined, and a rerun overwrites the same partitions.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    keys, lines, orders = run_concurrently(
        spark,
        lambda: FactKeys.first_versions(warehouse),
        lambda: ingest_feed(warehouse, feeds.ORDER_LINES, folder_date),
        lambda: ingest_feed(warehouse, feeds.ORDERS, folder_date),
    )
    days = sorted({*lines.days, *orders.days})
    rows = keys.daily_rows(
        Sales.between(lines.accepted, orders.accepted), day="file_path_date"
    )
    warehouse.fact.replace_days(rows, days)
    return warehouse.fact.read_dated(days)


def load_initial(warehouse: Warehouse, through: date | None = None) -> None:
    """Run the initial fact load from all source folders, or only those up to `through`."""
    warehouse.fact.require_empty()
    warehouse.fact.replace_all(
        *_build_fact_history(warehouse, FactKeys.first_versions, through)
    )


def load_day(
    warehouse: Warehouse, keys_factory: FactKeysFactory, day: date
) -> DataFrame:
    """Overwrite one day's fact partition and return the written rows."""
    keys, sales = run_concurrently(
        warehouse.spark,
        lambda: keys_factory(warehouse),
        lambda: Sales.delivered_on(warehouse.extracts, [day]),
    )
    warehouse.fact.replace_days(keys.daily_rows(sales), [day])
    return warehouse.fact.read([day.isoformat()])


def load_delivered_days(warehouse: Warehouse, since: date) -> None:
    """Write a daily partition for each unloaded day on or after `since` that has order lines."""
    lines = warehouse.extracts.read("sales_order_lines").filter(
        col("folder_date") >= since
    )
    keys, source_days = run_concurrently(
        warehouse.spark,
        lambda: FactKeys.first_versions(warehouse),
        lambda: collect_folder_dates(lines),
    )
    if days := warehouse.fact.not_loaded(source_days):
        _overwrite_daily_partitions(warehouse, keys, days)


def reload_days(
    warehouse: Warehouse, keys: FactKeys, days: Sequence[date], **notes: Any
) -> None:
    """Refresh the fact from the current contents of the source folders for `days`.

    New days are added to their monthly partitions, with `notes` published as table metadata.
    Previously loaded days are written as daily partitions to avoid rewriting the whole month.
    """
    fact = warehouse.fact
    complete_initial(warehouse, keys, days)
    if loaded_days := fact.loaded(fact.after_initial(days)):
        _overwrite_daily_partitions(warehouse, keys, loaded_days)
    if new_days := fact.not_loaded(days):
        sales = Sales.delivered_on(warehouse.extracts, new_days)
        fact.add_days_to_months(keys.daily_rows(sales), new_days, **notes)


def complete_initial(
    warehouse: Warehouse, keys: FactKeys, days: Sequence[date]
) -> None:
    """Merge rows that arrived in the source folders for `days` after the initial load read them.

    Orders referenced by a changed folder are rejoined across folders, as in the initial load.
    """
    fact = warehouse.fact
    extracts = warehouse.extracts
    if not (initial_days := sorted(set(days) - set(fact.after_initial(days)))):
        return
    source_rows = union_all(
        extracts.delivered_on(name, initial_days) for name in SALES_EXTRACTS
    )
    if changed_folders := dict(
        count_rows_per_folder(source_rows).items() - fact.initial_sources.items()
    ):
        order_ids = materialize_distinct_keys(
            source_rows.filter(build_date_filter("folder_date", changed_folders)),
            "order_id",
        )
        sales = Sales.delivered_through(extracts, fact.initial_through).of_orders(
            order_ids
        )
        fact.replace_initial_orders(
            keys.fact_rows(sales, few=True), order_ids, changed_folders
        )


def _overwrite_daily_partitions(
    warehouse: Warehouse, keys: FactKeys, days: Sequence[date]
) -> None:
    sales = Sales.delivered_on(warehouse.extracts, days)
    warehouse.fact.replace_days(keys.daily_rows(sales), days)


def _build_fact_history(
    warehouse: Warehouse, keys_factory: FactKeysFactory, through: date | None = None
) -> tuple[DataFrame, date | None, dict[date, int]]:
    """Return fact rows up to `through` (default: latest), that date, and per-folder row counts."""
    lines, orders = (
        warehouse.extracts.delivered_through(name, through or date.max)
        for name in SALES_EXTRACTS
    )
    keys, sales, folder_counts = run_concurrently(
        warehouse.spark,
        lambda: keys_factory(warehouse),
        lambda: Sales.between(lines, orders),
        lambda: count_rows_per_folder(lines, orders),
    )
    return (
        keys.fact_rows(sales),
        through or max(folder_counts, default=None),
        folder_counts,
    )


def _compute_daily_stats(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    count_exprs = {
        "fact_rows": count("*"),
        "order_count": countDistinct("order_id"),
        "supplier_versions": countDistinct("supplier_key"),
        "rows_without_supplier": count_if(isnull("supplier_key")),
    }
    daily_stats = (
        warehouse.fact.read_dated(days)
        .groupBy(col(PATH_DATE).alias("load_date"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum("sales_order_quantity").alias("sales_order_quantity"),
            money_sum("sales_order_unit_price").alias("sales_order_unit_price"),
        )
    )
    date_spine = warehouse.spark.range(len(days), numPartitions=1).select(
        date_add(lit(days[0]), col("id").cast("int")).alias("load_date")
    )
    return date_spine.join(daily_stats, "load_date", "left").fillna(
        0, list(count_exprs)
    )
