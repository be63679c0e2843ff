"""Fact table maintenance: late-arriving lines, supplier rekeying and partition compaction."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    datediff,
    greatest,
    input_file_name,
    trunc,
)

from sparkmart.functions.dates import date_key_to_date
from sparkmart.functions.measures import money_sum
from sparkmart.operators.history import build_validity_periods
from sparkmart.operators.intervals import PeriodIndex
from sparkmart.operators.merge import get_affected_partitions
from sparkmart.operators.skew import (
    balanced_lookup,
    find_hot_links,
    find_hot_values,
    salted_join,
)
from sparkmart.plans.deliveries import SalesLog
from sparkmart.plans.fact_loads import (
    FIRST_DAILY_LOAD,
    complete_initial,
    load_delivered_days,
    load_initial,
    reload_days,
)
from sparkmart.session import run_concurrently, materialize
from sparkmart.sources.extracts import collect_folder_dates
from sparkmart.sources.sales import Sales
from sparkmart.star.fact import PATH_DATE, SalesFact
from sparkmart.star.keying import FactKeys, get_item_suppliers
from sparkmart.star.warehouse import Warehouse

REKEY_LOG_SCHEMA = """
    order_id bigint, order_line_id bigint, order_date_key int, old_supplier_key bigint,
    new_supplier_key bigint, load string, fact_version int"""


class CompactionError(RuntimeError):
    """The compacted partitions failed row count validation and were not published."""


def fact_late_line_repair(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Add lines that daily loads dropped because their order arrived in another source folder.

    The lines are appended under the order's folder date. Only orders referenced by files added
    since the last repair are checked. Returns the late rows added by this run; `days_late` is
    negative if the line arrived before its order. Files dated within the initial load are merged
    into that load. On an empty lake, all daily loads run first.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    fact = warehouse.fact
    keys, sales_log = run_concurrently(
        spark, lambda: FactKeys.first_versions(warehouse), lambda: SalesLog(warehouse)
    )
    last_watermark = fact.table.notes.get("repaired")
    watermark = sales_log.mark()
    if watermark == last_watermark:
        return fact.table.read([]).drop("load")
    load_fn = complete_initial if fact.table.published else reload_days
    load_fn(
        warehouse,
        keys,
        collect_folder_dates(sales_log.added_between(last_watermark, watermark)),
    )

    lines, orders = sales_log.of_touched_orders(last_watermark, watermark)
    join_keys = ["order_id", "folder_date"]
    (hot_orders,) = find_hot_values(lines.select("order_id"))
    unmatched_lines = salted_join(
        lines, orders.select(*join_keys).distinct(), join_keys, "anti", hot_orders
    )
    sales = Sales.between(
        materialize(unmatched_lines.drop("last_edited_when")),
        orders.withColumnRenamed("folder_date", PATH_DATE),
    )
    late_rows = (
        keys.fact_rows(
            sales, ["folder_date", PATH_DATE, "new_line", "new_order"], few=True
        )
        .filter("new_line OR new_order")
        .withColumn("days_late", datediff("folder_date", PATH_DATE))
    )
    if fact.initial_through is not None:
        # The initial load joins across folders, so it already has pairs dated entirely within it.
        late_rows = late_rows.filter(
            greatest("folder_date", PATH_DATE) > fact.initial_through
        )
    return fact.add_late(late_rows, repaired=watermark)


def fact_supplier_rekey(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rekey each fact row to the latest supplier version starting on or before its order date.

    Only affected daily and monthly partitions are rewritten, and only the supplier key changes.
    Returns the changed rows with their old and new keys, and logs them to `audit/supplier_rekey`.
    On an empty lake, the initial load runs first.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    fact = warehouse.fact
    if not fact.table.published:
        load_initial(warehouse)
    warehouse.apply_supplier_changes()
    supplier_index = _build_supplier_period_index(warehouse)
    items = warehouse.stock_items.read().join(
        get_item_suppliers(warehouse), "stock_item_id"
    )
    items = supplier_index.prepare(items.select("stock_item_key", "supplier_id"))

    def with_new_supplier_key(rows: DataFrame) -> DataFrame:
        with_supplier_id = balanced_lookup(rows, items, "stock_item_key", "left")
        find_hot_suppliers = partial(
            find_hot_links, rows, items, "stock_item_key", "supplier_id"
        )
        return supplier_index.join(
            with_supplier_id, date_key_to_date("order_date_key"), find_hot_suppliers
        )

    changed_rows = (
        with_new_supplier_key(fact.read_with_load())
        .filter("supplier_key IS DISTINCT FROM new_supplier_key")
        .withColumnRenamed("supplier_key", "old_supplier_key")
    )
    audit_log = warehouse.table(
        "audit/supplier_rekey", REKEY_LOG_SCHEMA, partition_by="fact_version"
    )
    fact_version = str(fact.table.version)
    audit_log.publish(
        audit_log.stage_partition(
            changed_rows.to(audit_log.schema).drop("fact_version"), fact_version
        ),
        [fact_version],
    )

    if partitions := get_affected_partitions(
        audit_log.read([fact_version]), fact.table
    ):
        rekeyed_rows = with_new_supplier_key(fact.read_with_load(partitions))
        rekeyed_rows = rekeyed_rows.withColumn("supplier_key", col("new_supplier_key"))
        fact.rewrite(rekeyed_rows, partitions)
    return audit_log.read([fact_version]).drop("load", "fact_version")


def fact_folder_compaction(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    first_daily_load: date = FIRST_DAILY_LOAD,
) -> DataFrame:
    """Compact small daily fact partitions into monthly partitions and return stats per month.

    On an empty lake, the daily loads starting at `first_daily_load` run first.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    if not warehouse.fact.table.published:
        load_delivered_days(warehouse, since=first_daily_load)
    compact(warehouse.fact)
    return _compute_monthly_stats(warehouse.fact)


def compact(fact: SalesFact) -> None:
    """Compact each month into one partition, publishing only if all daily row counts match."""
    partitions = fact.scattered_loads()
    if not partitions:
        return
    rows = fact.read_with_load(partitions)
    staged, expected_counts = run_concurrently(
        rows.sparkSession,
        lambda: fact.stage_months(rows),
        lambda: _count_rows_per_day(rows),
    )
    actual_counts = _count_rows_per_day(fact.table.read_staged(staged))
    if mismatched_days := sorted(
        day for day, _ in expected_counts.items() ^ actual_counts.items()
    ):
        raise CompactionError(
            f"Row counts differ after compaction, first on {mismatched_days[0]}"
        )
    fact.replace_by_months(staged, partitions)


def _count_rows_per_day(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy(PATH_DATE).count().collect())


def _compute_monthly_stats(fact: SalesFact) -> DataFrame:
    rows = fact.table.read(fact.monthly_loads).withColumn(
        "load_month", trunc(PATH_DATE, "month")
    )
    totals = rows.groupBy("load_month").agg(
        count("*").alias("fact_rows"),
        countDistinct("order_id").alias("order_count"),
        F.sum("sales_order_quantity").alias("sales_order_quantity"),
        money_sum("sales_order_unit_price").alias("sales_order_unit_price"),
    )
    file_stats = (
        rows.select("load_month", PATH_DATE, input_file_name().alias("file"))
        .distinct()
        .groupBy("load_month")
        .agg(
            countDistinct(PATH_DATE).cast("int").alias("load_days"),
            countDistinct("file").cast("int").alias("file_count"),
        )
    )
    monthly_stats = totals.join(file_stats, "load_month")
    return monthly_stats.select(
        "load_month", "load_days", *totals.columns[1:], "file_count"
    )


def _build_supplier_period_index(warehouse: Warehouse) -> PeriodIndex:
    versions = warehouse.suppliers.read().selectExpr(
        "supplier_key AS new_supplier_key", "supplier_id", "valid_from_date"
    )
    periods = build_validity_periods(
        versions, "supplier_id", "new_supplier_key", open_end=date.max
    )
    return PeriodIndex(periods.drop("active_member"), "supplier_id")
