"""Audits of supplier SCD history, derived from the change feed without loading the dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sparkmart.operators.history import periods_by_key
from sparkmart.operators.intervals import (
    NON_EMPTY_PERIOD_CONDITION,
    count_covering_periods,
    count_overlapping_periods,
)
from sparkmart.operators.ordering import add_row_numbers
from sparkmart.session import materialize
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from sparkmart.star import members
from sparkmart.star.attributes import get_stock_item_attributes

PERIOD_COLUMNS = ("supplier_key", "supplier_id", "valid_from_date", "valid_to_date")


def scd_interval_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find versions whose validity period is empty or overlaps another for the same supplier.

    Both result from same-day and backdated changes. Overlaps duplicate sales in an as-of join.
    """
    periods = _build_supplier_periods(Extracts(spark, source_dir))
    empty_periods = periods.filter(~expr(NON_EMPTY_PERIOD_CONDITION)).selectExpr(
        *PERIOD_COLUMNS, "'empty' AS fault", "0L AS overlapping_versions"
    )
    overlapping_periods = (
        count_overlapping_periods(periods, "supplier_id")
        .filter("overlapping > 0")
        .selectExpr(
            *PERIOD_COLUMNS, "'overlap' AS fault", "overlapping AS overlapping_versions"
        )
    )
    return empty_periods.unionByName(overlapping_periods)


def supplier_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fact row fan-out per supplier from a join that ignores validity periods.

    Also reports the row count of an as-of join and the sales it would miss or duplicate.
    Neither join is executed: the metrics are derived from counts per supplier and day.
    """
    extracts = Extracts(spark, source_dir)
    periods = _build_supplier_periods(extracts)
    daily_sales = (
        Sales.of(extracts)
        .with_items(get_stock_item_attributes(extracts, "supplier_id"), "inner")
        .weighted(["order_date"], ["supplier_id"])
        .groupBy("supplier_id", "order_date")
        .agg(F.sum("sale_count").alias("sales"))
    )
    coverage = (
        count_covering_periods(daily_sales, periods, "supplier_id", "order_date")
        .groupBy("supplier_id")
        .agg(
            expr("sum(sales) AS sale_count"),
            expr("sum(sales * covering) AS asof_rows"),
            expr("sum(IF(covering = 0, sales, 0)) AS uncovered_sales"),
            expr("sum(IF(covering > 1, sales, 0)) AS doubled_sales"),
        )
    )
    version_counts = periods.groupBy("supplier_id").agg(
        count("*").alias("version_count")
    )
    return coverage.join(version_counts, "supplier_id").selectExpr(
        "supplier_id",
        "version_count",
        "sale_count",
        "version_count * sale_count AS plain_rows",
        "asof_rows",
        "uncovered_sales",
        "doubled_sales",
    )


def _build_supplier_periods(extracts: Extracts) -> DataFrame:
    """Build the supplier surrogate keys and validity periods with every change folder applied."""
    sort_columns = ["folder_date", "supplier_id", "valid_from"]
    states = members.build_supplier_states(extracts).select(
        *sort_columns, "valid_from_date"
    )
    versions = add_row_numbers(states, sort_columns, "supplier_key")
    periods = periods_by_key(versions, "supplier_id", "supplier_key")
    return materialize(periods.select(*PERIOD_COLUMNS))
