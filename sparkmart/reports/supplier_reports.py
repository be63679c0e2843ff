"""Reports on how suppliers changed over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from sparkmart.functions.measures import money_sum
from sparkmart.operators.grouping import union_all
from sparkmart.operators.ordering import add_row_numbers
from sparkmart.operators.skew import balanced_lookup
from sparkmart.plans.dimension_history import dim_supplier_scd2
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from sparkmart.star.attributes import get_stock_item_attributes
from sparkmart.star.members import build_supplier_states
from sparkmart.star.warehouse import Warehouse

TRACKED_ATTRIBUTES = ("supplier_name", "supplier_category_id", "payment_days")

# Versions take effect in this order. The initial extract (null folder_date) sorts first on a tie.
EFFECTIVE_ORDER_COLUMNS = (
    "valid_from_date",
    "folder_date",
    "valid_from",
    "supplier_name",
    "supplier_category_id",
)


def supplier_history_lookup(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    supplier_ids: Sequence[int] = (5, 14),
) -> DataFrame:
    """Return every stored version of the given suppliers, across all dimension batches."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.apply_supplier_changes()
    id_filter = col("supplier_id").isin(*supplier_ids)
    return (
        warehouse.suppliers.read()
        .filter(id_filter)
        .orderBy("supplier_id", "supplier_key")
    )


def supplier_scd_lookup(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    supplier_ids: Sequence[int] = (1, 5, 14),
) -> DataFrame:
    """Return the SCD Type 2 validity periods and active version of the given suppliers."""
    history = dim_supplier_scd2(spark, source_dir, lake_root)
    id_filter = col("supplier_id").isin(*supplier_ids)
    return history.filter(id_filter).orderBy("supplier_id", "supplier_key")


def supplier_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert the full-state supplier feed into an attribute-level change log.

    Each change is compared with the one delivered before it. The first is compared with the
    supplier's initial extract row, or with nulls for a new supplier. States get a global row
    number and are self-joined on it, which avoids skew from frequently changing suppliers.
    """
    sort_cols = ["supplier_id", "folder_date", "valid_from", *TRACKED_ATTRIBUTES]
    states = add_row_numbers(
        build_supplier_states(Extracts(spark, source_dir)), sort_cols, "place"
    )
    changes = states.filter("folder_date IS NOT NULL")
    previous_states = states.selectExpr(
        "supplier_id",
        "place + 1 AS place",
        f"struct({', '.join(TRACKED_ATTRIBUTES)}) AS old",
    )
    first_changes = changes.groupBy("supplier_id").agg(
        F.min("place").alias("first_place")
    )
    comparisons = (
        struct(
            lit(name).alias("attribute"),
            expr(f"string(old.{name}) AS old_value"),
            expr(f"string({name}) AS new_value"),
        )
        for name in TRACKED_ATTRIBUTES
    )
    return (
        balanced_lookup(changes, first_changes, "supplier_id")
        .join(previous_states, ["supplier_id", "place"], "left")
        .select(
            "supplier_id",
            expr("int(place - first_place + 1) AS change_number"),
            inline(array(*comparisons)),
            "folder_date",
            "valid_from",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def sales_as_was_and_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare yearly revenue by supplier category as of the order date and by current category.

    Sales and versions are each aggregated to one row per supplier and day, then as-of joined using
    a union and a date-ordered window. Sales without a matching version get a null category.
    """
    extracts = Extracts(spark, source_dir)
    agg_exprs = [
        F.sum("sale_count").alias("sale_count"),
        money_sum("revenue").alias("revenue"),
    ]
    sales = Sales.of(extracts).with_items(
        get_stock_item_attributes(extracts, "supplier_id")
    )
    daily_sales = (
        sales.weighted([col("order_date").alias("day")], ["supplier_id"])
        .groupBy("supplier_id", "day")
        .agg(*agg_exprs)
    )
    daily_states = (
        build_supplier_states(extracts)
        .groupBy("supplier_id", col("valid_from_date").alias("day"))
        .agg(struct(_latest_category()).alias("state"))
    )
    # Sales have a null state, so they sort after a version that takes effect on the same day.
    supplier_window = Window.partitionBy("supplier_id").orderBy("day", isnull("state"))
    as_of_window = supplier_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = supplier_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_state = last("state", ignorenulls=True)
    return (
        sales.spread(union_all([daily_sales, daily_states]), "supplier_id")
        .withColumns(
            {
                "as_was": last_state.over(as_of_window)["supplier_category_id"],
                "as_is": last_state.over(full_window)["supplier_category_id"],
            }
        )
        .filter("state IS NULL")
        .unpivot(
            ["day", "sale_count", "revenue"],
            ["as_was", "as_is"],
            "basis",
            "supplier_category_id",
        )
        .groupBy("basis", F.year("day").alias("sales_year"), "supplier_category_id")
        .agg(*agg_exprs)
    )


def supplier_month_end_snapshot(
    spark: SparkSession, source_dir: str, year: int = 2021
) -> DataFrame:
    """Count total and newly joined suppliers per category at each month end of a year.

    A supplier is newly joined if a month earlier it did not exist or had a different category.
    """
    # Month 0 covers all history before the year, so a supplier has at most thirteen states.
    month = when(F.year("valid_from_date") < year, 0).otherwise(
        F.month("valid_from_date")
    )
    supplier_window = Window.partitionBy("supplier_id").orderBy("month")
    category = col("supplier_category_id")
    is_new = lag("month").over(supplier_window).isNull()
    category_changed = ~category.eqNullSafe(lag(category).over(supplier_window))
    category_periods = (
        build_supplier_states(Extracts(spark, source_dir))
        .filter(col("valid_from_date") <= date(year, 12, 31))
        .groupBy("supplier_id", month.alias("month"))
        .agg(_latest_category())
        .select(
            category,
            col("month").alias("first_month"),
            (lead("month", 1, 13).over(supplier_window) - 1).alias("last_month"),
            (is_new | category_changed).alias("joined"),
        )
    )
    return (
        category_periods.groupBy(*category_periods.columns)
        .count()
        .withColumn("month", explode(sequence("first_month", "last_month")))
        .filter("month > 0")
        .groupBy(
            expr(f"last_day(make_date({year}, month, 1))").alias("month_end"), category
        )
        .agg(
            F.sum("count").alias("supplier_count"),
            expr("sum(IF(joined AND month = first_month, count, 0)) AS joined_count"),
        )
    )


def _latest_category() -> Column:
    """Return the category of the latest effective state in a group."""
    return F.max(struct(*EFFECTIVE_ORDER_COLUMNS))["supplier_category_id"].alias(
        "supplier_category_id"
    )
