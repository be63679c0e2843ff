"""Revenue reports by geography, time period and stock item."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    desc,
    expr,
    first,
    grouping_id,
    lag,
    max_by,
    row_number,
    struct,
    trunc,
    when,
    year,
)

from sparkmart.functions.dates import month_index
from sparkmart.functions.measures import (
    MONEY_TYPE,
    label,
    money_sum,
    safe_divide,
    sum_or_zero,
)
from sparkmart.operators.grouping import union_all
from sparkmart.operators.history import build_validity_periods
from sparkmart.operators.ordering import add_rank_and_running_total
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from sparkmart.star.attributes import get_customer_attributes, get_stock_item_attributes

GEOGRAPHY_COLUMNS = ("continent", "country_name", "state_province_name")

# An item qualifies for a class if higher-ranked items total less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def sales_geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales by continent, country and state province, with subtotals and a grand total.

    `rollup_level` is the number of grouping columns and distinguishes subtotals from unknown
    locations. An order resent under another customer may span locations but counts once per row.
    """
    extracts = Extracts(spark, source_dir)
    locations = get_customer_attributes(extracts, *GEOGRAPHY_COLUMNS).select(
        "customer_id", *map(label, GEOGRAPHY_COLUMNS)
    )
    sales = (
        Sales.of(extracts)
        .with_customers(locations)
        .weighted(["customer_id", *GEOGRAPHY_COLUMNS])
    )
    # Each customer has one location, so customer counts are additive across levels, like the sums.
    sums = [F.sum("quantity").alias("quantity"), money_sum("revenue").alias("revenue")]
    customer_totals = sales.groupBy(*GEOGRAPHY_COLUMNS, "customer_id").agg(*sums)
    level = len(GEOGRAPHY_COLUMNS) - bit_count(grouping_id())
    orders_by_level = array(
        *(
            expr(f"sum(IF(first_level <= {n}, orders, 0))")
            for n in range(len(GEOGRAPHY_COLUMNS) + 1)
        )
    )
    metrics = {
        "total_quantity": F.sum("quantity"),
        "revenue": money_sum("revenue"),
        "order_count": orders_by_level[level],
        "customer_count": count("customer_id"),
    }
    return (
        union_all([customer_totals, _count_orders_by_first_rollup_level(sales)])
        .rollup(*GEOGRAPHY_COLUMNS)
        .agg(
            level.alias("rollup_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("rollup_level", *GEOGRAPHY_COLUMNS, *metrics)
    )


def top_items_per_territory(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """List the best-selling stock items by revenue for each year and sales territory.

    Spark applies the rank limit within each task before the shuffle, so a large territory does not
    send all of its items to one task.
    """
    extracts = Extracts(spark, source_dir)
    items = get_stock_item_attributes(extracts, "stock_item_name")
    sales = _get_dated_sales_with_territory(extracts).weighted(
        of_order=[year("order_date").alias("sales_year"), "sales_territory"],
        of_line=["stock_item_id"],
    )
    group_columns = ["sales_year", "sales_territory"]
    rank_window = Window.partitionBy(*group_columns).orderBy(
        desc("revenue"), "stock_item_id"
    )
    return (
        sales.groupBy(*group_columns, "stock_item_id")
        .agg(money_sum("revenue").alias("revenue"))
        .filter("revenue IS NOT NULL")
        .join(items, "stock_item_id")
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= top)
        .select(
            *group_columns, "item_rank", "stock_item_id", "stock_item_name", "revenue"
        )
    )


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue per territory, with year-to-date totals and year-over-year growth."""
    extracts = Extracts(spark, source_dir)
    sales = _get_dated_sales_with_territory(extracts).weighted(
        of_order=["sales_territory", trunc("order_date", "month").alias("sales_month")],
    )
    territory_window = Window.partitionBy("sales_territory").orderBy(
        month_index("sales_month")
    )
    prior_year_window = territory_window.rangeBetween(-12, -12)
    ytd_window = Window.partitionBy("sales_territory", year("sales_month")).orderBy(
        "sales_month"
    )
    return (
        sales.groupBy("sales_territory", "sales_month")
        .agg(sum_or_zero("revenue").cast(MONEY_TYPE).alias("revenue"))
        .withColumn("prior_year_revenue", first("revenue").over(prior_year_window))
        .select(
            "sales_territory",
            "sales_month",
            "revenue",
            F.sum("revenue").over(ytd_window).alias("year_to_date"),
            "prior_year_revenue",
            (safe_divide("revenue", "prior_year_revenue") - 1).alias("growth"),
        )
    )


def stock_item_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all stock items by revenue and classify them as A, B or C by cumulative share.

    Shares are based on positive revenue only. Items with zero or negative revenue are class C.
    """
    extracts = Extracts(spark, source_dir)
    item_revenue = (
        Sales.of(extracts)
        .weighted(of_line=["stock_item_id"])
        .groupBy("stock_item_id")
        .agg(money_sum("revenue").alias("revenue"))
    )
    items = (
        get_stock_item_attributes(extracts)
        .join(item_revenue, "stock_item_id", "left")
        .withColumn("revenue", expr("coalesce(revenue, 0)"))
        .withColumn("gain", expr("greatest(revenue, 0)"))
    )
    ranked_items = add_rank_and_running_total(
        items, [desc("revenue"), "stock_item_id"], "gain"
    )
    preceding_revenue = expr("running_total - gain")
    total_revenue = col("grand_total")
    return ranked_items.select(
        "stock_item_id",
        "revenue",
        col("rank").alias("revenue_rank"),
        safe_divide("running_total", total_revenue).alias("cumulative_share"),
        when(col("revenue") <= 0, "C")
        .when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def stock_item_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each stock item's price history as validity periods.

    The extract has only the current list price, so history is derived from sales. Each month uses
    its most frequent positive price (the highest on a tie), which stays valid until it changes.
    """
    extracts = Extracts(spark, source_dir)
    lines = extracts.read("sales_order_lines").filter(
        "unit_price > 0 AND stock_item_id IS NOT NULL"
    )
    sales = Sales.between(
        lines.withColumn("price", col("unit_price")),
        extracts.read("sales_orders").filter("order_date IS NOT NULL"),
    )
    month = trunc("order_date", "month").alias("valid_from_date")
    item_window = Window.partitionBy("stock_item_id").orderBy("valid_from_date")
    price_counts = (
        sales.weighted([month], ["stock_item_id", "price"])
        .groupBy("stock_item_id", "valid_from_date", "price")
        .agg(F.sum("sale_count").alias("sales"))
    )
    monthly_prices = (
        sales.spread(price_counts, "stock_item_id", "valid_from_date")
        .groupBy("stock_item_id", "valid_from_date")
        .agg(max_by("price", struct("sales", "price")).alias("unit_price"))
    )
    price_changes = (
        sales.spread(monthly_prices, "stock_item_id")
        .withColumn("previous", lag("unit_price").over(item_window))
        .filter("unit_price IS DISTINCT FROM previous")
        .select("stock_item_id", "unit_price", "valid_from_date")
    )
    return build_validity_periods(price_changes, "stock_item_id", "unit_price")


def _count_orders_by_first_rollup_level(sales: DataFrame) -> DataFrame:
    """Count orders by location and the first rollup level at which they count for that location.

    An order counts at every level for its first location in sort order. For each later location,
    it counts from the first level that differs from the previous location. These counts are
    additive, which avoids shuffling every order once per level for a distinct count.
    """
    order_window = Window.partitionBy("order_id").orderBy(*GEOGRAPHY_COLUMNS)
    first_level = when(row_number().over(order_window) == 1, 0)
    for level, column in enumerate(GEOGRAPHY_COLUMNS, start=1):
        matches_previous = lag(column).over(order_window).eqNullSafe(col(column))
        first_level = first_level.when(~matches_previous, level)
    return (
        sales.select("order_id", *GEOGRAPHY_COLUMNS)
        .distinct()
        .withColumn("first_level", first_level)
        .groupBy(*GEOGRAPHY_COLUMNS, "first_level")
        .agg(count("*").alias("orders"))
    )


def _get_dated_sales_with_territory(extracts: Extracts) -> Sales:
    customers = get_customer_attributes(extracts, "sales_territory")
    territories = customers.select("customer_id", label("sales_territory"))
    return Sales.of(extracts, "order_date IS NOT NULL").with_customers(territories)
