"""Approximate statistics for large extracts, using mergeable sketches to avoid full shuffles."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    month,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    year,
)

from sparkmart.functions.measures import MONEY_TYPE, line_amount
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.grouping import union_all
from sparkmart.operators.ordering import add_rank_and_running_total
from sparkmart.quality.profiles import aggregate_column_metrics
from sparkmart.session import run_concurrently, materialize
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from sparkmart.star.attributes import get_stock_item_attributes
from sparkmart.star.warehouse import Warehouse

# HyperLogLog sketches with 2^14 registers: 8 KB each, and a standard error of 0.8%.
SKETCH_BITS = 14
# Merge per-task sketches into this many groups first, so no single task has to merge them all.
SKETCH_PARTITIONS = 64

HISTOGRAM_BUCKETS = 100

# The join keys of the fact load, and the minimum percentage of rows that makes a value a hot key.
JOIN_KEYS = (
    ("sales_order_lines", "stock_item_id"),
    ("sales_order_lines", "order_id"),
    ("sales_orders", "customer_id"),
)
HOT_KEY_THRESHOLD_PERCENT = 1

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Amounts below this have at most 15 digits, so they round-trip through a double without loss.
DOUBLE_PRECISION_LIMIT = 10**13


def approx_column_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for each order and order line column."""
    extracts = Extracts(spark, source_dir)
    tables = ("sales_order_lines", "sales_orders")
    sketches = union_all(
        _build_column_sketches(table, extracts.read(table)) for table in tables
    )
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("values")).alias("null_count"),
        least(distinct_estimate, F.sum("values")).alias("approx_distinct"),
    )


def approx_order_date_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an equi-depth histogram of order dates to estimate selectivity and split loads evenly.

    It uses one count per date, which is as compact as a sketch and gives exact boundaries. If a
    date spans several buckets, all of its rows are counted in the first.
    """
    orders = Extracts(spark, source_dir).read("sales_orders")
    daily_counts = orders.filter("order_date IS NOT NULL").groupBy("order_date").count()
    bucket_ranges = add_rank_and_running_total(
        daily_counts, ["order_date"], "count"
    ).selectExpr(
        "order_date",
        "count",
        f"int((running_total - count) * {HISTOGRAM_BUCKETS} div grand_total) + 1 AS own_bucket",
        f"int(running_total * {HISTOGRAM_BUCKETS} div grand_total) AS last_closed",
    )
    buckets = sequence("own_bucket", greatest("own_bucket", "last_closed"))
    return (
        bucket_ranges.withColumn("bucket", explode(buckets))
        .groupBy("bucket")
        .agg(
            F.max("order_date").alias("upper_date"),
            expr("sum(IF(bucket = own_bucket, count, 0)) AS bucket_rows"),
        )
    )


def approx_distinct_orders(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate distinct orders and customers per month, per year and overall.

    One pair of sketches per month is stored in `statistics/monthly_sketches`. Yearly and overall
    estimates merge those sketches, so a customer active in several months is counted once.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    month_columns = [
        year("order_date").alias("sales_year"),
        month("order_date").alias("sales_month"),
    ]
    sales = Sales.of(warehouse.extracts, "order_date IS NOT NULL").weighted(
        [*month_columns, "customer_id"]
    )
    monthly_sketches = sales.groupBy("sales_year", "sales_month").agg(
        F.sum("sale_count").alias("sale_count"),
        hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )
    sketch_table = warehouse.table(
        "statistics/monthly_sketches", monthly_sketches.schema
    )
    sketch_table.replace(monthly_sketches)

    metrics = {
        "sale_count": F.sum("sale_count"),
        "approx_orders": hll_sketch_estimate(hll_union_agg("orders")),
        "approx_customers": hll_sketch_estimate(hll_union_agg("customers")),
    }
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END"
    )
    return (
        sketch_table.read()
        .rollup("sales_year", "sales_month")
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", "sales_year", "sales_month", *metrics)
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find join key values that account for at least 1% of rows and would skew the fact load."""
    extracts = Extracts(spark, source_dir)
    jobs = (
        partial(_find_hot_keys, extracts, table, column) for table, column in JOIN_KEYS
    )
    return union_all(run_concurrently(spark, *jobs))


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per year and supplier category.

    Each estimate is an amount that occurs in its group.
    """
    extracts = Extracts(spark, source_dir)
    groups = ["sales_year", "supplier_category_id"]
    amounts = (
        Sales.of(extracts)
        .with_items(get_stock_item_attributes(extracts, "supplier_category_id"))
        .pairs()
        .withColumn("sales_year", year("order_date"))
        .select(*groups, line_amount().alias("amount"))
        .filter("amount IS NOT NULL")
    )
    quantile_values = percentile_approx(
        expr("double(amount)"), [*QUANTILES.values()], QUANTILE_ACCURACY
    )
    estimates = materialize(
        amounts.groupBy(*groups).agg(
            count("*").alias("amount_count"),
            *(
                quantile_values[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
    if estimates.filter(
        greatest(*map(F.abs, QUANTILES)) >= DOUBLE_PRECISION_LIMIT
    ).isEmpty():
        return estimates.withColumns(
            {name: col(name).cast(MONEY_TYPE) for name in QUANTILES}
        )
    return _restore_exact_amounts(estimates, amounts, groups)


def _restore_exact_amounts(
    estimates: DataFrame, amounts: DataFrame, groups: list[str]
) -> DataFrame:
    """Replace each estimate with the smallest amount in its group that casts to the same double."""
    keyed_amounts = amounts.select(struct(*groups).alias("group"), "amount")
    exact_amounts = (
        expr(f"min(IF(double(amount) = {name}, amount, NULL)) AS {name}")
        for name in QUANTILES
    )
    return (
        keyed_amounts.join(
            broadcast_if_small(estimates), col("group") == struct(*groups)
        )
        .groupBy(*groups, "amount_count")
        .agg(*exact_amounts)
    )


def _build_column_sketches(table: str, rows: DataFrame) -> DataFrame:
    def build_metrics(column: str) -> dict[str, Column]:
        # HLL sketches accept only integers and strings, so use a 64-bit hash to support any type.
        value_hash = when(isnotnull(column), xxhash64(column))
        return {
            "table_name": lit(table),
            "column_name": lit(column),
            "rows": count("*"),
            "values": count(column),
            "sketch": hll_sketch_agg(value_hash, SKETCH_BITS),
        }

    column_metrics = [build_metrics(column) for column in rows.columns]
    partition_groups = rows.withColumn(
        "part", spark_partition_id() % SKETCH_PARTITIONS
    ).groupBy("part")
    # Union a global aggregate over zero rows so that an empty table's columns are still reported.
    return aggregate_column_metrics(partition_groups, column_metrics).union(
        aggregate_column_metrics(rows.limit(0), column_metrics)
    )


def _find_hot_keys(extracts: Extracts, table: str, column: str) -> DataFrame:
    """Find hot key candidates with 200 counters (no false negatives), then count them exactly."""
    values = extracts.read(table).select(col(column).alias("value")).dropna()
    (candidates,) = values.freqItems(
        ["value"], support=HOT_KEY_THRESHOLD_PERCENT / 200
    ).first()
    candidates_sql = ", ".join(f"{value}L" for value in candidates) or "NULL"
    counts = values.groupBy(
        expr(f"IF(value IN ({candidates_sql}), value, NULL)").alias("key_value")
    ).agg(count("*").alias("approx_rows"))
    return (
        counts.selectExpr(
            "collect_list(struct(*)) AS counts", "sum(approx_rows) AS total_rows"
        )
        .select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            inline("counts"),
            "total_rows",
        )
        .filter(
            f"key_value IS NOT NULL AND approx_rows * 100 >= total_rows * {HOT_KEY_THRESHOLD_PERCENT}"
        )
    )
