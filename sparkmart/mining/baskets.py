"""Frequent itemset mining for stock items that are ordered together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    countDistinct,
    lit,
    size,
    sort_array,
    try_divide,
)

from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import run_concurrently, materialize
from sparkmart.sources.extracts import Extracts

# An itemset is frequent if it meets both the absolute and the relative minimum support.
MIN_SUPPORT_COUNT = 10
MIN_SUPPORT_FRACTION = Fraction(1, 1000)
MAX_ITEMSET_SIZE = 4

# A prefix's projected database is mined in a single task only if it has fewer items than this.
# Otherwise the prefix is extended across the cluster until its projections are small enough.
ITEMS_PER_TASK = 2_000_000


def frequent_item_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four stock items, with exact counts.

    A basket is the distinct items of one order. An infrequent item cannot be in a frequent itemset,
    so only frequent items are collected, and their number bounds the size of any basket.
    """
    order_lines = Extracts(spark, source_dir).read("sales_order_lines")
    order_items = order_lines.select("order_id", "stock_item_id").dropna()
    baskets_per_item = order_items.groupBy("stock_item_id").agg(
        countDistinct("order_id").alias("n")
    )
    total_baskets, item_counts = run_concurrently(
        spark,
        order_items.select("order_id").distinct().count,
        lambda: materialize(baskets_per_item),
    )
    min_count = max(MIN_SUPPORT_COUNT, math.ceil(total_baskets * MIN_SUPPORT_FRACTION))
    frequent_items = item_counts.filter(col("n") >= min_count)
    baskets = materialize(
        balanced_lookup(order_items, frequent_items, "stock_item_id", "semi")
        .groupBy("order_id")
        .agg(collect_set("stock_item_id").alias("items"))
        .filter("size(items) >= 2")
        .select(array("items").alias("sequence"))
    )
    return (
        _mine_frequent_itemsets(baskets, min_count)
        .filter("size(items) >= 2")
        .select(
            array_join(sort_array("items").cast("array<string>"), ",").alias(
                "item_ids"
            ),
            size("items").alias("set_size"),
            "basket_count",
            try_divide("basket_count", lit(total_baskets)).alias("support"),
        )
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Mine frequent itemsets with PrefixSpan, treating each basket as a sequence of length one.

    Unlike FP-growth, PrefixSpan can cap the itemset size, so a few large, similar baskets do not
    trigger a search of all their subsets.
    """
    # PrefixSpan takes a fraction and rounds the count up, so subtract 0.5 to get `min_count`.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    prefix_span = PrefixSpan(
        minSupport=min_support,
        maxPatternLength=MAX_ITEMSET_SIZE,
        maxLocalProjDBSize=ITEMS_PER_TASK,
    )
    return (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .selectExpr("sequence[0] AS items", "freq AS basket_count")
        .filter(col("basket_count") >= min_count)
    )
