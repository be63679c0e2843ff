"""Aggregations that reduce hot keys map-side, before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate to one row per key, ahead of a join with a potentially skewed DataFrame.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    and Spark would eliminate that shuffle after a plain `groupBy` on the join key. Returning the
    key as an aggregate of itself forces Spark to keep it.
    """
    first_key, *other_keys = keys
    grouped = df.groupBy(col(first_key).alias("_group"), *other_keys)
    return grouped.agg(F.max(first_key).alias(first_key), *measures).drop("_group")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order` values.

    The remaining columns break ties, and nulls sort lowest. Partial aggregation means each task
    emits one candidate per key, however many duplicates it holds.
    """
    other_columns = [column for column in df.columns if column not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
