"""Upsert into a partitioned table, rewriting only partitions with replaced or deleted rows."""

from collections.abc import Iterable
from heapq import nlargest
from itertools import batched, chain, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, lit, shiftright

from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.session import materialize
from sparkmart.sources.lake import Table

# Keys are grouped into roughly this many buckets at most, then merged into a few scan ranges.
MAX_KEY_BUCKETS = 4096
MAX_RANGES = 16


def materialize_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct values of `key`, for use in filtering much larger tables."""
    return materialize(df.select(key).distinct())


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a range predicate that matches all given integer keys and excludes the widest gaps.

    Unlike a join, the predicate is pushed down to the Parquet scan, which skips row groups and
    pages outside the ranges. An outlier key gets its own range instead of widening the others.
    """
    (key,), shifts = keys_df.columns, range(0, 64, 8)
    keys_df = keys_df.dropna().select(col(key).cast("bigint"))
    bucket_counts = keys_df.agg(
        *(approx_count_distinct(shiftright(key, bits), 0.2) for bits in shifts)
    )
    shift = next(
        bits
        for bits, n in zip(shifts, bucket_counts.first(), strict=True)
        if n <= MAX_KEY_BUCKETS
    )
    bucket_bounds = (
        keys_df.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    )
    if not (bucket_ranges := sorted((low, high) for _, low, high in bucket_bounds)):
        return lit(False)
    gaps = ((high, low) for (_, high), (low, _) in pairwise(bucket_ranges))
    widest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    ranges = batched(
        [bucket_ranges[0][0], *chain(*widest_gaps), bucket_ranges[-1][1]], 2
    )
    return expr(
        " OR ".join(f"{key} BETWEEN {low}L AND {high}L" for low, high in ranges)
    )


def get_affected_partitions(df: DataFrame, table: Table) -> list[str]:
    """Return the names of the table partitions that the rows of `df` belong to."""
    return [str(name) for (name,) in df.select(table.partition_by).distinct().collect()]


def replace_rows_by_key(
    table: Table,
    keys_df: DataFrame,
    updates_df: DataFrame,
    within: Iterable[str] | None = None,
    **metadata: Any,
) -> None:
    """Delete the rows matching `keys_df` and insert `updates_df` in a single commit.

    If the keys are known to be in certain partitions, pass them as `within` to scan only those.
    """
    keys_df = broadcast_if_small(keys_df)
    affected_partitions = get_affected_partitions(
        table.read(within).join(keys_df, keys_df.columns, "semi"), table
    )
    unchanged_df = table.read(affected_partitions).join(
        keys_df, keys_df.columns, "anti"
    )
    table.publish(
        table.stage(updates_df.unionByName(unchanged_df)),
        replacing=affected_partitions,
        **metadata,
    )
