"""Estimate partition counts from row counts.

Adaptive query execution coalesces shuffle partitions by compressed size and never exceeds the
session's configured count. Narrow rows take about 20 times that size when sorted and aggregated.
"""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that uses every core and caps tasks at about `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, ceil(num_rows / ROWS_PER_TASK))
