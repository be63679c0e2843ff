"""Global row numbers and running totals without a single-partition sort.

The table is range-partitioned by the sort order. Each partition is counted or summed independently,
and only those per-partition totals are needed to compute each partition's starting offset.
"""

from collections.abc import Sequence
from decimal import Decimal, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from sparkmart.session import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IDS_PER_PARTITION = 1 << 33
# Spark's maximum decimal precision exceeds that of Python's default decimal context.
_MAX_DECIMAL_PRECISION = 38


def add_row_numbers(
    rows: DataFrame, order: SortOrder, output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers in the given order, starting at `first`.

    The result is partitioned and sorted in that order, so writing it produces sorted files.
    """
    return add_row_numbers_and_count(rows, order, output_column, first)[0]


def add_row_numbers_and_count(
    rows: DataFrame, order: SortOrder, output_column: str, first: int
) -> tuple[DataFrame, int]:
    """Return the result of `add_row_numbers` together with the total row count."""
    sorted_df = _materialize_sorted_partitions(rows, order)
    (row_offsets,) = _compute_partition_offsets(sorted_df, F.count("*"))
    row_number = _lookup_partition_value(
        [first + offset for offset in row_offsets], "bigint"
    ) + col("_place")
    return (
        sorted_df.withColumn(output_column, row_number).drop("_slice", "_place"),
        row_offsets[-1],
    )


def add_rank_and_running_total(
    rows: DataFrame, order: SortOrder, value_column: str
) -> DataFrame:
    """Add `rank` (1..n), plus the inclusive `running_total` and `grand_total` of `value_column`."""
    sorted_df = _materialize_sorted_partitions(rows, order)
    row_offsets, sum_offsets = _compute_partition_offsets(
        sorted_df, F.count("*"), F.sum(value_column)
    )
    ((_, total_type),) = sorted_df.select(F.sum(value_column)).dtypes
    partition_running_sum = F.sum(value_column).over(
        Window.partitionBy("_slice").orderBy("_place")
    )
    return sorted_df.withColumns(
        {
            "rank": _lookup_partition_value(row_offsets, "bigint") + col("_place") + 1,
            "running_total": _lookup_partition_value(sum_offsets, total_type)
            + partition_running_sum,
            "grand_total": lit(str(sum_offsets[-1])).cast(total_type),
        }
    ).drop("_slice", "_place")


def add_running_totals(
    rows: DataFrame, order: SortOrder, /, **counts: Column
) -> DataFrame:
    """Add an inclusive bigint running total of each integer expression, named by its keyword."""
    sorted_df = _materialize_sorted_partitions(rows, order)
    sum_offsets = _compute_partition_offsets(sorted_df, *map(F.sum, counts.values()))
    partition_window = Window.partitionBy("_slice").orderBy("_place")
    totals = {
        name: _lookup_partition_value(offsets, "bigint")
        + F.sum(count).over(partition_window)
        for (name, count), offsets in zip(counts.items(), sum_offsets, strict=True)
    }
    return sorted_df.withColumns(totals).drop("_slice", "_place")


def _materialize_sorted_partitions(rows: DataFrame, order: SortOrder) -> DataFrame:
    # Break ties by source partition ID. This spreads any number of equal rows across partitions
    # and, unlike a random salt, is deterministic when a task is retried.
    sorted_df = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": spark_partition_id(),
                "_place": monotonically_increasing_id() % _ROW_IDS_PER_PARTITION,
            }
        )
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, *aggregates: Column
) -> list[list[int | Decimal]]:
    """For each aggregate, return every partition's starting offset followed by the grand total."""
    partition_totals = {
        index: totals
        for index, *totals in sorted_df.groupBy("_slice").agg(*aggregates).collect()
    }
    zeros = [0] * len(aggregates)
    ordered_totals = [
        partition_totals.get(index, zeros)
        for index in range(max(partition_totals, default=0) + 1)
    ]
    with localcontext(prec=_MAX_DECIMAL_PRECISION):
        return [
            list(accumulate((total or 0 for total in totals), initial=0))
            for totals in zip(*ordered_totals, strict=True)
        ]


def _lookup_partition_value(values: Sequence[int | Decimal], data_type: str) -> Column:
    elements_sql = ", ".join(f"CAST({value} AS {data_type})" for value in values)
    return expr(f"array({elements_sql})[_slice]")
