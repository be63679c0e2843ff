"""Join utilities for skewed data, where a few hot keys account for a large share of the rows.

Adaptive query execution (AQE) only splits a skewed partition once it reaches hundreds of megabytes
and several times the median size. Rows with the same key compress so well that they often stay
below these thresholds, so the sales joins detect hot keys from a sample and salt only those keys.
Misclassifying a key affects performance but never changes the result.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr, isnotnull, row_number

from sparkmart.operators.broadcasting import fits_broadcast
from sparkmart.operators.grouping import union_all

HotKeys = Collection[int | None]
HotKeyFinder = Callable[[], HotKeys]

SAMPLE_FRACTION = 0.02
# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_KEY_ROWS = 2000


def find_hot_values(*key_dfs: DataFrame) -> list[HotKeys]:
    """Return the hot keys for each integer column of each DataFrame.

    A key is hot if it would fill a shuffle partition alone. All inputs are sampled in one Spark job.
    """
    return find_hot_values_and_size(*key_dfs)[0]


def find_hot_values_and_size(*key_dfs: DataFrame) -> tuple[list[HotKeys], int]:
    """Return the hot keys (see `find_hot_values`) and the largest input's estimated row count."""
    hot_keys, max_sample_rows = _find_hot_values_in_samples(
        [_sample(df) for df in key_dfs]
    )
    return hot_keys, round(max_sample_rows / SAMPLE_FRACTION)


def find_hot_links(rows: DataFrame, lookup: DataFrame, key: str, link: str) -> HotKeys:
    """Return the hot keys of the lookup column `link` after joining `rows` to `lookup` on `key`."""
    joined_df = _sample(rows.select(key)).join(lookup, key, "left")
    (hot_keys,), _ = _find_hot_values_in_samples([joined_df.select(link)])
    return hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys = (),
    hot_right: HotKeys = (),
    also: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Equi-join with an optional extra condition `also`, salting hot keys in the first join column.

    Hot-key rows are salted by partition ID, which is stable across task retries and also spreads
    exact duplicates. Matching rows on the other side are replicated for every salt value. `how`
    is inner, left, semi or anti; only inner joins support hot keys on the right. The join runs in
    at least `partitions` tasks if given; otherwise Spark chooses the parallelism.
    """
    if hot_right and how != "inner":
        raise ValueError(f"A {how} join must not copy the rows of its left side")
    if hot_left or hot_right:
        hot_right = set(hot_right) - set(hot_left)
        left = _add_salt(left, on[0], spread=hot_left, copied=hot_right)
        right = _add_salt(right, on[0], spread=hot_right, copied=hot_left)
        on = [*on, "_salt"]
    if partitions:
        left = left.repartition(partitions, *on)
        right = right.repartition(partitions, *on)
    if also is None:
        return left.join(right, list(on), how).drop("_salt")
    right_aliases = {column: f"_right_{column}" for column in on}
    key_conditions = (
        expr(f"{column} = {alias}") for column, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, also], how
    )
    return joined_df.drop("_salt", *right_aliases.values())


def balanced_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    find_hot: HotKeyFinder | None = None,
    also: Column | None = None,
    max_rows: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join to a lookup with few rows per key: broadcast it if it fits, otherwise use a salted join.

    Hot keys are detected by sampling `rows`. Pass `find_hot` if `rows` is expensive to compute,
    and `max_rows` if the lookup's row count has a known bound. `partitions` applies to salted joins.
    """
    on = [on] if isinstance(on, str) else on
    if fits_broadcast(lookup, max_rows=max_rows):
        return salted_join(rows, broadcast(lookup), on, how, also=also)
    hot_keys = find_hot() if find_hot else find_hot_values(rows.select(on[0]))[0]
    return salted_join(
        rows, lookup.hint("merge"), on, how, hot_keys, also=also, partitions=partitions
    )


@dataclass(frozen=True)
class SaltedPartitioner:
    """Partitions rows by `key` and a salt so that several operations can share one shuffle.

    Partitioned rows have a `_salt` column that splits up hot keys. They are not shuffled again by
    `join`, or by any aggregation or window whose keys include all of `columns`.
    """

    key: str
    hot: HotKeys
    partitions: int

    @property
    def columns(self) -> list[str]:
        return [self.key, "_salt"]

    def deal(self, rows: DataFrame, parted_by: str) -> DataFrame:
        """Repartition by key and salt. Hot keys are salted with a hash of `parted_by`."""
        bucket_sql = f"pmod(hash({parted_by}), {_get_shuffle_partitions(rows)})"
        salt = expr(f"IF({_build_in_predicate(self.key, self.hot)}, {bucket_sql}, 0)")
        return rows.withColumn("_salt", salt).repartition(
            self.partitions, *self.columns
        )

    @contextmanager
    def kept(self, rows: DataFrame, parted_by: str) -> Iterator[DataFrame]:
        """Repartition and persist rows within the context. A checkpoint would lose partitioning."""
        partitioned_df = self.deal(rows, parted_by).sortWithinPartitions(
            *self.columns, parted_by
        )
        partitioned_df.persist(StorageLevel.DISK_ONLY)
        try:
            # Spark only uses a cache's partitioning once the cache is materialized.
            partitioned_df.count()
            yield partitioned_df
        finally:
            partitioned_df.unpersist()

    def join(self, partitioned_df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join partitioned rows to a lookup with one row per key, shuffling only the lookup."""
        lookup = _add_salt(lookup, self.key, spread=(), copied=self.hot)
        lookup = lookup.repartition(self.partitions, *self.columns)
        return partitioned_df.join(lookup.hint("shuffle_hash"), self.columns)


def _sample(rows: DataFrame) -> DataFrame:
    return rows.sample(SAMPLE_FRACTION, seed=0)


def _find_hot_values_in_samples(
    samples: Sequence[DataFrame],
) -> tuple[list[HotKeys], int]:
    column_indices = count()
    values_df = union_all(
        _unpivot_keys(sample_df, column_indices) for sample_df in samples
    )
    partitions = _get_shuffle_partitions(values_df)
    # There are always fewer hot keys than partitions, so the rank cutoff below cannot drop any.
    frequency_window = Window.partitionBy("key").orderBy(desc("rows"))
    top_counts = (
        values_df.groupingSets([["key", "value"], ["key"]], "key", "value")
        .agg(expr("count(*) AS rows"), expr("grouping(value) = 1 AS is_total"))
        .filter(f"rows > {MIN_HOT_KEY_ROWS * SAMPLE_FRACTION}")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(f"rank <= {partitions + 1}")
        .collect()
    )
    avg_partition_rows = {
        row.key: row.rows / partitions for row in top_counts if row.is_total
    }
    hot_keys = [set() for sample_df in samples for _ in sample_df.columns]
    for row in top_counts:
        if not row.is_total and row.rows > avg_partition_rows[row.key]:
            hot_keys[row.key].add(row.value)
    return hot_keys, max((row.rows for row in top_counts), default=0)


def _unpivot_keys(sample_df: DataFrame, column_indices: Iterator[int]) -> DataFrame:
    """Unpivot all columns into (key, value) rows, where `key` is the column index."""
    stack_args = ", ".join(
        f"{next(column_indices)}, bigint({column})" for column in sample_df.columns
    )
    return sample_df.selectExpr(
        f"stack({len(sample_df.columns)}, {stack_args}) AS (key, value)"
    )


def _add_salt(rows: DataFrame, key: str, spread: HotKeys, copied: HotKeys) -> DataFrame:
    num_salts = _get_shuffle_partitions(rows)
    salt = expr(
        f"IF({_build_in_predicate(key, spread)}, spark_partition_id() % {num_salts}, 0)"
    )
    rows = rows.withColumn("_salt", salt)
    if not copied:
        return rows
    explode_salts_sql = f"explode(IF({_build_in_predicate(key, copied)}, sequence(0, {num_salts - 1}), array(_salt)))"
    return rows.filter(isnotnull(key)).withColumn("_salt", expr(explode_salts_sql))


def _build_in_predicate(key: str, values: HotKeys) -> str:
    literals = (
        ", ".join(f"{value}L" for value in sorted(set(values) - {None})) or "NULL"
    )
    return f"IF({key} IS NULL, {None in values}, {key} IN ({literals}))"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
