"""Partition a corpus into shards, minimizing the maximum shard size. No Python runs on executors.

Rows with identical text form a group that is never split. Groups are ordered by the SHA-256 of
their text, which also randomizes the corpus order, and each shard is a contiguous range of groups.
A capacity is feasible if greedily filling shards up to that size fits all groups; a binary search
finds the minimum feasible capacity.

The groups' running totals stay in Spark. The search collects a bounded number of them to the
driver, and fetches more only from intervals that could still contain a split point.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    crc32,
    explode,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    split,
    unhex,
    when,
)

from sparkmart.llm.documents import column, to_utf8_bytes
from sparkmart.operators.ordering import add_row_numbers, add_running_totals
from sparkmart.session import materialize

# Per-row storage overhead in addition to the text, such as a length prefix.
ROW_OVERHEAD_BYTES = 8
BOUNDARIES_PER_FETCH = 16_384
CAPACITIES_PER_FETCH = 16


class Boundary(NamedTuple):
    """A boundary between two groups, identified by the running totals up to that point."""

    groups: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, `size`, `text_crc32`, and zero-based `shard` and `slot` within it.

    Null text is treated as empty. Rows within a group are ordered by id, nulls first, and duplicate
    rows each get a slot. A shard is empty only if there are fewer groups than shards, and a shard
    grows to fit an oversized group. Other columns are ignored; empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    text = to_utf8_bytes(text_col)
    rows = materialize(
        docs.select(
            column(id_col).alias("id"),
            unhex(sha2(text, 256)).alias("group"),
            (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
        )
    )
    groups = rows.groupBy("group").agg(
        F.sum("size").alias("bytes"), count("*").alias("copies")
    )
    totals = {"groups": lit(1), "size": col("bytes"), "rows": col("copies")}
    boundaries = materialize(
        add_running_totals(groups, ["group"], **totals).select(*Boundary._fields)
    )

    def fetch_boundaries(indices: Collection[int]) -> list[Boundary]:
        index_array = split(lit(",".join(map(str, indices))), ",").cast("array<bigint>")
        single_row = docs.sparkSession.range(1, numPartitions=1)
        lookup_keys = broadcast(single_row.select(explode(index_array).alias("groups")))
        return [
            Boundary(*row)
            for row in boundaries.join(lookup_keys, "groups", "semi").collect()
        ]

    shard_starts = CapacitySearch(
        boundaries.count(), n_shards, fetch_boundaries
    ).shard_starts()
    sharded = _cut(
        add_row_numbers(rows, ["group", "id"], "position", first=0), shard_starts
    )
    return sharded.select(
        col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )


def _cut(numbered_rows: DataFrame, shard_starts: list[Boundary]) -> DataFrame:
    """Add `shard` and `slot` by binary searching the shard starts for each row's `position`."""
    start_positions = expr(
        f"array({', '.join(f'{start.rows}L' for start in shard_starts)})"
    )
    position = col("position")

    def advance_shard(shard: Column, step: Column) -> Column:
        return when(
            get(start_positions, shard + step) <= position, shard + step
        ).otherwise(shard)

    steps = lit([2**bit for bit in reversed(range(len(shard_starts).bit_length()))])
    sharded = numbered_rows.withColumn("shard", aggregate(steps, lit(0), advance_shard))
    return sharded.withColumn("slot", position - get(start_positions, col("shard")))


class CapacitySearch:
    """Finds the minimum feasible capacity, given a callback that fetches boundaries by index.

    Splitting only at fetched boundaries gives an upper bound. Allowing splits anywhere in intervals
    with unfetched boundaries gives a lower bound. The intervals containing these splits are refined
    until the bounds converge. Each fetch requests `batch_size` boundaries, or a few per shard if
    that is more, and shrinks each of those intervals by a constant factor.
    """

    def __init__(
        self,
        n_groups: int,
        n_shards: int,
        fetch: Callable[[Collection[int]], Iterable[Boundary]],
        batch_size: int = BOUNDARIES_PER_FETCH,
    ):
        self._n_shards = n_shards
        self._fetch = fetch
        self._per_fetch = max(batch_size, n_shards)
        self._known = [Boundary(0, 0, 0)]
        self._sizes = [0]
        if n_groups:
            self._open([(0, n_groups)])

    def capacity(self) -> int:
        """Return the size of the largest shard in an optimal partitioning."""
        while (lower := self._least(anywhere=True)) < (
            upper := self._least(anywhere=False)
        ):
            step = (upper - lower) // CAPACITIES_PER_FETCH + 1
            split_indices = {
                self._index_at(split_point)
                for capacity in range(lower, upper, step)
                for anywhere in (True, False)
                for split_point in self._greedy_cuts(capacity, anywhere)
            }
            intervals = [
                self._known[index : index + 2]
                for index in filter(self._hides_more, split_indices)
            ]
            self._open([(start.groups, end.groups) for start, end in intervals])
        return upper

    def shard_starts(self) -> list[Boundary]:
        """Return each shard's start, spreading slack evenly rather than leaving it in the last."""
        capacity = self.capacity()
        sizes = self._sizes
        last_index = len(self._sizes) - 1
        min_starts = [last_index]
        for _ in range(self._n_shards - 1):
            min_starts.append(bisect_left(sizes, sizes[min_starts[-1]] - capacity))
        starts = [0]
        for n_remaining in range(self._n_shards - 1, 0, -1):
            start_offset = sizes[starts[-1]]
            target = start_offset + (sizes[-1] - start_offset) // (n_remaining + 1)
            left = self._index_at(target)
            nearest = left + (
                left < last_index and sizes[left + 1] - target < target - sizes[left]
            )
            max_start = min(
                self._index_at(start_offset + capacity), last_index - n_remaining
            )
            next_index = min(starts[-1] + 1, last_index)
            starts.append(
                max(min(nearest, max_start), min_starts[n_remaining], next_index)
            )
        return [self._known[index] for index in starts]

    def _least(self, anywhere: bool) -> int:
        total = self._sizes[-1]
        return bisect_left(
            range(total),
            True,
            key=lambda size: max(self._greedy_cuts(size, anywhere)) == total,
        )

    def _greedy_cuts(self, capacity: int, anywhere: bool) -> Iterator[int]:
        """Yield each shard's end offset when shards are filled greedily up to `capacity`."""
        offset = 0
        for _ in range(self._n_shards):
            index = self._index_at(offset + capacity)
            offset = (
                offset + capacity
                if anywhere and self._hides_more(index)
                else self._sizes[index]
            )
            yield offset

    def _index_at(self, offset: int) -> int:
        return bisect_right(self._sizes, offset) - 1

    def _hides_more(self, index: int) -> bool:
        """Return whether unfetched boundaries lie between this fetched boundary and the next."""
        fetched = self._known
        return (
            index + 1 < len(fetched)
            and fetched[index + 1].groups > fetched[index].groups + 1
        )

    def _open(self, intervals: Collection[tuple[int, int]]) -> None:
        n_parts = max(2, self._per_fetch // len(intervals))
        indices = {
            start + (end - start) * part // n_parts
            for start, end in intervals
            for part in range(1, n_parts + 1)
        }
        self._known = sorted({*self._known, *self._fetch(indices)})
        self._sizes = [boundary.size for boundary in self._known]
