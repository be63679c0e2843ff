import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmart.llm.queries import balanced_shards
from sparkmart.llm.sharding import Boundary, CapacitySearch, assign_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, sha256, read_texts
from tests.support import executed_plans


def min_shard_capacity(sizes: list[int], n_shards: int) -> int:
    """Compute the minimum shard capacity by dynamic programming over all split points."""
    prefix_sums = np.cumsum([0, *sizes])
    capacities = prefix_sums
    for _ in range(n_shards - 1):
        ends = enumerate(prefix_sums, start=1)
        capacities = [
            np.maximum(capacities[:n], end - prefix_sums[:n]).min() for n, end in ends
        ]
    return capacities[-1]


def assert_optimal_sharding(assignments, rows, n_shards: int) -> None:
    doc_metadata = [
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))
        for i, t in rows
    ]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == Counter(doc_metadata)
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    group_sizes = Counter()
    for (_, text), (_, size, _) in zip(rows, doc_metadata, strict=True):
        group_sizes[sha256(text or "")] += size
    assert sorted(shards) == list(range(min(n_shards, len(group_sizes))))
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(group_sizes)
    max_shard_size = max(sum(row.size for row in shard) for shard in shards.values())
    assert max_shard_size == min_shard_capacity(
        [size for _, size in sorted(group_sizes.items())], n_shards
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30) | st.integers(1, 3000), max_size=120), st.integers(1, 9)
)
def test_capacity_search_finds_optimal_splits_with_small_fetches(sizes, n_shards):
    prefix_sums = list(accumulate(sizes, initial=0))
    search = CapacitySearch(
        len(sizes),
        n_shards,
        lambda indices: [Boundary(n, prefix_sums[n], n) for n in indices],
        2,
    )
    offsets = [*(start.size for start in search.shard_starts()), prefix_sums[-1]]
    shard_sizes = [end - start for start, end in pairwise(offsets)]
    assert max(shard_sizes) == search.capacity() == min_shard_capacity(sizes, n_shards)
    assert len(shard_sizes) == n_shards and min(shard_sizes) >= 0
    assert sum(size > 0 for size in shard_sizes) == min(n_shards, len(sizes))


def test_capacity_search_fetches_few_boundaries_for_large_corpus():
    fetch_sizes = []

    def fetch_boundaries(indices):
        fetch_sizes.append(len(indices))
        return [
            Boundary(n, 3000 * n + zlib.crc32(b"%d" % n) % 2900, n) for n in indices
        ]

    n_groups = 3 * 10**10
    assert (
        0
        <= CapacitySearch(n_groups, 24, fetch_boundaries).capacity()
        - 3000 * n_groups // 24
        < 6000
    )
    assert len(fetch_sizes) <= 10 and max(fetch_sizes) <= 16_384


def test_sample_corpus_is_sharded_optimally_without_python_udfs(spark, small_dir):
    with executed_plans(spark) as plans:
        assignments = balanced_shards(spark, small_dir).collect()
    assert_optimal_sharding(assignments, read_texts(small_dir), 24)
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow")
    )


@pytest.mark.parametrize("n_shards", [1, 4, 40])
def test_assigns_slot_to_every_edge_case_row(spark, n_shards):
    assignments = assign_shards(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), n_shards
    ).collect()
    assert_optimal_sharding(assignments, EDGE_CASE_DOCUMENTS, n_shards)


def test_sharding_handles_skewed_groups(spread_spark):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 200}") for n in range(6000)]
    assert_optimal_sharding(
        assign_shards(make_documents_df(spread_spark, rows), 8).collect(), rows, 8
    )
