import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sparkmart.llm.components import find_connected_components
from sparkmart.llm.queries import near_duplicates
from sparkmart.llm.simhash import SimHashDedup
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    lower_ascii,
    generate_words,
    read_texts,
)
from tests.support import to_multiset


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_near_duplicate_pairs(fingerprints, max_distance: int):
    return (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    )


def brute_force_dedup(rows) -> Counter:
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = connected(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints), 2)
    )
    min_doc_ids = {}
    for (doc_id, _), fp in zip(rows, fingerprints, strict=True):
        if doc_id is not None:
            min_doc_ids[components[fp]] = min(
                doc_id, min_doc_ids.get(components[fp], doc_id)
            )
    return Counter(
        (row[0], fp, min_doc_ids.get(components[fp]))
        for row, fp in zip(rows, fingerprints)
    )


def to_unsigned_fingerprints(result) -> Counter:
    return Counter(
        (doc_id, fp % 2**64, component)
        for doc_id, fp, component in to_multiset(result).elements()
    )


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    expected = brute_force_dedup(read_texts(medium_dir))
    expected_hex = Counter(
        (doc_id, f"{fp:016x}", component) for doc_id, fp, component in expected
    )
    assert to_multiset(near_duplicates(spark, medium_dir)) == expected_hex


def test_assigns_component_to_every_edge_case_row(spark):
    result = SimHashDedup().components(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    assert to_unsigned_fingerprints(result) == brute_force_dedup(EDGE_CASE_DOCUMENTS)


def test_filter_keeps_one_complete_row_per_component(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    deduped_rows = to_multiset(SimHashDedup().filter(docs))
    assert deduped_rows <= to_multiset(docs)
    ids = Counter(row[0] for row in deduped_rows.elements())
    assert ids == Counter([1, 4, 6, 7, 8, 8, None, None, -(2**63), 9])


def test_large_near_duplicate_cluster_matches_brute_force(spread_spark):
    rng = random.Random(2)
    original = generate_words(rng, 300)
    rows = []
    for doc_id in range(900):
        edit_index = rng.randrange(300)
        edited = [
            *original[:edit_index],
            *generate_words(rng, 1),
            *original[edit_index + 1 :],
        ]
        rows.append(
            (doc_id, " ".join(edited if doc_id % 3 else generate_words(rng, 20)))
        )
    result = SimHashDedup(crowded_bucket=8).components(
        make_documents_df(spread_spark, rows)
    )
    assert to_unsigned_fingerprints(result) == brute_force_dedup(rows)


@pytest.mark.parametrize(
    "max_distance, segments, crowded_bucket",
    [(2, 2, 1000), (2, 2, 3), (2, 2, 0), (3, 2, 4), (3, 4, 6), (1, 4, 2), (0, 2, 2)],
)
def test_edges_respect_max_distance_and_connect_all_near_duplicates(
    spark, max_distance, segments, crowded_bucket
):
    rng, fingerprints = random.Random(3), set()
    for _ in range(25):
        base_fingerprint, noise_bits = rng.getrandbits(64), [
            63,
            *rng.sample(range(63), 11),
        ]
        for _ in range(rng.randrange(1, 30)):
            fingerprints.add(
                base_fingerprint
                ^ sum(1 << bit for bit in noise_bits if rng.random() < 0.3)
            )
    fingerprints = {fp - 2**64 * (fp >> 63) for fp in fingerprints}
    dedup = SimHashDedup(
        3, max_distance, segments=segments, crowded_bucket=crowded_bucket
    )
    edges = to_multiset(
        dedup.links(
            spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint")
        )
    )
    assert all(hamming_distance(a, b) <= max_distance for a, b in edges)
    assert connected(fingerprints, edges) == connected(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_finds_connected_components_of_long_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 3000)]
        + [(900, 901)]
    )
    labels = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert connected(labels, labels.items()) == connected(labels, edges)
    assert len(labels) == 3302 and len(set(labels.values())) == 3
