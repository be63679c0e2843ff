import random
from collections import Counter, defaultdict

import pytest

from sparkmart.llm.exact_dedup import HASH_BASE, HASH_PRIMES, ExactDedup
from sparkmart.llm.queries import exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents_df,
    lower_ascii,
)
from tests.support import to_multiset

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows, normalize=lower_ascii) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalize(text)].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids
        )
    return expected


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        exact_duplicates(spark, medium_dir), medium_dir, "exact_duplicates"
    )


def test_marks_all_edge_case_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    marked = ExactDedup().mark(docs)
    assert marked.columns == [*docs.drop("text", "kept").columns, *RESULT_COLUMNS[1:]]
    assert to_multiset(marked.drop(*RESULT_COLUMNS[1:])) == to_multiset(
        docs.drop("text", "kept")
    )
    assert to_multiset(marked.select(*RESULT_COLUMNS)) == brute_force_dedup(
        EDGE_CASE_DOCUMENTS
    )


def test_filter_keeps_one_complete_row_per_text(spread_spark):
    docs = make_documents_df(spread_spark, EDGE_CASE_DOCUMENTS)
    deduplicated = to_multiset(ExactDedup().filter(docs))
    assert deduplicated <= to_multiset(docs)
    texts = {lower_ascii(text) for _, text in EDGE_CASE_DOCUMENTS}
    assert sorted(lower_ascii(row[1]) for row in deduplicated.elements()) == sorted(
        texts
    )
    assert {row[0] for row in deduplicated} == {
        2,
        3,
        5,
        6,
        7,
        8,
        None,
        -(2**63),
        2**63 - 1,
    }


@pytest.mark.parametrize("chunk_bytes", [3, 64, 2**16])
def test_chunk_hashes_combine_to_full_text_polynomial_hash(spark, chunk_bytes):
    text = "Chunks may end inside a chäräcter. " * 9
    data = lower_ascii(text).encode()
    high, low = (
        sum(x * pow(HASH_BASE, i, p) for i, x in enumerate(data)) % p
        for p in HASH_PRIMES
    )
    fingerprints = ExactDedup(chunk_bytes=chunk_bytes).fingerprints(
        make_documents_df(spark, [(1, text)] * 2)
    )
    assert (
        fingerprints.select("fingerprint", "n_bytes").collect()
        == [(high << 31 | low, len(data))] * 2
    )


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("abA", k=rng.randrange(7)))) for n in range(400)]
    weak_hash_dedup = ExactDedup(fold_case=False, chunk_bytes=2, primes=(2, 3))
    assert to_multiset(
        weak_hash_dedup.mark(make_documents_df(spark, rows)).select(*RESULT_COLUMNS)
    ) == brute_force_dedup(rows, str)


def test_handles_skew_when_a_third_of_rows_share_one_text(spread_spark):
    rows = [
        (n, "the hot text" if n % 3 == 0 else f"text {n // 2}") for n in range(12_000)
    ]
    marked = ExactDedup().mark(make_documents_df(spread_spark, rows))
    assert to_multiset(marked.select(*RESULT_COLUMNS)) == brute_force_dedup(rows)
