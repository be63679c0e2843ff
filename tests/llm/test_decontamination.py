import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sparkmart.llm.decontamination import Decontaminator, ShingleFilter
from sparkmart.llm.queries import benchmark_overlaps
from sparkmart.llm.words import TokenizedTexts
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents_df,
    lower_ascii,
    generate_words,
)
from tests.support import to_multiset

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, "SAME text"),
    (3, "delivered"),
    (10, "same-text"),
    (10, "same-text"),
    (None, "without an id"),
    (4, LONG_TEXT[-300:]),
    (5, "twice é same"),
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_decontaminate(rows, items, window: int = 13) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split(text):
            for start in range(max(len(words) - window + 1, 1)):
                item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = split(text)
        hits = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_ids |= ids
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        expected[
            doc_id,
            len(words),
            len(hits),
            (*sorted(hits),),
            frozenset(matched_ids),
            contaminated,
        ] += 1
    return expected


def overlaps(spark, decontaminator: Decontaminator, rows, items) -> Counter:
    result = decontaminator.overlaps(
        make_documents_df(spark, rows), make_documents_df(spark, items, "item_id")
    )
    return Counter(
        (*row[:3], tuple(row.hit_words), frozenset(row.item_ids), row.contaminated)
        for row in result.collect()
    )


@given(
    st.lists(st.text(st.sampled_from("aZ09_é😀 \n\0{@") | st.characters(codec="utf-8")))
)
def test_words_are_tokenized_and_hashed_consistently(texts):
    words = TokenizedTexts([text.encode() for text in texts])
    expected = [word.encode() for text in texts for word in split(text)]
    assert [words.between(n, n + 1)[0] for n in range(words.bounds[-1])] == expected
    assert list(words.bounds[1:] - words.bounds[:-1]) == [
        len(split(text)) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    result = benchmark_overlaps(spark, small_dir)
    assert_matches_sql(result, small_dir, "benchmark_overlaps")
    assert not result.filter("contaminated").isEmpty()


def test_edge_case_overlaps_match_brute_force(spark):
    expected = brute_force_decontaminate(EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS)
    assert (
        overlaps(spark, Decontaminator(), EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS)
        == expected
    )


@pytest.mark.parametrize(
    "shingle_words, filter_bits", [(1, 21), (3, 21), (3, 1), (9, 21)]
)
def test_dense_overlaps_match_brute_force(
    spread_spark, monkeypatch, shingle_words, filter_bits
):
    monkeypatch.setattr(ShingleFilter, "MAX_BLOCK_BITS", filter_bits)
    rng = random.Random(4)
    rows = [
        (n, " ".join(generate_words(rng, rng.randrange(40), 4))) for n in range(150)
    ]
    items = [
        (n, " ".join(generate_words(rng, rng.randrange(2, 12), 4))) for n in range(20)
    ]
    decontaminator = Decontaminator(window_words=5, shingle_words=shingle_words)
    assert overlaps(
        spread_spark, decontaminator, rows, items
    ) == brute_force_decontaminate(rows, items, 5)


@pytest.mark.parametrize("containment", [Fraction(1, 2), Fraction(4, 5)])
def test_partial_containment_matches_brute_force(spread_spark, containment):
    rng = random.Random(16)
    texts = [generate_words(rng, rng.randrange(30), 4) for _ in range(80)]
    items = [generate_words(rng, rng.randrange(3, 10), 4) for _ in range(12)]

    def build_positional_shingles(words: list[str], size: int) -> list[set]:
        windows = (
            words[start : start + size] for start in range(len(words) - size + 1)
        )
        return [set(enumerate(zip(window, window[1:]))) for window in windows]

    expected = {}
    for doc_id, words in enumerate(texts):
        hits, matched_ids = set(), set()
        for item_id, item in enumerate(items):
            size = min(6, len(item))
            doc_windows = enumerate(build_positional_shingles(words, size))
            for (start, doc_shingles), item_shingles in product(
                doc_windows, build_positional_shingles(item, size)
            ):
                if len(doc_shingles & item_shingles) >= containment * len(
                    item_shingles
                ):
                    hits.update(range(start, start + size))
                    matched_ids.add(item_id)
        expected[doc_id] = (*sorted(hits),), matched_ids
    decontaminator = Decontaminator(
        window_words=6, shingle_words=2, min_containment=containment
    )
    tables = (list(enumerate(map(" ".join, table))) for table in (texts, items))
    assert {
        row[0]: row[3:5] for row in overlaps(spread_spark, decontaminator, *tables)
    } == expected


def test_partial_containment_detects_item_with_every_tenth_word_changed(spark):
    rng = random.Random(17)
    item = generate_words(rng, 60)
    edited = ["changed" if index % 10 == 5 else word for index, word in enumerate(item)]
    docs = make_documents_df(
        spark, [(1, " ".join(edited)), (2, " ".join(generate_words(rng, 60)))]
    )
    items = make_documents_df(spark, [(1, " ".join(item))], "item_id")
    assert Decontaminator().filter(docs, items).count() == 2
    clean_docs = Decontaminator(min_containment=Fraction(8, 11)).filter(docs, items)
    assert clean_docs.select("doc_id").collect() == [(2,)]


def test_filter_drops_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(5)
    item = generate_words(rng, 20)
    word_counts = (247, 13), (248, 13), (0, 12)
    texts = [
        [*generate_words(rng, n_clean), *item[-n_copied:]]
        for n_clean, n_copied in word_counts
    ]
    docs = make_documents_df(
        spark, [*((None, " ".join(words)) for words in texts), *EDGE_CASE_DOCUMENTS]
    )
    clean_docs = Decontaminator().filter(
        docs, make_documents_df(spark, [(1, " ".join(item))], "item_id")
    )
    assert to_multiset(clean_docs) == to_multiset(
        docs.filter(~docs.text.eqNullSafe(" ".join(texts[0])))
    )


def test_long_repetitive_text_matches_brute_force(spark):
    rows = [(1, "so " * 50_000 + "end " + "so " * 12)]
    items = [(1, "so " * 20)]
    assert overlaps(spark, Decontaminator(), rows, items) == brute_force_decontaminate(
        rows, items
    )


def test_empty_benchmark_has_no_overlaps(spark):
    expected = brute_force_decontaminate(EDGE_CASE_DOCUMENTS, [])
    assert overlaps(spark, Decontaminator(), EDGE_CASE_DOCUMENTS, []) == expected
