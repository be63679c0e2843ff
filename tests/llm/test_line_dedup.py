import random
from collections import Counter

import pytest

from sparkmart.llm.line_dedup import LineDedup
from sparkmart.llm.queries import without_repeated_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_words,
    read_texts,
)
from tests.support import to_multiset

RESULT_COLUMNS = ("doc_id", "text", "removed_chunks", "removed_lines", "removed_bytes")


def lines(rng: random.Random, count: int, n_words: int = 8) -> list[str]:
    return [" ".join(generate_words(rng, n_words)) + " é" for _ in range(count)]


def chunk_shared_text(dedup: LineDedup, text: bytes) -> list[bytes]:
    return [text[start:end] for start, end in dedup.chunks(dedup.windows(text))]


def brute_force_dedup(dedup: LineDedup, rows) -> Counter:
    """Deduplicate chunks by comparing their raw bytes, processing documents in ID order."""
    texts = {doc_id: text.encode() for doc_id, text in sorted(rows)}
    n_buckets = 2**dedup.hash_bits
    hash_counts = Counter(
        w.hash % n_buckets for text in texts.values() for w in dedup.windows(text)
    )
    spans = {
        doc_id: dedup.chunks(
            w for w in dedup.windows(text) if hash_counts[w.hash % n_buckets] > 1
        )
        for doc_id, text in texts.items()
    }
    chunk_counts = Counter(
        texts[doc_id][start:end] for doc_id in texts for start, end in spans[doc_id]
    )
    seen, expected = set(), Counter()
    for doc_id, text in texts.items():
        removed_spans = []
        for start, end in spans[doc_id]:
            chunk = text[start:end]
            if chunk in seen or (chunk_counts[chunk] > 1 and not dedup.keep_first):
                removed_spans.append(
                    {*range(text.count(b"\n", 0, start), text.count(b"\n", 0, end) + 1)}
                )
            seen.add(chunk)
        removed_lines = set().union(*removed_spans)
        n_chunks = sum(
            not any(span < other for other in removed_spans) for span in removed_spans
        )
        deduped = b"\n".join(
            line for n, line in enumerate(text.split(b"\n")) if n not in removed_lines
        )
        expected[
            doc_id,
            deduped.decode(),
            n_chunks,
            len(removed_lines),
            len(text) - len(deduped),
        ] += 1
    return expected


@pytest.mark.parametrize("window", [2, 3, 5])
def test_rolling_hash_matches_hash_of_isolated_window(window):
    dedup = LineDedup(window=window)
    text = "\n\n".join(lines(random.Random(6), 20)).encode()
    windows = list(dedup.windows(text))
    assert len({w.hash for w in windows}) == 21 - window
    for start, end, _, rolling_hash in windows:
        assert [w.hash for w in dedup.windows(text[start:end])] == [rolling_hash]


def test_chunk_boundaries_are_stable_across_passage_offsets():
    rng, dedup = random.Random(7), LineDedup()
    passage = lines(rng, 60)

    def get_chunks_at_offset(offset: int) -> set[bytes]:
        text = "\n".join([*lines(rng, offset), *passage, *lines(rng, 3)]).encode()
        chunks = chunk_shared_text(dedup, text)
        assert b"\n".join(chunks) == text
        return set(chunks)

    shared_chunks = set.intersection(*map(get_chunks_at_offset, range(20)))
    assert sum(chunk.count(b"\n") + 1 for chunk in shared_chunks) >= 52


def test_identical_lines_are_split_into_bounded_chunks():
    chunks = chunk_shared_text(LineDedup(), b"\n".join([b"the same line"] * 640))
    assert [chunk.count(b"\n") + 1 for chunk in chunks] == [64] * 10


def test_sample_corpus_matches_brute_force_and_keeps_every_distinct_line(
    spark, medium_dir
):
    result = to_multiset(without_repeated_lines(spark, medium_dir))
    rows = read_texts(medium_dir)
    assert result == brute_force_dedup(LineDedup(), rows)
    assert any(row[2] for row in result)
    remaining_lines = {line for row in result for line in row[1].split("\n")}
    assert {line for _, text in rows for line in text.split("\n")} <= remaining_lines


@pytest.mark.parametrize(
    "dedup",
    [
        LineDedup(),
        LineDedup(window=3),
        LineDedup(hash_bits=3),
        LineDedup(keep_first=False, hash_bits=3, horizon=2),
    ],
    ids=["usual", "wider window", "colliding hashes", "keeping none"],
)
def test_removes_duplicate_passages_and_keeps_unique_lines(spread_spark, dedup):
    rng = random.Random(8)
    passage = lines(rng, 30)
    rows = [
        (n, "\n".join([*lines(rng, n % 7), *passage * (n % 3), *lines(rng, n % 5)]))
        for n in range(90)
    ]
    result = to_multiset(
        dedup.apply(make_documents_df(spread_spark, rows)).select(*RESULT_COLUMNS)
    )
    assert result == brute_force_dedup(dedup, rows)
    for doc_id, text, _, removed_lines, _ in result:
        assert set(rows[doc_id][1].split("\n")) - set(passage) <= set(text.split("\n"))
        assert removed_lines >= 15 * (doc_id % 3) or (doc_id == 1 and dedup.keep_first)


def test_fully_removes_short_duplicate_passages_and_keeps_surrounding_lines(spark):
    rng = random.Random(10)
    passages = [
        *(lines(rng, count) for count in range(2, 9)),
        lines(rng, 1, n_words=50),
        lines(rng, 40, n_words=1),
        "\n\n".join(lines(rng, 9)).split("\n"),
    ]
    rows, expected = [], []
    for doc_id, passage in enumerate(passages * 4):
        before = lines(rng, doc_id % 7)
        after = lines(rng, doc_id % 3)
        rows.append((doc_id, "\n".join([*before, *passage, *after])))
        expected.append(
            rows[-1] if doc_id < len(passages) else (doc_id, "\n".join(before + after))
        )
    result = LineDedup().apply(make_documents_df(spark, rows))
    assert to_multiset(result.select("doc_id", "text")) == Counter(expected)


@pytest.mark.parametrize(("paragraph_words", "n_words"), [(50, 49), (None, 500)])
def test_keeps_duplicate_line_that_does_not_qualify_as_paragraph(
    spark, paragraph_words, n_words
):
    rng = random.Random(11)
    line = lines(rng, 1, n_words)
    rows = [(n, "\n".join([*lines(rng, n), *line, *lines(rng, 2)])) for n in range(5)]
    result = LineDedup(paragraph_words=paragraph_words).apply(
        make_documents_df(spark, rows)
    )
    assert to_multiset(result.select("doc_id", "text")) == Counter(rows)


def test_identical_rows_are_unchanged_even_without_keep_first(spark):
    rows = [(20, "\n".join(lines(random.Random(9), 12)))] * 2
    result = LineDedup(keep_first=False, hash_bits=1).apply(
        make_documents_df(spark, rows)
    )
    assert to_multiset(result.select("doc_id", "text")) == Counter(rows)


def test_edge_case_rows_are_unchanged_except_long_text_duplicate(spark):
    duplicate_row = (20, "\n".join(lines(random.Random(9), 12)))
    docs = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, duplicate_row, duplicate_row]
    )
    result = LineDedup().apply(docs)
    assert result.columns == [*docs.columns, *RESULT_COLUMNS[2:]]
    unchanged = result.filter("removed_bytes = 0").drop(*RESULT_COLUMNS[2:])
    assert to_multiset(unchanged) == to_multiset(
        docs.filter(~docs.doc_id.eqNullSafe(2**63 - 1))
    )
    emptied = result.filter("removed_bytes > 0").select(
        "text", "removed_lines", "removed_bytes"
    )
    assert emptied.collect() == [("", 40_000, len(LONG_TEXT.encode()))]
