import math
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkmart.llm import pieces, token_counts
from sparkmart.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    piece_round_trip,
    token_length_histogram,
)
from sparkmart.llm.tokenization import PieceTokenizer, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, sha256, read_texts
from tests.support import to_multiset

MODEL_PATH = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL_BYTES = Path(MODEL_PATH).read_bytes()
PIECES = REFERENCE_TOKENIZER.id_to_piece(list(range(REFERENCE_TOKENIZER.vocab_size())))


def encode(text: str) -> list[int]:
    return pieces.encoder_of(MODEL_BYTES).encode(["", " ", text, "▁"])[2].tolist()


def count_byte_level_tokens(texts) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.text(st.sampled_from(" ▁aeinst.=-*\r\n\t\0é語😀") | st.characters(codec="utf-8"))
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(text):
    assert encode(text) == REFERENCE_TOKENIZER.encode(text)


def test_encoding_matches_sentencepiece_for_every_piece_in_random_context():
    rng = random.Random(6)
    text = " ".join(rng.choice(PIECES) + piece + rng.choice(PIECES) for piece in PIECES)
    assert encode(text) == REFERENCE_TOKENIZER.encode(text)


@pytest.mark.parametrize(
    "unit", [" ", "a", "=", "-", "*", ".", "ab", "\r", " a", "0", "語"]
)
def test_merge_tie_breaking_matches_sentencepiece(unit):
    for length in (*range(70), 30_001):
        for text in (unit * length, f"x{unit * length}the"):
            assert encode(text) == REFERENCE_TOKENIZER.encode(text)


def test_cache_eviction_does_not_change_encoding(monkeypatch, small_dir):
    monkeypatch.setattr(pieces, "MEMO_SLOTS", 4)
    texts = [text for _, text in read_texts(small_dir)[:20]]
    encoder = pieces.PieceEncoder(MODEL_BYTES)
    for batch in (texts, [""], []):
        assert [ids.tolist() for ids in encoder.encode(batch)] == list(
            map(REFERENCE_TOKENIZER.encode, batch)
        )


def test_sample_corpus_matches_sentencepiece(spark, small_dir):
    expected = Counter()
    for doc_id, text in read_texts(small_dir):
        ids = REFERENCE_TOKENIZER.encode(text, add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(
            REFERENCE_TOKENIZER.decode(ids)
        )
        expected[doc_id, len(ids), *digests] += 1
    assert to_multiset(piece_round_trip(spark, small_dir)) == expected


def test_edge_case_rows_round_trip(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    tokenizer = PieceTokenizer(MODEL_PATH, add_start=True)
    expected = Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS)
    assert to_multiset(tokenizer.decode(tokenizer.encode(docs))) == expected
    for row in tokenizer.round_trip(docs).toArrow().to_pylist():
        assert (row["doc_id"], row["decoded"]) in expected
        assert row["ids"] == REFERENCE_TOKENIZER.encode(
            row["decoded"], add_bos=True, add_eos=True
        )


def test_null_token_ids_decode_to_empty_string(spark):
    rows = [(1, None), (2, []), (3, [None, *REFERENCE_TOKENIZER.encode("so")])]
    encoded = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert PieceTokenizer(MODEL_PATH).decode(encoded).collect() == [
        (1, ""),
        (2, ""),
        (3, "so"),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", SENTENCEPIECE_MODEL_FILE]
)
def test_edge_case_token_counts_match_reference_for_each_tokenizer(spark, name):
    rows = [
        *EDGE_CASE_DOCUMENTS[:-1],
        (10, "<|endoftext|> </s>"),
        (11, "\n" * 1_100_000 + " end"),
    ]
    rows += [(length, "\n" * length + "x") for length in range(1023, 1028)]
    doc_ids, texts = zip(*rows, strict=True)
    piece_counts = (len(REFERENCE_TOKENIZER.encode(text or "")) for text in texts)
    expected = (
        piece_counts
        if name == SENTENCEPIECE_MODEL_FILE
        else count_byte_level_tokens(texts)
    )
    result = token_counts.add_token_counts(
        make_documents_df(spark, rows), get_tokenizer_path(name)
    )
    assert to_multiset(result.select("doc_id", "n_tokens")) == Counter(
        zip(doc_ids, expected, strict=True)
    )


def test_sample_corpus_histogram_matches_brute_force(spread_spark, small_dir):
    lengths = count_byte_level_tokens(text for _, text in read_texts(small_dir))
    rows = token_length_histogram(spread_spark, small_dir).collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for limit, *metrics in rows:
        tail_lengths = [length for length in lengths if length >= limit]
        assert metrics == [
            lengths.count(limit),
            len(tail_lengths),
            sum(tail_lengths),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        ]


def test_computes_quantiles_and_truncation_totals_from_histogram(spark):
    lengths = [0, 0, 3, 3, 3, 10, 50, 2**33]
    df = spark.createDataFrame(
        [(None,), *((n,) for n in lengths[1:])], "n_tokens bigint"
    )
    histogram = token_counts.compute_length_histogram(df)

    probabilities = [0, 0.25, 0.26, 0.5, 0.875, 1]
    quantiles = {p: lengths[max(math.ceil(p * 8) - 1, 0)] for p in probabilities}
    assert (
        dict(token_counts.compute_length_quantiles(histogram, probabilities).collect())
        == quantiles
    )
    limits = [0, 2, 3, 4, 49, 2048, 2**40]
    assert to_multiset(
        token_counts.compute_truncation_totals(histogram, limits)
    ) == Counter(
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    )
