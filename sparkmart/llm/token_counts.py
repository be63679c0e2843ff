"""Exact token statistics computed from a histogram of document lengths.

The corpus is tokenized once and only (length, document count) pairs are shuffled. With reverse
cumulative sums, a single row gives a total, a quantile, or the tokens retained at a context limit.
A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, so the histogram is cheap to store.
"""

import base64
from collections.abc import Callable, Sequence, Sized
from functools import lru_cache, partial
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkmart.llm.documents import to_utf8_bytes
from sparkmart.llm.workers import make_batch_udf
from sparkmart.operators.ordering import add_running_totals
from sparkmart.session import materialize

# Pre-tokenization regex for the byte-level BPE vocabularies in .tiktoken rank files. Whitespace is
# consumed in blocks first, which gives the same matches but avoids a stack overflow on long runs.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1024}(?=\s\s))*+\s+(?!\S)|\s+"
)


def add_token_counts(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with each row's token count, replacing it if it exists.

    The tokenizer is a .tiktoken, .model or .json file. Special tokens are neither added nor
    recognized, so a null or empty text has 0 tokens. Invalid UTF-8 is decoded as U+FFFD.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"A tokenizer file ends in one of {', '.join(_LOADERS)}: {path}"
        )
    vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    count_udf = make_batch_udf(
        docs.sparkSession, partial(_count_tokens, path.suffix, vocabulary), "bigint"
    )
    return docs.withColumn("n_tokens", count_udf(to_utf8_bytes(text_col)))


def compute_length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens` value, treating null as 0.

    Duplicate rows are all counted, and an empty input gives an empty histogram.

    - `n_docs`: number of documents with this length.
    - `docs_at_least`, `tokens_at_least`: document and token counts for this length or longer.
    - `total_docs`, `total_tokens`: corpus totals.
    - `quantile`: fraction of documents with this length or shorter.
    - `truncated_tokens`: tokens retained if every document is truncated to this length.
    """
    length = coalesce(col("n_tokens").cast("bigint"), lit(0)).alias("n_tokens")
    counts = materialize(lengths.groupBy(length).agg(count("*").alias("n_docs")))
    doc_count = col("n_docs")
    token_count = col("n_docs") * col("n_tokens")
    total_docs, total_tokens = counts.agg(F.sum(doc_count), F.sum(token_count)).first()
    running_totals = add_running_totals(
        counts, [desc("n_tokens")], docs_at_least=doc_count, tokens_at_least=token_count
    )
    return running_totals.selectExpr(
        "*",
        f"{total_docs or 0}L AS total_docs",
        f"{total_tokens or 0}L AS total_tokens",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, shares: Sequence[float]
) -> DataFrame:
    """Return, for each `share`, the smallest `n_tokens` whose quantile is at least that share."""
    exploded = histogram.withColumn(
        "share", explode(lit(list(shares)).cast("array<double>"))
    )
    candidates = exploded.filter("quantile >= share")
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute the effect of truncating documents at each `context_limit`.

    `truncated_docs` counts documents over the limit, and `truncated_tokens` the tokens retained.
    """
    limits_array = lit(list(limits)).cast("array<bigint>")
    exploded = histogram.withColumn("context_limit", explode(limits_array))
    docs_sql, tokens_sql = (
        f"max(IF(n_tokens > context_limit, {name}, 0))"
        for name in ("docs_at_least", "tokens_at_least")
    )
    return exploded.groupBy("context_limit").agg(
        expr(f"{docs_sql} AS truncated_docs"),
        expr(
            f"max(total_tokens) - {tokens_sql} + context_limit * {docs_sql} AS truncated_tokens"
        ),
    )


def _count_tokens(suffix: str, vocabulary: Broadcast, texts: list[bytes]) -> list[int]:
    encode = _get_encoder(suffix, vocabulary.value)
    return [len(encode(text.decode(errors="replace"))) for text in texts]


@lru_cache(maxsize=1)
def _get_encoder(suffix: str, vocabulary: bytes) -> Callable[[str], Sized]:
    return _LOADERS[suffix](vocabulary)


def _load_tiktoken(vocabulary: bytes) -> Callable[[str], Sized]:
    lines = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("ranks", **options).encode_ordinary


def _load_sentencepiece(vocabulary: bytes) -> Callable[[str], Sized]:
    return SentencePieceProcessor(model_proto=vocabulary).encode


def _load_huggingface(vocabulary: bytes) -> Callable[[str], Sized]:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(tokenizer.encode, add_special_tokens=False)


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
    ".json": _load_huggingface,
}
