"""Corpus-wide deduplication of line sequences using content-defined chunking.

A rolling hash over a document's line hashes determines chunk boundaries in two ways. A window whose
hash is unique in the corpus cannot be part of a duplicate chunk, so such windows separate shared
runs from the surrounding text. Each run is then split at local minima of the hash. Neither step
depends on offsets: a passage is chunked the same way regardless of its position or length, and a
long excerpt from it produces the same chunks, except at its ends.

Only window hashes and positions are shuffled at first. Bytes are then shuffled for the candidate
chunks in shared runs, and compared to decide what is removed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from sparkmart.llm.documents import (
    column,
    document_key,
    join_by_key,
    select_keyed_texts,
    get_unique_column_name,
    to_utf8_bytes,
)
from sparkmart.llm.workers import make_batch_udf, flat_map_texts
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import materialize

# Base and Mersenne prime modulus of the polynomial rolling hash.
_BASE, _MODULUS = 1_099_511_628_211, 2**61 - 1
_WINDOW_SCHEMA = "start int, end int, line int, hash bigint"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_REMOVAL_RESULT_TYPE = (
    "struct<text: binary, chunks: bigint, lines: bigint, bytes: bigint>"
)


class Span(NamedTuple):
    """A byte range covering whole lines, excluding the trailing line feed."""

    start: int
    end: int


class LineWindow(NamedTuple):
    """A hashed window. `line` is its start index among non-blank lines, or None for a paragraph."""

    start: int
    end: int
    line: int | None
    hash: int


@dataclass(frozen=True)
class LineDedup:
    """Removes chunks of lines that have byte-identical duplicates in the corpus.

    Lines are delimited by line feeds. The rolling hash covers `window` non-blank lines, and chunk
    boundaries are its local minima within `horizon` steps, giving about 2 * `horizon` + 1 lines per
    chunk. Chunks have at least two lines and `min_bytes` bytes, and are split after `max_lines` if
    the remainder is long enough. A line of more than `paragraph_words` words is treated as an
    unwrapped paragraph and also forms its own chunk; None disables single-line chunks.

    With `keep_first`, the earliest occurrence in the document with the smallest id (nulls first)
    is kept. Rows with the same id and text count as one document and get the same result. Texts of
    any length are processed in full, null and empty texts are unchanged, other columns are ignored,
    and empty input produces empty output. Windows are matched on `hash_bits` bits of their hash. A
    collision can shift a chunk boundary, but never removes bytes that are not duplicated.
    """

    window: int = 2
    horizon: int = 1
    max_lines: int = 64
    min_bytes: int = 50
    paragraph_words: int | None = 50
    keep_first: bool = True
    hash_bits: int = 61
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if min(self.window, self.max_lines) < 2 or self.horizon < 1:
            raise ValueError(
                "Windows and chunks need two lines, and the horizon one step"
            )
        if not 0 < self.hash_bits <= _MODULUS.bit_length():
            raise ValueError(f"A hash has 1 to {_MODULUS.bit_length()} bits")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return every row with duplicate chunks removed from its text. Null texts stay null.

        Adds or replaces the `removed_chunks`, `removed_lines` and `removed_bytes` columns.
        """
        spans_col = get_unique_column_name(docs, "spans")
        result_col = get_unique_column_name(docs, "rest")
        duplicates = self._repeats(select_keyed_texts(docs, self.id_col, self.text_col))
        spans_by_doc = materialize(
            duplicates.groupBy("key").agg(collect_list("span").alias(spans_col))
        )
        joined = join_by_key(
            docs, document_key(self.id_col, self.text_col), spans_by_doc, "left"
        )
        remove_spans_udf = make_batch_udf(
            docs.sparkSession, _remove_spans_batch, _REMOVAL_RESULT_TYPE
        )
        affected_text = when(isnotnull(spans_col), to_utf8_bytes(self.text_col))
        cleaned_text = coalesce(
            col(result_col)["text"].cast("string"), column(self.text_col)
        )
        removal_counts = {
            f"removed_{unit}": coalesce(col(result_col)[unit], lit(0))
            for unit in ("chunks", "lines", "bytes")
        }
        return (
            joined.withColumn(result_col, remove_spans_udf(affected_text, spans_col))
            .withColumns({self.text_col: cleaned_text, **removal_counts})
            .drop(spans_col, result_col)
        )

    def windows(self, text: bytes) -> Iterator[LineWindow]:
        """Yield each window with its rolling hash, and each paragraph with its line hash."""
        lines = text.split(b"\n")
        offsets = accumulate((len(line) + 1 for line in lines), initial=0)
        outgoing_weight = pow(_BASE, self.window, _MODULUS)
        rolling_hash = 0
        hashes = []
        starts = []
        for start, line in zip(offsets, lines, strict=False):
            if not line.strip():
                continue
            hashes.append(xxh3_64_intdigest(line) % _MODULUS)
            starts.append(start)
            start_idx = len(hashes) - self.window
            outgoing_term = (
                hashes[start_idx - 1] * outgoing_weight if start_idx > 0 else 0
            )
            rolling_hash = (
                rolling_hash * _BASE + hashes[-1] - outgoing_term
            ) % _MODULUS
            if start_idx >= 0:
                yield LineWindow(
                    starts[start_idx], start + len(line), start_idx, rolling_hash
                )
            if self._is_paragraph(line):
                yield LineWindow(start, start + len(line), None, hashes[-1])

    def chunks(self, shared_windows: Iterable[LineWindow]) -> list[Span]:
        """Return a text's sorted chunk spans, given its windows that also occur elsewhere."""
        spans, rolling_windows = set(), set()
        for window in shared_windows:
            if window.line is None:
                spans.add(Span(window.start, window.end))
            else:
                rolling_windows.add(window)
        for _, run in groupby(
            enumerate(sorted(rolling_windows)), lambda pair: pair[1].line - pair[0]
        ):
            spans.update(self._cut([window for _, window in run]))
        return sorted(span for span in spans if span.end - span.start >= self.min_bytes)

    def _is_paragraph(self, line: bytes) -> bool:
        limit = self.paragraph_words
        return limit is not None and len(line.split(maxsplit=limit)) > limit

    def _cut(self, windows: list[LineWindow]) -> Iterator[Span]:
        """Split a run of consecutive windows before each local minimum of the hash."""
        hashes = [window.hash for window in windows]
        horizon = self.horizon
        start_idx = 0
        start = windows[0].start
        end = windows[-1].end
        for i in range(horizon, len(windows) - horizon):
            boundary = windows[i].start
            is_local_min = hashes[i] < min(
                hashes[i - horizon : i] + hashes[i + 1 : i + horizon + 1]
            )
            meets_min_size = (
                i - start_idx > 1
                and min(boundary - 1 - start, end - boundary) >= self.min_bytes
            )
            if meets_min_size and (is_local_min or i - start_idx >= self.max_lines):
                yield Span(start, boundary - 1)
                start_idx, start = i, boundary
        yield Span(start, end)

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return the `key` and `span` of every occurrence to remove."""
        candidates = self._suspects(texts)
        content = "substring(text, span.start + 1, span.end - span.start)"
        spans_with_bytes = (
            f"transform(spans, span -> struct(span AS span, {content} AS bytes))"
        )
        position = struct("key", "span")
        content_groups = (
            texts.join(broadcast_if_small(candidates), "key")
            .selectExpr("key", f"inline({spans_with_bytes})")
            .groupBy("bytes")
            .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        )
        retained = (
            content_groups if self.keep_first else content_groups.filter("first = last")
        )
        occurrences = candidates.select("key", explode("spans").alias("span"))
        return occurrences.join(retained.select("first.*"), ["key", "span"], "anti")

    def _suspects(self, texts: DataFrame) -> DataFrame:
        """Return candidate chunk `spans` per `key`. Text length bounds window and chunk counts."""
        windows = materialize(
            flat_map_texts(texts, self._windows_of_each, _WINDOW_SCHEMA)
        )
        windows = windows.withColumn(
            "bucket", col("hash").bitwiseAND(2**self.hash_bits - 1)
        )
        # Compare positions instead of counting, so duplicate rows don't flag their own windows.
        position = xxhash64("key", "start")
        buckets = windows.groupBy("bucket").agg(
            (F.min(position) < F.max(position)).alias("is_repeated")
        )
        duplicate_buckets = materialize(buckets.filter("is_repeated").select("bucket"))
        chunks_udf = make_batch_udf(
            texts.sparkSession, self._chunks_of_each, _SPANS_TYPE
        )
        return materialize(
            balanced_lookup(windows, duplicate_buckets, "bucket", "semi")
            .groupBy("key")
            .agg(collect_set(struct(*LineWindow._fields)).alias("shared"))
            .select("key", chunks_udf("shared").alias("spans"))
            .filter("size(spans) > 0")
        )

    def _windows_of_each(self, texts: list[bytes]) -> Iterator[tuple]:
        for text_idx, text in enumerate(texts):
            yield from ((text_idx, *window) for window in self.windows(text))

    def _chunks_of_each(self, shared_windows: list[list[dict]]) -> list[list[Span]]:
        return [
            self.chunks(LineWindow(**window) for window in doc_windows)
            for doc_windows in shared_windows
        ]


def _remove_spans_batch(
    texts: list[bytes | None], spans: list[list[dict] | None]
) -> list[tuple | None]:
    return [
        doc_spans and _remove_spans(text, [Span(**span) for span in doc_spans])
        for text, doc_spans in zip(texts, spans, strict=True)
    ]


def _remove_spans(text: bytes, spans: list[Span]) -> tuple[bytes, int, int, int]:
    """Return the text without the spans, and the counts of removed chunks, lines and bytes.

    A paragraph nested in a removed chunk is not counted twice.
    """
    terminated_text = text + b"\n"
    parts = []
    cursor = 0
    for start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if end >= cursor:
            parts.append(terminated_text[cursor:start])
            cursor = end + 1
    retained = b"".join([*parts, terminated_text[cursor:]])
    cleaned_text = retained[:-1]
    return (
        cleaned_text,
        len(parts),
        terminated_text.count(b"\n") - retained.count(b"\n"),
        len(text) - len(cleaned_text),
    )
