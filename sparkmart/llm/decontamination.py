"""Benchmark decontamination using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles at fixed offsets. If a match may miss up
to k shingles, it must contain at least one of any k + 1. Shingles are therefore sorted by ascending
corpus frequency, and documents are joined to windows on that prefix only. Each candidate match
determines the window's position in the document and, if in bounds, is verified by comparing words.

Tasks prefilter shingles with a Bloom filter of bounded size. A large benchmark raises the false
positive rate, which increases runtime but does not affect the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from sparkmart.llm.documents import (
    column,
    document_key,
    join_by_key,
    select_keyed_texts,
    to_utf8_bytes,
)
from sparkmart.llm.words import TokenizedTexts, mix64
from sparkmart.llm.workers import make_batch_udf, flat_map_texts
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import materialize

_WINDOWS_TYPE = "array<struct<words: array<binary>, shingles: array<bigint>>>"
_PROBE_SCHEMA = (
    "n_words bigint, shingle bigint, position int, before int, context array<binary>"
)


@dataclass(frozen=True)
class Decontaminator:
    """Detects document words that overlap a window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. Null texts
    and texts without words have no windows or hits. A document is contaminated if it has hits
    covering at least `min_share` of its words. Items sharing an id, even null, count as one item.

    A window matches when at least `min_containment` of its shingles appear at their expected
    offsets. At 1 the match is exact, and `shingle_words` only affects performance. At 8/11, the
    default window also matches with any one word substituted. Every word in a match is a hit.

    Duplicate rows get the same result. Texts are never truncated, other columns are ignored, and
    an empty benchmark produces no hits.
    """

    window_words: int = 13
    min_share: Fraction = Fraction(1, 20)
    min_containment: Fraction = Fraction(1)
    shingle_words: int = 3
    id_col: str = "doc_id"
    text_col: str = "text"
    item_id_col: str = "item_id"
    item_text_col: str = "text"

    def __post_init__(self):
        if min(self.window_words, self.shingle_words) < 1:
            raise ValueError("Windows and shingles need at least one word")
        if not 0 < self.min_containment <= 1:
            raise ValueError("The containment must be above 0 and at most 1")

    def overlaps(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return each row's id, `n_words`, `n_hit`, `contaminated` and two sorted arrays.

        `hit_words` holds the zero-based indices of matched words, `item_ids` the matching items.
        """
        overlaps = self._overlaps(docs, items)
        return overlaps.select(col("key.id").alias(self.id_col), *overlaps.columns[1:])

    def filter(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with their columns unchanged."""
        contaminated = materialize(
            self._overlaps(docs, items).filter("contaminated").select("key")
        )
        return join_by_key(
            docs, document_key(self.id_col, self.text_col), contaminated, "anti"
        )

    def _overlaps(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        texts = select_keyed_texts(docs, self.id_col, self.text_col)
        windows = self._windows(items)
        prefixes = self._prefixes(windows, texts)
        generate_probes = partial(self._probes, ShingleFilter(prefixes))
        probes = materialize(flat_map_texts(texts, generate_probes, _PROBE_SCHEMA))
        hits = self._hits(
            self._occurrences(probes.dropna(subset="shingle"), prefixes), windows
        )
        numerator, denominator = self.min_share.as_integer_ratio()
        return (
            probes.filter("shingle IS NULL")
            .join(broadcast_if_small(hits), "key", "left")
            .selectExpr(
                "key",
                "n_words",
                "bigint(coalesce(array_size(hit_words), 0)) AS n_hit",
                "coalesce(hit_words, array()) AS hit_words",
                "coalesce(item_ids, array()) AS item_ids",
            )
            .selectExpr(
                "*",
                f"n_hit > 0 AND {denominator} * n_hit >= {numerator} * n_words AS contaminated",
            )
        )

    def _windows(self, items: DataFrame) -> DataFrame:
        """Return `item_id`, `words`, `window_hash` and `shingles` for every benchmark window."""
        windows_udf = make_batch_udf(
            items.sparkSession, self._cut_windows, _WINDOWS_TYPE
        )
        item_id = column(self.item_id_col).alias("item_id")
        windows_by_item = items.select(
            item_id, windows_udf(to_utf8_bytes(self.item_text_col)).alias("windows")
        )
        windows = windows_by_item.select("item_id", inline("windows"))
        return materialize(
            windows.withColumn("window_hash", xxhash64("words")).distinct()
        )

    def _prefixes(self, windows: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the `spare` + 1 least frequent shingles of each distinct window.

        Each row holds a `shingle`, its `offset` and `size`, and the allowed mismatches in `spare`.
        """
        shingles = windows.selectExpr(
            "words",
            f"least(size(words), {self.shingle_words}) AS size",
            "posexplode(shingles) AS (offset, shingle)",
        )
        bloom_filter_udf = make_batch_udf(
            texts.sparkSession, ShingleFilter(shingles).apply, "array<bigint>"
        )
        candidates = texts.select(bloom_filter_udf("text").alias("shingles"))
        candidates = candidates.select(explode("shingles").alias("shingle"))
        counts = materialize(candidates.groupBy("shingle").count())
        sort_key = struct(coalesce("count", lit(0)), "shingle", "offset")
        max_mismatches = [
            n - ceil(n * self.min_containment) for n in range(self.window_words + 1)
        ]
        return materialize(
            balanced_lookup(shingles, counts, "shingle", "left")
            .groupBy("words", "size")
            .agg(sort_array(collect_set(sort_key)).alias("by_rarity"))
            .withColumn("spare", get(lit(max_mismatches), F.size("by_rarity")))
            .withColumn("rare", expr("explode(slice(by_rarity, 1, spare + 1))"))
            .select("words", "size", "spare", "rare.shingle", "rare.offset")
        )

    def _occurrences(self, probes: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return the document `key`, `start` and window `words` of every verified match.

        A match appears once for each prefix shingle it contains.
        """
        in_bounds = "position >= offset AND position - offset + size(words) <= n_words"
        is_exact_match = "slice(context, before - offset + 1, size(words)) = words"
        shingle_differs = (
            "slice(context, before - offset + at, size) != slice(words, at, size)"
        )
        n_mismatches = f"size(filter(sequence(1, size(words) - size + 1), at -> {shingle_differs}))"
        is_contained = (
            is_exact_match if self.min_containment == 1 else f"{n_mismatches} <= spare"
        )
        match_condition = expr(f"IF({in_bounds}, {is_contained}, false)")
        matches = balanced_lookup(probes, prefixes, "shingle", also=match_condition)
        return matches.selectExpr("key", "position - offset AS start", "words")

    def _hits(self, occurrences: DataFrame, windows: DataFrame) -> DataFrame:
        """Aggregate `hit_words` and `item_ids` for each `key` with at least one match."""
        occurrences = materialize(
            occurrences.withColumn("window_hash", xxhash64("words"))
        )
        # Matches overlap, so merge the covered positions as bitmasks of 64 words per block.
        blocks = "sequence(start - start % 64, start + size(words) - 1, 64)"
        start_mask = "shiftleft(-1L, greatest(start - block, 0))"
        end_mask = (
            "shiftrightunsigned(-1L, greatest(block + 64 - start - size(words), 0))"
        )
        word_indices = "filter(sequence(block, block + 63), word -> bit_get(bits, word - block) = 1)"
        hit_words = (
            occurrences.withColumn("block", explode(expr(blocks)))
            .groupBy("key", "block")
            .agg(expr(f"bit_or({start_mask} & {end_mask}) AS bits"))
            .groupBy("key")
            .agg(
                expr(f"sort_array(flatten(collect_list({word_indices}))) AS hit_words")
            )
        )
        join_keys = ["window_hash", "words"]
        matched_windows = occurrences.select("key", *join_keys).distinct()
        hit_items = (
            balanced_lookup(
                matched_windows, windows.select(*join_keys, "item_id"), join_keys
            )
            .groupBy("key")
            .agg(expr("sort_array(collect_set(struct(item_id))).item_id AS item_ids"))
        )
        return materialize(hit_words.join(hit_items, "key"))

    def _cut_windows(self, texts: list[bytes]) -> list[list[tuple]]:
        return [list(self._windows_of(TokenizedTexts([text]))) for text in texts]

    def _windows_of(
        self, item: TokenizedTexts
    ) -> Iterator[tuple[list[bytes], list[int]]]:
        if n_words := int(item.bounds[1]):
            window_size = min(self.window_words, n_words)
            shingle_size = min(self.shingle_words, window_size)
            words = item.between(0, n_words)
            shingles = (
                _hash_shingles(item.hashes(), shingle_size).view(np.int64).tolist()
            )
            for start in range(n_words - window_size + 1):
                yield words[start : start + window_size], shingles[
                    start : start + window_size - shingle_size + 1
                ]

    def _probes(
        self, prefix_filter: "ShingleFilter", texts: list[bytes]
    ) -> Iterator[tuple]:
        """Yield a word count row per text and a context row per candidate prefix shingle."""
        words = TokenizedTexts(texts)
        bounds = words.bounds.tolist()
        n_words = np.diff(words.bounds).tolist()
        yield from (
            (text_idx, count, None, None, None, None)
            for text_idx, count in enumerate(n_words)
        )
        word_indices, sizes, shingles = prefix_filter.search(words)
        candidate_columns = (
            array.tolist()
            for array in (words.text_of(word_indices), word_indices, sizes, shingles)
        )
        for text_idx, word_idx, size, shingle in zip(*candidate_columns, strict=True):
            radius = self.window_words - size if size == self.shingle_words else 0
            start = max(word_idx - radius, bounds[text_idx])
            context = words.between(
                start, min(word_idx + size + radius, bounds[text_idx + 1])
            )
            yield text_idx, n_words[text_idx], shingle, word_idx - bounds[
                text_idx
            ], word_idx - start, context


class ShingleFilter:
    """A blocked Bloom filter over the `shingle` and `size` columns, capped at 16 MB.

    Each shingle sets a few bits in one 64-bit block. The blocks are built on the executors.
    """

    MAX_BLOCK_BITS = 21
    BIT_SHIFTS = (0, 6, 12, 18)

    def __init__(self, shingles: DataFrame):
        count, self._sizes = shingles.agg(F.count("*"), collect_set("size")).first()
        self._block_shift = 64 - min(count.bit_length() + 2, self.MAX_BLOCK_BITS)
        bit_masks = (
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in self.BIT_SHIFTS
        )
        nonzero_blocks = (
            shingles.groupBy(
                shiftrightunsigned("shingle", self._block_shift).alias("block")
            )
            .agg(expr(f"bit_or({' | '.join(bit_masks)}) AS bits"))
            .toArrow()
        )
        blocks = np.zeros(2 ** (64 - self._block_shift), np.int64)
        blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        self._blocks = shingles.sparkSession.sparkContext.broadcast(
            blocks.view(np.uint64)
        )

    def apply(self, texts: list[bytes]) -> pa.ListArray:
        """Return the shingle hashes that pass the filter for each text."""
        words = TokenizedTexts(texts)
        word_indices, _, shingles = self.search(words)
        return words.per_text(word_indices, shingles)

    def search(self, words: TokenizedTexts) -> np.ndarray:
        """Return candidate shingles in order, as three rows: start word index, size and hash."""
        word_hashes = words.hashes()
        candidates = [np.empty((3, 0), np.int64)]
        for size in self._sizes:
            shingles = _hash_shingles(word_hashes, size)
            blocks = self._blocks.value[
                (shingles >> np.uint64(self._block_shift)).view(np.int64)
            ]
            indices = np.flatnonzero(blocks)
            for shift in self.BIT_SHIFTS:
                indices = indices[
                    blocks[indices] >> (shingles[indices] >> shift & 63) & 1 == 1
                ]
            indices = indices[
                words.text_of(indices) == words.text_of(indices + size - 1)
            ]
            candidates.append(
                [indices, np.full(len(indices), size), shingles[indices].view(np.int64)]
            )
        candidates = np.hstack(candidates)
        return candidates[:, np.argsort(candidates[0], kind="stable")]


def _hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sequence of `size` consecutive words."""
    hashes = word_hashes
    for offset in range(1, size):
        hashes = mix64(hashes[:-1]) + word_hashes[offset:]
    return hashes
