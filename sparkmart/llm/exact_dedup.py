"""Exact deduplication using polynomial fingerprints and chunk-level verification.

The fingerprint of the bytes x is the sum of x[i] * HASH_BASE**i, modulo two primes. A chunk at
offset n contributes its hash times HASH_BASE**n, so the chunks of a large text can be hashed in
separate tasks and summed. Texts that share a fingerprint are then compared byte for byte. Identical
chunks are deduplicated map-side, so a group of any size shuffles only one text per task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from sparkmart.llm.documents import (
    document_key,
    deduplicate_by_group,
    select_keyed_texts,
    quote_identifier,
)
from sparkmart.llm.workers import make_batch_udf
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import materialize

HASH_BASE = 1_000_003
# The two largest primes below 2**31, so that both remainders fit in one bigint.
HASH_PRIMES = (2_147_483_647, 2_147_483_629)
# With larger chunks, the sum could overflow 64 bits before the modulo is applied.
MAX_CHUNK_BYTES = 2**24

_FINGERPRINT_COLUMNS = ["fingerprint", "n_bytes"]


@dataclass(frozen=True)
class ExactDedup:
    """Groups documents with identical text and keeps the one with the largest id in each group.

    With `fold_case`, comparison is ASCII case-insensitive. Null text is treated as empty, and null
    ids sort first. Texts are never truncated, other columns are ignored, and empty input produces
    empty output. `chunk_bytes` and `primes` only affect performance, never the groups.
    """

    fold_case: bool = True
    chunk_bytes: int = 2**16
    primes: tuple[int, int] = HASH_PRIMES
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if not 0 < self.chunk_bytes <= MAX_CHUNK_BYTES or max(self.primes) >= 2**31:
            raise ValueError(
                f"Chunks take 1 to {MAX_CHUNK_BYTES} bytes, and primes 31 bits"
            )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return every row with its text dropped and `keep_id`, `group_size` and `kept` added.

        Existing columns with these names are replaced. Rows with the same id and text all count
        towards `group_size` and share the same `kept` value.
        """
        passthrough = struct("*").dropFields(
            quote_identifier(self.text_col), "keep_id", "group_size", "kept"
        )
        fingerprints = self.fingerprints(docs, passthrough.alias("row"))
        members = self._members(docs, fingerprints).select(
            "key", "keeper", "group_size"
        )
        return fingerprints.join(broadcast_if_small(members), "key", "left").selectExpr(
            "row.*",
            "coalesce(keeper, key).id AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "key = coalesce(keeper, key) AS kept",
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return one unmodified row per distinct text, even if duplicates share an id."""
        key = document_key(self.id_col, self.text_col)
        return deduplicate_by_group(
            docs, key, self._members(docs, self.fingerprints(docs))
        )

    def fingerprints(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return `key`, `fingerprint`, `n_bytes` and any `extra_cols` for every row."""
        shifted_hash_udf = make_batch_udf(
            docs.sparkSession, self._shifted_hashes, "array<bigint>"
        )
        is_multi_chunk = col("n_bytes") > self.chunk_bytes
        single_chunk_text = when(is_multi_chunk, lit(b"")).otherwise(col("text"))
        # Hash single-chunk texts during the scan. Only larger texts are retained and repartitioned.
        scanned = materialize(
            self._texts(docs, *extra_cols).withColumns(
                {
                    "hash": shifted_hash_udf(single_chunk_text, lit(0)),
                    "text": when(is_multi_chunk, col("text")),
                }
            )
        )
        sums = (
            F.sum(col("hash")[index]) % prime for index, prime in enumerate(self.primes)
        )
        combined_hashes = materialize(
            self._chunks(
                scanned.filter(is_multi_chunk).select("key", "n_bytes", "text")
            )
            .hint("rebalance", "key", "offset")
            .select("key", "offset", shifted_hash_udf("chunk", "offset").alias("hash"))
            .distinct()
            .groupBy("key")
            .agg(array(*sums).alias("combined"))
        )
        return materialize(
            scanned.join(broadcast_if_small(combined_hashes), "key", "left")
            .withColumn("hash", coalesce("combined", "hash"))
            .withColumn("fingerprint", expr("shiftleft(hash[0], 31) | hash[1]"))
            .drop("text", "hash", "combined")
        )

    def _members(self, docs: DataFrame, fingerprints: DataFrame) -> DataFrame:
        """Return `key`, `rows`, `keeper` and `group_size` for documents sharing a fingerprint."""
        duplicate_fingerprints = materialize(
            fingerprints.groupBy(_FINGERPRINT_COLUMNS)
            .count()
            .filter("count > 1")
            .select(_FINGERPRINT_COLUMNS)
        )
        candidates = materialize(
            balanced_lookup(
                fingerprints, duplicate_fingerprints, _FINGERPRINT_COLUMNS, "semi"
            )
            .groupBy("key", *_FINGERPRINT_COLUMNS)
            .agg(F.count("*").alias("rows"))
        )
        verified = self._compared(docs, candidates)
        group_keys = [*_FINGERPRINT_COLUMNS, "variant"]
        groups = verified.groupBy(group_keys).agg(
            F.max("key").alias("keeper"), F.sum("rows").alias("group_size")
        )
        members = balanced_lookup(verified, groups, group_keys)
        return materialize(members.select("key", "rows", "keeper", "group_size"))

    def _compared(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Add `variant`, which is equal within a fingerprint if and only if all bytes match."""
        fingerprints = broadcast_if_small(candidates.select("key", "fingerprint"))
        chunks = self._chunks(self._texts(docs).join(fingerprints, "key"))
        if self.fold_case:
            lowercase_udf = make_batch_udf(
                docs.sparkSession, _lowercase_chunks, "binary"
            )
            chunks = chunks.withColumn("chunk", lowercase_udf("chunk"))
        chunk_keys = [*_FINGERPRINT_COLUMNS, "offset"]
        variant_counts = (
            chunks.select(*chunk_keys, "chunk").distinct().groupBy(chunk_keys).count()
        )
        collisions = materialize(variant_counts.filter("count > 1").select(chunk_keys))
        if collisions.isEmpty():
            return candidates.withColumn("variant", lit(0))
        # Hash collision: identify each chunk variant by the smallest document key that has it.
        conflicting_chunks = materialize(
            balanced_lookup(chunks, collisions, chunk_keys, "semi")
        )
        variant_ids = conflicting_chunks.groupBy(*chunk_keys, "chunk").agg(
            F.min("key").alias("reading")
        )
        variants = (
            balanced_lookup(conflicting_chunks, variant_ids, [*chunk_keys, "chunk"])
            .groupBy("key")
            .agg(sort_array(collect_set(struct("offset", "reading"))).alias("variant"))
        )
        return candidates.join(variants, "key", "left").withColumn(
            "variant", struct("variant")
        )

    def _texts(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        texts = select_keyed_texts(docs, self.id_col, self.text_col, *extra_cols)
        return texts.withColumn("n_bytes", octet_length("text"))

    def _chunks(self, texts: DataFrame) -> DataFrame:
        """Explode `text` into rows of `offset` and `chunk`. An empty text produces one row."""
        offsets = f"sequence(0, greatest(n_bytes - 1, 0), {self.chunk_bytes})"
        chunk = f"struct(at AS offset, substring(text, at + 1, {self.chunk_bytes}) AS chunk)"
        return texts.selectExpr(
            "*", f"inline(transform({offsets}, at -> {chunk}))"
        ).drop("text")

    def _shifted_hashes(
        self, chunks: list[bytes], offsets: list[int]
    ) -> list[list[int]]:
        powers = _compute_base_powers(self.primes, self.chunk_bytes)
        normalize: Callable[[bytes], bytes] = bytes.lower if self.fold_case else bytes
        hashes = []
        for chunk, offset in zip(chunks, offsets, strict=True):
            sums = powers[:, : len(chunk)] @ np.frombuffer(normalize(chunk), np.uint8)
            sum_prime_pairs = zip(sums.tolist(), self.primes, strict=True)
            hashes.append(
                [
                    total * pow(HASH_BASE, offset, prime) % prime
                    for total, prime in sum_prime_pairs
                ]
            )
        return hashes


def _lowercase_chunks(chunks: list[bytes]) -> list[bytes]:
    return [chunk.lower() for chunk in chunks]


@cache
def _compute_base_powers(primes: tuple[int, ...], count: int) -> np.ndarray:
    """Return HASH_BASE**i % prime for at least `count` exponents from 0, one row per prime."""
    moduli = np.array(primes)[:, None]
    powers = np.ones_like(moduli)
    while powers.shape[1] < count:
        powers = np.hstack(
            [powers, powers * (powers[:, -1:] * HASH_BASE % moduli) % moduli]
        )
    return powers
