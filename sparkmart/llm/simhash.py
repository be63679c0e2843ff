"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one segment. Each distinct
fingerprint is therefore indexed by its segment values, probes a small Hamming ball around each
value, and verifies candidates against the full distance (Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing", 2012).

A large cluster of near duplicates creates a few oversized buckets that would require all-pairs
comparison. Fingerprints that probe such a bucket use a meet-in-the-middle search instead, at a
fixed cost per fingerprint. This produces exactly the same connected components.
"""

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, isnull, struct
from xxhash import xxh64_intdigest

from sparkmart.llm.components import find_connected_components
from sparkmart.llm.documents import (
    document_key,
    deduplicate_by_group,
    select_keyed_texts,
)
from sparkmart.llm.workers import make_batch_udf
from sparkmart.operators.skew import balanced_lookup, find_hot_values, salted_join
from sparkmart.session import materialize

FINGERPRINT_BITS = 64
# Shingles are counted in blocks of this size so that each count fits in 16 bits.
_SHINGLES_PER_BLOCK = 2**15


@dataclass(frozen=True)
class SimHashDedup:
    """Clusters documents connected by fingerprints within Hamming distance `max_distance`.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    more than half of the shingles' XXH64 hashes. Text shorter than a shingle forms one shingle.
    Null or blank text has fingerprint zero, which is matched like any other.

    The document with the smallest id identifies its cluster and is retained; null ids sort last.
    Duplicate rows share a cluster. Text is never truncated, other columns are ignored, and empty
    input produces empty output. `segments` and `crowded_bucket` affect only performance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segments: int = 2
    crowded_bucket: int = 32
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if self.segments < 2 or FINGERPRINT_BITS % self.segments:
            raise ValueError(
                f"The {FINGERPRINT_BITS} bits must divide into two or more equal segments"
            )
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "A shingle needs a word, and a distance cannot be negative"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `fingerprint` (as a signed bigint) and `component_id`."""
        members = self._with_keepers(docs, "left")
        component_id = coalesce("keeper", "key")["id"].alias("component_id")
        return members.select(
            col("key.id").alias(self.id_col), "fingerprint", component_id
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Keep one row per cluster, with columns unchanged. Identical rows are deduplicated too."""
        members = self._with_keepers(docs, "inner").groupBy("key", "keeper")
        members = materialize(members.agg(F.count("*").alias("rows")))
        return deduplicate_by_group(
            docs, document_key(self.id_col, self.text_col), members
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough edges (`a`, `b`) to connect all fingerprints within `max_distance`."""
        # Pigeonhole: if every leading segment differs in over `base` bits, another differs in fewer.
        base, remainder = divmod(self.max_distance, self.segments)
        radii = [
            base if segment <= remainder else base - 1
            for segment in range(self.segments)
        ]
        entries = self._buckets_within(
            fingerprints, [min(radius, 0) for radius in radii]
        )
        probes = self._buckets_within(fingerprints, radii)

        bucket_sizes = entries.groupBy("bucket").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(col("count") > self.crowded_bucket).select("bucket")
        )
        bucket_index = (
            balanced_lookup(entries, oversized_buckets, "bucket", "anti")
            .groupBy("bucket")
            .agg(collect_list("fingerprint").alias("members"))
            .unionByName(oversized_buckets, allowMissingColumns=True)
        )
        (hot_keys,) = find_hot_values(probes.select("bucket"))
        is_near = f"bit_count(member ^ fingerprint) BETWEEN 1 AND {self.max_distance}"
        matches = materialize(
            salted_join(probes, bucket_index, ["bucket"], hot_left=hot_keys)
            .selectExpr("fingerprint", f"filter(members, member -> {is_near}) AS near")
            .filter("near IS NULL OR size(near) > 0")
        )
        fallback_fingerprints = (
            matches.filter("near IS NULL").select("fingerprint").distinct()
        )
        verified_edges = matches.selectExpr("fingerprint AS a", "explode(near) AS b")
        return verified_edges.unionByName(self._links_in_crowd(fallback_fingerprints))

    def _buckets_within(self, fingerprints: DataFrame, radii: list[int]) -> DataFrame:
        """Pair each fingerprint with the buckets within the Hamming radius of each of its segments.

        Buckets below the fingerprint's own are skipped, as those pairs are found by symmetry.
        """
        width = FINGERPRINT_BITS // self.segments
        masks_sql = ", ".join(
            f"struct({segment}L AS segment, {mask}L AS flips)"
            for segment, radius in enumerate(radii)
            for mask in _hamming_ball(width, radius)
        )
        segment_sql = (
            f"shiftrightunsigned(fingerprint, int(segment) * {width}) & {2**width - 1}L"
        )
        return (
            fingerprints.selectExpr("fingerprint", f"inline(array({masks_sql}))")
            .withColumn("own", expr(f"shiftleft(segment, {width}) | ({segment_sql})"))
            .filter("(own ^ flips) >= own")
            .selectExpr("own ^ flips AS bucket", "fingerprint")
        )

    def _links_in_crowd(self, fingerprints: DataFrame) -> DataFrame:
        """Link fingerprints that share a Hamming midpoint to a representative near that midpoint."""
        inner_radius = self.max_distance // 2
        masks = _hamming_ball(FINGERPRINT_BITS, self.max_distance - inner_radius)
        masks_sql = ", ".join(f"{mask}L" for mask in masks)
        probes = fingerprints.selectExpr(
            "fingerprint AS a", f"explode(array({masks_sql})) AS flips"
        )
        midpoint_window = Window.partitionBy(expr("a ^ flips"))
        representative = F.min(
            expr(f"IF(bit_count(flips) <= {inner_radius}, a, NULL)")
        ).over(midpoint_window)
        return probes.select("a", representative.alias("b")).filter("a != b")

    def _with_keepers(self, docs: DataFrame, how: str) -> DataFrame:
        """Join each row's `key` and `fingerprint` to its cluster's retained key (`keeper`), if any."""
        fingerprint_udf = make_batch_udf(
            docs.sparkSession, self._fingerprints, "bigint"
        )
        texts = select_keyed_texts(docs, self.id_col, self.text_col)
        fingerprints = materialize(
            texts.select("key", fingerprint_udf("text").alias("fingerprint"))
        )
        min_key = F.min(struct(isnull("key.id"), "key")).alias("first")
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(min_key, F.count("*").alias("rows"))
        )
        labels = find_connected_components(self.links(distinct)).toDF(
            "fingerprint", "label"
        )
        clustered = materialize(
            distinct.join(labels, "fingerprint", "left")
            .filter("label IS NOT NULL OR rows > 1")
            .withColumn("label", coalesce("label", "fingerprint"))
        )
        representatives = clustered.groupBy("label").agg(
            F.min("first")["key"].alias("keeper")
        )
        retained_keys = balanced_lookup(clustered, representatives, "label").select(
            "fingerprint", "keeper"
        )
        return balanced_lookup(
            fingerprints, materialize(retained_keys), "fingerprint", how
        )

    def _fingerprints(self, texts: list[bytes]) -> list[int]:
        return [self._fingerprint(text.lower().split()) for text in texts]

    def _fingerprint(self, words: list[bytes]) -> int:
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        votes = np.zeros(FINGERPRINT_BITS, np.int64)
        while len(block := np.fromiter(islice(hashes, _SHINGLES_PER_BLOCK), "<u8")):
            bit_counts = (
                np.unpackbits(block.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(block)
        return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set, as signed 64-bit integers."""
    bit_positions = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    masks = [sum(1 << bit for bit in bits) for bits in bit_positions]
    return np.array(masks, np.uint64).view(np.int64).tolist()
