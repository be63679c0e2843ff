"""Queries that run each operator with production settings on a full table in a source directory.

The directory contains `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id,
text) and `pages` (page_id, url, html), each stored as NAME.parquet. Long values are reported as
SHA-256 digests to make runs cheap to compare.
"""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
)

from sparkmart.llm import pii, warc
from sparkmart.llm.decontamination import Decontaminator
from sparkmart.llm.documents import to_utf8_bytes
from sparkmart.llm.exact_dedup import ExactDedup
from sparkmart.llm.line_dedup import LineDedup
from sparkmart.llm.sharding import assign_shards
from sparkmart.llm.simhash import SimHashDedup
from sparkmart.llm.token_counts import compute_length_histogram, add_token_counts
from sparkmart.llm.tokenization import PieceTokenizer, get_tokenizer_path
from sparkmart.llm.toxicity import ToxicityModel, ToxicityTrainer
from sparkmart.llm.warc_files import read_archives, write_archives
from sparkmart.llm.workers import make_batch_udf
from sparkmart.session import materialize
from sparkmart.sources.files import Location

TOXICITY_THRESHOLD = 0.3
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_COUNT_VOCAB_FILE = "byte_bpe_50k.tiktoken"
# Hold out a quarter of the documents from training so the classifier can be evaluated.
HOLDOUT_CONDITION = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents outside the holdout set."""
    train_labels = read_table(spark, source_dir, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    return ToxicityTrainer().fit(
        read_table(spark, source_dir, "documents"), train_labels
    )


def archived_pages(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and return the record metadata.

    Without `archive_dir`, archives go to a scratch directory kept for the application's lifetime.
    """
    output_dir = archive_dir or f"{Location.new_scratch_folder(spark).uri}/archives"
    captures = warc.build_page_captures(
        read_table(spark, source_dir, "pages"), datetime.now(UTC)
    )
    write_archives(warc.deduplicate(captures), output_dir)
    headers = materialize(read_archives(spark, output_dir, payloads=False))
    return warc.resolve_revisits(headers).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return (
        train_toxicity_model(spark, source_dir)
        .score(docs)
        .select(
            "doc_id",
            expr(HOLDOUT_CONDITION).alias("held_out"),
            "score",
            (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and flag the one to keep."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    hash_udf = make_batch_udf(spark, _hash_lowercased_texts, "string")
    marked = ExactDedup().mark(
        docs.withColumn("text_sha256", hash_udf(to_utf8_bytes("text")))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document covered by a 13-gram shared with a benchmark item."""
    docs, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return (
        Decontaminator()
        .overlaps(docs, items)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            array_size("item_ids").cast("bigint").alias("n_items"),
            sha2(item_ids_csv, 256).alias("items_sha256"),
            "contaminated",
        )
    )


def piece_round_trip(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids with an EOS token, then decode it."""
    tokenizer = PieceTokenizer(
        model_path or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return tokenizer.round_trip(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_length_histogram(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute a histogram of document token counts, with retention at each context length."""
    docs = read_table(spark, source_dir, "documents").select("text")
    path = tokenizer_path or get_tokenizer_path(TOKEN_COUNT_VOCAB_FILE)
    return compute_length_histogram(add_token_counts(docs, path))


def balanced_shards(
    spark: SparkSession, source_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign documents to shards of similar byte size, colocating identical texts."""
    return assign_shards(read_table(spark, source_dir, "documents"), n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove runs of lines that already appeared earlier in the corpus."""
    return LineDedup().apply(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents connected by SimHash fingerprints within Hamming distance 2."""
    components = SimHashDedup().components(read_table(spark, source_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect PII per document: emails, IP addresses, card and phone numbers, URLs and accounts."""
    return pii.detect_pii(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*pii.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _hash_lowercased_texts(texts: list[bytes]) -> list[str]:
    return [hashlib.sha256(text.lower()).hexdigest() for text in texts]
