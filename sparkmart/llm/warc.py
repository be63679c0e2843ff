"""WARC deduplication: store each payload once and write revisit records for its duplicates.

Deduplication shuffles record headers by payload digest to choose the original response, and revisit
resolution does the same to look it up. Headers are pre-aggregated to one per digest within each
task, and skewed digests with very many revisits are salted.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    translate,
    xxhash64,
)

from sparkmart.llm.documents import column, to_utf8_bytes
from sparkmart.llm.warc_files import RECORD_SCHEMA, read_archives, write_archives
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import materialize

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_FIELDS = ("profile", "refers_to", "refers_to_uri", "refers_to_date")
# The base-32 alphabets of Spark's `conv` and of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_captures(
    pages: DataFrame,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one capture per row: `page_id`, `target_uri`, `date`, `http_head` and `payload`.

    Null HTML becomes an empty payload, and a null or empty URL becomes about:blank. Spaces in URLs
    are escaped and control characters removed, as they would break the header. Null ids stay null.
    Pages are never truncated, other columns are ignored, and an empty input gives an empty result.
    """
    payload = to_utf8_bytes(html_col)
    url = replace(
        regexp_replace(column(url_col), r"\p{Cntrl}", ""), lit(" "), lit("%20")
    )
    return pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("target_uri"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        format_string(_HTTP_HEADER_TEMPLATE, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def deduplicate(captures: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Convert captures to writable records with new headers, turning duplicates into revisits.

    Among captures with identical payloads of at least `min_payload_bytes`, the one with the largest
    page id (nulls sort lowest) becomes the response and the rest refer to it. Ties are broken by
    latest date, then largest URI. Captures that match on all of these produce identical records.
    """
    records = _build_response_records(captures)
    headers = materialize(
        records.filter(col("payload_bytes") >= min_payload_bytes)
        .withColumn("checksum", xxhash64("payload"))
        .drop("payload", *_REVISIT_FIELDS)
    )
    original = F.max(struct("page_id", "date", "target_uri", "record_id")).alias(
        "original"
    )
    # SHA-1 collisions can be crafted, so payloads that share a digest but differ are all stored.
    has_duplicates = (count("*") > 1) & (F.min("checksum") == F.max("checksum"))
    originals = headers.groupBy("payload_digest").agg(
        original, has_duplicates.alias("is_repeated")
    )
    revisits = materialize(
        _join_by_digest(headers, originals.filter("is_repeated"), "inner")
        .filter("record_id != original.record_id")
        .withColumns(
            {
                "record_type": lit("revisit"),
                "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
                "refers_to": col("original.record_id"),
                "refers_to_uri": col("original.target_uri"),
                "refers_to_date": col("original.date"),
                "payload": lit(b""),
            }
        )
        .select(RECORD_SCHEMA.names)
    )
    responses = records.join(
        broadcast_if_small(revisits.select("record_id")), "record_id", "anti"
    )
    return revisits.unionByName(responses)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the records with each revisit's `payload` and `payload_bytes` taken from its original.

    The original is the response with the same payload digest, with ties broken by largest page id.
    That id is added as `original_page_id`. All three columns are null for a revisit whose original
    is not in `records`.
    """
    headers = records.drop("payload", "payload_bytes")
    revisits = materialize(headers.filter("record_type = 'revisit'"))
    responses = records.filter("record_type = 'response'")
    revisit_digests = broadcast_if_small(revisits.select("payload_digest").distinct())
    original = struct(
        col("page_id").alias("original_page_id"), "payload_bytes", "payload"
    )
    originals = (
        responses.join(revisit_digests, "payload_digest", "semi")
        .groupBy("payload_digest")
        .agg(F.max(original).alias("original"))
        .select("payload_digest", "original.*")
    )
    resolved = _join_by_digest(revisits, originals, "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def rewrite_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> None:
    """Deduplicate the archives in `source` by payload and write them to the new folder `target`.

    Revisits whose original is not in `source` are passed through unchanged.
    """
    records = materialize(resolve_revisits(read_archives(spark, source)))
    deduplicated = deduplicate(records.filter("payload IS NOT NULL"), min_payload_bytes)
    unresolved = records.filter("payload IS NULL").select(RECORD_SCHEMA.names)
    write_archives(deduplicated.unionByName(unresolved), target)


def _build_response_records(captures: DataFrame) -> DataFrame:
    capture_key = to_json(struct("page_id", "target_uri", "date", "payload_digest"))
    # Use a name-based UUID so that record ids are deterministic across tasks and retries.
    uuid_regex_args = (
        r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )
    return (
        captures.select("page_id", "target_uri", "date", "http_head", "payload")
        .withColumn("sha1", sha1("payload"))
        .withColumn("payload_digest", concat(lit("sha1:"), _hex_to_base32(col("sha1"))))
        .withColumns(
            {
                "record_type": lit("response"),
                "record_id": regexp_replace(sha1(capture_key), *uuid_regex_args),
                "payload_bytes": length("payload").cast("bigint"),
                **dict.fromkeys(_REVISIT_FIELDS, lit(None).cast("string")),
            }
        )
        .select(RECORD_SCHEMA.names)
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to base32 in 40-bit groups (10 hex digits to 8 base32 digits)."""
    groups = (
        lpad(conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _join_by_digest(headers: DataFrame, originals: DataFrame, how: str) -> DataFrame:
    digest_hash = {"digest_hash": xxhash64("payload_digest")}
    originals = materialize(originals.withColumns(digest_hash))
    join_keys = ["digest_hash", "payload_digest"]
    return balanced_lookup(
        headers.withColumns(digest_hash), originals, join_keys, how
    ).drop("digest_hash")
