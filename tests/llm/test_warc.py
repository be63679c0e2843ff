"""WARC read, write and deduplication tests. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from sparkmart.llm import warc, warc_files
from sparkmart.llm.queries import archived_pages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents_df,
    write_tables,
)
from tests.support import to_multiset

CAPTURE_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
)


def make_captures(spark, rows):
    url = expr(
        "CASE doc_id % 3 WHEN 0 THEN 'http://example.org/é \\r\\nA: b' WHEN 1 THEN '' END"
    )
    pages = make_documents_df(spark, rows).withColumn("url", url)
    return warc.build_page_captures(
        pages, CAPTURE_TIME, id_col="doc_id", html_col="text"
    )


def make_external_record(
    record_type: str, uri: str, block: bytes, digest: str = "sha256:abc"
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n {uri}\r\n"
    header += f"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Record-ID: <urn:test:{uri}>\r\n"
    header += f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def iter_gzip_members(content: bytes):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_sample_pages_match_reference_sql(spark, medium_dir):
    assert_matches_sql(archived_pages(spark, medium_dir), medium_dir, "archived_pages")


def test_dedup_handles_skewed_payloads(spread_spark, tmp_path):
    html = ("<p>hot</p>" if n % 3 == 0 else f"<p>{n // 2}</p>" for n in range(9000))
    pages = [
        (n, f"http://example.org/{n}", text) for n, text in enumerate([*html, None, ""])
    ]
    source_dir = write_tables(tmp_path, pages=pages)
    assert_matches_sql(
        archived_pages(spread_spark, source_dir), source_dir, "archived_pages"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS, (10, RECORD_LIKE_PAYLOAD), (11, "x" * 2**24)]
    warc_files.write_archives(
        warc.deduplicate(make_captures(spark, rows)), f"{tmp_path}/out"
    )
    records = warc.resolve_revisits(
        warc_files.read_archives(spark, f"{tmp_path}/out")
    ).toArrow()
    payloads = ((page_id, (html or "").encode()) for page_id, html in rows)
    expected = Counter(
        (page_id, payload, len(payload)) for page_id, payload in payloads
    )
    assert (
        to_multiset(records.select(["page_id", "payload", "payload_bytes"])) == expected
    )
    references = to_multiset(records.select(["page_id", "original_page_id"]))
    assert {ref for ref in references if ref[1]} == {
        (1, 2),
        (None, 2),
        (None, 4),
        (9, 2**63 - 1),
    }
    uris = set(records["target_uri"].to_pylist())
    assert uris == {"about:blank", "http://example.org/é%20A:%20b"}


def test_archives_have_bounded_size_and_one_valid_record_per_gzip_member(
    spark, tmp_path
):
    rng = random.Random(10)
    rows = [(n, rng.randbytes(500).hex()) for n in range(40)]
    rows += [(40, rows[0][1]), (41, "small"), (42, "small")]
    records = warc.deduplicate(make_captures(spark, rows), min_payload_bytes=6)
    warc_files.write_archives(records, f"{tmp_path}/out", archive_bytes=4000)

    archives = [path.read_bytes() for path in Path(tmp_path, "out").glob("*.warc.gz")]
    assert len(archives) > 5 and max(map(len, archives)) < 5500
    headers = {}
    for member in (
        member for content in archives for member in iter_gzip_members(content)
    ):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *fields = header.decode().split("\r\n")
        fields = dict(field.split(": ", 1) for field in fields)
        assert (
            version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        payload = rows[int(fields["Page-ID"])][1].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert (payload in body) == (fields["WARC-Type"] == "response")
        headers[int(fields["Page-ID"])] = fields
    assert len({fields["WARC-Record-ID"] for fields in headers.values()}) == len(rows)
    assert [
        page_id
        for page_id, fields in headers.items()
        if fields["WARC-Type"] == "revisit"
    ] == [0]
    assert headers[0]["WARC-Refers-To"] == headers[40]["WARC-Record-ID"]
    assert headers[0]["WARC-Refers-To-Date"] == "2024-05-01T12:00:00Z"


def test_rewriting_external_archives_deduplicates_payloads(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    Path(tmp_path, "a.warc").write_bytes(
        make_external_record("request", "a", b"GET / HTTP/1.1\r\n\r\n")
        + make_external_record("response", "a", http_header + b"\xff\0body")
    )
    second_archive_records = (
        make_external_record("response", "b", http_header + b"\xff\0body"),
        make_external_record("revisit", "c", http_header),
        make_external_record("revisit", "d", http_header, digest="sha256:elsewhere"),
    )
    Path(tmp_path, "b.warc.gz").write_bytes(
        gzip.compress(b"".join(second_archive_records))
    )

    warc.rewrite_archives(spark, str(tmp_path), f"{tmp_path}/out")
    rewritten = warc_files.read_archives(spark, f"{tmp_path}/out")
    result = rewritten.select("target_uri", "record_type", "refers_to_uri", "payload")
    assert sorted(to_multiset(result)) == [
        ("a", "revisit", "c", b""),
        ("b", "revisit", "c", b""),
        ("c", "response", None, b"\xff\0body"),
        ("d", "revisit", None, b""),
    ]


@pytest.mark.parametrize(
    "name, pack", [("a.warc.gz", gzip.compress), ("a.warc", bytes)]
)
def test_payloads_with_record_markers_are_preserved_across_splits(
    spark, tmp_path, name, pack
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    rng = random.Random(18)
    fragments = [
        b"W",
        b"WA",
        b"WAR",
        b"WARC",
        b"C/",
        b"\r\n",
        b"\xff\0",
        RECORD_LIKE_PAYLOAD.encode(),
    ]
    payloads = [b"".join(rng.choices(fragments, k=n * 10)) for n in range(200)]
    records = (
        make_external_record("response", str(n), payload)
        for n, payload in enumerate(payloads)
    )
    Path(tmp_path, name).write_bytes(b"".join(map(pack, records)))
    result = warc_files.read_archives(spark, str(tmp_path)).select(
        "target_uri", "payload"
    )
    assert to_multiset(result) == Counter(
        (str(n), payload) for n, payload in enumerate(payloads)
    )


def test_truncated_gzip_archive_raises_even_with_ignore_corrupt_files(spark, tmp_path):
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    member = gzip.compress(
        make_external_record("response", "a", random.Random(19).randbytes(5000))
    )
    Path(tmp_path, "a.warc.gz").write_bytes(member + member[:-2000])
    with pytest.raises(Exception, match="a.warc.gz"):
        warc_files.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "damage", [lambda record: record[:-8], lambda record: record + b"junk"]
)
def test_corrupt_archive_raises_value_error(damage):
    with pytest.raises(ValueError):
        list(
            warc_files.parse(
                io.BytesIO(damage(make_external_record("response", "a", b"the body")))
            )
        )
