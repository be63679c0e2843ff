"""Check that operator results are unchanged when every input task fails once and is retried."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from sparkmart.llm import warc, warc_files
from sparkmart.llm.exact_dedup import ExactDedup
from sparkmart.llm.line_dedup import LineDedup
from sparkmart.llm.sharding import assign_shards
from sparkmart.llm.simhash import SimHashDedup
from tests.llm.corpus import generate_words
from tests.support import fail_first_task_attempt

RNG = random.Random(20)
TEXTS = [
    "\n".join(" ".join(generate_words(RNG, 8)) for _ in range(10)) for _ in range(20)
]
# Each text appears three times, with IDs n, n + 20 and n + 40.
ROWS = list(enumerate(TEXTS * 3))


@pytest.fixture
def docs(spark):
    return fail_first_task_attempt(
        spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(2)
    )


@pytest.mark.parametrize(
    "keep, expected",
    [
        (ExactDedup().filter, range(40, 60)),
        (SimHashDedup().filter, range(20)),
        (lambda docs: LineDedup().apply(docs).filter("text != ''"), range(20)),
    ],
    ids=["exact", "near", "lines"],
)
def test_dedup_keeps_one_copy_of_each_text(docs, keep, expected):
    assert sorted(keep(docs).select("doc_id", "text").collect()) == [
        ROWS[n] for n in expected
    ]


def test_sharding_assigns_contiguous_slots_to_all_rows(docs):
    assignments = assign_shards(docs, 4).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(60))
    for shard in range(4):
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(15)
        )


def test_archives_contain_each_record_exactly_once(spark, docs, tmp_path):
    pages = docs.toDF("page_id", "html").withColumn("url", lit("http://example.org/"))
    captures = warc.build_page_captures(pages, datetime(2024, 5, 1, tzinfo=UTC))
    warc_files.write_archives(warc.deduplicate(captures), f"{tmp_path}/out")
    records = warc_files.read_archives(spark, f"{tmp_path}/out").select(
        "page_id", "record_type"
    )
    expected = [(n, "revisit" if n < 40 else "response") for n in range(60)]
    assert sorted(records.collect()) == expected
