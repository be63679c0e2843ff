"""Corpus pipeline tests. The insult and all texts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sparkmart.llm.__main__ import JOBS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_words,
    write_tables,
)
from tests.support import to_multiset

RNG = random.Random(14)
CLEAN_DOCUMENTS = [(n, " ".join(generate_words(RNG, 60))) for n in range(100, 200)]
TOXIC_DOCUMENTS = [
    (n, " ".join([*generate_words(RNG, 60), "grubbish", "grubbish"]))
    for n in range(200, 230)
]
ITEM = " ".join(generate_words(RNG, 30))
ESSAY = " ".join(generate_words(RNG, 20_000))
INJECTED_DOCUMENTS = [
    (1, CLEAN_DOCUMENTS[0][1].upper()),
    (2, ESSAY),
    (3, f"{ESSAY} postscript"),
    (4, f"{CLEAN_DOCUMENTS[1][1][::-1]} {ITEM}"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS,
        labels=[(n, int(n >= 200)) for n in range(120, 220)],
        benchmark=[(1, ITEM)],
    )


def test_each_stage_drops_only_its_target_documents(spark, source, tmp_path):
    encoded = corpus_pipeline.run(spark, source, str(tmp_path))
    input_ids = {
        doc_id for doc_id, _ in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS
    }
    dropped_by_stage = {}
    for name, _ in corpus_pipeline.STAGES:
        output_ids = set(pq.read_table(tmp_path / name)["doc_id"].to_pylist())
        dropped_by_stage[name], input_ids = input_ids - output_ids, output_ids
    assert dropped_by_stage == {
        "toxicity": set(range(200, 230)),
        "exact_dedup": {1},
        "simhash_near_dedup": {3},
        "decontamination": {4},
        "sentencepiece": set(),
    }
    assert sorted(encoded.select("doc_id", "decoded").collect()) == [
        INJECTED_DOCUMENTS[1],
        *CLEAN_DOCUMENTS,
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, source, name, stage, rows):
    docs = make_documents_df(spark, rows)
    result = stage(spark, docs, source).toArrow()
    expected_counts = {"exact_dedup": 11, "simhash_near_dedup": 10} if rows else {}
    assert result.num_rows == expected_counts.get(name, len(rows))
    if name != "sentencepiece":
        assert result.column_names == docs.columns and to_multiset(
            result
        ) <= to_multiset(docs)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
