"""Toxicity classifier tests. All insults and group names are fictional."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkmart.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from sparkmart.llm.queries import toxicity_scores
from sparkmart.llm.toxicity import ToxicityTrainer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_words,
    read_texts,
    write_tables,
)
from tests.support import to_multiset

INSULTS = ("grubbish", "snarfy")
GROUPS = ("zorblians", "quuxfolk")


def read_labels(source_dir: str) -> dict[int, int]:
    labels = pq.read_table(f"{source_dir}/labels.parquet").to_pydict()
    return dict(zip(labels["doc_id"], labels["toxic"], strict=True))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 4 == 2


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_linear_time_formula_matches_sum_of_pairwise_interactions():
    rng = np.random.default_rng(11)
    model = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 6, (3, 6))))
    dense = rng.random((20, 6)) * (rng.random((20, 6)) < 0.5)
    interactions = sum(
        model.factors[:, a] @ model.factors[:, b] * dense[:, a] * dense[:, b]
        for a, b in combinations(range(6), 2)
    )
    expected = 1 / (1 + np.exp(-model.bias - dense @ model.weights - interactions))
    rows = SparseRows(*dense.nonzero(), dense[dense.nonzero()], 20)
    assert model.probabilities(rows) == pytest.approx(expected)


def test_learns_interactions_that_linear_model_cannot_fit(spark):
    rng, rows, y_true = random.Random(12), [], []
    for doc_id in range(1500):
        first, second = rng.sample([*INSULTS, *GROUPS, "plain", "words"], 2)
        rows.append((doc_id, " ".join([first, *generate_words(rng, 40), second])))
        y_true.append(
            {first, second} & {*INSULTS} != set() != {first, second} & {*GROUPS}
        )
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(
        spark, [(doc_id, int(toxic)) for doc_id, toxic in enumerate(y_true[:1000])]
    )

    def compute_held_out_accuracy(config: TrainingConfig) -> float:
        scored = ToxicityTrainer(training=config).fit(docs, labels).score(docs)
        scores = scored.filter("doc_id >= 1000").select("doc_id", "score").collect()
        return np.mean([(score >= 0.3) == y_true[doc_id] for doc_id, score in scores])

    assert compute_held_out_accuracy(TrainingConfig()) > 0.98
    assert compute_held_out_accuracy(TrainingConfig(entries_per_step=500)) > 0.98
    assert compute_held_out_accuracy(TrainingConfig(factors=0)) < 0.92


def test_learns_interactions_when_no_single_word_is_predictive(spark):
    rng = random.Random(15)
    rows = [
        (
            n,
            " ".join(
                [INSULTS[n % 2], *generate_words(rng, 20, 300), GROUPS[n // 2 % 2]]
            ),
        )
        for n in range(400)
    ]
    docs = make_documents_df(spark, rows)
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(400)]
    scored = (
        ToxicityTrainer().fit(docs, make_labels_df(spark, labels[:200])).score(docs)
    )
    assert sorted(scored.selectExpr("doc_id", "int(score >= 0.3)").collect()) == labels


def test_sample_corpus_meets_held_out_recall_and_precision_thresholds(spark, large_dir):
    labels = read_labels(large_dir)
    rows = toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(read_texts(large_dir))
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    labels_and_predictions = [
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    tp, fn, fp = map(labels_and_predictions.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.85 and tp / (tp + fp) > 0.9


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, small_dir, tmp_path
):
    labels = [
        (i, toxic ^ is_held_out(i)) for i, toxic in read_labels(small_dir).items()
    ]
    flipped_dir = write_tables(
        tmp_path, documents=read_texts(small_dir)[::-1], labels=labels
    )
    expected = to_multiset(toxicity_scores(spark, small_dir))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_multiset(toxicity_scores(spark, flipped_dir)) == expected


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark):
    rng = random.Random(13)
    toxic_rows = [
        (100 + n, " ".join([*generate_words(rng, 20), "“Grubbish”"])) for n in range(30)
    ]
    clean_rows = [(200 + n, " ".join(generate_words(rng, 20))) for n in range(90)]
    toxic_suffix_row = (None, "calm " * 100_000 + "grubbish " * 3000)
    docs = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *toxic_rows, *clean_rows, toxic_suffix_row]
    )
    labels = [(doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS + clean_rows] + [
        (200, None),
        (999, 1),
    ]
    model = ToxicityTrainer(max_documents=100).fit(
        docs,
        make_labels_df(spark, labels + [(doc_id, 1) for doc_id, _ in toxic_rows * 2]),
    )
    assert model.score(docs).columns == docs.columns
    is_toxic = "coalesce(contains(lower(text), 'grubbish'), false)"
    assert to_multiset(model.filter(docs, 0.3)) == to_multiset(
        docs.filter(f"NOT {is_toxic}")
    )


def test_no_documents_are_rejected_without_labels(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    scored = ToxicityTrainer().fit(docs, make_labels_df(spark, [])).score(docs)
    assert to_multiset(scored.select("score")) == {(0.1,): len(EDGE_CASE_DOCUMENTS)}
