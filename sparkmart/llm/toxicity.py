"""Toxicity scoring with a factorization machine over hashed terms.

A term is the 64-bit hash of a word or of its prefix, which generalizes to unseen suffixes. Its
feature value is the square root of its relative frequency in the text, so length alone does not
raise the score. Each term has a latent factor vector as well as a weight, so an insult and a
mention of a group can contribute far more together than they do separately.

Spark draws a bounded sample of the labelled documents, counts its terms and selects those most
associated with the label, alone or in pairs. The model is fitted on these and scores full texts.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)

from sparkmart.llm.documents import column, to_utf8_bytes
from sparkmart.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    score_feature_interactions,
)
from sparkmart.llm.words import TokenizedTexts
from sparkmart.llm.workers import make_batch_udf
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.session import materialize

STEM_LENGTHS_BYTES = (4, 6, 8)
# Added to a text's word count so that a single word cannot dominate a very short text.
SMOOTHING_WORDS = 30
# Latin-1, general and CJK punctuation and spaces, which would otherwise count as word characters.
_UNICODE_PUNCTUATION_RE = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")
_PREFILTER_SIZE = 2**18
# Significance threshold in standard errors, high enough that pairs rarely reach it by chance.
MIN_INTERACTION_SCORE = 5


class Vocabulary:
    """A model's hashed terms in sorted order. A term's position is its feature index."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)

    def features(self, texts: list[bytes]) -> SparseRows:
        """Return one sparse feature row per text, in input order."""
        # Prefilter on the low hash bits so that nearly all unknown terms skip the binary search.
        prefilter = (
            np.bincount(self.terms & _PREFILTER_SIZE - 1, minlength=_PREFILTER_SIZE) > 0
        )
        words, matches = _tokenize_words(texts), []
        for word_indices, terms in _iter_terms(words):
            candidates = np.flatnonzero(prefilter[terms & _PREFILTER_SIZE - 1])
            features = np.searchsorted(self.terms[:-1], terms[candidates])
            in_vocab = self.terms[features] == terms[candidates]
            matches.append(
                words.text_of(word_indices[candidates[in_vocab]]) << 32
                | features[in_vocab]
            )
        pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
        rows, features = pairs >> 32, pairs & 2**32 - 1
        per_hundred_words = (
            100 * counts / (np.diff(words.bounds)[rows] + SMOOTHING_WORDS)
        )
        return SparseRows(rows, features, np.sqrt(per_hundred_words), len(texts))

    def feature_lists(self, texts: list[bytes]) -> pa.ListArray:
        """Return a list of (`feature`, `value`) structs for each text."""
        rows, features, values, n_rows = self.features(texts)
        entries = pa.StructArray.from_arrays([features, values], ["feature", "value"])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(n_rows + 1)), entries
        )

    def presence_bits(self, texts: list[bytes]) -> list[bytes]:
        """Return a bitmap for each text indicating which terms it contains."""
        rows, features, _, n_rows = self.features(texts)
        presence = np.zeros((n_rows, len(self.terms)), bool)
        presence[rows, features] = True
        return [bitmap.tobytes() for bitmap in np.packbits(presence, axis=1)]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Texts that are null, empty or have no vocabulary terms get the bias-only score. Each row is
    scored independently using only its full text, so duplicates are preserved.
    """

    vocabulary: Vocabulary
    machine: FactorizationMachine

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `score` column ranging from 0 to 1, replacing it if it exists."""
        return docs.withColumn("score", self._score_column(docs, text_col))

    def filter(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return docs.filter(self._score_column(docs, text_col) < threshold)

    def _score_column(self, docs: DataFrame, text_col: str) -> Column:
        return make_batch_udf(docs.sparkSession, self._scores, "double")(
            to_utf8_bytes(text_col)
        )

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        return self.machine.probabilities(self.vocabulary.features(texts))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a model on a sample of at most `max_documents` labelled documents.

    Selects up to `max_terms` terms that occur in at least `min_documents` documents and have a G
    statistic of at least `min_association`. From the `common_terms` most frequent terms below that
    statistic, up to `max_pair_terms` are added for their pairwise interactions. These limits bound
    memory usage during training.

    Sampling is by a hash of the id. Rows with a null id or label are dropped, and duplicate ids
    resolve to the maximum label and maximum text. With no labelled documents, every text
    scores 0.1.
    """

    max_documents: int = 30_000
    max_terms: int = 1024
    min_documents: int = 2
    min_association: float = 6.6
    common_terms: int = 512
    max_pair_terms: int = 128
    training: TrainingConfig = TrainingConfig()
    id_col: str = "doc_id"
    text_col: str = "text"
    label_col: str = "toxic"

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the texts in `docs` whose ids have a label of 0 or 1 in `labels`."""
        sample = self._sample(docs, labels)
        counts = self._term_counts(sample)
        is_predictive = col("association") >= self.min_association
        predictive_terms = _select_top_terms(
            counts.filter(is_predictive), self.max_terms, "association", "docs"
        )
        common_vocab = Vocabulary(
            _select_top_terms(counts.filter(~is_predictive), self.common_terms, "docs")
        )
        vocabulary = Vocabulary(
            np.concatenate([predictive_terms, self._pair_terms(sample, common_vocab)])
        )
        features_type = "array<struct<feature: int, value: float>>"
        features_udf = make_batch_udf(
            docs.sparkSession, vocabulary.feature_lists, features_type
        )
        table = (
            sample.select("id", "label", features_udf("text").alias("row"))
            .toArrow()
            .sort_by("id")
        )
        feature_lists = table["row"].combine_chunks()
        coo_arrays = (
            feature_lists.value_parent_indices(),
            *feature_lists.flatten().flatten(),
        )
        features = SparseRows(
            *(array.to_numpy() for array in coo_arrays), n_rows=len(feature_lists)
        )
        targets = table["label"].to_numpy()
        machine = FactorizationMachine.fit(
            features, targets, len(vocabulary.terms), self.training
        )
        used_features = machine.used_features()
        return ToxicityModel(
            Vocabulary(vocabulary.terms[used_features]),
            machine.restricted_to(used_features),
        )

    def _sample(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        doc_id = column(self.id_col).alias("id")
        label = column(self.label_col).cast("int")
        sampled_labels = materialize(
            labels.groupBy(doc_id)
            .agg(F.max((label != 0).cast("int")).alias("label"))
            .dropna()
            .orderBy(xxhash64("id"), "id")
            .limit(self.max_documents)
        )
        texts = docs.select(doc_id, to_utf8_bytes(self.text_col).alias("text"))
        labelled = texts.join(broadcast_if_small(sampled_labels), "id")
        return materialize(
            labelled.groupBy("id", "label").agg(F.max("text").alias("text"))
        )

    def _term_counts(self, sample: DataFrame) -> DataFrame:
        """Compute the document frequency (`docs`) and G statistic (`association`) per `term`."""
        n_docs, n_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
        terms_udf = make_batch_udf(
            sample.sparkSession, _extract_distinct_terms, "array<bigint>"
        )
        counts = (
            sample.select("label", terms_udf("text").alias("terms"))
            .select("label", explode("terms").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("docs"), F.sum("label").alias("toxic"))
        )
        doc_count = col("docs")
        toxic_count = col("toxic")
        association = 2 * (
            _log_likelihood(toxic_count, doc_count)
            + _log_likelihood(n_toxic - toxic_count, n_docs - doc_count)
            - _log_likelihood(lit(n_toxic), lit(n_docs))
        )
        frequent_terms = counts.filter(doc_count >= self.min_documents)
        return materialize(
            frequent_terms.select(
                "term", "docs", F.abs(association).alias("association")
            )
        )

    def _pair_terms(self, sample: DataFrame, candidates: Vocabulary) -> np.ndarray:
        """Select the candidates whose pairwise interactions are most associated with the label."""
        bitmap_udf = make_batch_udf(
            sample.sparkSession, candidates.presence_bits, "binary"
        )
        rows = sorted(sample.select("label", bitmap_udf("text")).collect())
        if not rows:
            return candidates.terms
        labels, bitmaps = zip(*rows, strict=True)
        presence = np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8)).reshape(
            len(rows), -1
        )
        scores = score_feature_interactions(
            presence[:, : len(candidates.terms)], np.array(labels)
        )
        max_scores = np.abs(scores).max(axis=1, initial=0)
        top_indices = np.argsort(-max_scores, kind="stable")[: self.max_pair_terms]
        return candidates.terms[
            top_indices[max_scores[top_indices] >= MIN_INTERACTION_SCORE]
        ]


def _select_top_terms(counts: DataFrame, limit: int, *sort_cols: str) -> np.ndarray:
    top_terms = counts.orderBy(*map(desc, sort_cols), "term").limit(limit)
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _log_likelihood(toxic_count: Column, doc_count: Column) -> Column:
    """Return the Bernoulli log-likelihood of a group's labels at its observed toxicity rate."""
    counts = toxic_count, doc_count - toxic_count, doc_count
    toxic_xlogx, clean_xlogx, total_xlogx = (
        count * log(greatest(count, lit(1))) for count in counts
    )
    return toxic_xlogx + clean_xlogx - total_xlogx


def _tokenize_words(texts: list[bytes]) -> TokenizedTexts:
    lowercased = (text.decode(errors="replace").lower() for text in texts)
    return TokenizedTexts(
        [_UNICODE_PUNCTUATION_RE.sub(" ", text).encode() for text in lowercased]
    )


def _iter_terms(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, term hashes) for full words, then for each stem of the longer words."""
    word_hashes = words.hashes()
    yield np.arange(len(word_hashes)), word_hashes.view(np.int64)
    for stem_length in STEM_LENGTHS_BYTES:
        word_indices = words.longer_than(stem_length)
        yield word_indices, ~words.stem_hashes(stem_length, word_indices).view(np.int64)


def _extract_distinct_terms(texts: list[bytes]) -> list[np.ndarray]:
    words = _tokenize_words(texts)
    chunks_by_text = [[] for _ in texts]
    for word_indices, terms in _iter_terms(words):
        for chunks, (start, end) in zip(
            chunks_by_text, pairwise(np.searchsorted(word_indices, words.bounds))
        ):
            chunks.append(terms[start:end])
    sorted_terms = (np.sort(np.concatenate(chunks)) for chunks in chunks_by_text)
    return [terms[np.diff(terms, prepend=terms[:1] - 1) != 0] for terms in sorted_terms]
