"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, then tokenize.

Each stage takes the session, the previous stage's output, and the source directory containing the
labels and the benchmark. All stages but the last only filter rows and preserve any extra columns.
Null text is treated as empty, long text is never truncated, and empty input yields empty output.
The two deduplication stages keep one of each set of duplicate rows; the others process every row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from sparkmart.llm.decontamination import Decontaminator
from sparkmart.llm.exact_dedup import ExactDedup
from sparkmart.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    TOXICITY_THRESHOLD,
    read_table,
    train_toxicity_model,
)
from sparkmart.llm.simhash import SimHashDedup
from sparkmart.llm.tokenization import PieceTokenizer, get_tokenizer_path
from sparkmart.sources.files import Location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently with a classifier trained on `sf_dir` labels."""
    return train_toxicity_model(spark, sf_dir).filter(docs, TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the largest id (nulls rank lowest)."""
    return ExactDedup().filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates."""
    return SimHashDedup(shingle_words=3, max_distance=2).filter(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with benchmark passages."""
    return Decontaminator().filter(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `ids` (including EOS), `decoded` text and `n_tokens`."""
    encoded = PieceTokenizer(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).round_trip(
        docs
    )
    return encoded.withColumn("n_tokens", array_size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet.

    Without `output_dir`, outputs are temporary and last only as long as the Spark application.
    """
    output_root = output_dir or Location.new_scratch_folder(spark).uri
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
