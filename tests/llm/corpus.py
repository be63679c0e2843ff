"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sparkmart.plain_sql import load_sql
from tests.support import to_multiset

Document = tuple[int | None, str | None]

# Intermediate and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key KEY_ id rows hash chunk spans rest verdict fingerprint label score size group".split(),
    *"ids result n_tokens kept shard count words _salt _slice a.b".split(),
)

LONG_TEXT = "\n".join(
    f"line {n} of a very long text, Ünïcode {n * n}" for n in range(40_000)
)

EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Same Text, twice é"),
    (5, "same text, TWICE é"),
    (6, "same text, twice É"),
    (7, "a row that is delivered twice"),
    (7, "a row that is delivered twice"),
    (8, "one id"),
    (8, "with two different texts"),
    (None, "a text without an id"),
    (None, "another text, also without one"),
    (None, "Same Text, twice é"),
    (None, None),
    (-(2**63), "nul \0 and 😀 and \r\n"),
    (2**63 - 1, LONG_TEXT),
    (9, LONG_TEXT),
]


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], id_col: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame of `rows`, with an extra column per conflicting name."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    columns = {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    extra = {
        name: pa.array([name, None] * (len(rows) + 1))[: len(rows)]
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra)).repartition(3)


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Sample synthetic words uniformly from a vocabulary of `vocab_size` words."""
    digits_to_letters = str.maketrans(string.digits, "aeioukmnrt")
    return [
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(n_words)
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_texts(source_dir: str, table: str = "documents") -> list[Document]:
    arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
    return list(
        zip(
            arrow_table.column(0).to_pylist(),
            arrow_table["text"].to_pylist(),
            strict=True,
        )
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the source tables to `folder` and return its path. Omitted tables are written empty."""
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string()},
        "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
        "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    }
    for name, fields in schemas.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_matches_sql(result: DataFrame, source_dir: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{source_dir}/{name}.parquet").to_view(name)
        expected = connection.sql(load_sql(query_name)).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
