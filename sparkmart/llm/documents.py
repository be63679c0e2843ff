"""Document keys and helpers for joining narrow result tables back to documents.

A document's `key` combines its id with a hash of its text. Unlike the id alone, it distinguishes
rows with null or reused ids, and unlike a row number, it is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from sparkmart.operators.broadcasting import broadcast_if_small


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(quote_identifier(name))


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(column(name).cast("binary"), lit(b""))


def document_key(id_col: str, text_col: str) -> Column:
    return struct(
        column(id_col).alias("id"), xxhash64(to_utf8_bytes(text_col)).alias("text_hash")
    )


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select each document's `key`, its `text` as binary, and any `extra_cols`."""
    key = document_key(id_col, text_col).alias("key")
    text = to_utf8_bytes(text_col).alias("text")
    return docs.select(key, text, *extra_cols)


def join_by_key(docs: DataFrame, key: Column, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to `lookup` on its `key` column, then drop the join key.

    If its measured size is small enough, `lookup` is broadcast to avoid shuffling the documents.
    """
    key_col = get_unique_column_name(docs, "key")
    lookup = broadcast_if_small(lookup.withColumnRenamed("key", key_col))
    return docs.withColumn(key_col, key).join(lookup, key_col, how).drop(key_col)


def deduplicate_by_group(docs: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """Return one row per duplicate group, plus all ungrouped documents.

    `members` has one row per grouped `key`, where `keeper` is the key of the group's canonical
    document and `rows` is the number of input rows with that `key`.
    """
    is_canonical = col("key") == col("keeper")
    has_duplicates = col("rows") > 1
    unique_docs = join_by_key(
        docs, key, members.filter(~is_canonical | has_duplicates).select("key"), "anti"
    )
    duplicate_canonical_keys = members.filter(is_canonical & has_duplicates).select(
        "key"
    )
    if duplicate_canonical_keys.isEmpty():
        return unique_docs
    key_col = get_unique_column_name(docs, "key")
    duplicate_docs = join_by_key(
        docs, key, duplicate_canonical_keys, "semi"
    ).withColumn(key_col, key)
    return unique_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name
