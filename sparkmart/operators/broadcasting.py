"""Broadcast join helpers based on measured DataFrame size.

Spark estimates the size of a filtered or joined table from its full inputs, so it can greatly
overestimate a small one. Adaptive query execution corrects this, but only after shuffling the large
side too. Spark also underestimates a table exploded from a small one, and would broadcast it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from sparkmart.session import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# Estimated row size in a broadcast hash table, excluding the content of variable-length values.
BYTES_PER_ROW = 48
BYTES_PER_COLUMN = 16

_VARIABLE_LENGTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType


def fits_broadcast(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, max_rows: int | None = None
) -> bool:
    """Return whether `df` fits in `max_bytes`. Always False if auto-broadcast is disabled.

    The size scan is skipped if all columns are fixed-width and the upper bound `max_rows`
    guarantees a fit.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    fixed_bytes = BYTES_PER_ROW + BYTES_PER_COLUMN * len(df.columns)
    variable_size_exprs = [
        f"coalesce(octet_length(string({field.name})), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    if (
        max_rows is not None
        and not variable_size_exprs
        and max_rows * fixed_bytes <= max_bytes
    ):
        return True
    (total_bytes,) = df.selectExpr(
        f"sum({' + '.join([f'{fixed_bytes}L', *variable_size_exprs])})"
    ).first()
    return (total_bytes or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, max_rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint if `df` is small enough, or a sort-merge join hint otherwise."""
    return (
        broadcast(df) if fits_broadcast(df, max_bytes, max_rows) else df.hint("merge")
    )


def prune_lookup(lookup_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large lookup to the keys in `df`, unless they are too large to broadcast."""
    keys_df = materialize(df.select(key).distinct())
    return (
        lookup_df.join(broadcast(keys_df), key, "semi")
        if fits_broadcast(keys_df)
        else lookup_df
    )
