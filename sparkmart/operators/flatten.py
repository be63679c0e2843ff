"""Denormalise a snowflake schema by joining its lookup tables to the base table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkmart.operators.skew import balanced_lookup


@dataclass(frozen=True)
class Lookup:
    """A join from the foreign key `via` to the unique column `key` of `source`.

    `columns` maps output column names to source column names. Set `grows` for a source that scales
    with business volume and so needs a skew-aware join.
    """

    via: str
    source: str
    key: str
    columns: Mapping[str, str]
    grows: bool = False


def flatten(
    df: DataFrame,
    lookups: Sequence[Lookup],
    columns: Sequence[str],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Left-join `lookups` to `df` and select `columns`. A lookup may depend on earlier ones.

    Null or unmatched foreign keys yield nulls and never drop a row. Only the lookups required for
    `columns` are joined: Spark cannot eliminate the others, as it does not know keys are unique.
    """
    required_columns = set(columns)
    required_lookups: list[Lookup] = []
    for lookup in reversed(lookups):
        if not required_columns.isdisjoint(lookup.columns):
            required_lookups.insert(0, lookup)
            required_columns.add(lookup.via)
    for lookup in required_lookups:
        alias_exprs = (
            f"{source_column} AS {alias}"
            for alias, source_column in lookup.columns.items()
        )
        lookup_df = read_table(lookup.source).selectExpr(
            f"{lookup.key} AS {lookup.via}", *alias_exprs
        )
        join = balanced_lookup if lookup.grows else type(df).join
        df = join(df, lookup_df, lookup.via, "left")
    return df.select(*columns)
