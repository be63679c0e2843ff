"""Derive SCD Type 2 validity periods from versions that only have a start date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    floor,
    isnull,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from sparkmart.operators.grouping import get_latest_per_key

# Sentinel end date for a version that has no successor.
OPEN_END_DATE = date(2099, 1, 1)

KEYS_PER_BLOCK = 100_000


def with_lead_value(
    df: DataFrame,
    member: str,
    key: str,
    value_column: str,
    keys_per_block: int = KEYS_PER_BLOCK,
    max_rows: int | None = None,
) -> DataFrame:
    """Add `next`, the `value_column` of the member's next row in `key` order.

    `key` must be a unique integer and `value_column` must be non-null.

    This is a skew-safe `lead`: no task needs all rows of a member. Rows are split into blocks of
    consecutive keys, and the last row of a block takes the first value of the next block. The
    split is skipped if the upper bound `max_rows` guarantees that all rows fit in one block.
    """
    if max_rows is not None and max_rows <= keys_per_block:
        return df.withColumn(
            "next", lead(value_column).over(Window.partitionBy(member).orderBy(key))
        )
    blocked_df = df.withColumn("_block", floor(col(key) / keys_per_block))
    next_block_value = lead("_head").over(Window.partitionBy(member).orderBy("_block"))
    block_boundaries = (
        blocked_df.groupBy(member, "_block")
        .agg(min_by(value_column, key).alias("_head"))
        .select(member, "_block", next_block_value.alias("_next_head"))
        .filter("_next_head IS NOT NULL")
    )
    block_window = Window.partitionBy(member, "_block").orderBy(key)
    return (
        blocked_df.withColumn("_next_in_block", lead(value_column).over(block_window))
        .join(block_boundaries, [member, "_block"], "left")
        .select(*df.columns, coalesce("_next_in_block", "_next_head").alias("next"))
    )


def periods_by_key(
    versions: DataFrame, member: str, key: str, max_rows: int | None = None
) -> DataFrame:
    """Add `valid_to_date` and `active_member`, ordering each member's versions by `key`.

    Each version ends the day before the next one starts. Arrival order takes precedence even if
    dates are duplicated or out of order, so periods can be empty or overlap.
    """
    return _with_end_date_and_active_flag(
        with_lead_value(versions, member, key, "valid_from_date", max_rows=max_rows),
        OPEN_END_DATE,
    )


def periods_as_known(
    versions: DataFrame, member: str, key: str, max_rows: int | None = None
) -> DataFrame:
    """Build bitemporal periods in `key` order, each as known from `known_from` to `known_to`.

    `versions` must include `known_from`, non-decreasing in `key` order. Each version yields up to
    two rows: an open-ended one until its successor is known, and a closed one from then on.
    """
    starts_df = versions.withColumn("_starts", struct("valid_from_date", "known_from"))
    open_period_sql = f"DATE'{OPEN_END_DATE}', known_from, coalesce(next.known_from - 1, DATE'{date.max}')"
    closed_period_sql = f"next.valid_from_date - 1, next.known_from, DATE'{date.max}'"
    return (
        with_lead_value(starts_df, member, key, "_starts", max_rows=max_rows)
        .selectExpr(
            *versions.drop("known_from").columns,
            f"stack(2, {open_period_sql}, {closed_period_sql}) AS (valid_to_date, known_from, known_to)",
        )
        .filter("known_from <= known_to")
    )


def build_validity_periods(
    versions: DataFrame, member: str, key: str, open_end: date = OPEN_END_DATE
) -> DataFrame:
    """Add `valid_to_date` and `active_member`, ordering each member's versions by start date.

    Versions with the same start date are deduplicated, keeping the highest key. Periods therefore
    have no gaps or overlaps, and each window partition has at most one row per calendar day.
    """
    daily_versions = get_latest_per_key(versions, [member, "valid_from_date"], [key])
    date_window = Window.partitionBy(member).orderBy("valid_from_date")
    return _with_end_date_and_active_flag(
        daily_versions.withColumn("next", lead("valid_from_date").over(date_window)),
        open_end,
    )


def _with_end_date_and_active_flag(versions: DataFrame, open_end: date) -> DataFrame:
    return versions.withColumns(
        {
            "valid_to_date": coalesce(date_sub("next", 1), lit(open_end)),
            "active_member": when(isnull("next"), "Y").otherwise("N"),
        }
    ).drop("next")
