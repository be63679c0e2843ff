"""Range joins between dates and validity periods that avoid comparing every pair.

A period runs from `valid_from_date` to `valid_to_date`, inclusive. A period that ends before it
starts is empty and matches nothing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from sparkmart.operators.grouping import get_latest_per_key, union_all
from sparkmart.operators.skew import HotKeyFinder, balanced_lookup
from sparkmart.session import materialize

NON_EMPTY_PERIOD_CONDITION = "valid_from_date <= valid_to_date"

# Members with more periods than this have their periods bucketed by week.
MAX_UNBUCKETED_PERIODS = 32
DAYS_PER_BUCKET = 7


class PeriodIndex:
    """An index of validity periods by member, for point-in-time lookups.

    Most members have few periods, so joining on the member and filtering by date is cheapest. For
    a member with many periods that would cost rows times periods, so its periods are exploded into
    every weekly bucket they overlap and the bucket becomes part of the join key.

    Call `prepare` and then `join`. If the rows get their member column from a smaller table,
    prepare that table instead to save a join on the larger one.
    """

    def __init__(
        self,
        periods: DataFrame,
        member: str,
        max_unbucketed_periods: int = MAX_UNBUCKETED_PERIODS,
    ):
        self._member = member
        periods = materialize(periods.filter(NON_EMPTY_PERIOD_CONDITION))
        # Dates before a member's earliest end can share a bucket, as can those after its last start.
        spans = periods.groupBy(member).agg(
            count("*").alias("periods"),
            F.min("valid_to_date").alias("_busy_from"),
            F.max("valid_from_date").alias("_busy_to"),
        )
        is_bucketed = col("periods") > max_unbucketed_periods
        num_buckets = when(
            is_bucketed,
            _get_date_bucket(col("_busy_to")) - _get_date_bucket(col("_busy_from")) + 1,
        )
        max_entries = F.sum(col("periods") * num_buckets.otherwise(1))
        self._n_busy, self._max_filed = spans.agg(
            count_if(is_bucketed), max_entries
        ).first()
        bucketed_spans = spans.filter(is_bucketed).drop("periods")
        self._busy_spans = (
            materialize(bucketed_spans) if self._n_busy else bucketed_spans.limit(0)
        )
        buckets = sequence(
            _get_date_bucket(col("valid_from_date")),
            _get_date_bucket(col("valid_to_date")),
        )
        self._filed = (
            self.prepare(periods)
            .withColumn("_bucket", explode(buckets))
            .drop("_busy_from", "_busy_to")
        )

    def prepare(
        self, df: DataFrame, hot_members: HotKeyFinder | None = None
    ) -> DataFrame:
        """Add the per-member bucketing bounds that `join` requires."""
        return balanced_lookup(
            df,
            self._busy_spans,
            self._member,
            "left",
            hot_members,
            max_rows=self._n_busy,
        )

    def join(
        self,
        prepared_df: DataFrame,
        day: Column,
        hot_members: HotKeyFinder | None = None,
        extra_condition: Column | None = None,
    ) -> DataFrame:
        """Left-join each row to its member's periods that cover `day` and meet `extra_condition`."""
        in_period = day.between(col("valid_from_date"), col("valid_to_date"))
        joined_df = balanced_lookup(
            prepared_df.withColumn("_bucket", _get_date_bucket(day)).drop(
                "_busy_from", "_busy_to"
            ),
            self._filed,
            on=[self._member, "_bucket"],
            how="left",
            find_hot=hot_members,
            also=in_period if extra_condition is None else in_period & extra_condition,
            max_rows=self._max_filed,
        )
        return joined_df.drop("_bucket")


def resolve_overlaps(periods: DataFrame, member: str, key: str) -> DataFrame:
    """Split overlapping periods into disjoint intervals, keeping the highest key for each.

    Each member's timeline is split at every period boundary, giving at most one interval per
    calendar day. A period that covers an interval's first day covers the whole interval.
    """
    bounds = ["valid_from_date", "valid_to_date"]
    periods = materialize(
        get_latest_per_key(
            periods.filter(NON_EMPTY_PERIOD_CONDITION), [member, *bounds], [key]
        )
    )
    next_start = lead("_first").over(Window.partitionBy(member).orderBy("_first"))
    intervals = (
        periods.selectExpr(
            member, "explode(array(valid_from_date, valid_to_date + 1)) AS _first"
        )
        .distinct()
        .withColumn("_last", date_sub(next_start, 1))
    )
    index = PeriodIndex(periods, member)
    matched_df = (
        index.join(index.prepare(intervals), col("_first"))
        .dropna(subset=key)
        .drop(*bounds)
    )
    latest_df = get_latest_per_key(matched_df, [member, "_first", "_last"], [key])
    return latest_df.withColumnsRenamed(
        dict(zip(["_first", "_last"], bounds, strict=True))
    )


def _get_date_bucket(day: Column) -> Column:
    clamped_day = least(greatest(day, "_busy_from"), "_busy_to")
    week = floor(unix_date(clamped_day) / DAYS_PER_BUCKET)
    return when(isnull("_busy_from"), 0).otherwise(week)


def count_covering_periods(
    days: DataFrame, periods: DataFrame, member: str, date_column: str
) -> DataFrame:
    """Add `covering`, the number of the member's periods that cover `date_column` (0 if null).

    `days` must have one row per member and date. The count is a running sum of the daily net
    change in open periods, so window partition size is bounded by the number of calendar days.
    """
    daily_deltas = (
        periods.filter(NON_EMPTY_PERIOD_CONDITION)
        .selectExpr(
            member,
            f"stack(2, valid_from_date, 1, valid_to_date + 1, -1) AS ({date_column}, _step)",
        )
        .groupBy(member, date_column)
        .agg(F.sum("_step").alias("_step"))
    )
    num_open_periods = F.sum("_step").over(
        Window.partitionBy(member).orderBy(date_column)
    )
    return (
        union_all([days, daily_deltas])
        .withColumn("covering", coalesce(num_open_periods, lit(0)))
        .filter("_step IS NULL")
        .drop("_step")
    )


def count_overlapping_periods(periods: DataFrame, member: str) -> DataFrame:
    """Return each non-empty period with `overlapping`, its number of overlaps within the member.

    This is the number of other periods that start on or before its end, minus those that end
    before its start. Both are computed as running counts over the member's dates.
    """
    periods = periods.filter(NON_EMPTY_PERIOD_CONDITION)
    running_window = Window.partitionBy(member).orderBy("day")
    daily_counts = (
        periods.selectExpr(
            member,
            "stack(2, valid_from_date, 1, 0, valid_to_date, 0, 1) AS (day, starts, ends)",
        )
        .groupBy(member, "day")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    cumulative_starts = daily_counts.select(
        member,
        col("day").alias("valid_to_date"),
        F.sum("starts").over(running_window).alias("started"),
    )
    cumulative_ends = daily_counts.select(
        member,
        col("day").alias("valid_from_date"),
        (F.sum("ends").over(running_window) - col("ends")).alias("ended"),
    )
    return (
        periods.join(cumulative_starts, [member, "valid_to_date"])
        .join(cumulative_ends, [member, "valid_from_date"])
        .select(*periods.columns, expr("started - ended - 1").alias("overlapping"))
    )
