"""Test the generic operators against brute-force results on multi-partition DataFrames."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.grouping import get_latest_per_key, aggregate_for_skew_join
from sparkmart.operators.hierarchy import find_roots
from sparkmart.operators.history import (
    OPEN_END_DATE,
    build_validity_periods,
    with_lead_value,
)
from sparkmart.operators.intervals import (
    PeriodIndex,
    count_covering_periods,
    count_overlapping_periods,
    resolve_overlaps,
)
from sparkmart.operators.ordering import add_row_numbers, add_rank_and_running_total
from sparkmart.operators.skew import find_hot_links, find_hot_values, salted_join
from tests.support import to_multiset, get_executed_plan

PERIOD_SCHEMA = "key int, member bigint, valid_from_date date, valid_to_date date"


def day(offset: int) -> date:
    return date(2021, 1, 1) + timedelta(offset)


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def periods() -> list[tuple]:
    """Return validity periods skewed towards member 1, including empty and overlapping ones."""
    rng = random.Random(3)
    starts = [(rng.choice([1] * 8 + [2, 3]), rng.randrange(100)) for _ in range(90)]
    rows = [
        (member, day(offset), day(offset + rng.randrange(-3, 25)))
        for member, offset in starts
    ]
    rows += [(1, date(2013, 1, 1), day(5)), (1, day(90), OPEN_END_DATE)]
    return [(key, *row) for key, row in enumerate(rows)]


@pytest.fixture
def days() -> list[tuple]:
    dates = [
        None,
        date(2012, 1, 1),
        OPEN_END_DATE,
        date(2100, 1, 1),
        *map(day, range(-10, 135)),
    ]
    return [(member, as_of) for member in (1, 2, 4, None) for as_of in dates]


def find_covering_period_keys(periods, member, as_of) -> list[int]:
    return [
        key
        for key, period_member, start, end in periods
        if period_member == member and as_of and start <= as_of <= end
    ]


def test_row_numbers_are_contiguous_across_partitions(spread_spark):
    values = random.Random(1).sample(range(-(10**12), 10**12), 3000)
    df = spread_spark.createDataFrame([(value,) for value in values], "value bigint")
    numbered_df = add_row_numbers(df, ["value"], "number", first=2**40)
    assert sorted(to_multiset(numbered_df.select("number", "value"))) == list(
        enumerate(sorted(values), 2**40)
    )
    assert max_partition_share(numbered_df) < 0.25


def test_row_numbering_distributes_duplicates_across_partitions(spread_spark):
    duplicates_df = spread_spark.range(0, 16_000, numPartitions=16).selectExpr(
        "7 AS value"
    )
    numbered_df = add_row_numbers(duplicates_df, ["value"], "number")
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 16_001))
    assert max_partition_share(numbered_df) <= 0.25


def test_running_totals_accumulate_across_partitions(spread_spark):
    df = spread_spark.range(500).selectExpr("id", "id * id % 37 AS value")
    ranked = (
        add_rank_and_running_total(df, [desc("value"), "id"], "value")
        .orderBy("rank")
        .collect()
    )
    values = sorted((number * number % 37 for number in range(500)), reverse=True)
    assert [row.running_total for row in ranked] == list(accumulate(values))
    assert {row.grand_total for row in ranked} == {sum(values)}


@pytest.mark.parametrize("max_rows", [None, 1000])
@pytest.mark.parametrize("keys_per_block", [1, 7, 1000])
def test_lead_value_crosses_block_boundaries(
    spread_spark, periods, keys_per_block, max_rows
):
    df = spread_spark.createDataFrame(periods, PERIOD_SCHEMA)
    result_df = with_lead_value(
        df, "member", "key", "valid_from_date", keys_per_block, max_rows
    )
    expected = {
        key: next(
            (later[2] for later in periods[key + 1 :] if later[1] == member), None
        )
        for key, member, *_ in periods
    }
    assert dict(result_df.select("key", "next").collect()) == expected


def test_validity_periods_have_no_gaps_or_overlaps(spread_spark, periods):
    versions_df = spread_spark.createDataFrame(periods, PERIOD_SCHEMA).drop(
        "valid_to_date"
    )
    result_df = build_validity_periods(versions_df, "member", "key").filter(
        "member = 1"
    )
    rows = result_df.orderBy("valid_from_date").collect()
    for earlier, later in pairwise(rows):
        assert earlier.valid_to_date + timedelta(1) == later.valid_from_date
    assert [row.active_member for row in rows] == ["N"] * (len(rows) - 1) + ["Y"]


@pytest.mark.parametrize(
    "few_periods, hot_members", [(0, ()), (20, (1, None)), (1000, ())]
)
def test_period_lookup_finds_every_covering_period(
    spread_spark, periods, days, few_periods, hot_members
):
    index = PeriodIndex(
        spread_spark.createDataFrame(periods, PERIOD_SCHEMA), "member", few_periods
    )
    df = index.prepare(spread_spark.createDataFrame(days, "member bigint, day date"))
    joined_df = index.join(df, col("day"), lambda: hot_members).select(
        "member", "day", "key"
    )
    assert to_multiset(joined_df) == Counter(
        (member, as_of, key)
        for member, as_of in days
        for key in find_covering_period_keys(periods, member, as_of) or [None]
    )


def test_counts_covering_periods(spread_spark, periods, days):
    counts_df = count_covering_periods(
        spread_spark.createDataFrame(days, "member bigint, day date"),
        spread_spark.createDataFrame(periods, PERIOD_SCHEMA),
        "member",
        "day",
    )
    assert to_multiset(counts_df) == Counter(
        (*row, len(find_covering_period_keys(periods, *row))) for row in days
    )


def test_counts_overlapping_periods(spread_spark, periods):
    counts_df = count_overlapping_periods(
        spread_spark.createDataFrame(periods, PERIOD_SCHEMA), "member"
    )
    expected = {
        key: sum(m == member and max(start, s) <= min(end, e) for _, m, s, e in periods)
        - 1
        for key, member, start, end in periods
        if start <= end
    }
    assert dict(counts_df.select("key", "overlapping").collect()) == expected


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 600))]
    other_roots = [(1000, 1000), (1001, 9999)]
    cycles = [
        (2000, 2001),
        (2001, 2000),
        (2002, 2000),
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
    ]
    edges_df = spark.createDataFrame(
        chain + other_roots + cycles, "node bigint, parent bigint"
    )
    assert to_multiset(find_roots(edges_df)) == Counter(
        [(node, 0, node) for node, _ in chain]
        + [(node, node, 0) for node, _ in other_roots]
        + [(node, None, None) for node, _ in cycles]
    )


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [(1, "old", 1), (1, None, 2), (1, "undated", None), (2, "a", 5), (2, "b", 5)]
    versions_df = spark.createDataFrame(rows, "id int, name string, at int")
    latest_df = get_latest_per_key(versions_df, ["id"], ["at"])
    assert to_multiset(latest_df) == {(1, None, 2): 1, (2, "b", 5): 1}


def test_detects_hot_keys_directly_and_through_lookup(spark):
    df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    assert find_hot_values(df, spark.range(60_000), df.limit(0)) == [
        {7, None},
        set(),
        set(),
    ]

    lookup_df = spark.range(60_000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS link")
    assert find_hot_links(spark.range(60_000), lookup_df, "id", "link") == {-1}


@pytest.mark.parametrize(
    "how, hot_right",
    [("inner", {1, 2, None}), ("left", ()), ("semi", ()), ("anti", ())],
)
def test_salted_join_matches_unsalted_join(spread_spark, how, hot_right):
    left_df = spread_spark.range(0, 60, numPartitions=9).selectExpr(
        "nullif(id % 6, 5) AS key", "id"
    )
    right_df = spread_spark.range(0, 20, numPartitions=4).selectExpr(
        "nullif(id % 5, 4) AS key"
    )
    salted_df = salted_join(
        left_df, right_df, ["key"], how, hot_left={0, 1, 4, None}, hot_right=hot_right
    )
    assert to_multiset(salted_df) == to_multiset(left_df.join(right_df, "key", how))


def test_salting_distributes_hot_key_across_partitions(spread_spark):
    df = spread_spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 7, id) AS id"
    )
    lookup_df = spread_spark.range(60_000)
    (hot_keys,) = find_hot_values(df)
    assert max_partition_share(df.join(lookup_df, "id")) > 2 / 3
    assert (
        max_partition_share(salted_join(df, lookup_df, ["id"], hot_left=hot_keys))
        < 1 / 3
    )


def test_aqe_splits_skewed_join_with_aggregate(spread_spark):
    spread_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    spread_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spread_spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 7, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = df.join(
        aggregate_for_skew_join(df, ["key"], count("*").alias("rows")), "key", "left"
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    for width, is_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(100).withColumn("text", lit("x" * width))
        joined_df = spark.range(100).join(
            broadcast_if_small(lookup_df, max_bytes=50_000), "id"
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


def test_does_not_broadcast_large_dataframe_with_low_size_estimate(spark):
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 9999L)) AS id")
    joined_df = spark.range(10**8).join(
        broadcast_if_small(exploded_df, max_bytes=50_000), "id"
    )
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    (hot_keys,) = find_hot_values(spark.range(2_000_000).selectExpr("id % 200 AS key"))
    assert hot_keys == set(range(200))


def test_resolve_overlaps_keeps_highest_key_per_day(spark, periods, days):
    resolved_df = resolve_overlaps(
        spark.createDataFrame(periods, PERIOD_SCHEMA), "member", "key"
    )
    resolved_periods = resolved_df.select(
        "key", "member", "valid_from_date", "valid_to_date"
    ).collect()
    for member, as_of in days:
        assert (
            find_covering_period_keys(resolved_periods, member, as_of)
            == find_covering_period_keys(periods, member, as_of)[-1:]
        )
