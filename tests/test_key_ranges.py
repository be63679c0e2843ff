"""Tests for the key range filters that enable data skipping in table scans."""

import random

import pytest

from sparkmart.operators.merge import build_key_range_filter
from tests.support import to_multiset


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        [7],
        [-(2**63), -1, None, 2**63 - 1],
        random.Random(1).sample(range(2**62), 9000),
    ],
    ids=["none", "null", "one", "extremes", "scattered"],
)
def test_range_filter_matches_every_non_null_key(spark, values):
    keys_df = spark.createDataFrame([(value,) for value in values], "id bigint")
    assert to_multiset(keys_df.filter(build_key_range_filter(keys_df))) == to_multiset(
        keys_df.dropna()
    )


def test_scan_for_recent_and_outlier_keys_skips_historical_data(spark, lake):
    spark.range(1_000_000, numPartitions=2).write.parquet(lake)
    outliers_df = spark.createDataFrame([(-5,), (3,), (10**15,)], "id bigint")
    keys_df = spark.range(980_000, 1_000_000).union(outliers_df)
    matched_df = spark.read.parquet(lake).filter(build_key_range_filter(keys_df))
    assert len(matched_df.collect()) == 20_001
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
