"""Row numbering, salted joins and writes produce the same rows when failed tasks are retried."""

from collections import Counter

from sparkmart.operators.ordering import add_row_numbers
from sparkmart.operators.skew import salted_join
from sparkmart.sources.lake import Table
from tests.support import to_multiset, fail_first_task_attempt


def test_row_numbers_with_ties_are_contiguous_after_retry(spread_spark):
    df = fail_first_task_attempt(
        spread_spark.range(3000, numPartitions=3).selectExpr("id % 3 AS value")
    )
    numbered_df = add_row_numbers(df, ["value"], "number", first=0)
    assert to_multiset(numbered_df) == Counter(
        (number // 1000, number) for number in range(3000)
    )


def test_salted_join_does_not_drop_or_duplicate_rows_after_retry(spread_spark):
    df = fail_first_task_attempt(
        spread_spark.range(3000, numPartitions=3).selectExpr("id % 3 AS key", "id")
    )
    lookup_df = spread_spark.range(3).selectExpr("id AS key", "-id AS found")
    joined_df = salted_join(df, lookup_df, ["key"], hot_left={0, 1})
    assert to_multiset(joined_df) == Counter((n % 3, n, -(n % 3)) for n in range(3000))


def test_table_contains_only_files_from_successful_task_attempts(spark, lake):
    table = Table(spark, lake, "id bigint")
    table.replace(fail_first_task_attempt(spark.range(3000, numPartitions=3)))
    assert to_multiset(table.read()) == Counter((n,) for n in range(3000))
