"""Tests that approximate statistics match exact values within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from sparkmart.plain_sql import load_sql
from sparkmart.quality import estimates
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def close_to(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_approx_distinct_counts_per_column(spark, source):
    rows = estimates.approx_column_statistics(spark, source).collect()
    assert len(rows) == 13
    for table, column, row_count, null_count, approx_distinct in rows:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ((total, non_null_count, exact_distinct),) = to_multiset(run_sql(source, sql))
        assert (row_count, null_count) == (total, total - non_null_count)
        assert (
            approx_distinct == close_to(exact_distinct)
            and approx_distinct <= non_null_count
        )


def test_histogram_boundaries_are_exact_quantiles(spark, source):
    dates = sorted(
        run_sql(source, "FROM sales_orders")["order_date"].drop_null().to_pylist()
    )
    buckets = sorted(estimates.approx_order_date_histogram(spark, source).collect())
    assert [row.bucket for row in buckets] == list(range(1, 101))
    cumulative_rows = 0
    for bucket, upper_date, bucket_rows in buckets:
        cumulative_rows += bucket_rows
        assert cumulative_rows == bisect_right(dates, upper_date)
        assert (
            bisect_left(dates, upper_date) * 100
            < bucket * len(dates)
            <= cumulative_rows * 100
        )


def test_distinct_orders_and_customers_at_each_grain(spark, source):
    sql = f"""
        SELECT year(order_date) AS y, month(order_date) AS m, count(*), count(DISTINCT order_id),
               count(DISTINCT customer_id)
        FROM ({load_sql("sales")}) WHERE order_date IS NOT NULL GROUP BY ROLLUP (y, m)"""
    exact_counts = {row[:2]: row[2:] for row in to_multiset(run_sql(source, sql))}
    rows = estimates.approx_distinct_orders(spark, source).collect()
    assert len(rows) == len(exact_counts)
    for grain, year, month, *counts in rows:
        sales, orders, customers = exact_counts[year, month]
        assert grain == ("month" if month else "year" if year else "all")
        assert counts == [sales, close_to(orders), close_to(customers)]


def test_quantiles_are_observed_amounts_within_rank_error(spark, source):
    sql = f"""
        SELECT year(order_date) AS year, supplier_category_id AS category, list(amount) AS amounts
        FROM ({load_sql("keyed_sales")}) LEFT JOIN purchasing_suppliers USING (supplier_id)
        WHERE amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (g["year"], g["category"]): g["amounts"]
        for g in run_sql(source, sql).to_pylist()
    }
    rows = estimates.approx_line_amount_quantiles(spark, source).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = sorted(groups[row.sales_year, row.supplier_category_id])
        assert row.amount_count == len(amounts) and row.p50 <= row.p90 <= row.p99
        for name, probability in estimates.QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name])
                <= (probability + 0.005) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (probability - 0.005) * len(amounts) - 1
            )
