"""Large sales datasets are distributed across more partitions than the session config specifies."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sparkmart.reports.revenue_reports import stock_item_price_history
from sparkmart.reports.supplier_reports import sales_as_was_and_as_is
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from tests.support import assert_matches_sql, run_sql, write_extracts

LINES, ITEMS, SUPPLIERS = 1_200_000, 1000, 10
DAY = date(2021, 1, 1)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("busy")
    tables = {
        "stock_items": [(n, None, n % SUPPLIERS, *[None] * 7) for n in range(ITEMS)],
        "purchasing_suppliers": [(n, None, n % 3, None) for n in range(SUPPLIERS)],
    }
    root = write_extracts(folder, tables)
    metadata_columns = (
        f"NULL::TIMESTAMP AS last_edited_when, DATE '{DAY}' AS folder_date"
    )
    extract_queries = {
        "sales_orders": f"""
            SELECT n AS order_id, n AS customer_id, DATE '{DAY}' - (n % 701)::INT AS order_date,
                   NULL::TEXT AS order_comments, {metadata_columns}
            FROM range({LINES // 4}) t(n)""",
        "sales_order_lines": f"""
            SELECT n AS order_line_id, n // 4 AS order_id, n % {ITEMS} AS stock_item_id,
                   2 AS quantity, (1 + n % 3)::DECIMAL(18, 2) AS unit_price, {metadata_columns}
            FROM range({LINES}) t(n)""",
    }
    for name, sql in extract_queries.items():
        pq.write_table(run_sql(root, sql), folder / f"{name}.parquet" / "all.parquet")
    return root


@pytest.fixture
def narrow_spark(spread_spark) -> SparkSession:
    """Return a session that defaults to a single shuffle partition."""
    spread_spark.conf.set("spark.sql.shuffle.partitions", "1")
    return spread_spark


def max_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("of_line", [[], ["stock_item_id"]])
def test_large_sales_join_is_distributed_across_partitions(
    narrow_spark, busy_dir, of_line
):
    sales_df = Sales.of(Extracts(narrow_spark, busy_dir)).weighted(
        ["order_date"], of_line
    )
    assert max_partition_share(sales_df) < 0.4
    assert sales_df.agg(F.sum("sale_count"), F.sum("revenue")).first() == (
        LINES,
        Decimal(4 * LINES),
    )


def test_as_was_and_as_is_report_matches_sql_on_large_input(narrow_spark, busy_dir):
    report_df = sales_as_was_and_as_is(narrow_spark, busy_dir)
    assert_matches_sql(report_df, busy_dir, "sales_as_was_and_as_is")


def test_large_price_history_is_distributed_across_partitions(narrow_spark, busy_dir):
    history_df = stock_item_price_history(narrow_spark, busy_dir)
    assert max_partition_share(history_df) < 0.4
    assert_matches_sql(history_df, busy_dir, "stock_item_price_history")
