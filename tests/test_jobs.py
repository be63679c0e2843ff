"""Run every job on typical, edge-case and empty extracts and compare it with its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass

import pyarrow as pa
import pytest

from sparkmart.jobs import JOBS
from sparkmart.plain_sql import SQL_FILES
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from tests.support import assert_matches_sql, executed_plans, find_disallowed_operators

JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]

# Results must not depend on these settings, so the edge-case runs override all of them.
NON_DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# Force shuffle joins and multi-task scans so that hot keys are actually salted.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "128k",
}
# One job for each salted join pattern.
SALTING_JOBS = [
    "fact_sales_all_loads",
    "fact_sales_full_reload_asof",
    "fact_sales_item_history_load",
    "fact_sales_upsert",
    "fact_late_line_repair",
    "fact_supplier_rekey",
    "monthly_summary_refresh",
    "sales_by_territory",
    "sales_geography_rollup",
    "lines_by_category_package",
    "suppliers_per_order",
    "customer_billing_roots",
    "stream_order_line_match",
]

# Expected row counts for jobs that return a fixed number of rows, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "star_initial_build": 5,
    "star_catalog_publish": 6,
    "source_views_publish": 13,
    "daily_views_publish": 3,
    "source_schema_export": 11,
    "fact_sales_backfill": 258,
    "order_count_on_date": 1,
    "order_column_statistics": 6,
    "star_schema_describe": 43,
    "type_width_profile": 28,
    "declared_type_violations": 13,
    "dangling_key_audit": 14,
    "approx_column_statistics": 13,
}


@dataclass
class JobResult:
    rows: pa.Table
    plans: list[str]


def run_selected_jobs(
    request, source_dir: str, settings: dict, with_plans: bool = False
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    root_session = request.getfixturevalue("root_session")

    def run_job(name: str) -> JobResult:
        spark = root_session.newSession()
        for key, value in settings.items():
            spark.conf.set(key, value)
        with executed_plans(spark) if with_plans else nullcontext([]) as plans:
            rows = JOBS[name](spark, source_dir).toArrow()
        return JobResult(rows, plans)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_ordinary(request, medium_dir):
    yield from run_selected_jobs(request, medium_dir, {})


@pytest.fixture(scope="module")
def on_awkward(request, awkward_dir):
    yield from run_selected_jobs(
        request, awkward_dir, NON_DEFAULT_SETTINGS, with_plans=True
    )


@pytest.fixture(scope="module")
def on_skewed(request, skewed_dir):
    yield from run_selected_jobs(request, skewed_dir, FORCE_SHUFFLE_SETTINGS)


@pytest.fixture(scope="module")
def on_empty(request, empty_dir):
    yield from run_selected_jobs(request, empty_dir, {})


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_typical_extracts(job, on_ordinary, medium_dir):
    rows = on_ordinary[job].result().rows
    assert rows.num_rows > 0
    assert_matches_sql(rows, medium_dir, job)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_extracts(job, on_awkward, awkward_dir):
    rows = on_awkward[job].result().rows
    assert rows.num_rows > 0
    assert_matches_sql(rows, awkward_dir, job)


@pytest.mark.parametrize("job", JOBS)
def test_plans_have_no_cross_joins_or_python_udfs(job, on_awkward):
    plans = on_awkward[job].result().plans
    assert plans and not find_disallowed_operators(plans)


def test_skewed_extracts_have_hot_keys_on_every_join(spark, skewed_dir):
    sales = Sales.of(Extracts(spark, skewed_dir))
    assert all(
        [
            sales.hot_items,
            sales.large_orders,
            sales.hot_customers,
            sales.repeated_orders,
        ]
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_expected_row_count_on_empty_extracts(job, on_empty):
    assert on_empty[job].result().rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
