"""Test helpers for writing small extracts and comparing job results with reference SQL."""

import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sparkmart.plain_sql import load_sql
from sparkmart.sources.lake import Table
from sparkmart.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]


def write_extracts(
    source_dir: Path | str, tables: Tables, but_not: str | None = None
) -> str:
    """Append a file to each extract in `tables` and create missing ones empty, skipping `but_not`."""
    for name, ddl in SCHEMAS.items():
        extract_dir = Path(source_dir) / f"{name}.parquet"
        if name != but_not and (name in tables or not extract_dir.exists()):
            extract_dir.mkdir(parents=True, exist_ok=True)
            schema = _to_arrow_schema(ddl)
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, ())
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                extract_dir / f"{uuid.uuid4()}.parquet",
            )
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the extracts registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to ten significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, source_dir: str, query_name: str
) -> None:
    """Assert that the result has the same columns, types and rows as the named reference query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(source_dir, load_sql(query_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def get_data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each Parquet path under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect a DataFrame and count the shuffle records written since its last checkpoints."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        total = sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node_type == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    assert df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of every query run in the block.

    This includes writes, checkpoints and queries from threads and streams started in the block.
    """
    marker = uuid.uuid4().hex
    plans = []
    start_time_ms = 1000 * (time.time() - 5)
    # Spark records the session's modified configs with each query, so a unique value tags ours.
    spark.conf.set("sparkmart.test.marker", marker)
    yield plans
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(300_000)
    store = spark._jsparkSession.sharedState().statusStore()
    queries = store.executionsList().reverseIterator()
    while (
        queries.hasNext()
        and (query := queries.next()).submissionTime() >= start_time_ms
    ):
        if marker in query.modifiedConfigs().toString():
            plans.append(query.physicalPlanDescription())


def find_disallowed_operators(plans: list[str]) -> set[str]:
    operators = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    return {operator for operator in operators for plan in plans if operator in plan}


def corrupt_files_except(directory: Path | str, *keep: str) -> None:
    """Corrupt data files so that reads fail, skipping paths that contain any substring in `keep`."""
    targets = [
        Path(path)
        for path in get_data_file_mtimes(directory)
        if not any(part in path for part in keep)
    ]
    assert targets
    for path in filter(Path.is_file, targets):
        # Synthetic test content that is deliberately corrupt.
        path.write_bytes(b"x" * path.stat().st_size)


@contextmanager
def stopping_before_publish(when: Callable[[Table], bool]) -> Iterator[None]:
    """Inject and expect a failure between staging and publishing a table that matches `when`."""
    original_publish = Table.publish

    def publish_or_fail(table: Table, *args, **kwargs) -> None:
        if when(table):
            raise RuntimeError("stopped by the test")
        original_publish(table, *args, **kwargs)

    with mock.patch.object(Table, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its last batch."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def _to_arrow_schema(ddl: str) -> pa.Schema:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE t ({ddl.replace('timestamp_ntz', 'timestamp')})"
        )
        return connection.sql("FROM t").to_arrow_table().schema
