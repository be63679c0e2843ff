import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from sparkmart.session import build_session
from sparkmart.sources.schemas import SCHEMAS
from tests import awkward
from tests.support import run_sql, write_extracts

HOT_KEYS = {
    "sales_order_lines": {"order_id": 5055, "stock_item_id": 1},
    "sales_orders": {"order_id": 8000, "customer_id": "NULL"},
    "sales_customers": {"bill_to_customer_id": 1},
    "stock_items": {"supplier_id": 5},
    "supplier_changes": {"supplier_id": 5},
    "stock_item_changes": {"stock_item_id": 1, "supplier_id": 5},
}


@pytest.fixture(scope="session")
def root_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests inspect the plans of completed queries, so retain them in their most compact form.
        "spark.sql.ui.explainMode": "simple",
        # Allow test sessions to share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        # On data this small the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Avoid writing a checksum file for each of the many small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark(root_session) -> SparkSession:
    """Return a new session per test to isolate its temporary views and configuration."""
    return root_session.newSession()


@pytest.fixture
def spread_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing off, to mimic large data."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}/"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def skewed_dir(medium_dir, tmp_path_factory) -> str:
    """Write the medium extracts, skewed so one value of each join key has a third of the rows."""
    root = tmp_path_factory.mktemp("skewed")
    for name in SCHEMAS:
        skew_exprs = ", ".join(
            f"if(hash(t, '{column}') % 3 = 0, {hot_value}, {column}) AS {column}"
            for column, hot_value in HOT_KEYS.get(name, {}).items()
        )
        sql = (
            f"SELECT * REPLACE ({skew_exprs}) FROM {name} t"
            if skew_exprs
            else f"FROM {name}"
        )
        pq.write_table(
            run_sql(medium_dir, sql), root / f"{name}.parquet", row_group_size=2000
        )
    return str(root)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(tmp_path) -> str:
    return str(tmp_path / "lake")
