"""Persistent catalog views over the star schema, for sessions that do not have this library.

Each view is plain SQL over a table's folder and its latest manifest. New loads are visible as soon
as they are published, and aborted or superseded loads are excluded.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sparkmart.operators.grouping import union_all
from sparkmart.operators.history import KEYS_PER_BLOCK, OPEN_END_DATE
from sparkmart.plans.runs import get_or_build_star
from sparkmart.session import run_concurrently
from sparkmart.sources.files import Location
from sparkmart.sources.lake import Table
from sparkmart.star.fact import FACT_COLUMNS, PATH_DATE
from sparkmart.star.warehouse import Warehouse

# Maps each view to its ID column and the date column used to measure freshness.
VIEW_MEASURES = {
    "dim_customer": ("customer_id", "valid_from_date"),
    "dim_stock_item": ("stock_item_id", "valid_from_date"),
    "dim_supplier": ("supplier_id", "valid_from_date"),
    "dim_supplier_scd2": ("supplier_id", "valid_from_date"),
    "dim_date": ("date_key", "calendar_date"),
    "fact_sales": ("order_line_id", PATH_DATE),
}

# Reference the manifest first: its data files predate it, so the later file listing includes them.
_PUBLISHED_ROWS_SQL = """
    WITH manifest AS (
        SELECT from_json(string(max_by(content, path)), 'folders map<string, array<string>>') AS own
        FROM binaryFile.`{root}/_manifests/*.json`
    )
    SELECT {columns}
    FROM parquet.`{root}`
    WHERE array_contains((SELECT flatten(map_values(own.folders)) FROM manifest), {folder})"""
_IS_DAILY = "string(load) LIKE '____-__-__'"
_IS_MONTHLY = "string(load) LIKE '____-__'"
_NOT_RELOADED_CONDITION = f"""
    NOT ({_IS_MONTHLY}
         AND array_contains((SELECT map_keys(own.folders) FROM manifest), string({PATH_DATE})))"""
# As in `with_lead_value`, partition by key block so no task needs all versions of a supplier.
_SUPPLIER_PERIODS_SQL = f"""
    WITH versions AS (
        SELECT *, supplier_key div {KEYS_PER_BLOCK} AS block FROM {{schema}}.dim_supplier
    ),
    bridges AS (
        SELECT supplier_id, block,
               lead(min_by(valid_from_date, supplier_key))
                   OVER (PARTITION BY supplier_id ORDER BY block) AS next_head
        FROM versions GROUP BY supplier_id, block
    ),
    followed AS (
        SELECT *, coalesce(
            lead(valid_from_date) OVER (PARTITION BY supplier_id, block ORDER BY supplier_key),
            next_head
        ) AS next
        FROM versions JOIN bridges USING (supplier_id, block)
    )
    SELECT {{columns}}, coalesce(next - 1, DATE'{OPEN_END_DATE}') AS valid_to_date,
           IF(next IS NULL, 'Y', 'N') AS active_member
    FROM followed"""


def star_catalog_publish(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish the star schema and supplier SCD2 views to the catalog and return per-view stats.

    `schema` defaults to `star`. Trial runs use a generated name to avoid replacing existing views.
    """
    schema = schema or ("star" if lake_root else generate_temp_schema_name())
    publish_star_views(get_or_build_star(spark, source_dir, lake_root), schema)
    return compute_view_stats(spark, schema)


def publish_star_views(warehouse: Warehouse, schema: str) -> None:
    """Create or replace the six catalog views. All five star schema tables must be loaded."""
    spark = warehouse.spark
    fact_table = warehouse.fact.table
    schema_uri = Location(spark, f"{warehouse.root}/_catalog").absolute_uri()
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{at}}", at=schema_uri)
    run_concurrently(
        spark,
        *(partial(_write_schema_metadata, t) for t in warehouse.star_tables.values()),
    )

    batch_folder_sql = "format_string('/batch=%02d', int(batch))"
    path_date_sql = (
        f"IF({_IS_DAILY}, try_cast(string(load) AS date), {PATH_DATE}) AS {PATH_DATE}"
    )
    fact_sql = _build_published_rows_sql(
        fact_table, [*FACT_COLUMNS, path_date_sql], "'/load=' || load"
    )
    supplier_columns = ", ".join(warehouse.suppliers.columns)
    view_queries = {
        **{
            dimension.spec.name: _build_published_rows_sql(
                dimension.table, dimension.columns, batch_folder_sql
            )
            for dimension in (
                warehouse.customers,
                warehouse.stock_items,
                warehouse.suppliers,
            )
        },
        "dim_date": _build_published_rows_sql(
            warehouse.dates, warehouse.dates.schema.names
        ),
        "fact_sales": f"{fact_sql} AND {_NOT_RELOADED_CONDITION}",
        "dim_supplier_scd2": _SUPPLIER_PERIODS_SQL.format(
            schema=schema, columns=supplier_columns
        ),
    }
    for name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")


def compute_view_stats(spark: SparkSession, schema: str) -> DataFrame:
    """Query each view by name for its latest date and its row, distinct ID and inactive counts."""

    def compute_stats(name: str, id_column: str, date_column: str) -> DataFrame:
        view_df = spark.table(f"{schema}.{name}")
        inactive_count_sql = (
            "count_if(active_member = 'N')"
            if "active_member" in view_df.columns
            else "NULL"
        )
        return view_df.selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS row_count",
            f"count(DISTINCT {id_column}) AS id_count",
            f"max({date_column}) AS latest_date",
            f"bigint({inactive_count_sql}) AS inactive_rows",
        )

    return union_all(
        compute_stats(name, *columns) for name, columns in VIEW_MEASURES.items()
    )


def generate_temp_schema_name() -> str:
    return f"star_{uuid.uuid4().hex[:12]}"


def _build_published_rows_sql(
    table: Table, columns: list[str], subfolder_sql: str = "''"
) -> str:
    return _PUBLISHED_ROWS_SQL.format(
        root=Location(table.spark, table.root).absolute_uri().replace("`", "``"),
        columns=", ".join(columns),
        folder=f"'write_id=' || write_id || {subfolder_sql}",
    )


def _write_schema_metadata(table: Table) -> None:
    """Ensure a Parquet summary file exists, or Spark infers the schema from an arbitrary file."""
    spark = table.spark
    metadata_path = f"{table.root}/_common_metadata"
    if not Location(spark, metadata_path).exists():
        staging_dir = Location(spark, f"{table.root}/_schema-{uuid.uuid4().hex}")
        table.read([]).withColumn("write_id", lit("")).write.parquet(staging_dir.uri)
        (part_file,) = (
            name for name in staging_dir.children() if name.endswith(".parquet")
        )
        Location(spark, f"{staging_dir.uri}/{part_file}").rename(metadata_path)
