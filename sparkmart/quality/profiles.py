"""Exact column profiles: statistics, narrowest types, and checks against declared types."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from sparkmart.functions.casts import cast_to_string
from sparkmart.functions.measures import sum_or_zero
from sparkmart.functions.values import INT, INTEGERS_BY_WIDTH, SMALLINT, TINYINT, Text
from sparkmart.operators.grouping import union_all
from sparkmart.plans.runs import get_or_build_star
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.lake import Table
from sparkmart.star.warehouse import Warehouse

PROFILED_TABLES = (
    "sales_customers",
    "stock_items",
    "purchasing_suppliers",
    "sales_orders",
    "sales_order_lines",
)

# The narrow types that downstream SQL tables declare for these source columns.
DECLARED_TYPES = {
    "state_provinces": {
        "state_province_id": TINYINT,
        "state_province_code": Text(2, "char"),
        "state_province_name": Text(30),
        "country_id": TINYINT,
        "sales_territory": Text(14),
    },
    "countries": {"country_id": TINYINT, "country_name": Text(50)},
    "purchasing_suppliers": {"supplier_id": TINYINT},
    "supplier_changes": {"supplier_id": TINYINT},
    "stock_items": {"stock_item_id": SMALLINT},
    "sales_customers": {"customer_id": INT},
    "sales_orders": {"order_id": INT},
    "sales_order_lines": {"order_line_id": INT},
}


def aggregate_column_metrics(
    rows: DataFrame | GroupedData, column_metrics: Iterable[dict[str, Column]]
) -> DataFrame:
    """Return one row per dict of named aggregates, all computed in a single pass over `rows`."""
    structs = (
        struct(*(metric.alias(name) for name, metric in metrics.items()))
        for metrics in column_metrics
    )
    return rows.agg(array(*structs).alias("results")).select(inline("results"))


def order_column_statistics(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute and store exact statistics of each order column: rows, nulls, distinct, min, max.

    The results are written to `statistics/sales_orders` for later runs to read.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    statistics = compute_column_statistics(warehouse.extracts.read("sales_orders"))
    table = warehouse.table("statistics/sales_orders", statistics.schema)
    table.replace(statistics)
    return table.read()


def compute_column_statistics(rows: DataFrame) -> DataFrame:
    """Compute exact statistics from each column's value counts, using one scan per column."""
    return union_all(_compute_field_statistics(rows, field) for field in rows.schema)


def type_width_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the narrowest type that fits each integer and string column of the large sources."""
    extracts = Extracts(spark, source_dir)
    widths = union_all(
        _profile_column_widths(table, extracts.read(table)) for table in PROFILED_TABLES
    )
    min_value = col("min_value")
    max_value = col("max_value")
    integer_types = (
        when(t.holds(min_value) & t.holds(max_value), t.name) for t in INTEGERS_BY_WIDTH
    )
    varchar_type = expr("concat('varchar(', IF(max_bytes = 0, 1, max_bytes), ')')")
    return widths.withColumn("narrowest_type", coalesce(*integer_types, varchar_type))


def declared_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source values that would overflow their declared types, as a pre-load check."""
    extracts = Extracts(spark, source_dir)
    checks = (
        _count_violations(table, extracts.read(table)) for table in DECLARED_TYPES
    )
    return union_all(checks).withColumn("passes", col("violating_rows") == 0)


def star_schema_describe(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Describe the five star schema views: each column's position, stored type and null count.

    Names and types come from the stored files rather than the declared schemas.
    """
    star = get_or_build_star(spark, source_dir, lake_root)
    return union_all(
        _describe_view(name, view, star.star_tables[name])
        for name, view in star.views().items()
    )


def _compute_field_statistics(rows: DataFrame, field: StructField) -> DataFrame:
    value = col("value")
    value_counts = rows.groupBy(col(field.name).alias("value")).count()
    return value_counts.select(
        lit(field.name).alias("column_name"),
        sum_or_zero("count").alias("row_count"),
        sum_or_zero(when(value.isNull(), col("count"))).alias("null_count"),
        count(value).alias("distinct_count"),
        cast_to_string(F.min(value), field.dataType).alias("min_value"),
        cast_to_string(F.max(value), field.dataType).alias("max_value"),
    )


def _profile_column_widths(table: str, rows: DataFrame) -> DataFrame:
    def build_metrics(field: StructField) -> dict[str, Column]:
        is_string = isinstance(field.dataType, StringType)
        integer_expr, string_expr = (
            ("NULL", field.name) if is_string else (field.name, "NULL")
        )
        return {
            "table_name": lit(table),
            "column_name": lit(field.name),
            "null_count": expr(f"count_if({field.name} IS NULL)"),
            "min_value": expr(f"min(bigint({integer_expr}))"),
            "max_value": expr(f"max(bigint({integer_expr}))"),
            "max_chars": expr(f"max(char_length({string_expr}))"),
            "max_bytes": expr(f"max(octet_length({string_expr}))"),
        }

    profiled_fields = (
        f for f in rows.schema if isinstance(f.dataType, IntegralType | StringType)
    )
    return aggregate_column_metrics(rows, map(build_metrics, profiled_fields))


def _count_violations(table: str, rows: DataFrame) -> DataFrame:
    checks = (
        {
            "table_name": lit(table),
            "column_name": lit(column),
            "declared_type": lit(declared_type.name),
            "checked_rows": count(column),
            "violating_rows": count_if(~declared_type.holds(col(column))),
        }
        for column, declared_type in DECLARED_TYPES[table].items()
    )
    return aggregate_column_metrics(rows, checks)


def _describe_view(name: str, view: DataFrame, table: Table) -> DataFrame:
    view_fields = [
        field for field in table.stored_schema() if field.name in view.columns
    ]
    column_metrics = (
        {
            "view_name": lit(name),
            "column_name": lit(field.name),
            "column_position": lit(position),
            "data_type": lit(field.dataType.simpleString()),
            "null_count": expr(f"count_if({field.name} IS NULL)"),
        }
        for position, field in enumerate(view_fields, start=1)
    )
    return aggregate_column_metrics(view, column_metrics)
