"""Schema inference and header drift detection for landed files, without a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    regexp_extract,
    when,
)

from sparkmart.functions.fields import field_text
from sparkmart.functions.values import (
    BIGINT,
    DATE,
    DECIMAL_PATTERN,
    TIMESTAMP,
    matches_pattern,
)
from sparkmart.landing import parsing
from sparkmart.operators.grouping import aggregate_for_skew_join
from sparkmart.sources.extracts import Extracts

# Minimum percentage of a column's non-null values that must parse as a type to infer that type.
TYPE_INFERENCE_THRESHOLD_PERCENT = 90


def landed_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each feed's column types from all of its data and count type mismatches.

    The inferred type is the first of bigint, decimal, date and timestamp to match at least 90
    percent of the non-null values, so a few typos do not force a column to string. Malformed lines
    are excluded.
    """
    # Keep the first occurrence of a duplicate header name and set the rest to null.
    column_names = expr(
        "transform(names, (n, i) -> IF(array_position(names, n) = i + 1, n, NULL))"
    )
    cells = (
        parsing.split_data_lines(
            _read_csv_lines(spark, source_dir),
            _extract_feed_name(),
            column_names.alias("column_name"),
        )
        .select(
            "feed",
            expr("inline(IF(well_formed, arrays_zip(column_name, fields), NULL))"),
        )
        .filter("column_name IS NOT NULL")
        .withColumn("value", field_text(col("fields")))
    )
    value = col("value")
    match_counts = {
        "bigint": F.count(BIGINT.parse(value)),
        "decimal": count_if(matches_pattern(value, DECIMAL_PATTERN)),
        "date": F.count(DATE.parse(value)),
        "timestamp": F.count(TIMESTAMP.parse(value)),
    }
    column_stats = cells.groupBy("feed", "column_name").agg(
        F.count(value).alias("value_count"),
        count_if(value.isNull()).alias("null_count"),
        *(count.alias(f"fit_{name}") for name, count in match_counts.items()),
    )
    threshold = expr(f"greatest(value_count * {TYPE_INFERENCE_THRESHOLD_PERCENT}, 1)")
    meets_threshold = {
        name: col(f"fit_{name}") * 100 >= threshold for name in match_counts
    }
    candidate_types = (when(meets_threshold[name], name) for name in match_counts)
    mismatch_counts = (
        when(meets_threshold[name], expr(f"value_count - fit_{name}"))
        for name in match_counts
    )
    return column_stats.select(
        "feed",
        "column_name",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        "value_count",
        "null_count",
        coalesce(*mismatch_counts, lit(0)).alias("misfit_count"),
    )


def landed_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each landed file's columns with the most common header in its feed.

    Reports missing, extra and reordered columns, and the number of malformed lines per file.
    Files without a properly quoted header are excluded.
    """
    lines = _read_csv_lines(spark, source_dir)
    file_headers = (
        parsing.parse_headers(lines)
        .filter("names IS NOT NULL")
        .withColumn("own", array_distinct(array_compact("names")))
        .select("file_path", _extract_feed_name(), "header", "own")
    )
    header_counts = file_headers.groupBy("feed", "header", "own").count()
    baseline_headers = aggregate_for_skew_join(
        header_counts, ["feed"], expr("min_by(own, (-count, header)) AS usual")
    )
    line_counts = (
        parsing.split_data_lines(lines)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("lines"),
            count_if(~col("well_formed")).alias("malformed"),
        )
    )
    return (
        file_headers.join(baseline_headers, "feed")
        .join(line_counts, "file_path", "left")
        .selectExpr(
            "file_path",
            "feed",
            "array_join(sort_array(array_except(usual, own)), ',') AS missing_columns",
            "array_join(sort_array(array_except(own, usual)), ',') AS extra_columns",
            "array_intersect(own, usual) != array_intersect(usual, own) AS reordered",
            "coalesce(lines, 0) AS data_lines",
            "coalesce(malformed, 0) AS malformed_lines",
        )
    )


def _read_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        Extracts(spark, source_dir)
        .landing_lines()
        .filter(col("file_path").endswith(".csv"))
    )


def _extract_feed_name() -> Column:
    """Extract the feed name: the file's top-level directory, or the one under `changes/DATE/`."""
    return regexp_extract(
        "file_path", r"\A(?:changes/[^/]*/(?=[^/]*/))?([^/]*)", 1
    ).alias("feed")
