"""Parse and validate each line of a feed against its file's header.

The input is always numbered lines: file_path, line_number and line_text. Lines are never grouped
by file. Each header is parsed once and joined to its data lines, so one huge file is distributed
across the cluster just like many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    transform,
    when,
    xxhash64,
)

from sparkmart.functions.fields import field_text, split_fields
from sparkmart.functions.values import DATE
from sparkmart.landing.feeds import Feed, Field
from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import materialize

SOURCE_LOCATION_COLUMNS = ("file_path", "line_number")

# Rejection reasons, in the order they are checked.
BAD_FOLDER_DATE = "bad_folder_date"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's path, header text and column `names` (null if quoting is malformed)."""
    return lines.filter("line_number = 1").select(
        "file_path",
        col("line_text").alias("header"),
        transform(split_fields(col("line_text")), field_text).alias("names"),
    )


def split_data_lines(lines: DataFrame, *header_cols: Column) -> DataFrame:
    """Return data lines with `fields`, `well_formed`, and `header_cols` evaluated on their header.

    A line is well formed if it and its header are properly quoted and have the same field count.
    """
    layouts = parse_headers(lines).select(
        "file_path", array_size("names").alias("width"), *header_cols
    )
    return (
        _join_file_layouts(lines.filter("line_number > 1"), layouts)
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("well_formed", expr("coalesce(array_size(fields) = width, false)"))
    )


def filter_feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Filter to the feed's files. For dated feeds, add file_path_date (null if invalid)."""
    path = col("file_path")
    lines = lines.filter(
        path.startswith(feed.path_prefix()) & path.rlike(feed.path_pattern)
    )
    return (
        lines.withColumn("file_path_date", extract_path_date(feed))
        if feed.dated
        else lines
    )


def extract_path_date(feed: Feed) -> Column:
    """Extract the date from a dated feed's file_path, or null if it is not a valid date."""
    date_text = regexp_extract("file_path", feed.path_pattern, 1)
    return when(~date_text.contains(" "), DATE.parse(date_text))


def parse_and_validate(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per data line with its source location, typed values and validation result.

    `reason` is null for accepted lines. Rejected lines keep their line_text. For a bad value,
    `bad_column` names the first field that is required but missing, or fails to parse.
    """
    positions = (
        _get_field_position(field).alias(f"{field.name}_at") for field in feed.fields
    )
    raw_values = {
        f"{field.name}_text": field_text(expr(f"get(fields, {field.name}_at - 1)"))
        for field in feed.fields
    }
    typed_values = {
        field.name: field.type.parse(col(f"{field.name}_text")) for field in feed.fields
    }
    first_invalid_field = coalesce(
        *(when(_is_invalid_value(field), str(field.source)) for field in feed.fields)
    )
    reason = (
        when(isnull("file_path_date") if feed.dated else lit(False), BAD_FOLDER_DATE)
        .when(~col("well_formed"), MALFORMED)
        .when(isnotnull(first_invalid_field), BAD_VALUE)
    )
    return (
        split_data_lines(filter_feed_lines(lines, feed), *positions)
        .withColumns(raw_values)
        .withColumns(typed_values)
        .withColumn("reason", reason)
        .select(
            "file_path",
            "line_number",
            "reason",
            when(col("reason") == BAD_VALUE, first_invalid_field).alias("bad_column"),
            expr("IF(reason IS NULL, NULL, line_text)").alias("line_text"),
            *typed_values,
            *_get_date_columns(feed),
        )
    )


def accepted(judged: DataFrame, feed: Feed) -> DataFrame:
    """Return accepted lines as typed rows, with the path date or, if undated, source location."""
    field_names = (field.name for field in feed.fields)
    return judged.filter("reason IS NULL").select(
        *field_names, *(_get_date_columns(feed) or SOURCE_LOCATION_COLUMNS)
    )


def rejected(judged: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rejected lines with their source location and rejection reason."""
    return judged.filter("reason IS NOT NULL").drop(
        *(field.name for field in feed.fields)
    )


def _join_file_layouts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    # Salting requires a numeric key, so use a hash of the path as the first join key column.
    lines, layouts = (
        df.withColumn("file", xxhash64("file_path")) for df in (lines, layouts)
    )
    return balanced_lookup(
        lines, materialize(layouts), ["file", "file_path"], "left"
    ).drop("file")


def _get_field_position(field: Field) -> Column:
    """Return the field's 1-based column position, or 0 if its name is not in the header."""
    if isinstance(field.source, int):
        return lit(field.source)
    return array_position("names", field.source).cast("int")


def _is_invalid_value(field: Field) -> Column:
    if field.required:
        return isnull(field.name)
    return expr(f"{field.name} IS NULL AND {field.name}_text IS NOT NULL")


def _get_date_columns(feed: Feed) -> list[str]:
    return ["file_path_date"] if feed.dated else []
