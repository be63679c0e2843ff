"""Reassemble numbered lines into records whose quoted values may span multiple lines.

A task that starts mid-file cannot tell whether it is inside a quoted value. However, only a line
with an odd number of quotes can open or close a multiline record, and such lines alternate between
the two. These boundary lines are paired in order, and only the lines within a pair are merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
)

from sparkmart.functions.fields import split_fields
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.ordering import add_row_numbers
from sparkmart.session import materialize

_LINE_KEY_COLUMNS = ["file_path", "line_number"]
_HAS_ODD_QUOTES = (
    """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, with its full text in `line_text` and its starting `line_number`.

    Other columns must be constant within a `file_path`. Lines with unmatched quotes are not merged
    and are returned as malformed records.
    """
    multiline_keys = broadcast_if_small(
        materialize(_find_multiline_record_lines(lines))
    )
    file_cols = [
        name for name in lines.columns if name not in ("line_number", "line_text")
    ]
    sorted_lines = sort_array(collect_list(struct("line_number", "line_text")))[
        "line_text"
    ]
    multiline_records = (
        lines.join(multiline_keys, _LINE_KEY_COLUMNS)
        .groupBy(*file_cols, "first")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
        .withColumnRenamed("first", "line_number")
    )
    return lines.join(multiline_keys, _LINE_KEY_COLUMNS, "anti").unionByName(
        multiline_records
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return the key of each line in a multiline record, with the record's `first` line number."""
    can_open = isnotnull(split_fields(concat("line_text", lit('"')))).alias("can_open")
    boundaries = materialize(
        lines.filter(_HAS_ODD_QUOTES).select(*_LINE_KEY_COLUMNS, can_open)
    )
    balanced_files = (
        boundaries.groupBy("file_path")
        .count()
        .filter("count % 2 = 0")
        .select("file_path")
    )
    boundaries = boundaries.join(
        broadcast_if_small(balanced_files), "file_path", "semi"
    )
    return (
        add_row_numbers(boundaries, _LINE_KEY_COLUMNS, "turn", first=0)
        .groupBy("file_path", expr("turn div 2"))
        .agg(
            F.min("line_number").alias("first"),
            F.max("line_number").alias("last"),
            min_by("can_open", "line_number").alias("is_record"),
        )
        .filter("is_record")
        .selectExpr(
            "file_path", "explode(sequence(first, last)) AS line_number", "first"
        )
    )
