"""Read a directory tree of text files as numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    url_decode,
)

from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.session import materialize
from sparkmart.sources.files import Location


def read_text_lines(
    spark: SparkSession, root: str, prefix: str = "", file_filter: Column | str = "true"
) -> DataFrame:
    """Return file_path (relative to `root`), line_number (1-based) and line_text for each line.

    Only files whose path starts with `prefix` and matches `file_filter` are opened.
    """
    lines = locate_lines(spark.read.text(root, recursiveFileLookup=True), root)
    return number_lines(
        lines.filter(col("file_path").startswith(prefix)).filter(file_filter)
    )


def locate_lines(text_df: DataFrame, root: str) -> DataFrame:
    """Return file_path, block and line_text for each line of a batch or streaming text scan."""
    return text_df.select(
        relative_file_path(text_df.sparkSession, root).alias("file_path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to the scanned directory `root`."""
    depth = Location(spark, root).absolute_path().rstrip("/").count("/") + 1
    # The scan returns URIs, where "+" is literal and must not be decoded as a space.
    path = url_decode(
        expr("replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B')")
    )
    return regexp_replace(path, rf"\A(?:[^/]*/){{{depth}}}", "")


def number_lines(located: DataFrame) -> DataFrame:
    """Add line numbers to the output of `locate_lines`, which must still be in scan order.

    A large file is split into blocks read by separate tasks. A line's number is its position in
    its block plus the line count of the preceding blocks, so the files are read once and the
    lines are not shuffled.
    """
    indexed = materialize(located.withColumn("place", monotonically_increasing_id()))
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    block_offsets = materialize(
        indexed.groupBy("file_path", "block")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "file_path", "block", (running_total - col("last_place")).alias("shift")
        )
    )
    with_offsets = indexed.join(
        broadcast_if_small(block_offsets), ["file_path", "block"]
    )
    other_columns = [
        name for name in located.columns if name not in ("file_path", "block")
    ]
    return with_offsets.select(
        "file_path", expr("place + shift AS line_number"), *other_columns
    )
