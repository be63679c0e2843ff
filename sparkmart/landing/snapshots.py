"""Change detection for feeds delivered as full snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, isnull, struct, when

from sparkmart.landing import feeds, parsing
from sparkmart.landing.feeds import Feed
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.grouping import get_latest_per_key
from sparkmart.operators.ordering import add_row_numbers
from sparkmart.session import materialize
from sparkmart.sources.extracts import Extracts


def landed_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the state provinces that are added, changed or missing between consecutive snapshots.

    Snapshots are ordered by file name and deduplicated to the last valid line per id. `missing` can
    therefore mean deleted or rejected; check the quarantine table to tell which.
    """
    feed = feeds.STATE_PROVINCES
    return diff_snapshots(
        Extracts(spark, source_dir).landing_lines(feed.path_prefix()), feed
    )


def diff_snapshots(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compare each snapshot file with the previous one, using the feed's first field as the key."""
    key, *attributes = (field.name for field in feed.fields)
    paths = parsing.filter_feed_lines(lines, feed).select("file_path").distinct()
    snapshot_files = broadcast_if_small(
        add_row_numbers(paths, ["file_path"], "snapshot")
    )
    valid_df = parsing.parse_and_validate(lines, feed).filter(
        f"reason IS NULL AND {key} IS NOT NULL"
    )
    current_df = materialize(
        get_latest_per_key(
            valid_df.select(
                "file_path", "line_number", key, struct(*attributes).alias("new")
            ),
            keys=["file_path", key],
            order=["line_number"],
        )
        .join(snapshot_files, "file_path")
        .select("snapshot", key, "new")
    )
    previous_df = current_df.selectExpr("snapshot + 1 AS snapshot", key, "new AS old")
    changed_cols = (
        expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')") for name in attributes
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "missing").otherwise("changed")
    )
    return (
        current_df.join(previous_df, ["snapshot", key], "full")
        .filter("old IS DISTINCT FROM new")
        .join(snapshot_files, "snapshot")
        .select(
            "file_path",
            key,
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )
