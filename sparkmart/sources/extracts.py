"""Read source extracts with their declared schemas."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from sparkmart.functions.dates import build_date_filter
from sparkmart.operators.grouping import union_all
from sparkmart.sources import delimited
from sparkmart.sources.files import Location, without_wildcards
from sparkmart.sources.schemas import LOOKUP_SCHEMA, LOOKUP_TABLES, SCHEMAS
from sparkmart.sources.text_lines import (
    locate_lines,
    relative_file_path,
    read_text_lines,
)

# Text files of these extracts may reorder or add columns, so columns are resolved by header name.
EXTERNAL_EXTRACTS = ("cities", "state_provinces", "countries")


class Extracts:
    """Reader for the extracts in one source folder.

    An extract is either `NAME.parquet`, a file or folder, or `NAME/`, a folder of pipe-delimited
    files. Daily extracts may be partitioned into `folder_date=yyyy-MM-dd` subfolders. A lookup
    table is either a standalone extract or a subset of `lookup_names`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._entries = set(Location(spark, self.root).children())

    def read(self, name: str) -> DataFrame:
        """Read a full extract or lookup table."""
        if name in LOOKUP_TABLES and self._entries.isdisjoint(
            {name, f"{name}.parquet"}
        ):
            return (
                self.read("lookup_names")
                .filter(col("list_name") == name)
                .drop("list_name")
            )
        schema = LOOKUP_SCHEMA if name in LOOKUP_TABLES else SCHEMAS[name]
        if self.is_text(name):
            read_fn = (
                delimited.read_by_header
                if name in EXTERNAL_EXTRACTS
                else delimited.read_delimited
            )
            return read_fn(self.spark, self.path(name), schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def files(self, name: str) -> DataFrame:
        """List the `path` and `length` of an extract's files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self.path(name)).select("path", "length")

    def read_files(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read the given files of a daily extract."""
        reader = self.spark.read.schema(SCHEMAS[name])
        paths = list(map(without_wildcards, paths))
        if self.is_split_by_day(name):
            reader = reader.option("basePath", self.path(name))
        if self.is_text(name):
            return reader.options(**delimited.get_read_options(SCHEMAS[name])).csv(
                paths
            )
        return reader.parquet(*paths)

    def delivered_on(self, name: str, folder_dates: Iterable[date]) -> DataFrame:
        """Read a daily extract for `folder_dates`, pruning all other partitions."""
        return self._in_folders(name, build_date_filter("folder_date", folder_dates))

    def delivered_through(self, name: str, end_date: date | None) -> DataFrame:
        """Read a daily extract up to and including `end_date`. Returns no rows if it is None."""
        return self._in_folders(name, col("folder_date") <= lit(end_date))

    def landing_lines(self, prefix: str = "", only: Column | str = "true") -> DataFrame:
        """Read the numbered lines of the landing files whose path starts with `prefix`.

        The source is either the text files under `landing_lines/` or a Parquet table of lines.
        `only` is an additional filter on `file_path`.
        """
        if self.is_text("landing_lines"):
            return read_text_lines(self.spark, self.path("landing_lines"), prefix, only)
        return (
            self.read("landing_lines")
            .filter(col("file_path").startswith(prefix))
            .filter(only)
        )

    def landing_files(self) -> DataFrame:
        """List each landing file's `file_path` and `length` (bytes for text, lines for Parquet)."""
        if self.is_text("landing_lines"):
            path = relative_file_path(self.spark, self.path("landing_lines")).alias(
                "file_path"
            )
            return self.files("landing_lines").select(path, "length")
        return (
            self.read("landing_lines")
            .groupBy("file_path")
            .agg(count("*").alias("length"))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an extract as a file stream.

        Each micro-batch reads all new files, or the oldest `files_per_batch`, deferring the rest.
        """
        # By default Spark ignores a file that is over a week older than the newest it has seen.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.is_text(name):
            return reader.options(**delimited.get_read_options(SCHEMAS[name])).csv(
                self.path(name)
            )
        if Location(self.spark, self.path(name)).is_file():
            # A file stream accepts a folder or a glob pattern, but not a single file path.
            return reader.parquet(f"{self.root}/{{{name}.parquet}}")
        return reader.parquet(self.path(name))

    def stream_landing_lines(self) -> DataFrame:
        """Stream the lines of landing files. Lines from text files still need `number_lines`."""
        if not self.is_text("landing_lines"):
            return self.stream("landing_lines")
        root = self.path("landing_lines")
        return locate_lines(
            self.spark.readStream.text(root, recursiveFileLookup=True), root
        )

    def is_split_by_day(self, name: str) -> bool:
        """Return whether the extract is partitioned by folder_date."""
        entries = Location(self.spark, self.path(name)).children()
        return any(entry.startswith("folder_date=") for entry in entries)

    def is_text(self, name: str) -> bool:
        """Return whether the extract is stored as text. Parquet takes precedence if both exist."""
        return name in self._entries and f"{name}.parquet" not in self._entries

    def path(self, name: str) -> str:
        return (
            f"{self.root}/{name}"
            if self.is_text(name)
            else f"{self.root}/{name}.parquet"
        )

    def _in_folders(self, name: str, predicate: Column) -> DataFrame:
        if self.is_text(name):
            return delimited.read_delimited(
                self.spark, self.path(name), SCHEMAS[name], predicate
            )
        return self.read(name).filter(predicate)


def collect_folder_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct folder dates. The result is bounded at one value per day."""
    return sorted(
        row.folder_date for row in df.select("folder_date").distinct().collect()
    )


def count_rows_per_folder(*extracts: DataFrame) -> dict[date, int]:
    """Count rows per folder_date across one or more daily extracts."""
    folder_dates = union_all(df.select("folder_date") for df in extracts)
    return dict(folder_dates.groupBy("folder_date").count().collect())
