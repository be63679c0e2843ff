"""Parquet tables with atomic, manifest-based commits.

A load first *stages* its rows with Spark's standard writer in a folder invisible to readers.
It then *publishes* a small manifest listing the folders that make up the new table version:

    fact_sales/_manifests/00000002.json
    fact_sales/write_id=v1-5f0c9a1e/load=initial-2020-12/part-*.parquet
    fact_sales/write_id=v2-b7d24c03/load=2021-04-19/part-*.parquet

Readers use the latest manifest, so an interrupted load exposes no partial data. Files are never
modified or deleted; `Table.superseded` lists the unreferenced folders for a retention job.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmart.session import default_settings
from sparkmart.sources.files import Location

# Partition name -> its folders, relative to the table root. An empty partition may have none.
PartitionFolders = dict[str, list[str]]

WHOLE_TABLE_PARTITION = "all"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class AlreadyLoadedError(RuntimeError):
    """Raised when a load would overwrite or repeat a completed load."""


class ConcurrentLoadError(RuntimeError):
    """Raised when another load published to the table first. Nothing was committed; retry."""


class Table:
    """A Parquet table snapshot, as of when this instance was opened or last published.

    `schema` lists all columns, including `partition_by`. `notes` are small metadata values, such as
    the deliveries applied so far, that are committed atomically with the rows they describe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._manifest = self._newest_manifest()

    @property
    def version(self) -> int:
        """The table version, which starts at 0 and is incremented on each publish."""
        return self._manifest["version"]

    @property
    def published(self) -> bool:
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        return sorted(self._manifest["folders"])

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._manifest["notes"]

    def paths(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of the whole table or of the given partitions."""
        folders = self._manifest["folders"]
        names = folders if partitions is None else partitions
        return self._paths({name: folders.get(name, []) for name in names})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the published rows. If `partitions` is given, others are pruned before listing."""
        return self._scan(self.paths(partitions))

    def read_staged(self, staged: PartitionFolders) -> DataFrame:
        """Read staged rows so that they can be validated before publishing."""
        return self._scan(self._paths(staged))

    def stored_schema(self) -> StructType:
        """Return the schema of a stored file, or the declared schema if there are no files."""
        paths = self.paths()
        return self.spark.read.parquet(paths[0]).schema if paths else self.schema

    def stage(
        self, df: DataFrame, sort_by: Sequence[str] = (), shuffle: bool = True
    ) -> PartitionFolders:
        """Write `df` without publishing it, one folder per partition if the table is partitioned.

        The shuffle coalesces small partitions into few files and splits large ones across tasks.
        Disable it if `df` is already clustered by the partition column.
        """
        if self.partition_by is None:
            return self.stage_partition(df, WHOLE_TABLE_PARTITION)
        write_dir = self._new_write()
        if shuffle:
            df = df.hint("rebalance", self.partition_by)
        writer = df.sortWithinPartitions(self.partition_by, *sort_by).write
        # Opening many files is slow even if they are small, so keep small writes parallel.
        coalesce_settings = {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
        }
        with default_settings(df.sparkSession, coalesce_settings):
            writer.partitionBy(self.partition_by).parquet(f"{self.root}/{write_dir}")
        return {
            folder.partition("=")[2]: [f"{write_dir}/{folder}"]
            for folder in self._subfolders(write_dir)
        }

    def stage_partition(self, df: DataFrame, partition_name: str) -> PartitionFolders:
        """Stage `df` as a single table partition, without repartitioning it."""
        folder = self._new_write()
        if self.partition_by is not None:
            folder += f"/{self.partition_by}={partition_name}"
        df.write.parquet(f"{self.root}/{folder}")
        return {partition_name: [folder]}

    def publish(
        self, staged: PartitionFolders, replacing: Iterable[str] = (), **notes: Any
    ) -> None:
        """Atomically drop the partitions in `replacing` and add the staged rows."""
        replaced = set(replacing)
        folders = {
            name: paths
            for name, paths in self._manifest["folders"].items()
            if name not in replaced
        }
        for name, staged_folders in staged.items():
            folders[name] = folders.get(name, []) + staged_folders
        version = self.version + 1
        manifest = {
            "version": version,
            "folders": folders,
            "notes": {**self.notes, **notes},
        }
        manifest_file = Location(
            self.spark, f"{self.root}/_manifests/{version:08d}.json"
        )
        try:
            manifest_file.create_text(json.dumps(manifest, indent=1, sort_keys=True))
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self.root} changed while it was being loaded"
            ) from error
        self._manifest = manifest

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with `df`."""
        self.publish(self.stage(df), replacing=self.partitions, **notes)

    def superseded(self) -> list[str]:
        """List unreferenced folders: replaced, orphaned by a failed load, or still being staged."""
        folders = self._subfolders("")
        if self.partition_by is not None:
            folders = [
                f"{write_dir}/{name}"
                for write_dir in folders
                for name in self._subfolders(write_dir)
            ]
        return sorted(
            {f"{self.root}/{folder}" for folder in folders} - set(self.paths())
        )

    def _newest_manifest(self) -> dict[str, Any]:
        manifest_dir = Location(self.spark, f"{self.root}/_manifests")
        names = [name for name in manifest_dir.children() if name.endswith(".json")]
        if not names:
            return {"version": 0, "folders": {}, "notes": {}}
        return json.loads(
            Location(self.spark, f"{manifest_dir.uri}/{names[-1]}").read_text()
        )

    def _new_write(self) -> str:
        return f"write_id=v{self.version + 1}-{uuid.uuid4().hex[:8]}"

    def _subfolders(self, folder: str) -> list[str]:
        names = Location(self.spark, f"{self.root}/{folder}").children()
        return [name for name in names if "=" in name]

    def _paths(self, folders: PartitionFolders) -> list[str]:
        return [
            f"{self.root}/{folder}" for group in folders.values() for folder in group
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
        }
        with default_settings(self.spark, listing_settings):
            return reader.parquet(*paths).to(self.schema.toNullable())
