"""Versioned output tables with atomic commits, so readers never see a partial write.

Spark's overwrite modes delete the old files before the new ones are in place, and cannot read the
table they replace. Instead, each write goes to a new folder and is committed by a small manifest
listing the folders that make up the table::

    <table>/write=<id>/...          immutable data files written by Spark
    <table>/_versions/00000007.json manifest; the highest number is the current version
    <table>/_superseded/...         data from earlier runs, hidden from Spark readers

After each write, reading the table's folder directly returns only the current rows, with ``write``
as an extra column. A writer only deletes data that it wrote itself and has since replaced.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homeledger.sources import files

# Compact small files into a single write after this many appends.
_MOST_APPENDS = 64

# Each task keeps one file open per partition, so limit each file's write buffer to a few MB.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 6 * 2**20,
    "parquet.page.size": 256 * 2**10,
    "parquet.dictionary.page.size": 32 * 2**10,
}


@dataclass(frozen=True)
class Version:
    """Manifest of a published table version, listing its schema and data folders."""

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    label: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names if self.schema else []


class WriteTracker:
    """Track the folders a running job creates. Not persisted, so a restarted job owns none."""

    def __init__(self):
        self._folders: set[str] = set()

    def __contains__(self, folder: str) -> bool:
        return folder in self._folders

    def new_folder(self) -> str:
        folder = f"write=w{uuid4().hex}"
        self._folders.add(folder)
        return folder


class StoredTable:
    """A versioned table at ``path``. Supports one writer at a time.

    A write may include a ``label``, such as a run or batch ID. It is committed together with the
    data, so a restarted job can check whether that write succeeded. ``on_publish`` is called for
    each new version, before the previous version's files are cleaned up.

    Shuffling wide rows by partition uses too much disk. With ``rebalance=False``, each task writes
    its rows without a shuffle, producing more, smaller files.

    A job that opens a table more than once should pass the same ``own_writes`` each time, so that
    its superseded writes are deleted instead of accumulating.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        on_publish: Callable[["StoredTable"], None] | None = None,
        rebalance: bool = True,
        own_writes: WriteTracker | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.on_publish = on_publish
        self.rebalance = rebalance
        self._own_writes = own_writes or WriteTracker()

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been published."""
        return next(self.versions(), Version())

    def versions(self) -> Iterator[Version]:
        """Yield all published versions, newest first."""

        def is_unpublished(number: int) -> bool:
            return not files.is_file(self.spark, self._version_file(number))

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper_bound = next(
            2**exponent for exponent in count() if is_unpublished(2**exponent)
        )
        for number in range(
            bisect_left(range(1, upper_bound), True, key=is_unpublished), 0, -1
        ):
            yield Version(
                **json.loads(files.read_text(self.spark, self._version_file(number)))
            )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the current version of the table.

        If nothing has been published, return an empty DataFrame with schema ``or_empty``, or raise
        ``FileNotFoundError`` if no schema is given.
        """
        version = self.version()
        if not version.number and or_empty is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(version.schema) if version.number else or_empty
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{folder}" for folder in version.folders]
        if not any("/" in folder for folder in version.folders):
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def replace(self, df: DataFrame, label: str | None = None) -> "StoredTable":
        """Overwrite the table with ``df``."""
        return self._publish(self.version(), df, self._write(df), label)

    def append(self, df: DataFrame, label: str | None = None) -> "StoredTable":
        """Append ``df`` to the table."""
        version = self.version()
        if (
            len({folder.partition("/")[0] for folder in version.folders})
            >= _MOST_APPENDS
        ):
            return self.replace(self.read().unionByName(df), label)
        return self._publish(version, df, [*version.folders, *self._write(df)], label)

    def replace_partitions(
        self, df: DataFrame, label: str | None = None
    ) -> "StoredTable":
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        The table adopts the schema of ``df``; new columns are read as null from older files.
        """
        version = self.version()
        folders = [*version.folders, *self._write(df)]
        latest_by_partition = {folder.partition("/")[2]: folder for folder in folders}
        return self._publish(version, df, list(latest_by_partition.values()), label)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from earlier runs, including incomplete writes."""
        archive_path = f"{self.path}/_superseded"
        return [
            f"{archive_path}/{name}"
            for name in files.list_names(self.spark, archive_path)
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"

    def _partitions(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [f"{folder}/{name}" for name in names if "=" in name]

    def _write(self, df: DataFrame) -> list[str]:
        folder = self._own_writes.new_folder()
        path = f"{self.path}/{folder}"
        if not self.partition_by:
            df.write.parquet(path)
            return [folder]
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        out_df = df.hint("rebalance", self.partition_by) if self.rebalance else df
        out_df.write.options(**_SMALL_BUFFER_OPTIONS).parquet(
            path, partitionBy=self.partition_by
        )
        return self._partitions(folder)

    def _publish(
        self,
        previous_version: Version,
        df: DataFrame,
        folders: list[str],
        label: str | None,
    ) -> "StoredTable":
        version = Version(
            previous_version.number + 1, df.schema.jsonValue(), folders, label
        )
        manifest_path = self._version_file(version.number)
        files.write_text_atomically(
            self.spark, manifest_path, json.dumps(asdict(version))
        )
        if self.on_publish:
            self.on_publish(self)
        for folder in self._unused(version):
            self._retire(folder, version)
        return self

    def _unused(self, version: Version) -> Iterator[str]:
        referenced_writes = {folder.partition("/")[0] for folder in version.folders}
        for write_folder in files.list_names(self.spark, self.path):
            if (
                write_folder.startswith("write=")
                and write_folder not in referenced_writes
            ):
                yield write_folder
            elif (
                self.partition_by
                and len(referenced_writes) > 1
                and write_folder in referenced_writes
            ):
                yield from set(self._partitions(write_folder)).difference(
                    version.folders
                )

    def _retire(self, folder: str, version: Version) -> None:
        path = f"{self.path}/{folder}"
        if folder.partition("/")[0] in self._own_writes:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
        else:
            files.move(
                self.spark,
                path,
                f"{self.path}/_superseded/{version.number:08d}/{folder}",
            )


def replace_folder(df: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Overwrite an unversioned folder with ``df``, for use by people or external tools.

    The folder is never visible in a partially written state. The previous folder is archived in a
    sibling ``_superseded`` folder, since it may contain manual edits.
    """
    spark, (parent, _, name), write_id = (
        df.sparkSession,
        path.rpartition("/"),
        uuid4().hex,
    )
    staging_path = f"{parent}/_{name}-{write_id}"
    df.write.save(staging_path, file_format, **options)
    if name in files.list_names(spark, parent):
        files.move(spark, path, f"{parent}/_superseded/{name}-{write_id}")
    files.move(spark, staging_path, path)
