"""Parquet tables with atomic commits, without a table format or a catalog.

Rows are always written to a new folder. They become visible when an entry listing the table's
current folders is appended to its journal. Readers therefore never see a partial write, a job can read
the table it is overwriting, and earlier versions stay readable. Concurrent writers are not supported.
"""

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatledger.runtime import create_small_df
from flatledger.sources.files import FileSystemClient, Journal

_LOG = logging.getLogger(__name__)
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Version:
    """A table snapshot: the folders of each partition and the commit metadata (`notes`)."""

    number: int
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def all_folders(self) -> list[str]:
        return [folder for folders in self.folders.values() for folder in folders]

    def followed_by(
        self, new_folders: dict[str, str], replaced: Iterable = (), **notes
    ) -> "Version":
        """Build the next version: drop the `replaced` partitions, add `new_folders` and merge in `notes`."""
        dropped_partitions = {_format_partition_name(value) for value in replaced}
        folders = {
            name: paths
            for name, paths in self.folders.items()
            if name not in dropped_partitions
        }
        for name, folder in new_folders.items():
            folders[name] = [*folders.get(name, []), folder]
        return Version(self.number + 1, folders, {**self.notes, **notes})


def _format_partition_name(value: object) -> str:
    return str(value).lower()


class VersionedTable:
    """A table with a declared schema. `slice_by` names a partition column of dates, booleans or simple strings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        slice_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.slice_by = slice_by
        self._files = FileSystemClient(spark, self.path)
        self._journal = Journal(self._files, f"{self.path}/_versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default. Version 0 is the empty table."""
        number = self._journal.last_number() if number is None else number
        entry = self._journal.read(number)
        return Version(number, entry.get("folders", {}), entry.get("notes", {}))

    def read(
        self, partitions: Iterable | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Later writes don't affect the returned DataFrame."""
        folders = (version or self.version()).folders
        names = (
            folders
            if partitions is None
            else sorted({_format_partition_name(value) for value in partitions})
        )
        return self.scan(
            [folder for name in names for folder in folders.get(name, [])], self.schema
        )

    def scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given folders of this table, whether or not they are committed."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def write(self, df: DataFrame) -> dict[str, str]:
        """Write `df` without committing it, and return the new folder of each partition."""
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        if self.slice_by is None:
            df.write.parquet(target)
            return {_DEFAULT_PARTITION: folder}
        output_df = df.selectExpr(
            "*",
            f"coalesce(string({self.slice_by}), '{_format_partition_name(None)}') AS slice",
        )
        output_df.write.partitionBy("slice").parquet(target)
        return {
            name.removeprefix("slice="): f"{folder}/{name}"
            for name in self._files.glob(target, "slice=*")
        }

    def publish(self, version: Version) -> None:
        """Commit `version` as the current version. Fails if the table has changed since its parent version."""
        entry = {
            "columns": self.schema.simpleString(),
            "folders": version.folders,
            "notes": version.notes,
        }
        self._journal.append(entry, after=version.number - 1)
        _LOG.info("published version %d of %s", version.number, self.path)

    def create_if_absent(self) -> None:
        if self._journal.last_number() == 0:
            self.publish(Version(1))

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with `df`. The `notes` metadata is committed atomically with the data."""
        current = self.version()
        self.publish(
            current.followed_by(self.write(self.conform(df)), current.folders, **notes)
        )

    def append(self, df: DataFrame, **notes) -> None:
        current = self.version()
        self.publish(current.followed_by(self.write(self.conform(df)), **notes))

    def replace_slices(self, df: DataFrame, partitions: Sequence, **notes) -> None:
        """Overwrite only the given partitions with `df`, clearing any of them that have no rows in `df`."""
        current = self.version()
        new_folders = self.write(self.conform(df))
        if unexpected_partitions := new_folders.keys() - {
            _format_partition_name(value) for value in partitions
        }:
            raise ValueError(
                f"rows of {sorted(unexpected_partitions)} lie outside the slices to replace"
            )
        self.publish(current.followed_by(new_folders, partitions, **notes))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the table schema. Fails if a column is missing."""
        return df.selectExpr(*self.schema.names).to(self.schema)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders not referenced by the latest `keep_versions` versions, for storage-side cleanup to expire.

        Call this only while no job is writing to the table: an uncommitted write also appears unused.
        """
        latest = self._journal.last_number()
        retained_versions = [
            self.version(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        referenced_folders = {
            folder for version in retained_versions for folder in version.all_folders
        }
        stored_folders = self._files.glob(
            self.path, "data/*/slice=*" if self.slice_by else "data/*"
        )
        return [
            f"{self.path}/{folder}"
            for folder in stored_folders
            if folder not in referenced_folders
        ]
