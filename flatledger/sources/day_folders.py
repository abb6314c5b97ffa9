"""Tables stored as Hive-style daily partitions, `sales/year=YYYY/month=MM/day=DD`, readable by any tool."""

import re
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatledger import schemas
from flatledger.runtime import create_small_df
from flatledger.sources.files import FileSystemClient, Journal

READY_MARKER = "_READY"
_DAY_PARTITION_GLOB = "year=*/month=*/day=*"
# Each task writes one file per day. Above this many days, shuffling by day is worth it to avoid small files.
_MAX_DAYS_PER_TASK = 16
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    },
}
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


class UnfinishedSwapError(Exception):
    """A partition swap is in progress or was interrupted. The table's next write, or `recover`, completes it."""


class DayFolders:
    """A Parquet or JSON Lines table whose `snapshot_date` column is encoded in the partition path.

    Partitions are written to staging, the swap is recorded in a write-ahead log, and only then are directories
    moved. They can't be read until the swap is logged as complete, so readers never see a partial partition.
    Replaced files are archived with their ready marker, so a marker always describes the files in its directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/sales"
        self.schema = schema
        self._format = file_format
        self._files = FileSystemClient(spark, root)
        self._aside = f"{root.rstrip('/')}/_swaps"
        self._swaps = Journal(self._files, f"{self._aside}/log")
        self._in_files = schemas.get_column_types(schema, without=("snapshot_date",))
        self._stored = schemas.schema(
            **self._in_files, year=schemas.INT, month=schemas.INT, day=schemas.INT
        )

    def folder(self, day: date) -> str:
        return (
            f"{self.path}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
        )

    def days(self) -> list[date]:
        return sorted({*self._days_with(_DAY_PARTITION_GLOB), *self._swapping()})

    def ready_days(self) -> list[date]:
        return sorted(
            set(self._days_with(f"{_DAY_PARTITION_GLOB}/{READY_MARKER}"))
            - self._swapping()
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days (default: all). Only their partitions are listed; missing days return no rows."""
        days = set(self.days() if days is None else days)
        if pending_days := days & self._swapping():
            raise UnfinishedSwapError(
                f"the replacement of {min(pending_days)} in {self.path} is not finished"
            )
        if not (
            existing_paths := [
                path
                for path in map(self.folder, sorted(days))
                if self._files.exists(path)
            ]
        ):
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self._stored).options(
            basePath=self.path, **_READ_OPTIONS[self._format]
        )
        return self._dated(reader.load(existing_paths, format=self._format))

    def read_stream(self) -> DataFrame:
        """Read the table as a stream, processing each file once as it arrives."""
        reader = self.spark.readStream.schema(self._stored).options(
            **_READ_OPTIONS[self._format]
        )
        return self._dated(reader.load(self.path, format=self._format))

    def replace(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for `days` with `df`. Days with no rows are emptied; other days are untouched."""
        days = sorted(set(days))
        if not days:
            return
        self.recover()
        output_df = df.where(df.snapshot_date.isin(days)).selectExpr(
            *self._in_files,
            "lpad(year(snapshot_date), 4, '0') AS year",
            "lpad(month(snapshot_date), 2, '0') AS month",
            "lpad(day(snapshot_date), 2, '0') AS day",
        )
        if len(days) > _MAX_DAYS_PER_TASK:
            output_df = output_df.hint("rebalance", "year", "month", "day")
        swap_id = uuid.uuid4().hex
        writer = output_df.write.format(self._format).options(
            **_WRITE_OPTIONS[self._format]
        )
        writer.partitionBy("year", "month", "day").save(f"{self._aside}/new/{swap_id}")
        self._swaps.append({"name": swap_id, "days": days, "next": "move_out"})
        self.recover()

    def recover(self) -> None:
        """Complete the pending partition swap, if any. Only the table's single writer may call this."""
        while (swap := self._swaps.read()).get("next"):
            is_move_out = swap["next"] == "move_out"
            for path in map(self.folder, sorted(self._swapping())):
                swap_path = f"{self._aside}/{'old' if is_move_out else 'new'}/{swap['name']}{path.removeprefix(self.path)}"
                self._files.move(
                    *((path, swap_path) if is_move_out else (swap_path, path))
                )
            self._swaps.append(swap | {"next": "move_in" if is_move_out else None})

    def unused_folders(self) -> list[str]:
        """List leftover swap directories for storage-side cleanup to expire. Call only when no job is writing."""
        unused_dirs = (
            [] if self._swapping() else self._files.glob(self._aside, "{new,old}/*")
        )
        return [f"{self._aside}/{directory}" for directory in unused_dirs]

    def mark_ready(self, day: date, row_count: int) -> None:
        """Write a ready marker with the row count, telling downstream jobs the partition is complete and validated."""
        self._files.create_note(
            f"{self.folder(day)}/{READY_MARKER}", {"rows": row_count}
        )

    def ready_rows(self, day: date) -> int | None:
        """Return the row count from the day's ready marker, or None if it has no marker or is being swapped."""
        marker = f"{self.folder(day)}/{READY_MARKER}"
        return (
            self._files.read_note(marker)["rows"]
            if self._files.exists(marker) and day not in self._swapping()
            else None
        )

    def row_counts(self, days: Iterable[date] | None = None) -> dict[date, int]:
        """Count rows per non-empty day in `days` (default: all). Only days without a ready marker are scanned."""
        counts = {
            day: self.ready_rows(day) for day in (self.days() if days is None else days)
        }
        if unmarked_days := [
            day for day, row_count in counts.items() if row_count is None
        ]:
            counts |= dict(
                self.read(unmarked_days).groupBy("snapshot_date").count().collect()
            )
        return {day: row_count for day, row_count in counts.items() if row_count}

    def _swapping(self) -> set[date]:
        swap = self._swaps.read()
        return set(map(date.fromisoformat, swap["days"])) if swap.get("next") else set()

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "make_date(year, month, day) AS snapshot_date", *self._in_files
        )

    def _days_with(self, pattern: str) -> list[date]:
        return [
            date(*map(int, re.findall(r"=(\d+)", path)))
            for path in self._files.glob(self.path, pattern)
        ]
