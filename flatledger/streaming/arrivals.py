"""Helpers for processing available stream data and delivering complete daily partitions through an inbox."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from flatledger.runtime import new_scratch_path
from flatledger.sources.day_folders import DayFolders
from flatledger.sources.versioned_table import VersionedTable

_MAX_DAYS_PER_STEP = 7


class DayNotReadyError(Exception):
    """A day's files were found before its ready marker. The next run retries the same batch."""


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call `handler` on each micro-batch of the data that has arrived since the checkpoint, then stop.

    An interrupted batch is retried with the same batch id, so `handler` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def process_complete_days(
    inbox: DayFolders,
    columns: Sequence[str],
    checkpoint_path: str,
    handler: Callable[[DataFrame, list[date]], None],
) -> None:
    """Like `process_available_batches`, but pass `handler` the `columns` of complete days only, in date order.

    Each day's row count is checked against its ready marker. If storage listed only some of a day's files,
    the days are read directly from their folders, and that day is delivered again with the remaining files.
    A long backlog is also read directly, and passed to `handler` seven days at a time.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        actual_counts = _count_rows_per_day(batch_df)
        expected_counts = {day: inbox.ready_rows(day) for day in actual_counts}
        if unmarked_days := [
            day for day, count in expected_counts.items() if count is None
        ]:
            raise DayNotReadyError(f"{unmarked_days[0]} is still being delivered")
        can_use_batch = (
            actual_counts == expected_counts
            and len(actual_counts) <= _MAX_DAYS_PER_STEP
        )
        for days in batched(actual_counts, _MAX_DAYS_PER_STEP):
            handler(
                (
                    batch_df
                    if can_use_batch
                    else inbox.read(days).select(batch_df.columns)
                ),
                list(days),
            )

    if inbox.days():
        process_available_batches(
            inbox.read_stream().select("snapshot_date", *columns),
            checkpoint_path,
            process_batch,
        )


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed. Writers must record its id as `batch` in the commit metadata."""
    return table.version().notes.get("batch", -1) >= batch_id


def get_days_after_watermark(table: VersionedTable, days: list[date]) -> list[date]:
    """Return the days after the table's watermark. Writers must record it as `through` in the commit metadata."""
    watermark = date.fromisoformat(table.version().notes.get("through", str(date.min)))
    return [day for day in days if day > watermark]


def publish_days(inbox: DayFolders, df: DataFrame) -> None:
    """Write complete daily partitions to an inbox and mark them ready."""
    _write_and_mark_ready(inbox, df, _count_rows_per_day(df))


def replay(
    inbox: DayFolders,
    df: DataFrame,
    consume: Callable[[], None],
    days_per_batch: int = 3,
) -> None:
    """Replay a stored table into a streaming job in date order, calling `consume` after each batch of days."""
    # Partition by day up front to avoid rescanning the table for every batch.
    staging_table = DayFolders(inbox.spark, new_scratch_path(inbox.spark), inbox.schema)
    row_counts = _count_rows_per_day(df)
    staging_table.replace(df, row_counts)
    for days in batched(row_counts, days_per_batch):
        _write_and_mark_ready(
            inbox, staging_table.read(days), {day: row_counts[day] for day in days}
        )
        consume()


def _write_and_mark_ready(
    inbox: DayFolders, df: DataFrame, row_counts: dict[date, int]
) -> None:
    inbox.replace(df, row_counts)
    for day, count in row_counts.items():
        inbox.mark_ready(day, count)


def _count_rows_per_day(df: DataFrame) -> dict[date, int]:
    return dict(sorted(df.groupBy("snapshot_date").count().collect()))
