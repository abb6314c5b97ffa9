"""Merge daily snapshots into the price history as they arrive.

The history records its merged days together with their versions, so a batch that is retried after
an interruption merges only the missing days.
"""

from datetime import date

from pyspark.sql import DataFrame

from flatledger import schemas
from flatledger.operators import cleaning, json_lines
from flatledger.plans import mart_refresh, raw_layer, warehouse
from flatledger.plans.lake import Lake
from flatledger.runtime import run_in_parallel, materialize
from flatledger.sources.files import FileSystemClient
from flatledger.sources.tables import stream_files
from flatledger.streaming.arrivals import (
    get_days_after_watermark,
    publish_days,
    process_available_batches,
    process_complete_days,
    is_batch_committed,
)


def ingest_snapshots(lake: Lake, with_district_history: bool = False) -> None:
    """Merge each cleaned snapshot in the lake's inbox exactly once, in date order.

    With `with_district_history`, each day's partition of the time-series mart is written right after its
    merge. The mart tracks its own watermark, so an interruption between the two steps loses no partition.
    A day older than the last merged one is recorded as skipped and does not block other days.
    """

    def merge_snapshots(snapshots_df: DataFrame, days: list[date]) -> None:
        days = warehouse.without_late_days(lake, days)
        stage, calendar = warehouse.stage_days(lake, snapshots_df, days)
        if not with_district_history:
            lake.history.merge(stage, calendar)
            return
        for day in days:
            lake.history.merge(
                stage, [snapshot for snapshot in calendar if snapshot.day == day]
            )
            if get_days_after_watermark(lake.district_history, [day]):
                mart_refresh.refresh_district_history(
                    lake, lake.history.read(), [day], through=day
                )

    process_complete_days(
        lake.snapshot_inbox,
        schemas.STAGE.names,
        lake.checkpoint_path("snapshots"),
        merge_snapshots,
    )


def ingest_lines(lake: Lake) -> None:
    """Clean each delivered day of raw JSON lines, merge it into the history and quarantine invalid lines.

    No quality gate is applied.
    """

    def quarantine_undated_lines(undated_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(lake.line_quarantine, batch_id):
            lake.line_quarantine.append(
                json_lines.select_invalid_lines(json_lines.validate_lines(undated_df)),
                batch=batch_id,
            )

    def load_days(lines_df: DataFrame, days: list[date]) -> None:
        validated_df = materialize(json_lines.validate_lines(lines_df))
        run_in_parallel(
            lake.spark,
            lambda: raw_layer.quarantine_lines(lake, validated_df, days),
            lambda: lake.silver.replace(
                cleaning.clean(json_lines.select_valid_lines(validated_df)), days
            ),
        )
        warehouse.merge_waiting_days(lake, lake.silver.read(days))

    undated_path = lake.stray_lines_path()
    if FileSystemClient(lake.spark, undated_path).exists(undated_path):
        process_available_batches(
            stream_files(lake.spark, undated_path, schemas.RAW_LINES),
            lake.checkpoint_path("stray_lines"),
            quarantine_undated_lines,
        )
    process_complete_days(
        lake.line_inbox,
        schemas.RAW_LINES.names,
        lake.checkpoint_path("lines"),
        load_days,
    )


def publish_lines(lake: Lake, lines_df: DataFrame) -> None:
    """Publish complete days of raw lines, along with any undated lines, for `ingest_lines` to consume."""
    publish_undated_lines(lake, lines_df)
    publish_days(lake.line_inbox, get_dated_lines(lines_df))


def get_dated_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines whose path contains a partition date, with that date as `snapshot_date`."""
    return lines_df.withColumn(
        "snapshot_date", json_lines.extract_partition_date("file_path")
    ).where("snapshot_date IS NOT NULL")


def publish_undated_lines(lake: Lake, lines_df: DataFrame) -> None:
    """Publish the lines whose path has no partition date. They belong to no day, so they may arrive at any time."""
    undated_df = lines_df.where(json_lines.extract_partition_date("file_path").isNull())
    undated_df.write.mode("append").parquet(lake.stray_lines_path())
