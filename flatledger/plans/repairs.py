"""Jobs that retroactively correct the history and refresh the downstream marts. Each is safe to rerun."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from flatledger.operators import staging
from flatledger.plans import mart_refresh
from flatledger.plans.lake import Lake


def roll_back(lake: Lake, cutoff_date: date) -> None:
    """Roll back all merges after `cutoff_date` and drop the later partitions from the time-series mart."""
    lake.history.roll_back(cutoff_date)
    mart_version = lake.district_history.version()
    if dates_to_drop := _get_report_dates_since(lake, cutoff_date + timedelta(1)):
        watermark = min(
            mart_version.notes.get("through", str(date.min)), str(cutoff_date)
        )
        lake.district_history.publish(
            mart_version.followed_by({}, dates_to_drop, through=watermark)
        )
    _refresh_marts(lake, [])


def take_in_late(lake: Lake, day: date) -> None:
    """Backfill a late-arriving snapshot from the silver layer or the snapshot inbox."""
    lake.history.take_in_late(_read_ready_stage(lake), day)
    report_dates = _get_report_dates_since(lake, day)
    _refresh_marts(
        lake,
        (
            sorted({day, *report_dates})
            if report_dates and day in lake.history.merged_days()
            else []
        ),
    )


def rebuild(lake: Lake) -> None:
    """Rebuild the history from scratch using only the snapshots marked ready."""
    lake.history.rebuild(_read_ready_stage(lake))
    _refresh_marts(lake, _get_report_dates_since(lake, date.min))


def _read_ready_stage(lake: Lake) -> DataFrame:
    silver_days = lake.silver.ready_days()
    inbox_days = set(lake.snapshot_inbox.ready_days()) - set(silver_days)
    return staging.select_valid_rows(
        lake.silver.read(silver_days).unionByName(lake.snapshot_inbox.read(inbox_days))
    )


def _get_report_dates_since(lake: Lake, start_date: date) -> list[date]:
    return [
        day
        for day in map(date.fromisoformat, lake.district_history.version().folders)
        if day >= start_date
    ]


def _refresh_marts(lake: Lake, report_dates: list[date]) -> None:
    """Refresh existing marts only. Do nothing if the history failed reconciliation."""
    if lake.history.is_ready():
        mart_refresh.refresh_district_history(lake, lake.history.read(), report_dates)
        if lake.district_current.version().number:
            mart_refresh.refresh_current_marts(lake, mart_refresh.recent_history(lake))
