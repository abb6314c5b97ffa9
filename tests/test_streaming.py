"""Streams must produce the same result regardless of input batching or restarts after a failure."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flatledger import schemas
from flatledger.queries import cleaning_sql, streams_sql
from flatledger.sources.tables import stream_files
from flatledger.streaming import alerts, arrivals, history_feed, live_layers
from tests import brute_force
from tests.builders import (
    make_arrow_table,
    day,
    make_dataframe,
    make_raw_listing,
    make_crawl_timestamp,
    make_silver_row,
    version,
)
from tests.comparison import assert_same_rows, run_sql, read_table_rows


@contextmanager
def stopped_before_publishing(table, successes: int = 0):
    """Make `table.publish` raise after `successes` successful calls, and assert that the enclosed stream fails."""
    original_publish = table.publish
    allowed_calls = iter(range(successes))

    def publish_or_fail(draft):
        if next(allowed_calls, None) is None:
            raise RuntimeError("power cut")
        original_publish(draft)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(table, "publish", publish_or_fail)
        yield


def stream_in_three_batches(spark, folder: Path, rows: list[dict], schema):
    folder.mkdir()
    for batch_index in range(3):
        pq.write_table(
            make_arrow_table(rows[::-1][batch_index::3], schema),
            folder / f"{batch_index}.parquet",
        )
    return stream_files(spark, str(folder), schema, files_per_batch=1)


def remove_last_commit(lake, stream_name: str):
    """Delete the last checkpoint commit so its micro-batch replays, as after a crash between processing and commit."""
    commits_dir = Path(lake.checkpoint_path(stream_name), "commits")
    for file in commits_dir.glob(
        f"*{max(int(file.name) for file in commits_dir.glob('[0-9]*'))}*"
    ):
        file.unlink()


def test_page_stream_handles_out_of_order_input(spark, lake, awkward_folder, tmp_path):
    rows = read_table_rows(awkward_folder, "search_pages")
    page_stream = stream_in_three_batches(
        spark, tmp_path / "pages", rows, schemas.SEARCH_PAGES
    )
    with stopped_before_publishing(lake.live_cards, successes=1):
        live_layers.follow_pages(lake, page_stream)
    assert_same_rows(
        live_layers.follow_pages(lake, page_stream),
        brute_force.extract_raw_listings(rows),
    )


@pytest.mark.parametrize(
    ("job", "table", "stream", "statement"),
    [
        (
            live_layers.follow_listings,
            "live_silver",
            "listings",
            cleaning_sql.CLEANED_SNAPSHOTS,
        ),
        (
            alerts.monitor_crawl,
            "crawl_tallies",
            "crawl_monitor",
            streams_sql.CRAWL_WINDOWS,
        ),
    ],
    ids=["cleaning", "monitor"],
)
def test_late_rows_are_counted_exactly_once(
    spark, lake, awkward_folder, tmp_path, job, table, stream, statement
):
    raw_stream = stream_in_three_batches(
        spark,
        tmp_path / "raw",
        read_table_rows(awkward_folder, "raw_listings"),
        schemas.RAW,
    )
    with stopped_before_publishing(getattr(lake, table), successes=1):
        job(lake, raw_stream)
    job(lake, raw_stream)
    remove_last_commit(lake, stream)
    assert_same_rows(job(lake, raw_stream), run_sql(awkward_folder, statement))


def test_failure_between_merge_and_mart_does_not_lose_or_alter_report_dates(
    spark, lake
):
    lake.history.seed(make_dataframe(spark, [version(1, "a")], schemas.HISTORY))
    # "b" is in the day 2 snapshot with a day 1 timestamp, so recomputing day 1 would count it there.
    rows = [
        make_silver_row("a", 1),
        make_silver_row("a", 2),
        make_silver_row("b", 2, parsed_at=make_crawl_timestamp(1)),
        make_silver_row("a", 4, okrug="Луна"),
    ]
    arrivals.publish_days(
        lake.snapshot_inbox, make_dataframe(spark, rows, schemas.SILVER)
    )
    with stopped_before_publishing(lake.district_history, successes=1):
        history_feed.ingest_snapshots(lake, with_district_history=True)
    merged_version = lake.history.table.version()
    history_feed.ingest_snapshots(lake, with_district_history=True)

    assert lake.history.table.version() == merged_version
    daily_counts = sorted(
        lake.district_history.read().select("report_date", "total_flats").collect()
    )
    assert daily_counts == [(day(1), 1), (day(2), 2), (day(4), 2)]


def test_incomplete_snapshot_is_not_merged(spark, lake):
    inbox = lake.snapshot_inbox
    lake.history.seed(
        make_dataframe(spark, [version(1, "a"), version(2, "b")], schemas.HISTORY)
    )
    inbox.replace(
        make_dataframe(spark, [make_silver_row("a", 1)], schemas.SILVER), [day(1)]
    )
    with pytest.raises(StreamingQueryException, match="still being delivered"):
        history_feed.ingest_snapshots(lake)
    assert lake.history.merged_days() == {}

    pq.write_table(
        make_arrow_table([make_silver_row("b", 1)], schemas.SILVER),
        f"{inbox.folder(day(1))}/rest.parquet",
    )
    inbox.mark_ready(day(1), 2)
    for _ in range(2):
        history_feed.ingest_snapshots(lake)
    assert lake.history.merged_days()[day(1)].total_in_stage == 2
    assert_same_rows(lake.history.read(), [version(1, "a"), version(2, "b")])


def test_each_alert_is_raised_exactly_once(spark, lake):
    alerts.seed_last_prices(
        lake,
        make_dataframe(spark, [version(1, "a", 9_000_000, end=1)], schemas.HISTORY),
    )
    initial_rows = [
        make_silver_row("a", 1, 8_000_000),
        make_silver_row("b", 1, 5_000_000),
        make_silver_row("b", 2, 4_900_000),
    ]
    arrivals.publish_days(
        lake.snapshot_inbox, make_dataframe(spark, initial_rows, schemas.SILVER)
    )
    with stopped_before_publishing(lake.last_prices):
        alerts.alert_on_price_drops(lake)
    alerts.alert_on_price_drops(lake)
    new_rows = [make_silver_row("a", 5, 7_899_999), make_silver_row("b", 5, 4_800_000)]
    arrivals.publish_days(
        lake.snapshot_inbox, make_dataframe(spark, new_rows, schemas.SILVER)
    )
    alerts.alert_on_price_drops(lake)
    remove_last_commit(lake, "price_drops")
    alerts.alert_on_price_drops(lake)

    alert_rows = (
        lake.price_drop_alerts.read()
        .select("snapshot_date", "flat_hash", "drop_abs")
        .collect()
    )
    assert sorted(alert_rows) == [(day(1), "a", 1_000_000), (day(5), "a", 100_001)]


def test_invalid_lines_are_quarantined_once_regardless_of_arrival_time(
    spark, lake, awkward_folder
):
    lines = [
        line
        for line in read_table_rows(awkward_folder, "raw_lines")
        if "day=2" not in line["file_path"]
    ]
    *other_lines, early_invalid_line, late_invalid_line = lines
    for batch in ([early_invalid_line], other_lines):
        history_feed.publish_lines(
            lake, make_dataframe(spark, batch, schemas.RAW_LINES)
        )
    with stopped_before_publishing(lake.history.table, successes=1):
        history_feed.ingest_lines(lake)
    remove_last_commit(lake, "stray_lines")
    history_feed.publish_lines(
        lake, make_dataframe(spark, [late_invalid_line], schemas.RAW_LINES)
    )
    history_feed.ingest_lines(lake)

    expected_rows = [
        line | {"reason": reason}
        for line in lines
        if isinstance(reason := brute_force.read_line(line), str)
    ]
    assert_same_rows(lake.line_quarantine.read().drop("snapshot_date"), expected_rows)
    assert list(lake.history.merged_days()) == lake.silver.days() == [day(1), day(2)]


def test_rows_written_per_day_grow_linearly_with_batch_count(spark, lake, tmp_path):
    for number in range(20):
        pq.write_table(
            make_arrow_table([make_raw_listing(number)], schemas.RAW),
            tmp_path / f"{number}.parquet",
        )
    raw_stream = stream_files(
        spark, f"{tmp_path}/*.parquet", schemas.RAW, files_per_batch=1
    )
    assert live_layers.follow_listings(lake, raw_stream).count() == 20
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(lake.live_silver.path).rglob("*.parquet")
        )
        <= 3 * 20
    )
