"""Tests for how many rows full pipeline runs read. All listings and versions are synthetic, including invalid ones."""

from datetime import date

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from flatledger import schemas
from flatledger.operators import marts, staging
from flatledger.operators.quality import QualityError
from flatledger.plans import nightly, raw_layer, silver_layer
from flatledger.plans.lake import Lake
from flatledger.sources.day_folders import DayFolders
from tests.builders import (
    day,
    make_dataframe,
    make_raw_listing,
    make_crawl_timestamp,
    make_silver_row,
    version,
)
from tests.comparison import assert_same_rows


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing the accumulator each time a row is read."""
    count_row = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    return df.where(count_row())


def track_layer_reads(layer: DayFolders, monkeypatch) -> Accumulator:
    counter = layer.spark.sparkContext.accumulator(0)
    original_read = layer.read
    monkeypatch.setattr(
        layer, "read", lambda days=None: with_read_counter(original_read(days), counter)
    )
    return counter


def track_closed_version_reads(lake: Lake, monkeypatch) -> Accumulator:
    counter = lake.spark.sparkContext.accumulator(0)
    original_scan = lake.history.table.scan

    def scan_with_counter(folders, schema) -> DataFrame:
        df = original_scan(folders, schema)
        return (
            with_read_counter(df, counter)
            if any("slice=false" in folder for folder in folders)
            else df
        )

    monkeypatch.setattr(lake.history.table, "scan", scan_with_counter)
    return counter


def make_edge_case_listings() -> list[dict]:
    """Build raw listings that cover data quality edge cases.

    Day 1 passes despite nulls and a duplicate, day 2 has every row duplicated,
    day 3 fails cleaning, and one row has a null snapshot date.
    """
    return [
        *(make_raw_listing(number) for number in range(30)),
        *(
            make_raw_listing(0),
            make_raw_listing(30, id=None),
            make_raw_listing(31, title=None, metro=None, description=None),
        ),
        *(make_raw_listing(number % 2, 2) for number in range(4)),
        *(make_raw_listing(number, 3, title="Без цифр") for number in range(5)),
        make_raw_listing(snapshot_date=None),
    ]


def test_cleaning_reads_stored_days_once_and_matches_dataframe_input(
    spark, lake, monkeypatch
):
    raw_df = make_dataframe(spark, make_edge_case_listings(), schemas.RAW)
    days = [day(1), day(3)]
    raw_layer.archive_listings(lake, raw_df, days)
    raw_reads = track_layer_reads(lake.raw, monkeypatch)
    results = silver_layer.clean_days(lake, days)
    assert results == silver_layer.clean_days(lake, days, raw_df)
    assert [(result.metrics["raw_count"], result.rows) for result in results] == [
        (33, 31),
        (5, 0),
    ]
    assert raw_reads.value == 33 + 5


def test_daily_status_reads_only_days_without_ready_marker(spark, lake, monkeypatch):
    assert nightly.summarize_daily_status(lake).isEmpty()
    nightly.run_layers(
        lake, make_dataframe(spark, make_edge_case_listings(), schemas.RAW)
    )
    raw_reads = track_layer_reads(lake.raw, monkeypatch)
    silver_reads = track_layer_reads(lake.silver, monkeypatch)

    def get_daily_counts() -> list[tuple]:
        return sorted(
            nightly.summarize_daily_status(lake)
            .select("snapshot_date", "raw_rows", "silver_rows")
            .collect()
        )

    assert get_daily_counts() == [(day(1), 33, 31), (day(2), 4, None), (day(3), 5, 0)]
    assert (raw_reads.value, silver_reads.value) == (4, 0)
    # Overwriting a partition removes its ready marker, so stale row counts are not reported.
    lake.raw.replace(
        make_dataframe(spark, [make_raw_listing()], schemas.RAW), [day(1), day(3)]
    )
    assert get_daily_counts() == [(day(1), 1, 31), (day(2), 4, None)]


def test_nightly_marts_read_closed_versions_only_to_find_predecessors(
    spark, lake, monkeypatch
):
    pipeline = nightly._NightlyPipeline(
        lake, make_dataframe(spark, [], schemas.SEARCH_PAGES), day(1)
    )
    with pytest.raises(QualityError, match="not marked ready"):
        pipeline.marts()
    assert lake.district_history.version().number == 0

    # The active version overlaps the closed ones, so its predecessor has to be looked up.
    initial_versions = [
        version(1, "a", 30_000_000, -9, -7),
        version(2, "a", 20_000_000, -7, -5),
        version(3, "a", start=-8),
    ]
    closed_reads = track_closed_version_reads(lake, monkeypatch)
    lake.history.seed(
        make_dataframe(
            spark, [*initial_versions, version(4, "b", district=None)], schemas.HISTORY
        )
    )
    assert closed_reads.value == 4
    pipeline.marts()
    assert closed_reads.value == 4 + 3 * 2
    assert lake.price_drops.read().select("flat_hash", "old_price").collect() == [
        ("a", 30_000_000)
    ]
    assert lake.district_history.read().select(
        "report_date", "total_flats"
    ).collect() == [(day(1), 1)]


def test_history_read_prunes_only_folders_whose_versions_have_all_ended(spark, lake):
    history = lake.history

    def get_closed_ids_since(*day_numbers: int) -> list[set[int]]:
        return [
            {
                row.id
                for row in history.read(since=day(day_number))
                .where("NOT is_active")
                .collect()
            }
            for day_number in day_numbers
        ]

    assert get_closed_ids_since(1) == [set()]
    history.seed(
        make_dataframe(
            spark,
            [version(1, "a", start=-3, end=0)] * 2 + [version(2, "b")],
            schemas.HISTORY,
        )
    )
    # This row's parsed_at is later than its snapshot date, so the version it closes stays valid until parsed_at.
    history.merge(
        staging.select_valid_rows(
            make_dataframe(
                spark,
                [make_silver_row("b", 1, 9_000_000, parsed_at=make_crawl_timestamp(3))],
                schemas.SILVER,
            )
        )
    )
    assert get_closed_ids_since(-1, 0, 2, 3) == [{1, 2}, {2}, {2}, set()]
    assert_same_rows(
        *(
            marts.district_history(history.read(since=since), [day(2)])
            for since in (day(2), None)
        )
    )

    history.roll_back(day(0))
    assert get_closed_ids_since(-1, 0) == [{1}, set()]
    # A folder with no recorded end date is never pruned.
    history.table.publish(history.table.version().followed_by({}, last_ends={}))
    assert get_closed_ids_since(9) == [{1}]


def test_backfill_reads_listings_twice_and_skips_expired_versions(
    spark, lake, monkeypatch
):
    lake.history.seed(
        make_dataframe(spark, [version(1, "gone", start=-3, end=0)], schemas.HISTORY)
    )
    listings = make_edge_case_listings()
    listing_reads = spark.sparkContext.accumulator(0)
    closed_reads = track_closed_version_reads(lake, monkeypatch)
    nightly.backfill(
        lake,
        date.min,
        date.max,
        with_read_counter(make_dataframe(spark, listings, schemas.RAW), listing_reads),
    )
    assert lake.history.skipped_days() == {
        day(2): ["unique_ids_rate"],
        day(3): ["silver_count", "percent_removed"],
    }
    assert lake.district_history.read().select(
        "report_date", "total_flats"
    ).collect() == [(day(1), 31)]
    percent_removed_df = (
        lake.quality_results.read()
        .where("metric = 'percent_removed'")
        .select("run_date", "value")
    )
    assert dict(percent_removed_df.collect()) == {day(1): 100 * 2 / 33, day(3): 100}
    assert (listing_reads.value, closed_reads.value) == (2 * len(listings), 0)


def test_backfill_skips_quality_checks_for_recorded_or_out_of_range_days(spark, lake):
    lake.history.record_skipped({day(2): ["unique_ids_rate"]})
    for listings in ([], make_edge_case_listings()):
        nightly.backfill(
            lake, day(2), day(2), make_dataframe(spark, listings, schemas.RAW)
        )
    assert lake.quality_results.version().number == 0 and lake.silver.days() == []
