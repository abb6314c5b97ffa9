import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from flatledger import schemas
from flatledger.plans.lake import Lake
from flatledger.queries.market import SAVED_SEARCH
from flatledger.reports.stored_queries import run_stored_query
from flatledger.sources.versioned_table import VersionedTable
from tests.builders import (
    day,
    make_dataframe,
    make_raw_listing,
    make_crawl_timestamp,
    make_silver_row,
)
from tests.comparison import assert_same_rows


def inject_failure(df):
    return df.repartition(2).withColumn(
        "title", expr("IF(id = 7000002, raise_error('stopped'), title)")
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), schemas.RAW, slice_by="snapshot_date"
    )


def test_json_partitions_round_trip(spark, lake):
    rows = [
        make_raw_listing(
            1,
            id=None,
            price="",
            metro=None,
            description=' "в" \\ \n 🏠 ',
            parsed_at=make_crawl_timestamp(1, 0.000001),
        ),
        make_raw_listing(2, 17, parsed_at=datetime(2026, 3, 8, 2, 30)),
    ]
    lake.raw.replace(make_dataframe(spark, rows, schemas.RAW), [day(1), day(17)])
    assert_same_rows(lake.raw.read(), rows)
    [file] = Path(lake.root, "raw/sales/year=2026/month=01/day=02").glob("*.json")
    assert "Ветрополь" in file.read_text()
    assert list(json.loads(file.read_text())) == schemas.RAW_RECORD.names


def test_rerun_overwrites_only_target_partitions_even_with_no_rows(spark, lake):
    days = [day(1), day(2), day(3)]
    lake.raw.replace(
        make_dataframe(
            spark,
            [make_raw_listing(1, day_number) for day_number in (1, 2, 3)],
            schemas.RAW,
        ),
        days,
    )
    for partition_date in days:
        lake.raw.mark_ready(partition_date, 1)
    lake.raw.replace(
        make_dataframe(
            spark, [make_raw_listing(2, 1), make_raw_listing(2, 2)], schemas.RAW
        ),
        [day(2), day(3), day(4)],
    )
    assert_same_rows(lake.raw.read(), [make_raw_listing(1, 1), make_raw_listing(2, 2)])
    assert lake.raw.ready_days() == [day(1)]
    assert lake.raw.read([day(9)]).isEmpty()


def test_failed_write_leaves_existing_data_unchanged(spark, lake, table):
    original_df = make_dataframe(spark, [make_raw_listing(9)], schemas.RAW)
    replacement_df = make_dataframe(
        spark, [make_raw_listing(1), make_raw_listing(2)], schemas.RAW
    )
    for write, read in [
        (lake.raw.replace, lake.raw.read),
        (table.replace_slices, table.read),
    ]:
        write(original_df, [day(1)])
        with pytest.raises(Exception, match="stopped"):
            write(inject_failure(replacement_df), [day(1)])
        assert_same_rows(read(), [make_raw_listing(9)])


def test_slices_are_replaced_independently_and_old_versions_stay_readable(spark, table):
    assert table.read().schema == schemas.RAW
    initial_rows = [make_raw_listing(1, day_number) for day_number in (1, 2, 3)]
    table.replace(make_dataframe(spark, initial_rows, schemas.RAW))
    table.replace_slices(
        make_dataframe(spark, [make_raw_listing(2, 2)], schemas.RAW), [day(2), day(3)]
    )
    table.append(make_dataframe(spark, [make_raw_listing(3, 2)], schemas.RAW))
    assert_same_rows(
        table.read(),
        [make_raw_listing(1, 1), make_raw_listing(2, 2), make_raw_listing(3, 2)],
    )
    assert_same_rows(table.read(version=table.version(1)), initial_rows)
    assert [folder[-10:] for folder in table.unused_folders()] == [
        "2025-12-18",
        "2025-12-19",
    ]
    assert table.unused_folders(keep_versions=3) == []
    with pytest.raises(ValueError, match="outside"):
        table.replace_slices(make_dataframe(spark, initial_rows, schemas.RAW), [day(1)])


def test_publish_rejects_stale_version_after_concurrent_write(spark, table):
    stale_version = table.version().followed_by(
        table.write(make_dataframe(spark, [make_raw_listing(1)], schemas.RAW))
    )
    table.replace(make_dataframe(spark, [make_raw_listing(2)], schemas.RAW))
    with pytest.raises(FileExistsError):
        table.publish(stale_version)
    assert_same_rows(table.read(), [make_raw_listing(2)])


def test_journal_returns_latest_entry_after_many_appends(spark, tmp_path):
    journal = Lake(spark, f"file://{tmp_path}/with space and [brackets]").journal(
        "notes"
    )
    for number in range(1, 31):
        journal.append({"number": number})
        assert journal.read() == {"number": number}


def test_layer_paths_can_be_overridden(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), raw=f"file://{tmp_path}/other/")
    assert (
        lake.raw.folder(day(17))
        == f"file://{tmp_path}/other/sales/year=2026/month=01/day=02"
    )
    assert lake.model_path(day(1)) == f"{tmp_path}/ml/models/model_2025-12-17"


def test_stored_query_binds_parameters_and_prunes_partitions(spark, lake):
    # Synthetic SQL injection payload.
    injection_payload = "x') OR true --"
    rows = [
        make_silver_row("a", day_number, okrug="ЗАО") for day_number in (1, 2, 6)
    ] + [make_silver_row("b", 2, okrug=injection_payload)]
    lake.silver.replace(
        make_dataframe(spark, rows, schemas.SILVER), map(day, (1, 2, 6))
    )

    def search(**overrides):
        return run_stored_query(
            "flat_search", lake.silver, **(SAVED_SEARCH | overrides)
        )

    assert search().select("snapshot_date", "flat_hash").collect() == [(day(2), "a")]
    assert all("day=18" in file for file in search().inputFiles())
    assert [row.flat_hash for row in search(okrugs=[injection_payload]).collect()] == [
        "b"
    ]
    assert search(okrugs=[]).isEmpty() and search(first_day=day(3)).isEmpty()
    for invalid_params in [
        {"max_price": "40000000"},
        {"min_rooms": True},
        {"okrugs": "ЗАО"},
        {"okrugs": [1]},
        {"colour": 1},
    ]:
        with pytest.raises(TypeError):
            search(**invalid_params)
    with pytest.raises(TypeError, match="first_day"):
        run_stored_query("flat_search", lake.silver)
