from datetime import UTC, datetime

import pytest

from flatledger import schemas
from flatledger.plans import nightly
from flatledger.plans.lake import Lake
from tests.builders import make_search_page, day, make_dataframe, version
from tests.comparison import assert_same_rows, read_table_rows


@pytest.mark.parametrize(
    ("fault", "stages"),
    [
        ({"price": None}, ["raw"]),
        ({"title": "Без цифр"}, ["raw", "silver"]),
        ({"title": "1-комн. квартира, 40 м², 9/5 этаж"}, ["raw", "silver", "stage"]),
    ],
)
def test_failed_quality_gate_blocks_downstream_writes(spark, lake, fault, stages):
    stage_results = nightly.run_nightly_pipeline(
        lake,
        make_dataframe(spark, [make_search_page(1, **fault)], schemas.SEARCH_PAGES),
        day(1),
    )
    assert list(stage_results) == stages and not stage_results[stages[-1]]["passed"]
    assert (
        lake.history.table.version().number
        == lake.district_current.version().number
        == 0
    )


def test_backfill_records_every_day_and_supports_overlapping_runs(
    spark, lake, awkward_folder, tmp_path
):
    raw_df = make_dataframe(
        spark, read_table_rows(awkward_folder, "raw_listings"), schemas.RAW
    )
    nightly.backfill(lake, day(1), day(9), raw_df)
    assert [
        run_date
        for run_date, report in lake.history.merged_days().items()
        if report.passed
    ] == [day(1), day(4), day(6)]
    assert lake.history.skipped_days() == {
        day(2): ["unique_ids_rate"],
        day(3): ["silver_count", "percent_removed"],
    }

    incremental_lake = Lake(spark, str(tmp_path / "split"))
    for start_day, end_day in [(1, 4), (3, 9)]:
        nightly.backfill(incremental_lake, day(start_day), day(end_day), raw_df)
    assert incremental_lake.history.merged_days() == lake.history.merged_days()
    assert_same_rows(
        incremental_lake.history.read().drop("id"), lake.history.read().drop("id")
    )
    assert_same_rows(
        *(
            target_lake.district_history.read().drop("updated_at")
            for target_lake in (incremental_lake, lake)
        )
    )


def test_run_date_uses_local_time_zone():
    assert nightly.get_local_run_date(
        datetime(2025, 12, 17, 20, 59, tzinfo=UTC)
    ) == day(1)
    assert nightly.get_local_run_date(datetime(2025, 12, 17, 21, 0, tzinfo=UTC)) == day(
        2
    )
