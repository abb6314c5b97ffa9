"""Tests that run jobs in sequence on one lake, covering crashes, rejected days and repairs."""

import pytest

from flatledger import cli, schemas
from flatledger.operators import marts, staging
from flatledger.operators.quality import QualityError
from flatledger.plans import raw_layer, repairs, silver_layer
from flatledger.plans.lake import Lake
from flatledger.sources.day_folders import UnfinishedSwapError
from flatledger.sources.files import FileSystemClient
from flatledger.streaming import alerts, arrivals, history_feed
from tests.builders import (
    day,
    make_dataframe,
    make_raw_listing,
    page,
    make_silver_row,
    version,
    write_tables,
)
from tests.comparison import assert_same_rows


def run_cli(lake: Lake, *args: str) -> int:
    return cli.main([*args, "--root", lake.root])


def test_day_failing_raw_gate_is_not_cleaned(spark, lake):
    rows = [
        make_raw_listing(index, price=None if index < 3 else "12 300 000 ₽")
        for index in range(30)
    ]
    raw_layer.archive_listings(lake, make_dataframe(spark, rows, schemas.RAW), [day(1)])
    with pytest.raises(QualityError, match="not marked ready"):
        silver_layer.clean_days(lake, [day(1)])
    assert run_cli(lake, "clean", "--days", str(day(1))) == 1
    assert lake.silver.days() == []
    failed_checks_df = (
        lake.quality_results.read()
        .where("NOT passed")
        .select("metric", "value", "threshold")
    )
    assert failed_checks_df.collect() == [("valid_prices_rate", 0.9, 0.95)]


def test_merge_reconciliation_failure_fails_commands_and_leaves_history_not_ready(
    spark, lake, tmp_path
):
    raw_layer.archive_listings(
        lake, make_dataframe(spark, [make_raw_listing(1, 1)], schemas.RAW), [day(1)]
    )
    silver_layer.clean_days(lake, [day(1)])
    flat = lake.silver.read().first()
    lake.history.seed(
        make_dataframe(
            spark,
            [version(version_id, flat.flat_hash, flat.price) for version_id in (1, 2)],
            schemas.HISTORY,
        )
    )
    assert run_cli(lake, "backfill", "--first", str(day(1)), "--last", str(day(1))) == 1
    arrivals.publish_days(
        lake.snapshot_inbox,
        make_dataframe(
            spark, [make_silver_row(flat.flat_hash, 2, flat.price)], schemas.SILVER
        ),
    )
    assert run_cli(lake, "follow", "--kind", "snapshots") == 1
    assert lake.district_history.read().count() == 2

    tables_dir = write_tables(
        tmp_path, raw_listings=[make_raw_listing(1, 3, price="9 000 000 ₽")]
    )
    layers_args = ["layers", "--listings", f"{tables_dir}/raw_listings.parquet"]
    assert run_cli(lake, *layers_args) == 0 and lake.history.is_ready()
    version_before = lake.history.table.version()
    assert (
        run_cli(lake, *layers_args, "--enforce") == 1
        and lake.history.table.version() == version_before
    )
    repairs.roll_back(lake, day(2))
    assert not lake.history.is_ready()


def test_late_snapshot_is_reported_without_blocking_and_can_be_backfilled(spark, lake):
    for day_number, exit_code in [(1, 0), (3, 0), (2, 1), (4, 0)]:
        arrivals.publish_days(
            lake.snapshot_inbox,
            make_dataframe(
                spark,
                [make_silver_row("a", day_number, (20 - day_number) * 10**6)],
                schemas.SILVER,
            ),
        )
        assert [
            run_cli(lake, "follow", "--kind", kind)
            for kind in ("price-drops", "snapshots")
        ] == [exit_code, exit_code]
    assert (
        alerts.get_late_alert_days(lake)
        == list(lake.history.skipped_days())
        == [day(2)]
    )
    repairs.take_in_late(lake, day(2))
    history_feed.ingest_snapshots(lake)
    unit_prices = sorted(
        lake.district_history.read()
        .select("report_date", "avg_price_per_meter")
        .collect()
    )
    assert unit_prices == [
        (day(day_number), (20 - day_number) * 20_000) for day_number in (1, 2, 3, 4)
    ]


def test_loading_file_preserves_other_files_from_same_day(spark, lake):
    def load_file(name: str, link: str) -> None:
        text = f'{{"link": "{link}", "parsed_at": "2025-12-17T23:00:00"}}'
        line = {
            "line_id": 1,
            "file_path": f"year=2025/month=12/day=17/{name}.jsonl",
            "line_text": text,
        }
        raw_layer.load_lines(lake, make_dataframe(spark, [line], schemas.RAW_LINES))

    for name, link in [("a", "first"), ("b", "second"), ("b", "corrected")]:
        load_file(name, link)
    assert sorted(row.link for row in lake.loaded_lines.read().collect()) == [
        "corrected",
        "first",
    ]


@pytest.mark.parametrize("finished_moves", range(4))
def test_interrupted_partition_swap_blocks_partial_reads_and_is_recoverable(
    spark, lake, monkeypatch, finished_moves
):
    days = [day(1), day(2)]
    original_move = FileSystemClient.move
    remaining_moves = iter(range(finished_moves))
    old_rows, new_rows = (
        [
            make_raw_listing(index, day_number)
            for index in indices
            for day_number in (1, 2)
        ]
        for indices in (range(8), range(8, 16))
    )
    lake.raw.replace(make_dataframe(spark, old_rows, schemas.RAW), days)

    def move_or_fail_after_one_file(
        fs: FileSystemClient, source: str, target: str
    ) -> None:
        if next(remaining_moves, None) is None:
            name = fs.last_name(source, "part-*")
            original_move(fs, f"{source}/{name}", f"{target}/{name}")
            raise RuntimeError("power cut")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(FileSystemClient, "move", move_or_fail_after_one_file)
        lake.raw.replace(make_dataframe(spark, new_rows, schemas.RAW), days)
    with pytest.raises(UnfinishedSwapError):
        lake.raw.read()
    assert run_cli(lake, "recover") == 0
    assert_same_rows(lake.raw.read(), new_rows)


@pytest.mark.parametrize("ids", [(2**63 - 1, 5), (-(2**63), 0, 2**63 - 1)])
def test_merge_assigns_unique_ids_when_existing_ids_are_at_int64_limits(
    spark, lake, ids
):
    lake.history.seed(
        make_dataframe(
            spark,
            [version(version_id, str(version_id)) for version_id in ids],
            schemas.HISTORY,
        )
    )
    for day_number in (1, 2):
        lake.history.merge(
            staging.select_valid_rows(
                make_dataframe(
                    spark,
                    [make_silver_row("new", day_number, day_number * 10**7)],
                    schemas.SILVER,
                )
            )
        )
    assert len({row.id for row in lake.history.read().collect()} - set(ids)) == 2
