import json
from pathlib import Path

import pytest

from flatledger import cli
from flatledger.plans.lake import Lake
from flatledger.queries.catalogue import QUERIES
from tests.builders import (
    make_search_page,
    day,
    make_raw_listing,
    make_silver_row,
    version,
    write_tables,
)
from tests.comparison import assert_same_rows

FIRST, SECOND, THIRD, FOURTH = (str(day(day_number)) for day_number in (1, 2, 3, 4))


@pytest.fixture
def run(spark, lake, capsys):
    """Provide a helper that runs a CLI command on the lake, asserts its exit code and returns its output."""

    def run_command(*args: str, code: int = 0):
        assert cli.main([*args, "--root", lake.root]) == code
        captured = capsys.readouterr()
        return captured.err if code else json.loads(captured.out or "null")

    return run_command


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path,
        search_pages=[
            make_search_page(1),
            make_search_page(2, price="11 000 000 ₽"),
            make_search_page(3, price="10 000 000 ₽"),
            make_search_page(4, price=None),
        ],
        raw_listings=[make_raw_listing(1), make_raw_listing(1)],
        silver_flats=[make_silver_row("a", 1, 9_000_000)],
        history_flats=[version(1, "a", start=-5, end=-3), version(2, "a", start=-2)],
    )


def test_history_seed_and_maintenance_commands(spark, run, lake, tables):
    run("seed", "--history", f"{tables}/history_flats.parquet")
    run("compact")
    assert lake.compacted_history.read().first().versions == 2
    run("upsert-flats")
    assert lake.current_flats.read().count() == 1

    run("export", "--what", "history")
    run(
        "seed",
        "--history",
        "history_flats",
        "--from-database",
        "--layer",
        "gold",
        f"{tables}/copy/gold",
    )
    assert_same_rows(Lake(spark, f"{tables}/copy").history.read(), lake.history.read())
    run("roll-back", "--day", str(day(-4)))
    assert lake.history.read().select("id", "is_active").collect() == [(1, True)]
    assert run("unused") == []
    seed_paths = [
        f"{lake.history.table.path}/{folder}"
        for folder in lake.history.table.version(1).all_folders
    ]
    assert run("unused", "--keep-versions", "1") == seed_paths


def test_follow_commands_process_incoming_files(run, lake, tables):
    run("seed", "--history", f"{tables}/history_flats.parquet")
    run("deliver", "--kind", "snapshots", "--source", f"{tables}/silver_flats.parquet")
    for kind in ("price-drops", "snapshots"):
        run("follow", "--kind", kind)
    assert (
        lake.price_drop_alerts.read().count()
        == lake.district_history.read().count()
        == 1
    )

    run("ingest", "--pages", f"{tables}/search_pages.parquet", "--days", SECOND)
    run("deliver", "--kind", "lines", "--source", lake.path("raw"))
    run("follow", "--kind", "lines")
    assert run("status")["merged"][SECOND]["active_after_merge"] == 30
    run("follow-crawl", "--kind", "monitor", "--source", f"{tables}/raw_listings.*")
    assert lake.crawl_windows.read().select("total_rows", "alert").collect() == [
        (2, True)
    ]


def test_query_command_writes_output(spark, tables):
    assert (
        cli.main(
            [
                "query",
                "--name",
                "crawl_coverage",
                "--tables",
                tables,
                "--output",
                f"{tables}/coverage",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tables}/coverage").count() == 4


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []
