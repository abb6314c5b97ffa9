"""Run the library's jobs from a shell or a scheduler. Exits with code 1 if the data fails a quality gate."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, is_dataclass
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatledger import schemas
from flatledger.functions.validity import dates_between
from flatledger.operators import cleaning, history_care, quality
from flatledger.operators.quality import QualityError
from flatledger.plans import (
    mart_refresh,
    modelling,
    nightly,
    publishing,
    raw_layer,
    repairs,
    silver_layer,
    warehouse,
)
from flatledger.plans.lake import Lake
from flatledger.plans.price_history import LateSnapshotError
from flatledger.queries.catalogue import QUERIES
from flatledger.session import build_session
from flatledger.sources.day_folders import UnfinishedSwapError
from flatledger.sources.jdbc import Database
from flatledger.sources.line_files import read_lines
from flatledger.sources.tables import stream_files
from flatledger.streaming import alerts, arrivals, history_feed, live_layers

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a subcommand. Its parameters become CLI options; `lake` becomes `--root`."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def night(lake: Lake, pages: str, day: date | None = None, from_start: bool = False):
    """Run the nightly pipeline from crawled pages to marts and model (default: today); a rerun resumes it."""
    day = day or nightly.get_local_run_date()
    stage_results = nightly.run_nightly_pipeline(
        lake, _read_parquet(lake, pages, schemas.SEARCH_PAGES), day, from_start
    )
    _show(stage_results)
    if failed_stages := [
        name for name, result in stage_results.items() if not result["passed"]
    ]:
        raise QualityError(f"the run of {day} ended at the stage '{failed_stages[0]}'")


@command
def backfill(lake: Lake, first: date, last: date):
    """Clean and merge the raw partitions in a date range, skipping days that fail a quality gate."""
    with _validate_merges(lake):
        nightly.backfill(lake, first, last)
        status(lake)


@command
def layers(lake: Lake, listings: str, enforce: bool = False):
    """Ingest scraped records and promote each day until a quality gate fails; --enforce makes that an error."""
    nightly.run_layers(lake, _read_parquet(lake, listings, schemas.RAW))
    status_df = nightly.summarize_daily_status(lake).orderBy("snapshot_date")
    _show([row.asDict() for row in status_df.collect()])
    if enforce:
        quality.assert_no_violations(
            status_df.where("failed_gate IS NOT NULL"), "some days failed a gate"
        )


@command
def status(lake: Lake):
    """Show which days are ready, merged and skipped."""
    _show(
        {
            "raw_ready": lake.raw.ready_days(),
            "silver_ready": lake.silver.ready_days(),
            "merged": {
                str(day): report for day, report in lake.history.merged_days().items()
            },
            "skipped": {
                str(day): rules for day, rules in lake.history.skipped_days().items()
            },
            "history_ready": lake.history.is_ready(),
        }
    )


@command
def unused(lake: Lake, keep_versions: int = 30):
    """List partition directories that were replaced or that no recent table version references. Nothing is deleted."""
    unreferenced_dirs = [
        folder
        for table in lake.versioned_tables()
        for folder in table.unused_folders(keep_versions)
    ]
    _show(
        unreferenced_dirs
        + [folder for layer in lake.day_layers() for folder in layer.unused_folders()]
    )


@command
def recover(lake: Lake):
    """Complete interrupted partition swaps. Run this only while no job is writing."""
    for layer in lake.day_layers():
        layer.recover()


@command
def ingest(lake: Lake, pages: str, days: list[date]):
    """Ingest crawled pages into the raw layer and validate the output."""
    quality.enforce_gate(
        _show(
            raw_layer.ingest_pages(
                lake, _read_parquet(lake, pages, schemas.SEARCH_PAGES), days
            )
        )
    )


@command
def load_lines(lake: Lake, folder: str):
    """Load a directory of JSON Lines files into a typed table, quarantining malformed lines."""
    raw_layer.load_lines(lake, read_lines(lake.spark, folder))


@command
def repair_raw(lake: Lake):
    """Deduplicate raw partitions that contain duplicates from a retried crawl."""
    _show(raw_layer.deduplicate_raw_days(lake))


@command
def clean(
    lake: Lake,
    days: list[date],
    strict: bool = False,
    plain_spaces: bool = False,
    keep_rejects: bool = False,
):
    """Clean ready raw partitions into validated snapshots with one row per flat."""
    raw_df = raw_layer.read_raw_days(lake, days)
    raw_df = cleaning.normalise_spaces(raw_df) if plain_spaces else raw_df
    gate_results = _show(silver_layer.clean_days(lake, days, raw_df, strict))
    if keep_rejects:
        silver_layer.write_rejects(lake, days, raw_df)
    quality.enforce_gate(gate_results)


@command
def seed(lake: Lake, history: str, from_database: bool = False):
    """Seed the price history from Parquet files or from a table in the configured relational database."""
    if from_database:
        lake.history.seed(
            Database.from_settings(lake.spark).read(history, split_by="id")
        )
    else:
        lake.history.seed(_read_parquet(lake, history, schemas.HISTORY))


@command
def stage(lake: Lake, day: date, strict: bool = False):
    """Overwrite the staging table with a ready snapshot."""
    _show({"total_in_stage": warehouse.load_stage(lake, day, strict=strict).count()})


@command
def merge(lake: Lake, day: date | None = None, max_shrink_percent: float | None = None):
    """Merge one ready snapshot into the history, or all pending snapshots if no day is given."""
    with _validate_merges(lake):
        if day is None:
            reports = warehouse.merge_waiting_days(
                lake, max_shrink_percent=max_shrink_percent
            )
        else:
            reports = {
                day: warehouse.merge_day(
                    lake, day, max_shrink_percent=max_shrink_percent
                )
            }
        _show({str(merged_day): report for merged_day, report in reports.items()})


@command
def merge_late(lake: Lake, day: date):
    """Merge a late-arriving snapshot that predates already merged ones, and correct the marts."""
    with _validate_merges(lake):
        repairs.take_in_late(lake, day)


@command
def rebuild(lake: Lake):
    """Rebuild the history from the ready snapshots alone, replacing the existing one."""
    repairs.rebuild(lake)


@command
def roll_back(lake: Lake, day: date):
    """Roll back all merges after the given day in both the history and the marts."""
    repairs.roll_back(lake, day)


@command
def compact(lake: Lake, max_gap_days: int = history_care.MAX_GAP_DAYS):
    """Write a compacted copy of the history with short crawl gaps closed."""
    lake.compacted_history.replace(
        history_care.compact_history(lake.history.read(), max_gap_days)
    )


@command
def upsert_flats(lake: Lake):
    """Upsert the ready snapshots into the table that holds each flat's latest state."""
    if lake.current_flats.version().number == 0:
        warehouse.seed_current_flats(lake, lake.history.read())
    warehouse.upsert_current_flats(lake, lake.silver.read(lake.silver.ready_days()))


@command
def export(lake: Lake, what: Literal["history", "marts"], dates: list[date] = ()):
    """Export the history or the four marts to the relational database; --dates filters the time-series mart."""
    database = Database.from_settings(lake.spark)
    if what == "history":
        database.replace_rows(publishing.HISTORY, lake.history.read())
    else:
        publishing.publish_marts(lake, database, dates or None)


@command
def marts(lake: Lake):
    """Rebuild the three current-market marts."""
    totals_df = mart_refresh.refresh_current_marts(
        lake, mart_refresh.ready_history(lake)
    )
    _show([row.asDict() for row in totals_df.collect()])


@command
def district_history(lake: Lake, first: date, last: date | None = None):
    """Overwrite one date or a date range in the time-series mart."""
    mart_refresh.refresh_district_history(
        lake, mart_refresh.ready_history(lake), dates_between(first, last or first)
    )


@command
def dataset(lake: Lake, day: date):
    """Write the training set for the given day."""
    _show(
        {
            "flats": modelling.write_dataset(
                lake, mart_refresh.ready_history(lake), day
            ).count()
        }
    )


@command
def tune(lake: Lake, day: date):
    """Tune the model's depth on the given day's training set, for use in later nightly runs."""
    trials_df = modelling.tune_model(
        lake, modelling.read_dataset(lake.spark, lake.dataset_path(day))
    )
    _show([row.asDict() for row in trials_df.collect()])


@command
def train(lake: Lake, day: date, dataset: str | None = None, model: str | None = None):
    """Train, validate and save the given day's price model; --dataset and --model override the lake's paths."""
    paths = dataset or lake.dataset_path(day), model or lake.model_path(day)
    _, report = modelling.train_model(
        lake.spark, *paths, modelling.load_tuned_settings(lake)
    )
    if not _show(report).passed:
        raise QualityError("the model failed its gate")


@command
def score(lake: Lake, model: str, day: date):
    """Predict prices for a snapshot's flats with a saved model that passed its quality gate."""
    _show({"flats": modelling.score_snapshot(lake, model, day).count()})


@command
def deliver(lake: Lake, kind: Literal["snapshots", "lines"], source: str):
    """Publish complete days of cleaned snapshots (Parquet) or raw lines (JSON) to the inbox that `follow` reads."""
    if kind == "snapshots":
        arrivals.publish_days(
            lake.snapshot_inbox, _read_parquet(lake, source, schemas.SILVER)
        )
    else:
        history_feed.publish_lines(lake, read_lines(lake.spark, source))


@command
def follow(lake: Lake, kind: Literal["snapshots", "lines", "price-drops"]):
    """Process the days that have been delivered since the last run, then stop."""
    if kind == "price-drops":
        known_late_days = alerts.get_late_alert_days(lake)
        alerts.seed_last_prices(lake, lake.history.read())
        alerts.alert_on_price_drops(lake)
        if new_late_days := [
            day
            for day in alerts.get_late_alert_days(lake)
            if day not in known_late_days
        ]:
            raise LateSnapshotError(
                f"{new_late_days[0]} came after later days and raised no alerts"
            )
        return
    with _validate_merges(lake):
        if kind == "snapshots":
            history_feed.ingest_snapshots(lake, with_district_history=True)
        else:
            history_feed.ingest_lines(lake)


@command
def follow_crawl(
    lake: Lake, kind: Literal["pages", "listings", "monitor"], source: str
):
    """Process the Parquet files of pages or raw listings that a running crawl has added since the last run."""
    job, schema = {
        "pages": (live_layers.follow_pages, schemas.SEARCH_PAGES),
        "listings": (live_layers.follow_listings, schemas.RAW),
        "monitor": (alerts.monitor_crawl, schemas.RAW),
    }[kind]
    job(lake, stream_files(lake.spark, source, schema))


@command
def query(
    spark: SparkSession, name: Literal[*QUERIES], tables: str, output: str | None = None
):
    """Run a query on a directory of input tables; write the result to a new Parquet path or show its first rows."""
    result_df = QUERIES[name](spark, tables)
    if output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(output)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected subcommand and return the exit code."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = COMMANDS[options.pop("command")]
    spark = SparkSession.getActiveSession() or build_session()
    try:
        job(
            (
                Lake(spark, options.pop("root"), **dict(options.pop("layer")))
                if "root" in options
                else spark
            ),
            **options,
        )
    except (QualityError, LateSnapshotError, UnfinishedSwapError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flatledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        context_parameter, *parameters = inspect.signature(job).parameters.values()
        if context_parameter.annotation is Lake:
            subparser.add_argument(
                "--root",
                required=True,
                help="the lake's folder: local, hdfs:// or s3a://",
            )
            subparser.add_argument(
                "--layer",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "FOLDER"),
                help="keep a top-level folder of the lake, such as raw or silver, somewhere else",
            )
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option(parameter)
            )
    return parser


def _option(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if get_origin(annotation) is Literal:
        return kwargs | {"choices": get_args(annotation)}
    value_type = (*get_args(annotation), annotation)[0]
    if get_origin(annotation) is list:
        kwargs["nargs"] = "+"
    return kwargs | {"type": date.fromisoformat if value_type is date else value_type}


def _read_parquet(lake: Lake, path: str, schema: StructType) -> DataFrame:
    return lake.spark.read.schema(schema).parquet(path)


@contextmanager
def _validate_merges(lake: Lake) -> Iterator[None]:
    """After the job ends, raise if any of its merges, or the latest overall, failed reconciliation or was rejected."""
    merged_before = lake.history.merged_days()
    skipped_before = lake.history.skipped_days()
    yield
    reports = lake.history.merged_days()
    for day, report in reports.items():
        if not report.passed and (
            report != merged_before.get(day) or day == max(reports)
        ):
            raise QualityError(
                f"after {day}, the active versions differ in number from the stage rows"
            )
    for day, (reason, *_) in lake.history.skipped_days().items():
        if reason in (warehouse.LATE, warehouse.SHRUNK) and [
            reason
        ] != skipped_before.get(day):
            raise QualityError(f"the snapshot of {day} was left out: {reason}")


def _show(report):
    def to_serializable(value):
        return asdict(value) if is_dataclass(value) else str(value)

    print(json.dumps(report, ensure_ascii=False, default=to_serializable))
    return report
