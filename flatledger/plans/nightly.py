"""The end-to-end nightly pipeline and backfills for missed runs."""

from dataclasses import asdict, dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from flatledger import schemas
from flatledger.operators import quality
from flatledger.operators.keyed import collect_distinct_dates
from flatledger.operators.quality import GateResult
from flatledger.plans import mart_refresh, modelling, raw_layer, silver_layer, warehouse
from flatledger.plans.lake import Lake
from flatledger.runtime import run_in_parallel, create_small_df

# Pipeline stages in execution order. Stages in the same group are independent and run in parallel.
STAGES = (("raw",), ("silver",), ("stage",), ("merge",), ("marts", "model"))

# Crawl dates use the city's time zone, regardless of where the job runs.
CITY_TIMEZONE = ZoneInfo("Europe/Moscow")


def get_local_run_date(start_time: datetime | None = None) -> date:
    """Return the local run date for a crawl starting at `start_time`, which defaults to now."""
    return (start_time or datetime.now(CITY_TIMEZONE)).astimezone(CITY_TIMEZONE).date()


def run_nightly_pipeline(
    lake: Lake, pages: DataFrame, run_date: date, from_start: bool = False
) -> dict[str, dict]:
    """Process one crawl's pages through every layer to the marts and the model, and return each stage's record.

    A record holds the stage's counts and whether it `passed`. The run stops at the first failed
    stage. Records are persisted as the run progresses, and a rerun skips stages that already passed,
    unless `from_start` is set because the pages have changed. Even then a day is merged only once; to merge
    it again, roll back the history first.
    """
    run_log = lake.journal(f"runs/{run_date}")
    records = {} if from_start else run_log.read()
    report = lake.history.merged_days().get(run_date)
    if "merge" in records and (report is None or asdict(report) != records["merge"]):
        # The history was repaired after the last attempt, so the records of the dependent stages are stale.
        records = {name: records[name] for name in ("raw", "silver")}
    pipeline = _NightlyPipeline(lake, pages, run_date)
    for stage_group in STAGES:
        if pending := [
            name for name in stage_group if not records.get(name, {}).get("passed")
        ]:
            records |= zip(
                pending,
                run_in_parallel(
                    lake.spark, *(getattr(pipeline, name) for name in pending)
                ),
                strict=True,
            )
            run_log.append(records)
        if not all(records[name]["passed"] for name in stage_group):
            break
    return run_log.read()


@dataclass(frozen=True)
class _NightlyPipeline:
    """One method per stage, each returning the stage's record."""

    lake: Lake
    pages: DataFrame
    day: date

    def raw(self) -> dict:
        return _to_stage_record(
            *raw_layer.ingest_pages(self.lake, self.pages, [self.day])
        )

    def silver(self) -> dict:
        return _to_stage_record(*silver_layer.clean_days(self.lake, [self.day]))

    def stage(self) -> dict:
        staged_count = warehouse.load_stage(self.lake, self.day).count()
        return {"total_in_stage": staged_count, "passed": staged_count > 0}

    def merge(self) -> dict:
        # Another day may have been staged since this run was interrupted.
        if self.lake.stage.version().notes["snapshot_date"] != str(self.day):
            warehouse.load_stage(self.lake, self.day)
        return asdict(warehouse.merge_stage(self.lake))

    def marts(self) -> dict:
        lake, day = self.lake, self.day
        mart_counts, _ = run_in_parallel(
            lake.spark,
            lambda: mart_refresh.refresh_current_marts(
                lake, mart_refresh.recent_history(lake)
            ).collect(),
            lambda: mart_refresh.refresh_district_history(
                lake, mart_refresh.ready_history(lake, since=day), [day]
            ),
        )
        return {**{row.mart: row.row_count for row in mart_counts}, "passed": True}

    def model(self) -> dict:
        lake = self.lake
        modelling.write_dataset(lake, mart_refresh.ready_history(lake), self.day)
        settings = modelling.load_tuned_settings(lake)
        _, report = modelling.train_model(
            lake.spark, lake.dataset_path(self.day), lake.model_path(self.day), settings
        )
        return asdict(report)


def _to_stage_record(result: GateResult) -> dict:
    return {
        **result.metrics,
        "failed_rules": result.failed_rules,
        "passed": result.passed,
    }


def backfill(
    lake: Lake, start_date: date, end_date: date, raw: DataFrame | None = None
) -> None:
    """Clean and merge raw data from `start_date` to `end_date` inclusive, skipping days that fail a quality gate.

    Rows are read from the lake's raw layer unless `raw` is given. Each step processes all days in one
    batch, so the number of Spark jobs doesn't grow with the backlog; the result is the same as running
    them sequentially. The history records every day as merged or skipped, and recorded days are not reprocessed.
    """
    # Stored dates come from partition directories. A supplied DataFrame is profiled first to get its dates in one pass.
    profile = None if raw is None else _profile_backlog(lake, raw, start_date, end_date)
    crawled_days = lake.raw.days() if raw is None else collect_distinct_dates(profile)
    pending_days = [
        day
        for day in _filter_unprocessed_days(lake, crawled_days)
        if start_date <= day <= end_date
    ]
    if raw is None:
        raw = lake.raw.read(pending_days)
        profile = quality.profile_raw(raw)
    raw_results = quality.evaluate_gate(profile, quality.RAW_RULES, pending_days)
    raw_layer.log_gate_results(lake, "raw", raw_results)
    _clean_and_merge(lake, raw_results, raw)
    # Include days merged by an earlier attempt, which may have stopped before refreshing the mart.
    refresh_days = [
        day for day in lake.history.merged_days() if start_date <= day <= end_date
    ]
    mart_refresh.refresh_district_history(
        lake, lake.history.read(since=min(refresh_days, default=end_date)), refresh_days
    )


def run_layers(lake: Lake, raw: DataFrame) -> None:
    """Archive each day of scraped records, then load it into silver and the history, subject to the quality gates.

    Each step reads the previous step's persisted output. Days recorded as merged or skipped are not reprocessed.
    """
    _clean_and_merge(
        lake,
        raw_layer.archive_listings(
            lake, raw, _filter_unprocessed_days(lake, collect_distinct_dates(raw))
        ),
    )


def summarize_daily_status(lake: Lake) -> DataFrame:
    """Return the status and per-layer row counts of each stored raw day. Counts are null for steps not reached."""
    metric_counts_df = lake.quality_results.read().groupBy("run_date").count()
    counts = run_in_parallel(
        lake.spark,
        lake.raw.row_counts,
        lake.silver.row_counts,
        metric_counts_df.collect,
    )
    raw_counts, silver_counts, metric_counts = map(dict, counts)
    merged = lake.history.merged_days()
    skipped = lake.history.skipped_days()
    gate_by_metric = {
        rule.metric: gate
        for gate, rules in quality.RULES_BY_LAYER.items()
        for rule in rules
    }
    status_rows = []
    for day, raw_count in raw_counts.items():
        rule, report, merge_counts = (
            skipped.get(day, [None])[0],
            merged.get(day),
            (None, None, None),
        )
        failed = rule is not None or (report is not None and not report.passed)
        gate = gate_by_metric.get(rule, "merge") if failed else None
        if report is not None or rule == warehouse.EMPTY_STAGE:
            merge_counts = (
                report.total_in_stage if report else 0
            ), *lake.history.counts_after(day)
        silver_count = silver_counts.get(day, 0 if gate == "silver" else None)
        status_rows.append(
            (
                day,
                gate,
                rule if rule in gate_by_metric else None,
                raw_count,
                silver_count,
                *merge_counts,
                metric_counts.get(day, 0),
            )
        )
    return create_small_df(lake.spark, status_rows, schemas.DAY_OUTCOMES)


def _profile_backlog(
    lake: Lake, raw: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Profile the unprocessed raw days in the range. The result, one row per day, is collected to compute it once."""
    in_range = raw.where(
        f"snapshot_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    profile = quality.profile_raw(
        in_range.where(~raw.snapshot_date.isin(sorted(_get_processed_days(lake))))
    )
    return create_small_df(lake.spark, profile.collect(), profile.schema)


def _get_processed_days(lake: Lake) -> set[date]:
    return lake.history.merged_days().keys() | lake.history.skipped_days().keys()


def _filter_unprocessed_days(lake: Lake, days: list[date]) -> list[date]:
    processed_days = _get_processed_days(lake)
    return [day for day in days if day not in processed_days]


def _clean_and_merge(
    lake: Lake, raw_results: list[GateResult], raw: DataFrame | None = None
) -> None:
    raw_counts = {result.day: result.rows for result in raw_results if result.passed}
    silver_results = silver_layer.clean_days(
        lake, _passing(raw_results), raw, raw_counts=raw_counts
    )
    valid_days = warehouse.without_late_days(lake, _passing(silver_results))
    merged = lake.history.merge(
        *warehouse.stage_days(lake, lake.silver.read(valid_days), valid_days)
    )
    failed = {
        result.day: result.failed_rules
        for result in (*raw_results, *silver_results)
        if not result.passed
    }
    lake.history.record_skipped(
        failed
        | {day: [warehouse.EMPTY_STAGE] for day in valid_days if day not in merged}
    )


def _passing(results: list[GateResult]) -> list[date]:
    return [result.day for result in results if result.passed]
