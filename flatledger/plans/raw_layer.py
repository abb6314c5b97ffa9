"""Ingestion and repair jobs for the raw layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from flatledger import schemas
from flatledger.operators import cards, json_lines, quality
from flatledger.operators.keyed import collect_distinct_dates, filter_by_dates
from flatledger.operators.quality import QualityError, GateResult
from flatledger.plans.lake import Lake
from flatledger.reports import sketches
from flatledger.runtime import run_in_parallel, materialize, create_small_df


def ingest_pages(
    lake: Lake, pages_df: DataFrame, days: Sequence[date]
) -> list[GateResult]:
    """Write ads as JSON lines, deduplicated per crawl date, and mark partitions that pass the raw gate as ready."""
    cards_df = cards.extract_cards(filter_by_dates(pages_df, days, "crawl_date"))
    return archive_listings(
        lake, cards.as_raw_listings(cards.first_sightings(cards_df)), days
    )


def archive_listings(
    lake: Lake, raw_df: DataFrame, days: Sequence[date]
) -> list[GateResult]:
    """Write the scraped records for `days` unchanged and mark partitions that pass the raw gate as ready."""
    lake.raw.replace(raw_df, days)
    return publish_gate_results(lake, "raw", validate_raw_days(lake, days))


def validate_raw_days(lake: Lake, days: Sequence[date]) -> list[GateResult]:
    """Run the raw quality gate on the stored partitions for `days`."""
    return quality.evaluate_gate(
        quality.profile_raw(lake.raw.read(days)), quality.RAW_RULES, days
    )


def publish_gate_results(
    lake: Lake, layer: str, gate_results: list[GateResult]
) -> list[GateResult]:
    """Log the gate metrics, mark newly written partitions that passed as ready, and return the gate results."""
    log_gate_results(lake, layer, gate_results)
    for result in gate_results:
        if result.passed:
            getattr(lake, layer).mark_ready(result.day, result.rows)
    return gate_results


def log_gate_results(
    lake: Lake, layer: str, gate_results: Sequence[GateResult]
) -> None:
    """Upsert the metrics from `gate_results` into the quality log without profiling the data again."""
    if not (days := [result.day for result in gate_results]):
        return
    metric_types = {
        rule.metric: schemas.DOUBLE for rule in quality.RULES_BY_LAYER[layer]
    }
    rows = [
        (
            result.day,
            *(
                None if value is None else float(value)
                for value in map(result.metrics.get, metric_types)
            ),
        )
        for result in gate_results
    ]
    profile_df = create_small_df(
        lake.spark, rows, schemas.schema(snapshot_date=schemas.DATE, **metric_types)
    )
    other_layers_df = lake.quality_results.read(days).where(f"layer != '{layer}'")
    results_df = quality.build_rule_results(
        profile_df, layer, quality.RULES_BY_LAYER[layer]
    ).unionByName(other_layers_df)
    lake.quality_results.replace_slices(results_df, days)


def deduplicate_raw_days(
    lake: Lake, gate_results: Sequence[GateResult] | None = None
) -> list[date]:
    """Drop exact duplicates from partitions that fail the id uniqueness rule and return their dates.

    Retried crawls produce these duplicates. Other partitions are not rewritten. Pass up-to-date
    `gate_results` to avoid validating the whole archive.
    """
    lake.raw.recover()
    gate_results = (
        validate_raw_days(lake, lake.raw.days())
        if gate_results is None
        else gate_results
    )
    days_with_duplicates = [
        result.day
        for result in gate_results
        if "unique_ids_rate" in result.failed_rules
    ]
    # A repair interrupted after the partition swap leaves valid partitions without a ready marker.
    ready_days = lake.raw.ready_days()
    publish_gate_results(
        lake,
        "raw",
        [
            result
            for result in gate_results
            if result.passed and result.day not in ready_days
        ],
    )
    if days_with_duplicates:
        archive_listings(
            lake, lake.raw.read(days_with_duplicates).distinct(), days_with_duplicates
        )
    return days_with_duplicates


def load_lines(lake: Lake, lines_df: DataFrame) -> None:
    """Write valid lines to a typed, date-partitioned table and quarantine the invalid ones.

    In both tables, rows from the same source files are replaced. Rows from other files are preserved.
    """
    validated_df = materialize(json_lines.validate_lines(lines_df))
    days = collect_distinct_dates(validated_df)
    lake.loaded_lines.recover()
    retained_df = _exclude_reloaded_files(lake.loaded_lines.read(days), validated_df)
    run_in_parallel(
        lake.spark,
        lambda: lake.loaded_lines.replace(
            retained_df.unionByName(
                json_lines.select_valid_lines(validated_df, "file_path")
            ),
            days,
        ),
        lambda: quarantine_lines(lake, validated_df, days),
    )


def quarantine_lines(lake: Lake, validated_df: DataFrame, days: Sequence[date]) -> None:
    """Replace the quarantined rows for the files in `validated_df`, so that reruns are idempotent.

    Only the partitions for `days` and the null partition for undated files are rewritten.
    """
    quarantine = lake.line_quarantine
    partitions = [None, *days]
    retained_df = _exclude_reloaded_files(quarantine.read(partitions), validated_df)
    quarantine.replace_slices(
        retained_df.unionByName(json_lines.select_invalid_lines(validated_df)),
        partitions,
    )


def write_ad_sketches(
    lake: Lake, days: Sequence[date], raw_df: DataFrame | None = None
) -> None:
    """Write one sketch of ad ids per day, so that distinct counts over date ranges need no scan of the raw rows."""
    lake.ad_sketches.replace_slices(
        sketches.ad_sketches(read_raw_days(lake, days, raw_df)), days
    )


def read_raw_days(
    lake: Lake, days: Sequence[date], raw_df: DataFrame | None = None
) -> DataFrame:
    """Read `days` from `raw_df` if given, otherwise from the raw layer, where they must be marked ready."""
    if raw_df is not None:
        return filter_by_dates(raw_df, days)
    if unready_days := [day for day in days if lake.raw.ready_rows(day) is None]:
        raise QualityError(f"the raw day {unready_days[0]} is not marked ready")
    return lake.raw.read(days)


def _exclude_reloaded_files(stored_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    return stored_df.join(
        validated_df.select("file_path").distinct(), "file_path", "left_anti"
    )
