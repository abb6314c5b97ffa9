"""Jobs that clean raw partitions and record rejected rows and quality metrics."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from flatledger.operators import cleaning, quality
from flatledger.operators.keyed import first_per_key, filter_by_dates
from flatledger.operators.quality import GateResult
from flatledger.plans.lake import Lake
from flatledger.plans.raw_layer import read_raw_days, publish_gate_results


def clean_days(
    lake: Lake,
    days: Sequence[date],
    raw_df: DataFrame | None = None,
    strict: bool = False,
    raw_counts: Mapping[date, int] | None = None,
) -> list[GateResult]:
    """Write cleaned snapshots for `days` and mark those that pass the silver gate as ready.

    Input comes from the lake's ready raw partitions unless `raw_df` is given. Each gate result reports the
    day's raw, kept and removed row counts. With `strict`, a failed numeric cast aborts the job before
    anything is written instead of being treated as null. Pass `raw_counts`, the row counts for the
    requested dates present in `raw_df`, to avoid recounting them.
    """
    listings_df = read_raw_days(lake, days, raw_df)
    raw_counts = lake.raw.row_counts(days) if raw_df is None else raw_counts
    if strict:
        quality.assert_no_violations(
            cleaning.find_cast_failures(listings_df),
            "some raw values can't be read as numbers",
        )
    lake.silver.replace(cleaning.clean(listings_df), days)
    profile_df = quality.profile_silver(lake.silver.read(days), listings_df, raw_counts)
    return publish_gate_results(
        lake, "silver", quality.evaluate_gate(profile_df, quality.SILVER_RULES, days)
    )


def write_rejects(
    lake: Lake, days: Sequence[date], raw_df: DataFrame | None = None
) -> DataFrame:
    """Write the raw rows rejected by cleaning for `days` and return their counts by rule."""
    raw_df = read_raw_days(lake, days, raw_df)
    lake.rejects.replace(cleaning.get_rejected_rows(raw_df), days)
    return cleaning.summarize_rejects(raw_df, lake.rejects.read(days))


def log_quality(
    lake: Lake, days: Sequence[date], raw_df: DataFrame, silver_df: DataFrame
) -> None:
    """Upsert raw and silver gate metrics for `days` into the quality log, keyed by run date, layer and metric."""
    raw_df = filter_by_dates(raw_df, days)
    silver_df = filter_by_dates(silver_df, days)
    results_df = quality.build_rule_results(
        quality.profile_raw(raw_df), "raw", quality.RAW_RULES
    ).unionByName(
        quality.build_rule_results(
            quality.profile_silver(silver_df, raw_df), "silver", quality.SILVER_RULES
        )
    )
    combined_df = results_df.selectExpr("*", "0 AS age").unionByName(
        lake.quality_results.read(days).selectExpr("*", "1 AS age")
    )
    lake.quality_results.replace_slices(
        first_per_key(combined_df, ["run_date", "layer", "metric"], ["age"]), days
    )
