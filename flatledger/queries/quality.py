"""Queries that report on the data quality gates between layers."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import cleaning, quality, staging
from flatledger.operators.keyed import collect_distinct_dates
from flatledger.plans import silver_layer
from flatledger.queries.common import create_temp_lake
from flatledger.runtime import materialize
from flatledger.sources.tables import read_table


def raw_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw snapshot and report whether it can proceed to cleaning."""
    return quality.apply_gate(
        quality.profile_raw(read_table(spark, sf_dir, "raw_listings")),
        quality.RAW_RULES,
    )


def silver_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each cleaned snapshot against its raw input and report whether it can be merged."""
    raw_df = read_table(spark, sf_dir, "raw_listings")
    return quality.apply_gate(
        quality.profile_silver(cleaning.clean_for_quality_check(raw_df), raw_df),
        quality.SILVER_RULES,
    )


def quality_results_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log raw and silver gate metrics for all dates, simulate a rerun of the latest date and return the stored log."""
    lake = create_temp_lake(spark)
    raw_df = read_table(spark, sf_dir, "raw_listings")
    silver_df = materialize(cleaning.clean_for_quality_check(raw_df))
    snapshot_dates = collect_distinct_dates(raw_df)
    silver_layer.log_quality(lake, snapshot_dates, raw_df, silver_df)
    silver_layer.log_quality(lake, snapshot_dates[-1:], raw_df, silver_df)
    return lake.quality_results.read()


def stage_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all violations of the warehouse's enum, length and check constraints in the pending snapshots."""
    violations_df = staging.find_violations(read_table(spark, sf_dir, "silver_flats"))
    return violations_df.select("snapshot_date", "flat_hash", "rule", "bad_value")


def snapshot_shrink_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each snapshot's row count with the previous one and flag drops that suggest a partial crawl."""
    return staging.check_shrinkage(
        read_table(spark, sf_dir, "silver_flats"),
        read_table(spark, sf_dir, "history_flats"),
    )
