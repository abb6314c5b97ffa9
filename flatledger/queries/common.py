"""Shared query helpers for creating temporary lakes and selecting snapshot dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flatledger.plans.lake import Lake
from flatledger.runtime import new_scratch_path
from flatledger.sources.tables import read_table

# Default date range for the time-series reports.
FIRST_REPORT_DATE = date(2025, 8, 18)
LAST_REPORT_DATE = date(2025, 12, 16)


def create_temp_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark))


def create_lake_with_history(spark: SparkSession, sf_dir: str) -> Lake:
    """Create a temporary lake and seed its price history from the `history_flats` table in `sf_dir`."""
    lake = create_temp_lake(spark)
    lake.history.seed(read_table(spark, sf_dir, "history_flats"))
    return lake


def first_day(df: DataFrame, column: str = "snapshot_date") -> date:
    """Return the earliest date in `column`, or today as an arbitrary fallback if `df` is empty."""
    return df.selectExpr(f"date(min({column}))").first()[0] or date.today()


def last_day(df: DataFrame, column: str = "snapshot_date") -> date:
    """Return the latest date in `column`, or today as an arbitrary fallback if `df` is empty."""
    return df.selectExpr(f"date(max({column}))").first()[0] or date.today()


def get_earliest_snapshot(df: DataFrame) -> DataFrame:
    return df.where(df.snapshot_date == first_day(df))


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    return df.where(df.snapshot_date == last_day(df))
