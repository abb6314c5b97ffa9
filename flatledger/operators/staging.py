"""Warehouse validation rules for silver rows, and a shrinkage check that detects partial crawls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatledger import schemas

MAX_SHRINK_PERCENT = 25

# Violation predicate per rule. Rules are named after the column they check; nulls never count as violations.
VIOLATION_CONDITIONS = {
    "okrug": f"okrug NOT IN {schemas.OKRUGS}",
    "metro_type": f"metro_type NOT IN {schemas.METRO_TYPES}",
    **{
        column: f"length({column}) > {limit}"
        for column, limit in schemas.MAX_LENGTHS.items()
    },
    "price": "price <= 0",
    "floor": "floor > total_floors",
}
_ANY_VIOLATION = f"coalesce({' OR '.join(VIOLATION_CONDITIONS.values())}, false)"


def select_valid_rows(silver: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, with the stage table's columns and `snapshot_date`."""
    return silver.where(f"NOT {_ANY_VIOLATION}").selectExpr(
        "snapshot_date", *schemas.STAGE.names
    )


def find_violations(silver: DataFrame) -> DataFrame:
    """Return each invalid row once per violated `rule`, with the `bad_value` cast to a string."""
    violation_exprs = ", ".join(
        f"CASE WHEN {condition} THEN struct('{rule}' AS rule, string({rule}) AS bad_value) END"
        for rule, condition in VIOLATION_CONDITIONS.items()
    )
    return silver.where(_ANY_VIOLATION).selectExpr(
        "*", f"inline(array_compact(array({violation_exprs})))"
    )


def check_shrinkage(
    silver: DataFrame, history: DataFrame, max_percent: float = MAX_SHRINK_PERCENT
) -> DataFrame:
    """Compare each snapshot's flats with the previous snapshot's, using the active history as the initial baseline.

    A merge closes every flat missing from a snapshot, so a day that shrank by more than `max_percent`
    is flagged as `blocked`.
    """
    baseline = (
        history.where("is_active")
        .selectExpr("flat_hash", "date(NULL) AS snapshot_date")
        .distinct()
    )
    observations = silver.select("flat_hash", "snapshot_date").unionByName(baseline)
    # Each flat has one row per day. The struct distinguishes a baseline row (null date) from no previous row.
    previous_observation = expr(
        "lag(struct(snapshot_date)) OVER (PARTITION BY flat_hash ORDER BY snapshot_date)"
    )
    daily_counts = (
        observations.withColumn("seen_before", previous_observation)
        .groupBy("snapshot_date", "seen_before")
        .count()
        .groupBy("snapshot_date")
        .agg(
            expr("sum(count) AS flats"),
            expr("max(struct(seen_before, count)) AS nearest"),
        )
    )
    # Only one row per day remains, so an unpartitioned window is safe.
    date_window = "OVER (ORDER BY snapshot_date)"
    compared = daily_counts.selectExpr(
        "snapshot_date",
        "flats",
        f"lag(flats, 1, 0) {date_window} AS previous_flats",
        f"IF(nearest.seen_before = lag(struct(snapshot_date)) {date_window}, nearest.count, 0) AS stayed",
        f"datediff(snapshot_date, lag(snapshot_date) {date_window}) - 1 AS skipped_dates",
    )
    return compared.where("snapshot_date IS NOT NULL").selectExpr(
        "snapshot_date",
        "flats",
        "previous_flats",
        "previous_flats - stayed AS lost",
        "flats - stayed AS gained",
        "try_divide(100 * (previous_flats - flats), previous_flats) AS shrink_percent",
        f"coalesce(shrink_percent > {float(max_percent)}D, false) AS blocked",
        "skipped_dates",
    )
