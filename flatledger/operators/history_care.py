"""Price history maintenance: audit, rollback, compaction and diffing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from flatledger import schemas
from flatledger.functions.validity import end_of_day, open_end
from flatledger.operators.ordered_groups import (
    OrderedGroups,
    group_sum,
    max_before,
    lag_struct,
    sum_before,
    build_timelines,
)

# A flat can be missing from crawls for this many days and still count as on the market.
MAX_GAP_DAYS = 2

VIOLATION_CONDITIONS = {
    "several_active": "is_active AND active_versions > 1",
    "flag_mismatch": f"is_active != (effective_to = TIMESTAMP_NTZ '{schemas.OPEN_END_TIMESTAMP}')",
    "inverted": "effective_to < effective_from",
    "same_day": "date(effective_to) = date(effective_from)",
    "overlap": "effective_from < covered_until",
    "bad_price": "price <= 0",
    "bad_area": "area <= 0",
    "floor_above_top": "floor > total_floors",
    "no_district": "district IS NULL",
}
UNTRACKED_COLUMNS = (
    "link",
    "title",
    "area",
    "address",
    "district",
    "metro_name",
    "metro_min",
    "metro_type",
)


def audit_history(history: DataFrame) -> DataFrame:
    """Return one row per version and violated invariant. The result is empty for a valid history."""
    audited_columns = [
        "effective_to",
        "is_active",
        "price",
        "area",
        "floor",
        "total_floors",
        "district",
    ]
    versions = build_timelines(history, *audited_columns).scan(
        active_versions=group_sum("int(is_active)"),
        covered_until=max_before("effective_to"),
    )
    violation_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in VIOLATION_CONDITIONS.items()
    )
    invalid_versions = versions.rows().where(
        " OR ".join(f"({condition})" for condition in VIOLATION_CONDITIONS.values())
    )
    return invalid_versions.selectExpr(
        "id", "flat_hash", f"explode(array_compact(array({violation_exprs}))) AS rule"
    )


def roll_back_history(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the history as of the end of `cutoff_date`. `reopened` flags versions that become active again."""
    open_at_cutoff = col("effective_to") > end_of_day(cutoff_date)
    return history.where(col("effective_from") <= end_of_day(cutoff_date)).withColumns(
        {
            "effective_to": when(open_at_cutoff, open_end()).otherwise(
                col("effective_to")
            ),
            "is_active": open_at_cutoff | col("is_active"),
            "reopened": open_at_cutoff & ~col("is_active"),
        }
    )


def within_gap_condition(max_gap_days: int) -> str:
    """Build a SQL predicate: the version starts at most `max_gap_days` after the previous one (`before`) ends."""
    return (
        f"datediff(date(effective_from), date(before.effective_to)) <= {max_gap_days:d}"
    )


def group_version_runs(versions: OrderedGroups, same_run_condition: str) -> DataFrame:
    """Group each flat's versions into runs, with `run_no`, a `versions` count, and `first` and `last` structs.

    `same_run_condition` is a SQL predicate on a version and the previous one (`before`).
    """
    columns = [name for name in versions.whole.columns if name != "flat_hash"]
    numbered = (
        versions.scan(before=lag_struct("price", "effective_to"))
        .with_column("starts", expr(f"IF({same_run_condition}, 0, 1)"))
        .scan(earlier_runs=sum_before("starts"))
        .rows()
        .selectExpr(
            "flat_hash",
            "int(earlier_runs + starts) AS run_no",
            f"struct({', '.join(columns)}) AS version",
        )
    )
    # The sort columns come first in a timeline, so the minimum struct is the earliest version.
    return numbered.groupBy("flat_hash", "run_no").agg(
        expr("count(*) AS versions"),
        expr("min(version) AS first"),
        expr("max(version) AS last"),
    )


def compact_history(history: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge consecutive same-price versions that were split only because crawls briefly missed the flat."""
    versions = build_timelines(history, "link", "price", "effective_to", "is_active")
    return group_version_runs(
        versions, f"price = before.price AND {within_gap_condition(max_gap_days)}"
    ).select(
        "first.id",
        "flat_hash",
        "first.link",
        "first.price",
        "first.effective_from",
        "last.effective_to",
        "last.is_active",
        "versions",
    )


def diff_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the versions to 'remove' from and 'add' to `before` to produce `after`, ignoring ids."""
    version_columns = [
        "flat_hash",
        "link",
        "price",
        "effective_from",
        "effective_to",
        "is_active",
    ]
    deltas = after.selectExpr(*version_columns, "1 AS vote").unionByName(
        before.selectExpr(*version_columns, "-1 AS vote")
    )
    net_counts = deltas.groupBy(*version_columns).agg(expr("int(sum(vote)) AS surplus"))
    return net_counts.selectExpr(
        "explode(array_repeat(IF(surplus > 0, 'add', 'remove'), abs(surplus))) AS action",
        *version_columns,
    )


def find_untracked_changes(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return changes that merging `snapshot` would miss because the price is unchanged, per version and column."""
    incoming = snapshot.selectExpr(
        "flat_hash", "price", f"struct({', '.join(UNTRACKED_COLUMNS)}) AS seen"
    )
    comparison_structs = ", ".join(
        f"struct('{name}' AS column_name, string({name}) AS stored_value, string(seen.{name}) AS seen_value)"
        for name in UNTRACKED_COLUMNS
    )
    return (
        history.where("is_active")
        .join(incoming, ["flat_hash", "price"])
        .selectExpr(
            "id AS version_id", "flat_hash", f"inline(array({comparison_structs}))"
        )
        .where("NOT stored_value <=> seen_value")
    )
