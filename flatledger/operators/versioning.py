"""SCD Type 2 price history: one version per interval in which a flat was listed at the same price.

A version is closed by the first snapshot that shows a different price, at that row's timestamp, or by
the first that lacks the flat, at the snapshot's latest timestamp. Any number of snapshots can be
merged in one pass, with the same result as merging them sequentially.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count_distinct,
    expr,
    isnull,
    lit,
    shiftright,
)

from flatledger import schemas
from flatledger.functions.validity import open_end
from flatledger.operators.keyed import null_safe_join, find_skewed_keys
from flatledger.operators.quality import QualityError
from flatledger.runtime import create_small_df

# Default columns for change detection. A change in any of them opens a new version.
TRACKED_COLUMNS = ("price",)

# Columns recording which snapshots opened and closed a version, and the close reason ('missing' or 'changed').
MERGE_METADATA_COLUMNS = {
    "opened_on": schemas.DATE,
    "closed_on": schemas.DATE,
    "closed_as": schemas.STRING,
}

# New ids are generated from one independent sequence per bucket, to avoid numbering all rows in a single task.
_NUM_ID_BUCKETS = 16_384
_ID_BUCKET_EXPR = f"pmod(xxhash64(flat_hash), {_NUM_ID_BUCKETS})"
MAX_ID = 2**63 - 1


class Snapshot(NamedTuple):
    """A day to merge, with its row count and latest observation timestamp."""

    day: date
    rows: int
    last_seen: datetime


@dataclass(frozen=True)
class MergeReport:
    """Merge metrics for one day. It passes if the resulting active version count equals the nonzero stage row count."""

    total_in_stage: int
    closed_missing: int
    closed_changed: int
    inserted: int
    active_after_merge: int
    total_in_history: int
    passed: bool


def build_snapshot_calendar(snapshots: DataFrame) -> list[Snapshot]:
    """Summarize each non-empty day in date order. Raise on duplicate flats, which would corrupt the history."""
    daily_stats = snapshots.groupBy("snapshot_date").agg(
        F.count("*"), count_distinct("flat_hash"), F.max("parsed_at")
    )
    calendar = []
    for day, row_count, flat_count, last_seen in sorted(daily_stats.collect()):
        if flat_count != row_count:
            raise QualityError(
                f"the snapshot of {day} has {row_count} rows for {flat_count} flats"
            )
        calendar.append(Snapshot(day, row_count, last_seen))
    return calendar


def build_versions(
    snapshots: DataFrame,
    calendar: Sequence[Snapshot],
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build a history from only the snapshots in `calendar`, which must have one row per flat and day.

    Each version takes its attributes from the row that opened it. `cause` is 'new', 'returned' or the names
    of the `tracked` columns that changed.
    """
    return _with_validity(_open_versions(snapshots, calendar, tracked))


def merge_snapshots(
    active: DataFrame,
    stage: DataFrame,
    calendar: Sequence[Snapshot],
    last_id: int = 0,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Merge the calendar's days of `stage`, returning the `active` versions, closed or not, plus all new versions.

    Closed history is not read, so the cost scales with the number of listings rather than the history's length.
    A version whose `tracked` columns are unchanged is left untouched, even if other columns changed. New ids are
    greater than `last_id`; see `find_free_id_range`.
    """
    if not calendar:
        return active.withColumns(
            {
                name: lit(None).cast(dtype)
                for name, dtype in MERGE_METADATA_COLUMNS.items()
            }
        )
    first_day = f"DATE '{calendar[0].day}'"
    values = f"struct({', '.join(tracked)})"
    observation_expr = f"IF(opened_on = {first_day}, struct({values} AS tracked, effective_from, ending), NULL) AS seen"
    observed = _open_versions(stage, calendar, tracked).selectExpr(
        "*", observation_expr
    )
    compare = (
        _compare_in_groups
        if find_skewed_keys(active, ["flat_hash"]).isEmpty()
        else _compare_by_joins
    )

    # An active version that matches the first snapshot ends when the observed version does.
    end_expr = f"""CASE WHEN opened_on IS NOT NULL THEN ending
                      WHEN seen IS NULL THEN {_version_end_expr(f"TIMESTAMP_NTZ '{calendar[0].last_seen}'", first_day, "missing")}
                      WHEN seen.tracked != {values} THEN {_version_end_expr("seen.effective_from", first_day, "changed")}
                      ELSE seen.ending END"""
    merged = compare(active, observed, values).withColumns(
        {
            "ending": expr(end_expr),
            "id": expr(
                f"coalesce(id, {last_id:d}L + 1 + {_ID_BUCKET_EXPR} + (turn - 1) * {_NUM_ID_BUCKETS})"
            ),
        }
    )
    return _with_validity(merged).selectExpr(
        *schemas.HISTORY.names, *MERGE_METADATA_COLUMNS
    )


def find_free_id_range(
    history: DataFrame, max_used_id: int | None = None
) -> tuple[int, int]:
    """Return a large range of unused ids as (exclusive lower bound, inclusive upper bound).

    The range starts at the highest id, unless that leaves little room. Then it is the widest gap between
    used ids, grouped into 65,536 blocks. `max_used_id` is read from `history` if not provided.
    """
    if max_used_id is None:
        (max_used_id,) = history.selectExpr("coalesce(max(id), 0)").first()
    if max_used_id < MAX_ID // 2:
        return max_used_id, MAX_ID
    block_bounds = history.groupBy(shiftright("id", 48)).agg(F.min("id"), F.max("id"))
    _, min_ids, max_ids = zip(*sorted(block_bounds.collect()), strict=True)
    gaps = zip(
        [-MAX_ID, *max_ids], [*(min_id - 1 for min_id in min_ids), MAX_ID], strict=True
    )
    return max(gaps, key=lambda gap: gap[1] - gap[0])


def reconcile(
    merged: DataFrame, stage_counts: Mapping[date, int], previously_closed: int = 0
) -> dict[date, MergeReport]:
    """Count the versions closed and opened each day, and check the active count against the stage row count.

    `merged` comes from `merge_snapshots`; `previously_closed` is the number of versions closed before that merge.
    """
    events = merged.selectExpr(
        "stack(2, opened_on, 'opened', closed_on, closed_as) AS (day, event)"
    )
    counts = Counter(
        {
            (day, event): count
            for day, event, count in events.groupBy("day", "event").count().collect()
        }
    )
    # Versions that were active before the merge have a null `opened_on`.
    active_count = counts[None, "opened"]
    total_count = active_count + previously_closed
    reports = {}
    for day, staged in sorted(stage_counts.items()):
        missing, changed, opened = (
            counts[day, event] for event in ("missing", "changed", "opened")
        )
        active_count += opened - missing - changed
        total_count += opened
        reports[day] = MergeReport(
            staged,
            missing,
            changed,
            opened,
            active_count,
            total_count,
            passed=0 < staged == active_count,
        )
    return reports


def compute_change_set(history: DataFrame, stage: DataFrame) -> DataFrame:
    """Preview merging one day's `stage`: return the flats that are 'removed', 'repriced', 'returned' or 'new'."""
    listings = stage.selectExpr("flat_hash", "price AS new_price", "parsed_at")
    last_seen = stage.select(F.max("parsed_at")).scalar()
    removed_or_repriced = (
        history.where("is_active")
        .join(listings, "flat_hash", "left")
        .where("NOT new_price <=> price")
        .withColumn("changed_at", coalesce("parsed_at", last_seen))
        .where("changed_at IS NOT NULL")
        .selectExpr(
            "flat_hash",
            "IF(new_price IS NULL, 'removed', 'repriced') AS change_type",
            "id AS version_id",
            "price AS old_price",
            "new_price",
            "changed_at",
        )
    )
    known_flats = history.groupBy("flat_hash").agg(
        expr("bool_or(is_active) AS on_offer")
    )
    new_or_returned = (
        listings.join(known_flats, "flat_hash", "left")
        .where("on_offer IS NOT TRUE")
        .selectExpr(
            "flat_hash",
            "IF(on_offer IS NULL, 'new', 'returned') AS change_type",
            "new_price",
            "parsed_at AS changed_at",
        )
    )
    return removed_or_repriced.unionByName(new_or_returned, allowMissingColumns=True)


def _compare_in_groups(
    active: DataFrame, observed: DataFrame, values: str
) -> DataFrame:
    """Return active versions with their first-day observation (`seen`), plus observed versions that don't extend one.

    New versions get a sequence number (`turn`) within their id bucket (`lane`). Each flat maps to
    one bucket, so a single shuffle serves all the windows.
    """
    flat_window = "OVER (PARTITION BY lane, flat_hash)"
    return (
        active.unionByName(observed.drop("id"), allowMissingColumns=True)
        .withColumn("lane", expr(_ID_BUCKET_EXPR))
        .repartition("lane")
        .sortWithinPartitions("lane", "flat_hash", "opened_on")
        .withColumns(
            {
                "is_first": expr("seen IS NOT NULL"),
                "seen": expr(f"first(seen, true) {flat_window}"),
            }
        )
        .withColumn(
            "confirmed",
            expr(
                f"bool_or(opened_on IS NULL AND seen.tracked <=> {values}) {flat_window}"
            ),
        )
        .where("NOT (is_first AND confirmed)")
        .withColumn(
            "turn",
            expr(
                "count(opened_on) OVER (PARTITION BY lane ORDER BY flat_hash, opened_on)"
            ),
        )
    )


def _compare_by_joins(active: DataFrame, observed: DataFrame, values: str) -> DataFrame:
    """Compare like `_compare_in_groups`, but with joins, whose skewed partitions adaptive query execution can split.

    Used when a flat has too many active versions for one task.
    """
    existing_versions = null_safe_join(
        active,
        observed.where("seen IS NOT NULL").select("flat_hash", "seen"),
        ["flat_hash"],
        "left",
    )
    active_keys = active.selectExpr("flat_hash", f"{values} AS shown").distinct()
    new_versions = null_safe_join(
        observed.selectExpr("*", "seen.tracked AS shown"),
        active_keys,
        active_keys.columns,
        "left_anti",
    )
    row_number_expr = f"bigint(row_number() OVER (PARTITION BY {_ID_BUCKET_EXPR} ORDER BY flat_hash, opened_on)) AS turn"
    return existing_versions.unionByName(
        new_versions.drop("id").selectExpr("*", row_number_expr),
        allowMissingColumns=True,
    )


def _open_versions(
    snapshots: DataFrame, calendar: Sequence[Snapshot], tracked: Sequence[str]
) -> DataFrame:
    """Return the rows that open a version, each with an `ending` struct that is null while the version is active."""
    if len(calendar) == 1:
        null_end_expr = f"IF(false, {_version_end_expr('parsed_at', 'snapshot_date', '')}, NULL) AS ending"
        version_starts = snapshots.where(
            f"snapshot_date = DATE '{calendar[0].day}'"
        ).selectExpr("*", "'new' AS cause", null_end_expr)
    else:
        version_starts = _detect_version_boundaries(snapshots, calendar, tracked)
    renamed = version_starts.withColumnsRenamed(
        {"snapshot_date": "opened_on", "parsed_at": "effective_from"}
    )
    return renamed.withColumn("effective_to", open_end())


def _detect_version_boundaries(
    snapshots: DataFrame, calendar: Sequence[Snapshot], tracked: Sequence[str]
) -> DataFrame:
    """Compare each row with the flat's previous and next rows. Window partitions hold at most one row per snapshot."""
    next_snapshots = [
        (snapshot.day, snapshot.last_seen) for snapshot in calendar[1:]
    ] + [(None, None)]
    calendar_df = create_small_df(
        snapshots.sparkSession,
        [
            (snapshot.day, index, *next_snapshots[index])
            for index, snapshot in enumerate(calendar)
        ],
        schemas.schema(
            snapshot_date=schemas.DATE,
            day_no=schemas.INT,
            next_day=schemas.DATE,
            next_end=schemas.TIME,
        ),
    )
    flat_window = "OVER (PARTITION BY flat_hash ORDER BY snapshot_date)"
    values = f"struct({', '.join(tracked)})"
    observation_expr = f"struct(day_no, parsed_at, {values} AS tracked)"
    changed_column_exprs = ", ".join(
        f"IF(before.tracked.{name} <=> {name}, NULL, '{name}')" for name in tracked
    )
    with_boundaries = (
        snapshots.join(broadcast(calendar_df), "snapshot_date")
        .selectExpr(
            "*",
            f"lag({observation_expr}) {flat_window} AS before",
            f"lead({observation_expr}) {flat_window} AS after",
        )
        .selectExpr(
            *snapshots.columns,
            f"""CASE WHEN before IS NULL THEN 'new'
                     WHEN before.day_no < day_no - 1 THEN 'returned'
                     WHEN before.tracked != {values} THEN concat_ws(',', {changed_column_exprs}) END AS cause""",
            f"""CASE WHEN next_day IS NULL THEN NULL
                     WHEN NOT after.day_no <=> day_no + 1 THEN {_version_end_expr("next_end", "next_day", "missing")}
                     WHEN after.tracked != {values} THEN {_version_end_expr("after.parsed_at", "next_day", "changed")}
                END AS ending""",
        )
    )
    # After dropping non-boundary rows, a version's `ending` is on either its first row or the next one.
    return (
        with_boundaries.where("cause IS NOT NULL OR ending IS NOT NULL")
        .withColumn("ending", expr(f"coalesce(ending, lead(ending) {flat_window})"))
        .where("cause IS NOT NULL")
    )


def _version_end_expr(time_expr: str, day_expr: str, reason: str) -> str:
    return f"named_struct('time', {time_expr}, 'day', {day_expr}, 'reason', '{reason}')"


def _with_validity(versions: DataFrame) -> DataFrame:
    validity_columns = {
        "effective_to": coalesce("ending.time", "effective_to"),
        "is_active": isnull("ending"),
        "closed_on": expr("ending.day"),
        "closed_as": expr("ending.reason"),
    }
    return versions.withColumns(validity_columns).drop("ending")
