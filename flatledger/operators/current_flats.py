"""Maintain a current-state table with one row for every flat ever observed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_STATE_STRUCT = "struct(link, price, area, district, metro_name)"


def seed_from_history(history: DataFrame) -> DataFrame:
    """Initialize each flat from its latest version. Flats stay unlisted until they appear in a snapshot."""
    flats = history.groupBy("flat_hash").agg(
        expr(f"max_by({_STATE_STRUCT}, struct(effective_from, id)) AS state"),
        expr("min(effective_from) AS first_seen"),
    )
    return flats.selectExpr(
        "flat_hash",
        "state.*",
        "first_seen",
        "0L AS snapshots",
        "date(NULL) AS last_snapshot",
        "false AS listed",
    )


def upsert(flats: DataFrame, snapshots: DataFrame, latest_date: date) -> DataFrame:
    """Upsert unprocessed snapshots into `flats`, in any order. Flats seen on `latest_date` are marked as listed."""
    existing = flats.selectExpr(
        "flat_hash",
        f"{_STATE_STRUCT} AS state",
        "first_seen",
        "snapshots",
        "last_snapshot",
    )
    updates = snapshots.selectExpr(
        "flat_hash",
        f"{_STATE_STRUCT} AS state",
        "parsed_at AS first_seen",
        "1L AS snapshots",
        "snapshot_date AS last_snapshot",
    )
    merged = (
        existing.unionByName(updates)
        .groupBy("flat_hash")
        .agg(
            expr("max_by(state, struct(last_snapshot)) AS state"),
            expr("min(first_seen) AS first_seen"),
            expr("sum(snapshots) AS snapshots"),
            expr("max(last_snapshot) AS last_snapshot"),
        )
    )
    listed_expr = f"last_snapshot <=> DATE '{latest_date}' AS listed"
    return merged.selectExpr(
        "flat_hash", "state.*", "first_seen", "snapshots", "last_snapshot", listed_expr
    )
