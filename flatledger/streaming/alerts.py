"""Streaming alerts for crawl data quality and price drops."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flatledger.functions import money
from flatledger.operators.keyed import filter_by_dates
from flatledger.operators.point_in_time import last_versions
from flatledger.operators.quality import COMPLETENESS_METRICS, RAW_RULES
from flatledger.plans.lake import Lake
from flatledger.streaming.arrivals import (
    get_days_after_watermark,
    process_available_batches,
    process_complete_days,
    is_batch_committed,
)

_LOG = logging.getLogger(__name__)
_WINDOW_KEYS = ["snapshot_date", "window_start"]
_MONITORED_COLUMNS = ("valid_prices", "valid_addresses")


def monitor_crawl(lake: Lake, raw: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Check each `parsed_at` window against the raw quality thresholds as rows arrive, and return the stored windows.

    Each batch appends counts per window and id to a table, from which the affected windows are recomputed.
    Distinct id counts therefore stay exact however late a row arrives, and unaffected windows are not recomputed.
    """
    counts_table = lake.crawl_tallies
    windows_table = lake.crawl_windows

    def update_window_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(counts_table, batch_id):
            return
        current = counts_table.version()
        new_folders = counts_table.write(_aggregate_crawl_counts(batch_df, window))
        next_version = current.followed_by(new_folders, batch=batch_id)
        window_starts = (
            counts_table.scan(new_folders.values(), counts_table.schema)
            .select("window_start")
            .distinct()
            .collect()
        )
        is_affected = col("window_start").isin(
            [expr(f"TIMESTAMP_NTZ '{start}'") for (start,) in window_starts]
        )
        metrics_df = windows_table.conform(
            _compute_window_rates(
                counts_table.read(new_folders, next_version).where(is_affected)
            )
        )
        # Commit the counts last, so a batch that fails before then is reprocessed in full on retry.
        windows_table.replace_slices(
            windows_table.read(new_folders).where(~is_affected).union(metrics_df),
            list(new_folders),
        )
        counts_table.publish(next_version)

    monitored_df = raw.select(
        "snapshot_date",
        "parsed_at",
        "id",
        *(COMPLETENESS_METRICS[name] for name in _MONITORED_COLUMNS),
    )
    process_available_batches(
        monitored_df, lake.checkpoint_path("crawl_monitor"), update_window_metrics
    )
    return windows_table.read()


def seed_last_prices(lake: Lake, history_df: DataFrame) -> None:
    """Initialize the price alert state with each flat's latest price in the history, unless already initialized."""
    if lake.last_prices.version().number == 0:
        lake.last_prices.replace(last_versions(history_df))


def alert_on_price_drops(lake: Lake, min_drop: int = money.MIN_DROP) -> None:
    """Append an alert for each new snapshot row priced significantly below the flat's last known price.

    Days that arrive out of order can no longer be compared. They are recorded for `get_late_alert_days`.
    """

    def detect_price_drops(snapshots_df: DataFrame, arrived_days: list[date]) -> None:
        state = lake.last_prices.version()
        new_days = get_days_after_watermark(lake.last_prices, arrived_days)
        seen_days = state.notes.get("seen", [])
        if late_days := [
            str(day)
            for day in arrived_days
            if day not in new_days and str(day) not in seen_days
        ]:
            _LOG.warning(
                "no price alerts for %s, which came after later days", late_days
            )
            seen_days = seen_days + late_days
            lake.last_prices.publish(
                state.followed_by(
                    {}, seen=seen_days, late=state.notes.get("late", []) + late_days
                )
            )
        if not new_days:
            return
        # The last known price has a null date, so it sorts first. Each day adds at most one row per flat.
        prices_df = filter_by_dates(snapshots_df, new_days).unionByName(
            lake.last_prices.read(), allowMissingColumns=True
        )
        if get_days_after_watermark(lake.price_drop_alerts, new_days):
            old_price = "lag(price) OVER (PARTITION BY flat_hash ORDER BY snapshot_date) AS old_price"
            drops_df = prices_df.selectExpr("*", old_price, "price AS new_price").where(
                money.is_price_drop(min_drop)
            )
            lake.price_drop_alerts.append(
                drops_df.withColumns(money.price_drop_columns()), through=new_days[-1]
            )
        latest_price = expr(
            f"max_by(price, coalesce(snapshot_date, DATE '{date.min}')) AS price"
        )
        lake.last_prices.replace(
            prices_df.groupBy("flat_hash").agg(latest_price),
            through=new_days[-1],
            seen=seen_days + new_days,
        )

    columns = ["flat_hash", "price", "link", "district"]
    process_complete_days(
        lake.snapshot_inbox,
        columns,
        lake.checkpoint_path("price_drops"),
        detect_price_drops,
    )


def get_late_alert_days(lake: Lake) -> list[date]:
    """Return the days that arrived too late to raise price alerts."""
    return sorted(
        map(date.fromisoformat, lake.last_prices.version().notes.get("late", []))
    )


def _aggregate_crawl_counts(raw: DataFrame, window: str) -> DataFrame:
    non_empty_counts = [
        expr(f"count_if({COMPLETENESS_METRICS[name]} != '') AS {name}")
        for name in _MONITORED_COLUMNS
    ]
    windowed_df = raw.withColumn("window_start", F.window("parsed_at", window).start)
    return windowed_df.groupBy(*_WINDOW_KEYS, "id").agg(
        expr("count(*) AS total_rows"), *non_empty_counts
    )


def _compute_window_rates(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy(*_WINDOW_KEYS).agg(
        expr("count(DISTINCT id) AS unique_ids"),
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("total_rows", *_MONITORED_COLUMNS)
        ),
    )
    rates = [
        f"{name} / total_rows AS {name}_rate"
        for name in ("unique_ids", *_MONITORED_COLUMNS)
    ]
    passes_rules = " AND ".join(
        rule.holds for rule in RAW_RULES if rule.severity == "fail"
    )
    return totals_df.selectExpr("*", *rates).withColumn(
        "alert", expr(f"NOT ({passes_rules})")
    )
