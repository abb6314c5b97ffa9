"""Data marts built from the price history.

Mean price per square metre is the mean of per-flat unit prices, not total price over total area.
Medians are exact. Means round half away from zero and medians round half to even.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lead, lit

from flatledger.functions import money
from flatledger.functions.validity import is_valid_during, valid_index_range, date_array
from flatledger.operators.keyed import broadcast_if_small, null_safe_join
from flatledger.operators.ordered_groups import lag_struct, build_timelines
from flatledger.operators.quantiles import (
    MIDDLE,
    aggregate_with_middle_rows,
    middle_rows_from_bins,
    value_bin,
    wanted_bins,
)
from flatledger.runtime import materialize

DISTRICT_KEYS = ["okrug", "district"]
# A station needs more flats than this for its statistics to be meaningful.
MIN_STATION_FLATS = 20

_UNIT_PRICE_INPUTS = ["price", "area"]
_UNIT_PRICE_COLUMNS = ["avg_price_per_meter", "median_price_per_meter"]
_AVG_PRICE_EXPR = (
    "bigint(round(sum(CAST(price AS DECIMAL(19, 0))) / count(*))) AS avg_price"
)


def district_current(history: DataFrame) -> DataFrame:
    """Aggregate active listing counts and prices by okrug and district."""
    measures = [_AVG_PRICE_EXPR, "min(price) AS min_price", "max(price) AS max_price"]
    district_stats = _aggregate_price_stats(
        history.where("is_active"), DISTRICT_KEYS, measures
    )
    return district_stats.select(
        *DISTRICT_KEYS,
        "total_flats",
        "avg_price",
        *_UNIT_PRICE_COLUMNS,
        "min_price",
        "max_price",
    )


def build_metro_current(
    history: DataFrame, min_flats: int = MIN_STATION_FLATS
) -> DataFrame:
    """Aggregate prices and mean walking time by metro station.

    Only includes stations with more than `min_flats` active listings, at least one within walking distance.
    """
    walking_minutes_expr = (
        "CAST(IF(metro_type = 'walk', metro_min, NULL) AS DECIMAL(10, 0))"
    )
    avg_walking_expr = f"CAST(round(try_divide(sum({walking_minutes_expr}), count({walking_minutes_expr})), 2) AS DECIMAL(12, 2)) AS avg_walking_min"
    metro_listings = history.where("is_active AND metro_name IS NOT NULL")
    return (
        _aggregate_price_stats(
            metro_listings, ["metro_name"], [_AVG_PRICE_EXPR, avg_walking_expr]
        )
        .where(f"total_flats > {min_flats:d} AND avg_walking_min IS NOT NULL")
        .select(
            "metro_name",
            "total_flats",
            "avg_price",
            *_UNIT_PRICE_COLUMNS,
            "avg_walking_min",
        )
    )


def price_drops(history: DataFrame, min_drop: int = money.MIN_DROP) -> DataFrame:
    """Return active listings whose price dropped by more than `min_drop` from the previous version."""
    # Only the price is needed from closed versions, so keep their text columns out of the shuffle.
    versions = build_timelines(
        history,
        "price",
        "IF(is_active, struct(link, district, area, rooms_count), NULL) AS offer",
    )
    drop_metrics = money.price_drop_columns()
    return (
        versions.scan(before=lag_struct("price"))
        .rows()
        .where("offer IS NOT NULL")
        .selectExpr(
            "flat_hash", "offer.*", "before.price AS old_price", "price AS new_price"
        )
        .where(money.is_price_drop(min_drop))
        .withColumns(
            {name: drop_metrics[name] for name in ("drop_percent", "drop_abs")}
        )
    )


def district_history(history: DataFrame, report_dates: Iterable[date]) -> DataFrame:
    """Aggregate listing counts and prices by district as of each report date.

    Versions with a null district are excluded because district is part of the mart's key.
    """
    dates = sorted(set(report_dates))
    effective_versions = history.where("district IS NOT NULL").where(
        is_valid_during(dates)
    )
    daily_stats = (
        _sweep_daily_price_stats(effective_versions, dates)
        if len(dates) > 1
        else _aggregate_price_stats(effective_versions, DISTRICT_KEYS).withColumn(
            "day", lit(0)
        )
    )
    return daily_stats.select(
        get(date_array(dates), "day").alias("report_date"),
        *DISTRICT_KEYS,
        "total_flats",
        *_UNIT_PRICE_COLUMNS,
    )


def _aggregate_price_stats(
    versions: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    with_unit_prices = versions.withColumns(
        {
            "value": money.price_per_sqm_nearest_double(),
            "decimal_rate": money.price_per_sqm_decimal(),
        }
    )
    agg_exprs = [
        "count(*) AS total_flats",
        "count(value) AS rated_flats",
        "sum(decimal_rate) AS rate_sum",
        *measures,
    ]
    return _with_rounded_unit_prices(
        aggregate_with_middle_rows(
            with_unit_prices, keys, [*map(expr, agg_exprs)], _UNIT_PRICE_INPUTS
        )
    )


def _with_rounded_unit_prices(stats: DataFrame) -> DataFrame:
    mean = money.rounded_mean_price_per_sqm(col("rate_sum"), col("rated_flats"))
    return stats.withColumns(
        dict(
            zip(
                _UNIT_PRICE_COLUMNS,
                (mean, money.rounded_median_price_per_sqm()),
                strict=True,
            )
        )
    )


def _sweep_daily_price_stats(versions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute price statistics per district and `day` (an index into `dates`) without exploding versions by day.

    Each version is added to its district's unit price histogram on its first day and subtracted after
    its last. Running sums of these deltas give each day's totals and histogram, which identifies the
    median bin. Only the few versions in that bin are then joined to the day.
    """
    unit_price_exprs = {
        "value": money.price_per_sqm_nearest_double(),
        "decimal_rate": money.price_per_sqm_decimal(),
    }
    intervals = versions.withColumns(
        valid_index_range(dates) | unit_price_exprs
    ).withColumn("bin", value_bin("value"))
    deltas = materialize(
        intervals.selectExpr(
            *DISTRICT_KEYS,
            "bin",
            "stack(2, start, 1, decimal_rate, stop, -1, -decimal_rate) AS (day, flats, rate)",
        )
        .groupBy(*DISTRICT_KEYS, "bin", "day")
        .agg(
            expr("sum(flats) AS total_flats"),
            expr("sum(IF(rate IS NULL, 0, flats)) AS weight"),
            expr("sum(rate) AS rate_sum"),
        )
    )
    measures = ["total_flats", "weight", "rate_sum"]
    district_deltas = deltas.groupBy(*DISTRICT_KEYS, "day").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    daily_totals = _accumulate_daily_deltas(
        district_deltas, DISTRICT_KEYS, measures
    ).withColumnRenamed("weight", "rated_flats")

    district_day_keys = [*DISTRICT_KEYS, "day"]
    histograms = _accumulate_daily_deltas(deltas, [*DISTRICT_KEYS, "bin"], ["weight"])
    median_bins = broadcast_if_small(
        materialize(wanted_bins(histograms, district_day_keys, MIDDLE))
    )
    candidates = null_safe_join(intervals, median_bins, [*DISTRICT_KEYS, "bin"]).where(
        "start <= day AND day < stop"
    )
    median_rows = middle_rows_from_bins(
        candidates, district_day_keys, _UNIT_PRICE_INPUTS
    )
    return _with_rounded_unit_prices(
        daily_totals.join(median_rows, district_day_keys, "left")
    )


def _accumulate_daily_deltas(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Convert sparse deltas to forward-filled daily running totals, keeping days where the first measure is positive."""
    window = Window.partitionBy(*keys).orderBy("day")
    running_totals = deltas.select(
        *keys,
        "day",
        lead("day").over(window).alias("until"),
        *(F.sum(name).over(window).alias(name) for name in measures),
    )
    return running_totals.where(f"{measures[0]} > 0").selectExpr(
        *keys, "explode(sequence(day, until - 1)) AS day", *measures
    )
