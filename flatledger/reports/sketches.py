"""Approximate reports built from mergeable, bounded-size sketches. None of them shuffles input rows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from flatledger.functions import money
from flatledger.functions.validity import is_valid_during, valid_index_range, date_array
from flatledger.operators.marts import DISTRICT_KEYS

PERCENTILES = (5, 25, 50, 75, 95)

# Percentile rank error is about 0.03% (one standard deviation).
_PERCENTILE_KLL_SIZE = 4_000
# Median rank error is about 0.14% (one standard deviation).
_KLL_SIZE = 800
# Distinct counts are exact up to 2^14 ids, with about 0.8% error above that.
_THETA_LOG_SIZE = 14
# Merge per-partition sketches in buckets first, so that no single task receives them all.
_MERGE_BUCKET_EXPR = "spark_partition_id() % 512 AS part"


def estimate_price_quantiles(
    history: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the current price per square metre, per okrug and citywide."""
    unit_prices = history.where("is_active AND area > 0").select(
        "okrug", money.price_per_sqm_double().alias("rate"), expr(_MERGE_BUCKET_EXPR)
    )
    sketches = unit_prices.groupBy("okrug", "part").agg(
        kll_sketch_agg_double("rate", _PERCENTILE_KLL_SIZE).alias("sketch")
    )
    merged = sketches.rollup("okrug").agg(
        expr("IF(grouping(okrug) = 1, 'all', 'okrug') AS level"),
        kll_merge_agg_double("sketch", _PERCENTILE_KLL_SIZE).alias("sketch"),
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    group_stats = merged.withColumns(
        {"total_flats": kll_sketch_get_n_double("sketch"), "estimates": estimates}
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "percentile", "price_per_meter"
    )
    return group_stats.select("*", exploded).select(
        "level", "okrug", "percentile", "total_flats", "price_per_meter"
    )


def estimate_district_medians(
    history: DataFrame, report_dates: Iterable[date]
) -> DataFrame:
    """Return the exact flat count and approximate median unit price per district and report date.

    The dates are covered by dyadic intervals: aligned blocks of 1, 2, 4, ... days. Each version is added
    to the sketches of the few blocks that cover its validity range, rather than to one sketch per day.
    Each date then merges the one block of each width that contains it.
    """
    dates = sorted(set(report_dates))
    block_exprs = []
    for width in (2**power for power in range(max(len(dates), 1).bit_length())):
        # Blocks of this width in [low, high) lie within the validity range. Only an unpaired block at either end
        # is not covered by a wider block.
        low = f"((start + {width - 1}) DIV {width})"
        high = f"(stop DIV {width})"
        block_exprs += [
            f"{width}, IF({low} < {high} AND {low} & 1 = 1, {low} * {width}, NULL)",
            f"{width}, IF({low} < {high} AND {high} & 1 = 1, ({high} - 1) * {width}, NULL)",
        ]
    sketches = (
        history.where(is_valid_during(dates))
        .where("area > 0 AND district IS NOT NULL")
        .withColumns({**valid_index_range(dates), "rate": money.price_per_sqm_double()})
        .selectExpr(
            *DISTRICT_KEYS,
            "rate",
            f"stack({len(block_exprs)}, {', '.join(block_exprs)}) AS (width, first_day)",
        )
        .where("first_day IS NOT NULL")
        .groupBy(*DISTRICT_KEYS, "width", "first_day")
        .agg(kll_sketch_agg_double("rate", _KLL_SIZE).alias("sketch"))
    )
    block_dates = F.slice(date_array(dates), expr("int(first_day) + 1"), "width")
    exploded = sketches.repartition(*DISTRICT_KEYS).withColumn(
        "report_date", explode(block_dates)
    )
    merged = exploded.groupBy("report_date", *DISTRICT_KEYS).agg(
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch")
    )
    return merged.selectExpr(
        "report_date",
        *DISTRICT_KEYS,
        "kll_sketch_get_n_double(sketch) AS total_flats",
        "kll_sketch_get_quantile_double(sketch, 0.5D) AS median_price_per_meter",
    )


def ad_sketches(raw: DataFrame) -> DataFrame:
    """Build a daily Theta sketch of ad ids. It keeps the smallest hashes, so duplicates and order don't affect it."""
    return raw.groupBy("snapshot_date").agg(
        count("*").alias("total_rows"),
        theta_sketch_agg("id", _THETA_LOG_SIZE).alias("ads"),
    )


def estimate_distinct_ads(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct ad counts using only the daily sketches."""
    # There is only one row per day, so an unpartitioned window is safe.
    date_window = Window.orderBy(unix_date("snapshot_date"))
    frame_starts = {
        "day_ads": 0,
        "week_ads": -6,
        "total_ads": Window.unboundedPreceding,
    }
    union = theta_union_agg("ads", _THETA_LOG_SIZE)
    estimates = [
        theta_sketch_estimate(union.over(date_window.rangeBetween(start, 0))).alias(
            name
        )
        for name, start in frame_starts.items()
    ]
    return sketches.select("snapshot_date", "total_rows", *estimates)


def find_frequent_addresses(raw: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find, in one pass, all addresses with a row share of at least `min_support`, and none below half of it."""
    top_k = round(2 / min_support)
    max_items_tracked = round(20 / min_support)
    addresses = raw.where("address != ''").selectExpr("address", _MERGE_BUCKET_EXPR)
    # Spark can't merge zero sketches. An empty placeholder address guarantees one and is not counted.
    addresses = addresses.union(raw.sparkSession.sql("SELECT '', 0"))
    sketches = addresses.groupBy("part").agg(
        expr(f"approx_top_k_accumulate(address, {max_items_tracked}) AS summary"),
        expr("count_if(address != '') AS part_rows"),
    )
    merged = sketches.selectExpr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {top_k}) AS top",
        "sum(part_rows) AS total_rows",
    )
    return (
        merged.selectExpr("inline(top) AS (address, approx_rows)", "total_rows")
        # The frequency error is below `min_support` / 5, so a midpoint threshold satisfies both guarantees.
        .where(f"address != '' AND approx_rows >= {0.75 * min_support}D * total_rows")
    )
