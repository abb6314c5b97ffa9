"""Exact and approximate market report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flatledger.functions.validity import dates_between
from flatledger.operators import marts
from flatledger.operators.keyed import collect_distinct_dates
from flatledger.plans import raw_layer
from flatledger.queries.common import (
    FIRST_REPORT_DATE,
    LAST_REPORT_DATE,
    get_latest_snapshot,
    create_temp_lake,
)
from flatledger.reports import identity, lifecycle, market, pricing, sketches
from flatledger.reports.stored_queries import run_stored_query
from flatledger.sources.tables import read_table

# Default parameters for `parameterised_flat_search`.
SAVED_SEARCH = {
    "first_day": date(2025, 12, 18),
    "last_day": date(2025, 12, 21),
    "okrugs": ["ЗАО", "ЦАО"],
    "min_rooms": 1,
    "max_rooms": 2,
    "max_price": 40_000_000,
    "max_walk_minutes": 15,
}


def market_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate current supply and prices citywide and by okrug, district and room count."""
    return market.overview(read_table(spark, sf_dir, "history_flats"))


def daily_market_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, relisted, repriced and delisted flats per date and okrug."""
    return market.daily_flow(read_table(spark, sf_dir, "history_flats"))


def district_price_trend(
    spark: SparkSession,
    sf_dir: str,
    first: date = FIRST_REPORT_DATE,
    last: date = LAST_REPORT_DATE,
) -> DataFrame:
    """Return each district's daily median unit price with its weekly change, 7-day moving average and rank."""
    history_df = read_table(spark, sf_dir, "history_flats")
    return market.district_trend(
        marts.district_history(history_df, dates_between(first, last))
    )


def top_price_drops_by_district(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten current price drops in each district, ranked by percentage."""
    return market.steepest_drops(
        marts.price_drops(read_table(spark, sf_dir, "history_flats"))
    )


def matched_price_index(
    spark: SparkSession,
    sf_dir: str,
    first_week: date = FIRST_REPORT_DATE,
    last_week: date = LAST_REPORT_DATE,
) -> DataFrame:
    """Compute a weekly chained price index per okrug from flats listed in consecutive weeks."""
    return market.matched_price_index(
        read_table(spark, sf_dir, "history_flats"), first_week, last_week
    )


def flat_price_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each flat's asking price history with counts of price decreases and increases."""
    return lifecycle.build_price_paths(read_table(spark, sf_dir, "history_flats"))


def listing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each flat's continuous listing periods."""
    return lifecycle.build_listing_spells(read_table(spark, sf_dir, "history_flats"))


def listing_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the share of flats still listed by days on the market, per room count."""
    return lifecycle.estimate_survival(read_table(spark, sf_dir, "history_flats"))


def mispriced_flats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find listings that are price outliers among similar flats in their district."""
    return pricing.find_mispriced_flats(read_table(spark, sf_dir, "history_flats"))


def comparable_flats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each listing's value from the five nearest comparables in its district."""
    return pricing.value_by_comparables(read_table(spark, sf_dir, "history_flats"))


def price_against_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each raw ad's price per square metre with other ads for the same address and date."""
    return pricing.compare_prices_by_address(read_table(spark, sf_dir, "raw_listings"))


def trimmed_district_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each district's mean price per square metre, excluding outliers such as typos and fake listings."""
    return pricing.compute_trimmed_unit_prices(
        read_table(spark, sf_dir, "history_flats")
    )


def respelled_flat_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of duplicate flats in the latest snapshot by fuzzy address matching."""
    return identity.find_fuzzy_duplicate_pairs(
        get_latest_snapshot(read_table(spark, sf_dir, "silver_flats"))
    )


def flat_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each flat key to a group of keys connected by shared ad links."""
    return identity.resolve_identity_groups(read_table(spark, sf_dir, "history_flats"))


def parameterised_flat_search(
    spark: SparkSession, sf_dir: str, **parameters
) -> DataFrame:
    """Write the snapshots to daily partitions and run the stored flat search over a date range."""
    lake = create_temp_lake(spark)
    silver_df = read_table(spark, sf_dir, "silver_flats")
    lake.silver.replace(silver_df, collect_distinct_dates(silver_df))
    return run_stored_query("flat_search", lake.silver, **(SAVED_SEARCH | parameters))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the current price per square metre, citywide and per okrug."""
    return sketches.estimate_price_quantiles(read_table(spark, sf_dir, "history_flats"))


def approx_district_history(
    spark: SparkSession,
    sf_dir: str,
    first: date = FIRST_REPORT_DATE,
    last: date = LAST_REPORT_DATE,
) -> DataFrame:
    """Estimate each district's median price per square metre for every date from `first` to `last`."""
    return sketches.estimate_district_medians(
        read_table(spark, sf_dir, "history_flats"), dates_between(first, last)
    )


def approx_distinct_ads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily ad sketches and use them to estimate daily, weekly and cumulative distinct ad counts."""
    lake = create_temp_lake(spark)
    raw_df = read_table(spark, sf_dir, "raw_listings")
    raw_layer.write_ad_sketches(lake, collect_distinct_dates(raw_df), raw_df)
    return sketches.estimate_distinct_ads(lake.ad_sketches.read())


def approx_frequent_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent addresses (heavy hitters) in the crawl using bounded memory."""
    return sketches.find_frequent_addresses(read_table(spark, sf_dir, "raw_listings"))
