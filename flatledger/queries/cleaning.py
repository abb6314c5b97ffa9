"""Queries for the end-to-end raw-to-silver cleaning job and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.functions import listing_text, money
from flatledger.operators import cleaning
from flatledger.operators.keyed import collect_distinct_dates
from flatledger.plans import silver_layer
from flatledger.queries.common import create_temp_lake
from flatledger.reports import parsing_losses
from flatledger.runtime import repartition_if_small
from flatledger.sources.tables import read_table


def parse_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the property type, area, room count and floors from each raw title."""
    return _read_raw_columns(spark, sf_dir, "title").withColumns(
        listing_text.parse_title_fields()
    )


def parse_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each raw price, compute the price per square metre and flag implausibly low prices."""
    return (
        _read_raw_columns(spark, sf_dir, "price AS price_text", "title")
        .withColumns(
            {
                "price": listing_text.price("price_text"),
                "area": listing_text.area("title"),
            }
        )
        .withColumns(
            {
                "price_per_meter": money.price_per_sqm_double(),
                "is_fake": money.is_fake(),
            }
        )
        .drop("title")
    )


def parse_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the city, okrug and district from each raw address."""
    return _read_raw_columns(spark, sf_dir, "address").withColumns(
        listing_text.parse_address_fields()
    )


def parse_metro(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the station, travel time in minutes and travel mode from each raw metro string."""
    return _read_raw_columns(spark, sf_dir, "metro").withColumns(
        listing_text.parse_metro_fields()
    )


def flat_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw listing's link without the query string, ad id, normalised address and flat business key."""
    listings_df = _read_raw_columns(
        spark, sf_dir, "link", "title", "address"
    ).withColumns(listing_text.parse_title_fields())
    return listings_df.select(
        "snapshot_date",
        "id",
        listing_text.strip_query_string("link").alias("link"),
        listing_text.extract_ad_id("link").alias("link_id"),
        listing_text.normalise_address("address").alias("norm_address"),
        listing_text.flat_hash().alias("flat_hash"),
    )


def raw_to_silver_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean each day's raw listings into a validated snapshot with one row per flat and return the stored snapshots."""
    lake = create_temp_lake(spark)
    raw_df = read_table(spark, sf_dir, "raw_listings")
    silver_layer.clean_days(lake, collect_distinct_dates(raw_df), raw_df)
    return lake.silver.read()


def silver_reject_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rows rejected by cleaning and count all raw rows by date and outcome."""
    raw_df = read_table(spark, sf_dir, "raw_listings")
    return silver_layer.write_rejects(
        create_temp_lake(spark), collect_distinct_dates(raw_df), raw_df
    )


def duplicate_listing_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return flats listed more than once on a day, with their value ranges and the ad kept by deduplication."""
    return cleaning.find_duplicate_groups(read_table(spark, sf_dir, "raw_listings"))


def strict_cast_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw values that fail to cast and would abort cleaning in strict mode."""
    return cleaning.find_cast_failures(read_table(spark, sf_dir, "raw_listings"))


def flats_lost_to_odd_spaces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dropped flats that cleaning would keep if it treated non-breaking spaces as regular spaces."""
    return parsing_losses.find_flats_lost_to_unicode_spaces(
        read_table(spark, sf_dir, "raw_listings")
    )


def misread_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stations whose trailing digit is parsed as part of the travel time, with the parsed and actual times."""
    return parsing_losses.find_misparsed_stations(
        read_table(spark, sf_dir, "raw_listings")
    )


def midnight_rollovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and flats per day affected by timestamps that roll over at midnight."""
    return parsing_losses.count_midnight_rollovers(
        read_table(spark, sf_dir, "raw_listings")
    )


def _read_raw_columns(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, sf_dir, "raw_listings").selectExpr(
            "snapshot_date", "id", *columns
        )
    )
