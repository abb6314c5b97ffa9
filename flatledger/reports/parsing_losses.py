"""Reports that quantify errors caused by the fixed cleaning rules, to help decide whether to change a rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, regexp_extract

from flatledger.functions import listing_text
from flatledger.operators import cleaning
from flatledger.operators.cleaning import DAILY_FLAT_KEY
from flatledger.operators.keyed import filter_without_pushdown
from flatledger.runtime import repartition_if_small

_ADDRESS_STATION_PATTERN = r"(?:^|, )м\. ([^,]*\d)(?:,|\z)"
# Crawls start late in the evening, so a time before this hour belongs to the next morning.
_ROLLOVER_CUTOFF_HOUR = 12


def find_flats_lost_to_unicode_spaces(raw: DataFrame) -> DataFrame:
    """Find flats dropped from a daily snapshot only because their text contains no-break or thin spaces.

    These are the flats that `cleaning.normalise_spaces` would recover; `ads` counts the rows it makes valid.
    """
    candidates = raw.where(concat_ws("", "title", "address").rlike(r"[\p{Zs}&&[^ ]]"))
    recovered = (
        cleaning.get_valid_listings(cleaning.normalise_spaces(candidates))
        .groupBy(*DAILY_FLAT_KEY)
        .agg(
            expr("count(*) AS ads"),
            expr("min(link) AS link"),
            expr("min(price) AS min_price"),
        )
    )
    return recovered.join(
        cleaning.get_valid_listings(raw).select(*DAILY_FLAT_KEY).distinct(),
        DAILY_FLAT_KEY,
        "left_anti",
    )


def find_misparsed_stations(raw: DataFrame) -> DataFrame:
    """Find stations whose trailing digit is parsed as part of the minutes, with mean parsed and corrected minutes.

    The address contains the station name without the minutes, so it is used to find where the name ends.
    """
    with_station = repartition_if_small(raw.select("address", "metro")).withColumn(
        "station", regexp_extract("address", _ADDRESS_STATION_PATTERN, 1)
    )
    affected = filter_without_pushdown(
        with_station, expr("station != '' AND startswith(metro, station)")
    )
    corrected_minutes = listing_text.minutes_text(
        expr("substr(metro, length(station) + 1)")
    ).try_cast("int")
    return (
        affected.withColumns(
            {**listing_text.parse_metro_fields(), "true_min": corrected_minutes}
        )
        .where("metro_min != true_min")
        .groupBy("station", col("metro_name").alias("read_as"))
        .agg(
            expr("count(*) AS listings"),
            expr("avg(metro_min) AS avg_minutes_read"),
            expr("avg(true_min) AS avg_minutes_meant"),
        )
    )


def count_midnight_rollovers(raw: DataFrame) -> DataFrame:
    """Count, per day, valid rows scraped after midnight and flats deduplicated to a stale row as a result.

    These rows combine the crawl date with the next morning's time, so they sort as the oldest
    of their day even though they are the most recent.
    """
    flat_counts = (
        cleaning.get_valid_listings(raw)
        .groupBy(*DAILY_FLAT_KEY)
        .agg(
            expr("count(*) AS ads"),
            expr(f"count_if(hour(parsed_at) < {_ROLLOVER_CUTOFF_HOUR}) AS late"),
        )
    )
    return flat_counts.groupBy("snapshot_date").agg(
        expr("sum(ads) AS usable_rows"),
        expr("sum(late) AS rows_after_midnight"),
        expr("count(*) AS flats"),
        expr("count_if(late = ads) AS flats_dated_early"),
        expr("count_if(late BETWEEN 1 AND ads - 1) AS flats_with_stale_row"),
    )
