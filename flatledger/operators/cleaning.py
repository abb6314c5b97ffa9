"""Clean raw listings into snapshots: parse text fields, drop invalid rows, and deduplicate by flat and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    regexp_replace,
    row_number,
    spark_partition_id,
    when,
)

from flatledger import schemas
from flatledger.functions import listing_text, money
from flatledger.operators.keyed import (
    first_per_key,
    filter_without_pushdown,
    find_skewed_keys,
)
from flatledger.runtime import materialize, repartition_if_small

DAILY_FLAT_KEY = ["snapshot_date", "flat_hash"]
# `flat_hash` goes first: Spark sorts on a prefix of the first column, and most rows in a task share the same date.
_SORT_KEY = ["flat_hash", "snapshot_date"]


def normalise_spaces(raw_df: DataFrame) -> DataFrame:
    """Replace non-breaking and thin spaces with regular ones so titles that use them parse. Optional first step."""
    return raw_df.withColumns(
        {
            name: regexp_replace(name, r"\p{Zs}", " ")
            for name in ("title", "address", "metro")
        }
    )


def parse_raw_listings(raw_df: DataFrame) -> DataFrame:
    """Add the silver layer columns to every raw row, plus `rejected_for`, the first validation rule it fails."""
    parsed_cols = {
        "link": listing_text.strip_query_string("raw_link"),
        "price": listing_text.price("price_text"),
        **listing_text.parse_title_fields(),
        **listing_text.parse_address_fields(),
        **listing_text.parse_metro_fields(),
    }
    missing_reason = expr("""CASE WHEN area IS NULL THEN 'no_area'
                WHEN price IS NULL THEN 'no_price'
                WHEN okrug IS NULL THEN 'no_okrug'
                WHEN rooms_count IS NULL THEN 'no_rooms'
                WHEN floor IS NULL OR total_floors IS NULL THEN 'no_floor'
                WHEN district IS NULL THEN 'no_district' END""")
    fake_reason = when(coalesce(money.is_fake(), lit(True)), "fake")
    return (
        repartition_if_small(raw_df)
        .withColumnsRenamed({"link": "raw_link", "price": "price_text"})
        .withColumns(parsed_cols)
        .withColumns(
            {
                "flat_hash": listing_text.flat_hash(),
                "rejected_for": coalesce(missing_reason, fake_reason),
            }
        )
    )


def get_valid_listings(raw_df: DataFrame) -> DataFrame:
    """Return the parsed rows that are complete and not flagged as fake, before deduplication."""
    return filter_without_pushdown(
        parse_raw_listings(raw_df), isnull("rejected_for")
    ).selectExpr(*schemas.DEDUP_CANDIDATES.names)


def winners(contenders: DataFrame) -> DataFrame:
    """Keep the top-ranked row per flat and day. Partial results for a day can be unioned and deduplicated again."""
    return first_per_key(contenders, _SORT_KEY, _dedup_order())


def clean(raw_df: DataFrame) -> DataFrame:
    """Return cleaned snapshots for all days in `raw_df`. Row order and duplicate rows don't affect the result."""
    return winners(get_valid_listings(raw_df)).selectExpr(*schemas.SILVER.names)


def clean_for_quality_check(raw_df: DataFrame) -> DataFrame:
    """Return the output of `clean` with only the columns that the silver quality check needs.

    `metro` and `description` only break ties between rows that match on these columns, so they aren't read.
    """
    nulled_cols = {name: lit(None).cast("string") for name in ("metro", "description")}
    return clean(raw_df.withColumns(nulled_cols)).select(
        "snapshot_date", "okrug", "district", "area", "price"
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that `clean` drops, unchanged, with the rejection reason in `outcome`."""
    passthrough_cols = [
        name for name in schemas.RAW.names if name not in ("link", "price")
    ]
    required_cols = [
        *passthrough_cols,
        "raw_link",
        "price_text",
        "price",
        "flat_hash",
        "rejected_for",
    ]
    parsed_df = materialize(parse_raw_listings(raw_df).select(*required_cols))
    rejected_df = parsed_df.where("rejected_for IS NOT NULL")
    valid_df = parsed_df.where("rejected_for IS NULL")
    # Every duplicate must be returned, so rows can't be pruned before the shuffle. If a key is too skewed for one
    # task, rank rows within each input partition first, then rank only each partition's top row across partitions.
    salted_keys = (
        []
        if find_skewed_keys(valid_df, _SORT_KEY).isEmpty()
        else [[*_SORT_KEY, "heat"]]
    )
    valid_df = valid_df.withColumn("heat", spark_partition_id())
    for partition_key in [*salted_keys, _SORT_KEY]:
        ranked_df = valid_df.withColumn(
            "place",
            row_number().over(
                Window.partitionBy(partition_key).orderBy(_dedup_order())
            ),
        )
        rejected_df = rejected_df.union(
            ranked_df.where("place > 1").select(*parsed_df.columns)
        )
        valid_df = ranked_df.where("place = 1")
    output_exprs = [
        "coalesce(rejected_for, 'duplicate') AS outcome",
        "raw_link AS link",
        "price_text AS price",
    ]
    return rejected_df.selectExpr(*passthrough_cols, *output_exprs).select(
        *schemas.REJECTS.names
    )


def summarize_rejects(raw_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count retained rows and rejected rows by reason for each day, with percentages of that day's raw rows."""
    baseline_df = raw_df.selectExpr("snapshot_date", "'kept' AS outcome", "1 AS change")
    deltas_df = rejected_df.selectExpr(
        "snapshot_date", "stack(2, outcome, 1, 'kept', -1) AS (outcome, change)"
    )
    counts_df = (
        baseline_df.unionByName(deltas_df)
        .groupBy("snapshot_date", "outcome")
        .agg(expr("sum(change) AS row_count"))
    )
    percent = expr("100 * row_count / sum(row_count) OVER (PARTITION BY snapshot_date)")
    return counts_df.where("row_count > 0").withColumn("percent", percent)


def find_duplicate_groups(raw_df: DataFrame) -> DataFrame:
    """Return flats with multiple valid rows on a day, showing how much the rows differ and which one is retained."""
    groups_df = (
        get_valid_listings(raw_df)
        .groupBy(*DAILY_FLAT_KEY)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT id) AS ads"),
            expr("count(DISTINCT address) AS spellings"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
            expr("min(area) AS min_area"),
            expr("max(area) AS max_area"),
            expr("max(struct(parsed_at, id, -price AS cheapness)) AS kept"),
        )
    )
    retained_row_cols = {
        "kept_id": expr("kept.id"),
        "kept_price": expr("-kept.cheapness"),
    }
    return groups_df.where("row_count > 1").withColumns(retained_row_cols).drop("kept")


def find_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw value that looks numeric but can't be cast to its column's type."""
    numeric_fields = {
        "price": ("price", listing_text.digits, "BIGINT"),
        "area": ("title", listing_text.area_text, schemas.AREA_TYPE.simpleString()),
        "rooms_count": ("title", listing_text.rooms_text, "INT"),
        "floor": ("title", listing_text.floor_text, "INT"),
        "total_floors": ("title", listing_text.total_floors_text, "INT"),
        "metro_min": ("metro", listing_text.minutes_text, "INT"),
    }
    extracted_cols = {
        f"found_{field}": extract(source_col)
        for field, (source_col, extract, _) in numeric_fields.items()
    }
    failures_sql = ", ".join(
        f"""CASE WHEN found_{field} IS NOT NULL AND try_cast(found_{field} AS {data_type}) IS NULL
                 THEN struct('{field}' AS field, {source_col} AS source_text) END"""
        for field, (source_col, _, data_type) in numeric_fields.items()
    )
    source_df = repartition_if_small(
        raw_df.select("snapshot_date", "id", "link", "title", "price", "metro")
    )
    return source_df.withColumns(extracted_cols).selectExpr(
        "snapshot_date", "id", "link", f"inline(array_compact(array({failures_sql})))"
    )


def _dedup_order() -> list[Column]:
    """Return the deduplication sort order: latest record first, then tie-breakers for determinism."""
    tie_breakers = [
        asc_nulls_last(name)
        for name in ("raw_link", "title", "address", "metro", "description")
    ]
    return [
        desc_nulls_last("parsed_at"),
        desc_nulls_last("id"),
        asc_nulls_last("price"),
        *tie_breakers,
    ]
