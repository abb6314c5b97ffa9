"""Ingestion queries that load crawled pages and JSON lines into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flatledger import schemas
from flatledger.operators import cards, json_lines, price_bands
from flatledger.operators.keyed import collect_distinct_dates
from flatledger.plans import raw_layer
from flatledger.queries.common import get_latest_snapshot, create_temp_lake
from flatledger.sources.tables import read_table


def extract_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every listing card and its fields from the crawled pages."""
    return cards.extract_cards(read_table(spark, sf_dir, "search_pages"))


def skipped_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cards skipped during ingestion, identifying the retained card for each duplicate."""
    return cards.skipped_cards(extract_cards(spark, sf_dir))


def crawl_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which searches were complete, blocked, missing or truncated on each crawl date."""
    return cards.crawl_coverage(read_table(spark, sf_dir, "search_pages"))


def crawl_price_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the next crawl's price bands from the latest snapshot, for the site's page limit and a 5-page limit."""
    latest_df = get_latest_snapshot(read_table(spark, sf_dir, "raw_listings"))
    return price_bands.plan_price_bands(
        latest_df, page_limits=(price_bands.MAX_PAGES, 5)
    )


def raw_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all crawl dates into validated JSON Lines partitions and return the stored rows."""
    lake = create_temp_lake(spark)
    pages_df = read_table(spark, sf_dir, "search_pages")
    raw_layer.ingest_pages(
        lake, pages_df, collect_distinct_dates(pages_df, "crawl_date")
    )
    return lake.raw.read()


def json_lines_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load raw lines into a typed, date-partitioned table, quarantine malformed lines and return the table."""
    lake = create_temp_lake(spark)
    raw_layer.load_lines(lake, read_table(spark, sf_dir, "raw_lines"))
    return lake.loaded_lines.read().select(*schemas.LOADED_LINES.names)


def json_lines_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return every invalid raw line with its first validation error."""
    lake = create_temp_lake(spark)
    validated_df = json_lines.validate_lines(read_table(spark, sf_dir, "raw_lines"))
    raw_layer.quarantine_lines(lake, validated_df, collect_distinct_dates(validated_df))
    return lake.line_quarantine.read().drop("snapshot_date")


def json_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each raw file's keys and JSON types to detect new fields, missing fields and type changes."""
    return json_lines.detect_schema_drift(read_table(spark, sf_dir, "raw_lines"))


def raw_day_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive raw listings by date, deduplicate days duplicated by a retry and return control totals per partition."""
    lake = create_temp_lake(spark)
    raw_df = read_table(spark, sf_dir, "raw_listings")
    rewritten_dates = raw_layer.deduplicate_raw_days(
        lake, raw_layer.archive_listings(lake, raw_df, collect_distinct_dates(raw_df))
    )
    group_cols = [
        expr("lpad(year(snapshot_date), 4, '0') AS year"),
        expr("lpad(month(snapshot_date), 2, '0') AS month"),
        expr("lpad(day(snapshot_date), 2, '0') AS day"),
        col("snapshot_date").isin(rewritten_dates).alias("rewritten"),
    ]
    control_totals = [
        expr("count(*) AS row_count"),
        expr("count(DISTINCT id) AS unique_ids"),
        expr("count_if(price IS NULL) AS null_prices"),
        expr("count_if(price = '') AS empty_prices"),
        expr("coalesce(sum(length(description)), 0) AS description_chars"),
        expr("max(parsed_at) AS last_parsed_at"),
    ]
    return lake.raw.read().groupBy(*group_cols).agg(*control_totals)
