"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.queries.common import create_lake_with_history, create_temp_lake
from flatledger.sources.tables import read_table, stream_table
from flatledger.streaming import alerts, history_feed, live_layers
from flatledger.streaming.arrivals import replay


def stream_raw_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all search result pages through card extraction and return the raw table."""
    return live_layers.follow_pages(
        create_temp_lake(spark), stream_table(spark, sf_dir, "search_pages")
    )


def stream_raw_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all raw listings through cleaning and return the silver table."""
    return live_layers.follow_listings(
        create_temp_lake(spark), stream_table(spark, sf_dir, "raw_listings")
    )


def stream_crawl_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the crawl in five-minute windows, alerting on duplicate IDs and missing prices or addresses."""
    return alerts.monitor_crawl(
        create_temp_lake(spark), stream_table(spark, sf_dir, "raw_listings")
    )


def stream_history_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the snapshots in date order, merge each on arrival and return the history table."""
    lake = create_lake_with_history(spark, sf_dir)
    replay(
        lake.snapshot_inbox,
        read_table(spark, sf_dir, "silver_flats"),
        lambda: history_feed.ingest_snapshots(lake),
    )
    return lake.history.read().drop("id")


def stream_district_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the district history mart incrementally, adding one date as each snapshot is merged."""
    lake = create_lake_with_history(spark, sf_dir)
    silver_df = read_table(spark, sf_dir, "silver_flats")
    replay(
        lake.snapshot_inbox,
        silver_df,
        lambda: history_feed.ingest_snapshots(lake, with_district_history=True),
    )
    return lake.district_history.read().drop("updated_at")


def stream_files_to_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the history table from scratch by cleaning and merging each day's raw JSON lines on arrival."""
    lake = create_temp_lake(spark)
    lines_df = read_table(spark, sf_dir, "raw_lines")
    history_feed.publish_undated_lines(lake, lines_df)
    replay(
        lake.line_inbox,
        history_feed.get_dated_lines(lines_df),
        lambda: history_feed.ingest_lines(lake),
    )
    return lake.history.read().drop("id")


def stream_price_drop_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the snapshots and return alerts for flats priced more than 100,000 below their last known price."""
    lake = create_temp_lake(spark)
    alerts.seed_last_prices(lake, read_table(spark, sf_dir, "history_flats"))
    replay(
        lake.snapshot_inbox,
        read_table(spark, sf_dir, "silver_flats"),
        lambda: alerts.alert_on_price_drops(lake),
    )
    return lake.price_drop_alerts.read()
