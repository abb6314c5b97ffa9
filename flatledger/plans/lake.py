"""Data lake layout: tables and paths under one storage root on a local filesystem, HDFS or an object store."""

from datetime import date
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flatledger import schemas
from flatledger.plans.price_history import PriceHistory
from flatledger.sources.day_folders import DayFolders
from flatledger.sources.files import FileSystemClient, Journal
from flatledger.sources.versioned_table import VersionedTable


def _partitioned_table_property(
    folder: str, schema: StructType, file_format: str = "parquet"
) -> cached_property[DayFolders]:
    return cached_property(
        lambda lake: DayFolders(lake.spark, lake.path(folder), schema, file_format)
    )


def _versioned_table_property(
    folder: str, schema: StructType, partition_column: str | None = None
) -> cached_property[VersionedTable]:
    return cached_property(
        lambda lake: VersionedTable(
            lake.spark, lake.path(folder), schema, partition_column
        )
    )


class Lake:
    """Catalog of the tables under `root`.

    `path_overrides` relocates top-level folders, as in `Lake(spark, root, raw="s3a://raw")`.
    """

    def __init__(self, spark: SparkSession, root: str, **path_overrides: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._elsewhere = path_overrides

    raw = _partitioned_table_property("raw", schemas.RAW, "json")
    loaded_lines = _partitioned_table_property("loaded", schemas.STORED_LINES)
    silver = _partitioned_table_property("silver", schemas.SILVER)

    rejects = _partitioned_table_property("quality/rejects", schemas.REJECTS)
    line_quarantine = _versioned_table_property(
        "quality/line_quarantine", schemas.QUARANTINED_LINES, "snapshot_date"
    )
    stage_quarantine = _versioned_table_property(
        "quality/stage_quarantine", schemas.STAGE_QUARANTINE, "snapshot_date"
    )
    mart_quarantine = _versioned_table_property(
        "quality/mart_quarantine", schemas.MART_QUARANTINE
    )
    quality_results = _versioned_table_property(
        "quality/dq_results", schemas.QUALITY_RESULTS, "run_date"
    )
    ad_sketches = _versioned_table_property(
        "quality/ad_sketches", schemas.AD_SKETCHES, "snapshot_date"
    )

    stage = _versioned_table_property("gold/stage_flats", schemas.STAGE)
    current_flats = _versioned_table_property(
        "gold/current_flats", schemas.CURRENT_FLATS
    )
    last_closed = _versioned_table_property(
        "gold/last_closed_versions", schemas.LAST_CLOSED
    )
    compacted_history = _versioned_table_property(
        "gold/history_flats_compacted", schemas.COMPACTED_HISTORY
    )
    district_current = _versioned_table_property(
        "gold/dm_district_current", schemas.DISTRICT_CURRENT
    )
    metro_current = _versioned_table_property(
        "gold/dm_metro_current", schemas.METRO_CURRENT
    )
    price_drops = _versioned_table_property("gold/dm_price_drops", schemas.PRICE_DROPS)
    district_history = _versioned_table_property(
        "gold/dm_district_history", schemas.DISTRICT_HISTORY, "report_date"
    )

    split_dataset = _versioned_table_property(
        "ml/split", schemas.SPLIT_DATASET, "split"
    )
    valuations = _partitioned_table_property("ml/valuations", schemas.VALUATIONS)

    line_inbox = _partitioned_table_property("inbox/lines", schemas.DATED_LINES)
    snapshot_inbox = _partitioned_table_property("inbox/snapshots", schemas.SILVER)
    live_cards = _versioned_table_property(
        "live/raw_listings", schemas.CARDS, "crawl_date"
    )
    live_silver = _versioned_table_property(
        "live/silver_flats", schemas.DEDUP_CANDIDATES, "snapshot_date"
    )
    crawl_tallies = _versioned_table_property(
        "live/crawl_tallies", schemas.CRAWL_COUNTS, "snapshot_date"
    )
    crawl_windows = _versioned_table_property(
        "live/crawl_windows", schemas.CRAWL_WINDOWS, "snapshot_date"
    )
    last_prices = _versioned_table_property("live/last_prices", schemas.LAST_PRICES)
    price_drop_alerts = _versioned_table_property(
        "live/price_drop_alerts", schemas.PRICE_DROP_ALERTS
    )

    @cached_property
    def history(self) -> PriceHistory:
        return PriceHistory(self.spark, self.path("gold/history_flats"))

    def versioned_tables(self) -> list[VersionedTable]:
        return [self.history.table, *self._layers(VersionedTable)]

    def day_layers(self) -> list[DayFolders]:
        return self._layers(DayFolders)

    def path(self, folder: str) -> str:
        top_level, separator, subpath = folder.partition("/")
        return f"{self._elsewhere.get(top_level, f'{self.root}/{top_level}').rstrip('/')}{separator}{subpath}"

    def journal(self, folder: str) -> Journal:
        return Journal(
            FileSystemClient(self.spark, self.path(folder)), self.path(folder)
        )

    def dataset_path(self, run_date: date) -> str:
        return self.path(f"ml/datasets/dataset_{run_date}")

    def model_path(self, run_date: date) -> str:
        return self.path(f"ml/models/model_{run_date}")

    def stray_lines_path(self) -> str:
        return self.path("inbox/stray_lines")

    def checkpoint_path(self, stream: str) -> str:
        return self.path(f"checkpoints/{stream}")

    def _layers(self, table_type: type) -> list:
        tables = (
            getattr(self, name)
            for name, member in vars(Lake).items()
            if isinstance(member, cached_property)
        )
        return [table for table in tables if isinstance(table, table_type)]
