"""Incremental updates to the raw and silver layers while a crawl is still running.

The tables themselves hold the state. There is no watermark, so late rows are never dropped.
Each batch is deduplicated and appended to its daily partitions, and readers deduplicate across batches.
A partition is compacted each time its batch count roughly doubles, so total write cost stays linear.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from flatledger import schemas
from flatledger.operators import cards, cleaning
from flatledger.plans.lake import Lake
from flatledger.sources.versioned_table import VersionedTable
from flatledger.streaming.arrivals import process_available_batches

Deduplicator = Callable[[DataFrame], DataFrame]


def follow_pages(lake: Lake, pages: DataFrame) -> DataFrame:
    """Extract cards from newly fetched pages, keep each listing's first record per day, and return the raw table."""
    process_available_batches(
        pages,
        lake.checkpoint_path("pages"),
        lambda batch_df, _: _upsert(
            lake.live_cards, cards.extract_cards(batch_df), cards.first_sightings
        ),
    )
    return read_live_raw(lake)


def follow_listings(lake: Lake, raw: DataFrame) -> DataFrame:
    """Clean newly arrived raw rows, deduplicate them by flat and day, and return the silver table."""
    process_available_batches(
        raw,
        lake.checkpoint_path("listings"),
        lambda batch_df, _: _upsert(
            lake.live_silver, cleaning.get_valid_listings(batch_df), cleaning.winners
        ),
    )
    return live_silver(lake)


def read_live_raw(lake: Lake) -> DataFrame:
    """Read the raw table as of the last committed batch."""
    return cards.as_raw_listings(
        _read_deduplicated(lake.live_cards, cards.first_sightings)
    )


def live_silver(lake: Lake) -> DataFrame:
    """Read the silver table as of the last committed batch."""
    return _read_deduplicated(lake.live_silver, cleaning.winners).selectExpr(
        *schemas.SILVER.names
    )


def _upsert(
    table: VersionedTable, batch_df: DataFrame, deduplicate: Deduplicator
) -> None:
    """Append a deduplicated batch and compact partitions as needed. A retried batch doesn't change read results."""
    current = table.version()
    new_folders = table.write(deduplicate(batch_df))
    batch_counts = Counter(current.notes.get("batches", {})) + Counter(
        new_folders.keys()
    )
    if days_to_compact := {
        day
        for day in new_folders
        if 2 * len(current.folders.get(day, [])) >= batch_counts[day]
    }:
        new_folders |= table.write(
            deduplicate(table.read(days_to_compact, current.followed_by(new_folders)))
        )
    table.publish(
        current.followed_by(new_folders, days_to_compact, batches=batch_counts)
    )


def _read_deduplicated(table: VersionedTable, deduplicate: Deduplicator) -> DataFrame:
    current = table.version()
    uncompacted_days = {
        day for day, folders in current.folders.items() if len(folders) > 1
    }
    return table.read(current.folders.keys() - uncompacted_days, current).unionByName(
        deduplicate(table.read(uncompacted_days, current))
    )
