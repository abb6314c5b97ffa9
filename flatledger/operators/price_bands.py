"""Plan price bands for the next crawl so that each search fits within the site's pagination limit.

Bands are filled greedily in ascending price order. The rule is sequential but can be parallelized,
because a price segment (`stretch`) depends on earlier segments only through the remaining capacity
(`room`) of the open band. Each segment computes a small transition table over all initial capacities.
Chaining the tables gives each segment's actual initial state, and all segments are then split in parallel.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from flatledger.functions import listing_text
from flatledger.operators.keyed import filter_without_pushdown, get_max_group_rows
from flatledger.operators.ordered_groups import OrderedGroups, sum_before
from flatledger.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

# The site's pagination limits: listing cards per page and pages per search.
CARDS_PER_PAGE = 28
MAX_PAGES = 60

_SEARCH_KEYS = ["max_pages", "rooms_count"]
_SEGMENT_KEYS = [*_SEARCH_KEYS, "stretch"]


def plan_price_bands(
    raw: DataFrame, page_limits: Sequence[int] = (MAX_PAGES,)
) -> DataFrame:
    """Compute bands per page limit and room count. Equal prices are never split, so a band may exceed the limit."""
    parsed = raw.withColumns(
        {
            "rooms_count": listing_text.rooms_count("title"),
            "price": listing_text.price("price"),
        }
    )
    valid_listings = filter_without_pushdown(
        parsed, expr("rooms_count IS NOT NULL AND price IS NOT NULL")
    )
    price_counts = materialize(
        valid_listings.groupBy("rooms_count", "price").agg(count("*").alias("listings"))
    )
    page_limit_expr = explode(lit(sorted(set(page_limits))))

    ordered = OrderedGroups.of(price_counts, ["rooms_count"], ["price"])
    if ordered.segmented is None:
        unsegmented = price_counts.selectExpr(
            "*", "0 AS stretch", "0 AS room", "0 AS bands_before"
        )
        segments = unsegmented.withColumn("max_pages", page_limit_expr)
    else:
        segment_id = expr(f"position DIV {get_max_group_rows(raw.sparkSession)}")
        numbered = (
            ordered.scan(position=sum_before("1"))
            .rows()
            .withColumn("stretch", segment_id)
            .drop("position")
        )
        segments = materialize(numbered).withColumn("max_pages", page_limit_expr)
        segments = segments.join(_compute_initial_states(segments), _SEGMENT_KEYS)

    partial_bands = segments.groupBy(*_SEGMENT_KEYS).applyInPandas(
        _split_into_bands,
        "max_pages int, rooms_count int, band_no int, min_price long, max_price long, listings long",
    )
    bands = partial_bands.groupBy(*_SEARCH_KEYS, "band_no").agg(
        expr("min(min_price) AS min_price"),
        expr("max(max_price) AS max_price"),
        expr("sum(listings) AS listings"),
    )
    return bands.withColumn("fits", expr(f"listings <= {CARDS_PER_PAGE} * max_pages"))


def _compute_initial_states(segments: DataFrame) -> DataFrame:
    key_schema = "max_pages int, rooms_count int, stretch long"
    transition_schema = "room_left array<long>, opened array<long>"
    transitions = segments.groupBy(*_SEGMENT_KEYS).applyInPandas(
        _compute_segment_transitions, f"{key_schema}, {transition_schema}"
    )
    return transitions.groupBy(*_SEARCH_KEYS).applyInPandas(
        _chain_transitions, f"{key_schema}, room long, bands_before long"
    )


def _compute_band_successors(
    stretch: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per price, the cumulative listing count, its limit for a band starting there, and the next band's start index."""
    listings = stretch.listings.to_numpy()
    cumulative_counts = listings.cumsum()
    band_limits = (
        cumulative_counts - listings + CARDS_PER_PAGE * int(stretch.max_pages.iloc[0])
    )
    return (
        cumulative_counts,
        band_limits,
        np.maximum(
            cumulative_counts.searchsorted(band_limits, "right"),
            np.arange(len(stretch)) + 1,
        ),
    )


def _compute_segment_transitions(stretch: pd.DataFrame) -> pd.DataFrame:
    """For each initial capacity, compute the capacity remaining after the segment and the number of bands opened in it."""
    cumulative_counts, band_limits, successors = _compute_band_successors(
        stretch.sort_values("price")
    )
    end = len(cumulative_counts)
    bands_opened = np.zeros(end + 1, np.int64)
    last_band_limits = np.append(band_limits, 0)
    for start in reversed(range(end)):
        bands_opened[start] = 1 + bands_opened[successors[start]]
        if successors[start] < end:
            last_band_limits[start] = last_band_limits[successors[start]]
    capacities = np.arange(CARDS_PER_PAGE * int(stretch.max_pages.iloc[0]))
    first_starts = cumulative_counts.searchsorted(capacities, "right")
    remaining_capacity = np.maximum(
        np.where(first_starts < end, last_band_limits[first_starts], capacities)
        - cumulative_counts[-1],
        0,
    )
    return (
        stretch[_SEGMENT_KEYS]
        .head(1)
        .assign(room_left=[remaining_capacity], opened=[bands_opened[first_starts]])
    )


def _chain_transitions(outcomes: pd.DataFrame) -> pd.DataFrame:
    outcomes = outcomes.sort_values("stretch")
    capacities, band_offsets = [0], [0]
    for remaining_capacity, bands_opened in zip(
        outcomes.room_left, outcomes.opened, strict=True
    ):
        band_offsets.append(band_offsets[-1] + bands_opened[capacities[-1]])
        capacities.append(remaining_capacity[capacities[-1]])
    return outcomes[_SEGMENT_KEYS].assign(
        room=capacities[:-1], bands_before=band_offsets[:-1]
    )


def _split_into_bands(stretch: pd.DataFrame) -> pd.DataFrame:
    stretch = stretch.sort_values("price")
    cumulative_counts, _, successors = _compute_band_successors(stretch)
    is_band_start = np.zeros(len(stretch), np.int64)
    start = cumulative_counts.searchsorted(stretch.room.iloc[0], "right")
    while start < len(stretch):
        is_band_start[start] = 1
        start = successors[start]
    bands = stretch.assign(
        band_no=stretch.bands_before + is_band_start.cumsum()
    ).groupby([*_SEARCH_KEYS, "band_no"], as_index=False)
    return bands.agg(
        min_price=("price", "min"),
        max_price=("price", "max"),
        listings=("listings", "sum"),
    )
