"""Self-join 64-bit fingerprints on Hamming distance, pruning pairs by their distances to pivot fingerprints.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on their distance to each other. A pair is pruned as soon as one such bound exceeds the radius,
and the few remaining candidates are verified with a popcount.

Rows are bucketed across tasks without false negatives: the bits are split into more blocks than the
radius, so two matching fingerprints agree on some combination of blocks and share its bucket.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatledger.llm.batches import chunk_ranges, concat_ranges
from flatledger.llm.frames import stored
from flatledger.operators.keyed import broadcast_if_small

# Rows of the Walsh-Hadamard matrix. Any two differ in 32 bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(64))
        for row in range(32, 64)
    ],
    np.uint64,
)

_USUAL_BUCKET_ROWS = 128
_MAX_AGREEING_BLOCKS = 4
_PAIR_BATCH_SIZE = 1 << 18


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as the graph of all pairs within `radius`.

    `fingerprints` must be materialised and distinct on `fingerprint`. Each task reduces its pairs to a
    spanning forest, so a dense cluster yields about one edge per member. Skewed buckets with more than
    `tile_rows` rows are split into parts, and each pair of parts is compared in its own tile.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    masks = _bucket_masks(fingerprints.count(), radius)
    bucket_exprs = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    part_counts = bucketed.groupBy("bucket").agg(
        expr(f"int(ceil(count(*) / {tile_rows})) AS parts")
    )
    tiles = (
        bucketed.join(
            broadcast_if_small(stored(part_counts.where("parts > 1"))), "bucket", "left"
        )
        .withColumn("part", expr("pmod(hash(fingerprint), coalesce(parts, 1))"))
        .withColumn("partner", expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(part, partner), greatest(part, partner)) AS tile",
            "fingerprint",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, values in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(find_spanning_edges(tile_ids, values, radius)),
                names=["one", "other"],
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "one bigint, other bigint")
    )


def find_spanning_edges(
    tiles: np.ndarray, values: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Union the pairs within `radius` in each tile, and return each non-root value with its component's minimum."""
    nodes, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = values.view(np.uint64)
    for left, right in pivot_filter_pairs(tiles, bits, radius):
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= radius
        left = node_ids[left[is_match]]
        right = node_ids[right[is_match]]
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def pivot_filter_pairs(
    tiles: np.ndarray, bits: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a tile and whose pivot distances all differ by at most `radius`."""
    pivot_distances = np.bitwise_count(PIVOTS[:, None] ^ bits).astype(np.int8)
    # After sorting by tile and first pivot distance, a row need only be compared with a contiguous range after it.
    sort_key = np.unique(tiles, return_inverse=True)[1] * 128 + pivot_distances[0]
    order = np.argsort(sort_key)
    pivot_distances = np.ascontiguousarray(pivot_distances[:, order])
    for left, right in _iter_neighbour_pairs(sort_key[order], radius):
        for distances in pivot_distances[1:]:
            candidates = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= radius
            )
            left, right = left[candidates], right[candidates]
        yield order[left], order[right]


def _iter_neighbour_pairs(
    position: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = np.arange(len(position))
    n_pairs = np.searchsorted(position, position + radius, side="right") - rows - 1
    for start, end in chunk_ranges(n_pairs, _PAIR_BATCH_SIZE):
        yield np.repeat(rows[start:end], n_pairs[start:end]), concat_ranges(
            rows[start:end] + 1, n_pairs[start:end]
        )


def _bucket_masks(count: int, radius: int) -> list[int]:
    """Return the bucket key bitmasks as signed integers. Larger inputs get wider keys and more buckets."""
    for n_agreeing in range(1, _MAX_AGREEING_BLOCKS + 1):
        n_blocks = radius + n_agreeing
        if count <= _USUAL_BUCKET_ROWS * 2 ** (64 * n_agreeing / n_blocks):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(block_masks, n_agreeing))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the tile ids and values of batches sorted by tile, rebatched so that no tile spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [pending, [column.to_numpy() for column in batch.columns]], axis=1
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_tile_start]
        pending = rows[:, last_tile_start:]
    yield pending
