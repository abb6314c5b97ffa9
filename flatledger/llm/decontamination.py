"""Detect and drop documents that contain benchmark passages, allowing for case, whitespace and small edits."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline_outer,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from flatledger.llm.batches import text_chunk_slices
from flatledger.llm.frames import row_key, stored, text_or_empty, join_on_row_key
from flatledger.llm.qgram_search import MatchConfig, QGramIndex
from flatledger.operators.keyed import broadcast_if_small

_PORTION_BYTES = 512 * 1024

_LEAKS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(["item_id", "start", "end", "edits"], pa.int64())
        | {"coverage": pa.float64()}
    )
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig | None = None,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per document `key` and benchmark item (`item_id`, `text`) with at least one matching window.

    `start` and `end` are the passage's code point offsets, `edits` is the best window's edit distance, and
    `coverage` is the fraction of the item's windows that matched. Null and empty texts on either side never match.

    The documents are never shuffled. Each task receives an index of at most `block_chars` benchmark characters
    plus one item; a larger benchmark requires one scan of the documents per block.
    """
    block_leaks = [
        _find_block_leaks(docs, items, config or MatchConfig())
        for items in _iter_benchmark_blocks(benchmark, block_chars)
    ]
    return reduce(DataFrame.union, block_leaks).distinct()


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array, sorted by `item_id`, to every document."""
    leak = struct(*_LEAKS_TYPE.value_type.names)
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    output_cols = {
        "contaminated": col("leaks").isNotNull(),
        "leaks": coalesce("leaks", array()),
    }
    return join_on_row_key(docs, leaks).withColumns(output_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Drop documents with any benchmark leak, preserving the input columns."""
    contaminated_keys = broadcast_if_small(
        stored(find_leaks(docs, benchmark, config).select("key").distinct())
    )
    return join_on_row_key(docs, contaminated_keys, "left_anti")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the distinct benchmark items in blocks. An empty benchmark yields one empty block."""
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    block, n_chars = [], 0
    for item_id, text in items.toLocalIterator():
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text) + 1
    yield block


def _find_block_leaks(
    docs: DataFrame, items: list[tuple[int | None, str]], config: MatchConfig
) -> DataFrame:
    item_ids = [item_id for item_id, _ in items]
    index = QGramIndex([text for _, text in items], config)

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunk_slices(texts, _PORTION_BYTES):
                matches = index.search(texts[chunk].to_pylist())
                yield pa.array(
                    [
                        [(item_ids[item], *rest) for item, *rest in leaks]
                        for leaks in matches
                    ],
                    _LEAKS_TYPE,
                )

    keyed_docs = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    return stored(
        keyed_docs.select("key", inline_outer(search("text"))).where(
            "start IS NOT NULL"
        )
    )
