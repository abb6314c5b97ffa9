"""Group near-duplicate documents as connected components of SimHash fingerprints within a small Hamming distance."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, coalesce, col, expr
from xxhash import xxh64_intdigest

from flatledger.llm.frames import unique_column_name, row_key, stored, text_or_empty
from flatledger.llm.pivot_join import find_hamming_edges
from flatledger.operators.components import connected_components
from flatledger.operators.keyed import first_per_key, null_safe_join

SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit SimHash from the bits set in more than half of a text's word shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words is a single shingle, and a text with no words hashes to 0.
    """

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_simhash(data.as_py() or b"", shingle_words) for data in texts],
                pa.int64(),
            )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest doc id in its connected component.

    Fingerprints that differ in at most `max_distance` bits are connected, including the 0 of null and empty texts.
    Rows with a null id are matched like any other; `component_id` is null only if every id in the group is null.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest doc id. Identical rows are also deduplicated."""
    groups = _assign_components(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_copy")
    canonical = first_per_key(
        groups, ["component"], [asc_nulls_last("key.doc_id"), "key"]
    )
    matched = docs.withColumn(key_col, row_key()).join(
        canonical.select(col("key").alias(key_col)), key_col, "left_semi"
    )
    ranked = matched.withColumn(
        rank_col, expr(f"row_number() OVER (PARTITION BY {key_col} ORDER BY {key_col})")
    )
    return ranked.where(f"{rank_col} = 1").drop(key_col, rank_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each row to a connected component, deduplicating fingerprints first so each is searched only once."""
    rows = stored(
        docs.select(
            row_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    distinct = stored(
        rows.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    )
    components = connected_components(
        find_hamming_edges(distinct, max_distance), "one", "other"
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return null_safe_join(
        rows, null_safe_join(members, component_ids, ["component"]), ["fingerprint"]
    )


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
