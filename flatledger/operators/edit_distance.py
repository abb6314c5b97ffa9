"""Edit-distance similarity join that uses prefix filtering to avoid comparing all pairs.

An edit changes at most two of a string's bigrams. With bigrams ranked by ascending frequency, two
strings within `d` edits must therefore share one of their `2d + 1` rarest (Xiao et al., VLDB 2008).
Only those candidates are compared, so a prefix common to all addresses in a district adds no comparisons.
Pairs that share several bigrams are compared once, on the rarest shared bigram.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, levenshtein, struct

from flatledger.operators.keyed import null_safe_join, top_n_per_key
from flatledger.runtime import materialize

# For blocks up to this size, pairwise comparison is cheaper than ranking bigrams.
SMALL_BLOCK_THRESHOLD = 16
# Rows that share a bigram are salted into tiles of about this size to spread comparisons across tasks.
_TILE_ROWS = 1_000


def find_similar_pairs(
    rows: DataFrame,
    block: Sequence[str],
    key: str,
    text: str,
    max_distance: int,
    pair_filter: str = "true",
) -> DataFrame:
    """Return similar pairs per block as structs `a` and `b` (lower `key` first) with their Levenshtein `distance`.

    `key` must be unique within a block. `pair_filter` is an additional SQL predicate on `a` and `b`,
    applied before the expensive distance calculation.
    """
    blocked = rows.select(struct(*block).alias("block"), struct("*").alias("row"))
    block_sizes = (
        blocked.groupBy("block").agg(expr("count(*) AS size")).where("size > 1")
    )
    block_rows = materialize(null_safe_join(blocked, block_sizes, ["block"]))

    small_blocks = block_rows.where(f"size <= {SMALL_BLOCK_THRESHOLD}")
    signatures = small_blocks.selectExpr(
        "block",
        "row",
        "'' AS bigram",
        "CAST(array() AS ARRAY<STRING>) AS rarer",
        "1L AS tiles",
    )
    large_blocks = block_rows.where(f"size > {SMALL_BLOCK_THRESHOLD}")
    if not large_blocks.isEmpty():
        signatures = signatures.unionByName(
            materialize(
                _select_rarest_bigrams(large_blocks, key, text, 2 * max_distance + 1)
            )
        )

    left = signatures.selectExpr(
        "block",
        "bigram",
        "explode(sequence(0L, tiles - 1)) AS tile",
        "row AS a",
        "rarer",
    )
    right = signatures.selectExpr(
        "block",
        "bigram",
        f"pmod(xxhash64(row.{key}), tiles) AS tile",
        "row AS b",
        "rarer",
    )
    return (
        left.alias("one")
        .join(right.alias("other"), ["block", "bigram", "tile"])
        .where(
            f"a.{key} < b.{key} AND ({pair_filter}) AND NOT arrays_overlap(one.rarer, other.rarer)"
        )
        .select(
            "a",
            "b",
            levenshtein(f"a.{text}", f"b.{text}", max_distance).alias("distance"),
        )
        .where("distance >= 0")
    )


def _select_rarest_bigrams(
    block_rows: DataFrame, key: str, text: str, count: int
) -> DataFrame:
    # Add an empty bigram to every string so that strings too short to share a real one can still match.
    bigrams_expr = (
        f"array_union(regexp_extract_all(row.{text}, '(?s)(?=(..)).', 1), array(''))"
    )
    # The input is partitioned by block, so repartition to spread large blocks before the explode.
    repartitioned = block_rows.withColumn("holder", col("row")[key]).repartition(
        "holder"
    )
    exploded = repartitioned.selectExpr(
        "block", "row", "holder", f"explode({bigrams_expr}) AS bigram"
    )
    frequencies = exploded.groupBy("block", "bigram").agg(expr("count(*) AS holders"))
    with_frequencies = null_safe_join(exploded, frequencies, ["block", "bigram"])
    rarest = top_n_per_key(
        with_frequencies, ["block", "holder"], ["holders", "bigram"], count
    )
    preceding_window = (
        Window.partitionBy("block", "holder")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rarest = rarest.withColumn("rarer", collect_list("bigram").over(preceding_window))
    return rarest.selectExpr(
        "block", "row", "bigram", "rarer", f"ceil(holders / {_TILE_ROWS}) AS tiles"
    )
