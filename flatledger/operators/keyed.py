"""Skew-tolerant helpers for joining, ranking and filtering by key."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    row_number,
    when,
)

MAX_GROUP_ROWS = "spark.flatledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
MAX_BROADCAST_ROWS = 200_000

_SAMPLES_PER_FULL_GROUP = 200


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups that are too large for one task, with their approximate `group_rows`.

    Sizes are estimated from a sample to minimize the shuffle. Groups above the limit are almost always
    detected, and some groups half that size are too. This only affects the query plan, never the results.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / max_group_rows)
    threshold = max_group_rows if fraction == 1.0 else _SAMPLES_PER_FULL_GROUP // 2
    sampled_keys = df.select(*keys).sample(fraction, seed=1)
    skewed_keys = sampled_keys.groupBy(*keys).count().where(f"count > {threshold}")
    return skewed_keys.selectExpr(*keys, f"count / {fraction}D AS group_rows")


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small. Runs a count unless given `row_count`."""
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality.

    Unless the lookup is broadcast, each side gets its own shuffle, even if the lookup is already
    aggregated by the join keys. Adaptive query execution needs this to split skewed partitions.
    """
    lookup_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, (expr(f"{key} <=> {alias}") for key, alias in lookup_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(lookup_aliases), join_condition, how).drop(
        *lookup_aliases.values()
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(f"{rank_col} <= {n:d}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    The optimizer pushes a plain `where` below the projection and inlines the expressions, so each
    is re-evaluated once per reference. Filtering through a generator prevents this.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def collect_distinct_dates(
    df: DataFrame, date_col: str = "snapshot_date"
) -> list[date]:
    """Collect the distinct non-null dates in ascending order. Dates are low-cardinality, so collecting is safe."""
    return sorted(
        day for (day,) in df.select(date_col).distinct().collect() if day is not None
    )


def filter_by_dates(
    df: DataFrame, dates: Iterable[date], date_col: str = "snapshot_date"
) -> DataFrame:
    return df.where(col(date_col).isin(sorted(dates)))
