"""Skew-tolerant window functions.

A standard window processes each group in a single task, so it is only used for normal-sized groups.
Oversized groups are range-partitioned into consecutive segments. The window is evaluated within each
segment and combined with a carry-over value computed from one summary row per segment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from flatledger.operators.keyed import (
    broadcast_if_small,
    null_safe_join,
    find_skewed_keys,
    get_max_group_rows,
)
from flatledger.runtime import materialize

_SEGMENT_COLUMN = "_segment"
_SEGMENTS_PER_TASK = 8


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be evaluated segment by segment.

    `over` applies the function to a column over a window: first to `value` within each segment, then to
    the segment summaries. `summarise` aggregates a segment's values given their sort keys, and
    `combine` merges the within-segment result with the carry-over value.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_struct(*columns: str) -> WindowScan:
    """Build a scan for the previous row's `columns` as a struct, null for a group's first row."""
    return WindowScan(
        struct(*columns),
        lambda value, window: lag(value).over(window),
        max_by,
        coalesce,
    )


def lead_struct(*columns: str) -> WindowScan:
    """Build a scan for the next row's `columns` as a struct, null for a group's last row."""
    return WindowScan(
        struct(*columns),
        lambda value, window: lead(value).over(window),
        min_by,
        coalesce,
    )


def max_before(expression: str) -> WindowScan:
    """Build a scan for the maximum over all preceding rows, null if there are none."""
    return WindowScan(
        expr(expression),
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        lambda value, _: F.max(value),
        greatest,
    )


def sum_before(expression: str) -> WindowScan:
    """Build a scan for the sum over all preceding rows, 0 for a group's first row."""
    return WindowScan(
        expr(expression),
        lambda value, window: coalesce(
            F.sum(value).over(_preceding_frame(window)), lit(0)
        ),
        lambda value, _: F.sum(value),
        lambda local_sum, carry: local_sum + carry,
    )


def group_sum(expression: str) -> WindowScan:
    """Build a scan that returns the group total on every row."""
    return WindowScan(
        expr(expression),
        lambda value, window: F.sum(value).over(_unbounded_frame(window)),
        lambda value, _: F.sum(value),
        lambda _, carry: carry,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    segmented: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Build ordered groups from `df`. Skew detection runs eagerly and scans the key columns."""
        skewed_keys = find_skewed_keys(df, keys)
        if skewed_keys.isEmpty():
            return cls(keys, order, df, None)
        skewed_keys = materialize(skewed_keys)
        skewed_key_count, skewed_row_count = skewed_keys.selectExpr(
            "count(*)", "coalesce(sum(group_rows), 0)"
        ).first()
        skewed_keys = broadcast_if_small(skewed_keys.select(*keys), skewed_key_count)
        segment_count = _choose_segment_count(df.sparkSession, skewed_row_count)
        range_partitioned = null_safe_join(
            df, skewed_keys, keys, "left_semi"
        ).repartitionByRange(segment_count, *keys, *order)
        # Range boundaries are resampled on every execution, so materialize to keep segment ids stable.
        segmented = materialize(
            range_partitioned.withColumn(_SEGMENT_COLUMN, spark_partition_id())
        )
        return cls(
            keys, order, null_safe_join(df, skewed_keys, keys, "left_anti"), segmented
        )

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column per scan. Successive scans share one shuffle."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unsegmented = self.whole.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        return replace(
            self,
            whole=unsegmented,
            segmented=None if self.segmented is None else self._scan_segments(scans),
        )

    def with_column(self, name: str, value: Column) -> "OrderedGroups":
        return self._each(lambda df: df.withColumn(name, value))

    def where(self, condition: Column | str) -> "OrderedGroups":
        return self._each(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        """Return all rows, including any columns added so far."""
        return (
            self.whole
            if self.segmented is None
            else self.whole.unionByName(self.segmented.drop(_SEGMENT_COLUMN))
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        segmented = None if self.segmented is None else transform(self.segmented)
        return replace(self, whole=transform(self.whole), segmented=segmented)

    def _scan_segments(self, scans: dict[str, WindowScan]) -> DataFrame:
        segment_keys = [*self.keys, _SEGMENT_COLUMN]
        sort_key = struct(*self.order)
        summaries = self.segmented.groupBy(*segment_keys).agg(
            *(
                scan.summarise(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SEGMENT_COLUMN)
        carry_struct = struct(
            *(
                scan.over(col(name), summary_window).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_lookup = broadcast_if_small(
            materialize(summaries.select(*segment_keys, carry_struct.alias("_carried")))
        )

        segment_window = Window.partitionBy(*segment_keys).orderBy(*self.order)
        result_columns = {
            name: scan.combine(
                scan.over(scan.value, segment_window), col("_carried")[name]
            )
            for name, scan in scans.items()
        }
        return (
            null_safe_join(self.segmented, carry_lookup, segment_keys)
            .withColumns(result_columns)
            .drop("_carried")
        )


def _choose_segment_count(spark: SparkSession, row_count: float) -> int:
    """Allocate several segments per task needed for `row_count`, so that hash partitioning balances the load."""
    task_count = min(
        int(row_count // get_max_group_rows(spark)) + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return _SEGMENTS_PER_TASK * task_count


def build_timelines(history: DataFrame, *extra_columns: str) -> OrderedGroups:
    """Group versions by flat, ordered by `effective_from` and `id`, and include `extra_columns`."""
    versions = history.selectExpr("flat_hash", "effective_from", "id", *extra_columns)
    return OrderedGroups.of(versions, ["flat_hash"], ["effective_from", "id"])
