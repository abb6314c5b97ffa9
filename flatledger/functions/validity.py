"""Validity intervals of price history versions. The expressions read `effective_from` and `effective_to`.

A version is valid from its `effective_from` date (inclusive) to its `effective_to` date (exclusive).
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from flatledger.schemas import OPEN_END_TIMESTAMP


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def date_array(dates: Sequence[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)")


def open_end() -> Column:
    return expr(f"TIMESTAMP_NTZ '{OPEN_END_TIMESTAMP}'")


def end_of_day(day: date) -> Column:
    """Return the day's last microsecond. Comparing an uncast timestamp column with it lets Parquet skip row groups."""
    return expr(f"TIMESTAMP_NTZ '{day} 23:59:59.999999'")


def is_valid_during(dates: Sequence[date]) -> Column:
    """Check whether the version is valid on any day from the earliest to the latest of `dates`."""
    if not dates:
        return lit(False)
    overlaps = (col("effective_from") <= end_of_day(max(dates))) & (
        col("effective_to") > end_of_day(min(dates))
    )
    return overlaps & expr("date(effective_from) < date(effective_to)")


def valid_index_range(dates: Sequence[date]) -> dict[str, Column]:
    """Return indices such that the version is valid on `dates[start:stop]`. Dates must be distinct and ascending."""
    date_ranges = [
        [day for _, day in group]
        for _, group in groupby(
            enumerate(dates), lambda pair: pair[1].toordinal() - pair[0]
        )
    ]

    def count_dates_before(timestamp_col: str) -> Column:
        range_counts = [
            f"least(greatest(datediff(date({timestamp_col}), DATE '{days[0]}'), 0), {len(days)})"
            for days in date_ranges
        ]
        return expr(" + ".join(range_counts) or "0")

    return {
        "start": count_dates_before("effective_from"),
        "stop": count_dates_before("effective_to"),
    }
