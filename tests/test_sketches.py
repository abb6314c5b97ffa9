"""Compare approximate reports with exact results on inputs large enough to make the sketches lossy."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from flatledger.functions.validity import dates_between
from flatledger.queries import market
from flatledger.queries.common import FIRST_REPORT_DATE, LAST_REPORT_DATE
from flatledger.reports import sketches
from tests.builders import day
from tests.comparison import assert_same_rows, to_records, read_table_rows


@pytest.fixture(scope="module")
def many_versions(spark):
    return spark.range(0, 60_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 'ЦАО', 'ЗАО') AS okrug",
        "IF(id % 50 = 0, NULL, 'Липки') AS district",
        "5000000 + pmod(xxhash64(id), 9000000) + 300000 * (id % 13) AS price",
        "CAST(id % 97 AS DECIMAL(10, 2)) AS area",
        "id % 4 != 0 AS is_active",
        "timestampadd(DAY, id % 13, TIMESTAMP_NTZ '2025-12-14 23:00:00') AS effective_from",
        "timestampadd(DAY, id % 17 - 1, effective_from) AS effective_to",
    )


def assert_near_rank(
    estimate: float, values: list[float], quantile: float, tolerance: float
):
    values = sorted(values)
    assert bisect_right(values, estimate) >= max(
        math.floor(len(values) * (quantile - tolerance)), 1
    )
    assert bisect_left(values, estimate) < min(
        math.ceil(len(values) * (quantile + tolerance)) + 1, len(values)
    )


def check_quantiles(result_df, history_rows: list[dict]):
    prices_per_meter = defaultdict(list)
    for row in history_rows:
        for okrug in (
            (row["okrug"], None) if row["is_active"] and row["area"] > 0 else ()
        ):
            prices_per_meter[okrug].append(row["price"] / float(row["area"]))
    rows = result_df.collect()
    assert len(rows) == len(prices_per_meter) * len(sketches.PERCENTILES)
    for row in rows:
        assert (row.level, row.total_flats) == (
            "okrug" if row.okrug else "all",
            len(prices_per_meter[row.okrug]),
        )
        assert_near_rank(
            row.price_per_meter,
            prices_per_meter[row.okrug],
            row.percentile / 100,
            0.005,
        )


def check_medians(result_df, history_rows: list[dict], dates):
    prices_per_meter = defaultdict(list)
    for row in history_rows:
        for date in dates if row["area"] > 0 and row["district"] is not None else ():
            if row["effective_from"].date() <= date < row["effective_to"].date():
                prices_per_meter[date, row["okrug"], row["district"]].append(
                    row["price"] / float(row["area"])
                )
    rows = result_df.collect()
    assert {row[:3]: row.total_flats for row in rows} == {
        group: len(values) for group, values in prices_per_meter.items()
    }
    for row in rows:
        assert_near_rank(
            row.median_price_per_meter, prices_per_meter[row[:3]], 0.5, 0.01
        )


def check_distinct_ads(result_df, raw_rows: list[dict]):
    ids_by_date = defaultdict(list)
    for row in raw_rows:
        ids_by_date[row["snapshot_date"]].append(row["id"])
    rows = result_df.collect()
    assert {row.snapshot_date: row.total_rows for row in rows} == {
        date: len(ad_ids) for date, ad_ids in ids_by_date.items()
    }
    for row in rows:
        for column, window_days in {
            "day_ads": 1,
            "week_ads": 7,
            "total_ads": math.inf,
        }.items():
            ad_ids = {
                ad_id
                for date in ids_by_date
                if 0 <= (row.snapshot_date - date).days < window_days
                for ad_id in ids_by_date[date]
            } - {None}
            assert row[column] == pytest.approx(len(ad_ids), rel=0.05)


def check_addresses(result_df, raw_rows: list[dict]):
    counts = Counter(row["address"] for row in raw_rows if row["address"])
    total = counts.total()
    estimates = {row.address: row for row in result_df.collect()}
    assert {
        address for address, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for address, row in estimates.items():
        assert row.total_rows == total
        assert (
            abs(row.approx_rows - counts[address]) <= 0.001 * total <= counts[address]
        )


def test_approximate_queries_stay_within_error_bounds(spark, folder):
    history_rows = read_table_rows(folder, "history_flats")
    raw_rows = read_table_rows(folder, "raw_listings")
    dates = dates_between(FIRST_REPORT_DATE, LAST_REPORT_DATE)
    check_quantiles(market.approx_price_quantiles(spark, folder), history_rows)
    check_medians(market.approx_district_history(spark, folder), history_rows, dates)
    check_distinct_ads(market.approx_distinct_ads(spark, folder), raw_rows)
    check_addresses(market.approx_frequent_addresses(spark, folder), raw_rows)


def test_rank_error_is_bounded_for_large_groups(many_versions):
    history_rows = to_records(many_versions)
    check_quantiles(sketches.estimate_price_quantiles(many_versions), history_rows)
    for dates in (
        [day(1)],
        dates_between(day(1), day(16)),
        [day(day_number) for day_number in (-9, 1, 2, 3, 8, 21)],
    ):
        check_medians(
            sketches.estimate_district_medians(many_versions, dates),
            history_rows,
            dates,
        )


def test_distinct_ad_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    raw_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "date_add(DATE '2025-12-17', int(id % 4) * 3) AS snapshot_date",
        "IF(id % 4 = 0, NULL, id DIV 2) AS id",
    )
    result_df = sketches.estimate_distinct_ads(sketches.ad_sketches(raw_df))
    check_distinct_ads(result_df, to_records(raw_df))
    duplicated_result_df = sketches.estimate_distinct_ads(
        sketches.ad_sketches(raw_df.union(raw_df).repartition(3))
    )
    assert_same_rows(
        duplicated_result_df.drop("total_rows"), result_df.drop("total_rows")
    )


def test_finds_frequent_addresses_in_high_cardinality_input(spark):
    address_expr = """CASE WHEN id % 500 = 0 THEN 'just enough' WHEN id % 1010 = 1 THEN 'too few'
                      WHEN id % 3 = 0 THEN 'estate' ELSE string(id) END AS address"""
    raw_df = spark.range(0, 200_000, 1, 4).selectExpr(address_expr)
    check_addresses(sketches.find_frequent_addresses(raw_df), to_records(raw_df))
