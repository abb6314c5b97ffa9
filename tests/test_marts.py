from decimal import Decimal
from fractions import Fraction

import pytest

from flatledger import schemas
from flatledger.operators import marts
from flatledger.queries.marts_sql import DISTRICT_CURRENT, DISTRICTS_ON_ALL_DATES
from flatledger.reports import pricing
from flatledger.sources.tables import read_table
from tests.builders import day, make_dataframe, version
from tests.comparison import assert_same_rows, to_records, run_sql


def make_history_df(spark, rows: list[dict]):
    return make_dataframe(
        spark, [row | {"id": index} for index, row in enumerate(rows)], schemas.HISTORY
    )


def test_means_round_half_away_from_zero_and_medians_half_to_even(spark):
    flats_by_district = {
        "half": [(2_500_025, "10")],
        "inexact area": [(2_240_003_920, "1120")],
        "thirds": [(750_001, "3"), (750_002, "3")],
        "mean of rates": [(100, "1"), (100, "100")],
        "no area": [(5, "0")],
    }
    rows = [
        version(0, "a", price, area=Decimal(area), district=district)
        for district in flats_by_district
        for price, area in flats_by_district[district]
    ]
    mart_rows = marts.district_current(make_history_df(spark, rows)).collect()
    assert {
        row.district: (
            row.avg_price,
            row.avg_price_per_meter,
            row.median_price_per_meter,
        )
        for row in mart_rows
    } == {
        "half": (2_500_025, 250_003, 250_002),
        "inexact area": (2_240_003_920, 2_000_004, 2_000_004),
        "thirds": (750_002, 250_001, 250_000),
        "mean of rates": (100, 51, 50),
        "no area": (5, None, None),
    }


def test_metro_mart_requires_more_than_twenty_flats_within_walking_distance(spark):
    rows = [version(0, "a", metro_name="twenty")] * 20
    rows += [version(0, "a", metro_name="by bus", metro_type="transport")] * 21
    rows += [
        version(0, "a", metro_name="enough", metro_min=minutes)
        for minutes in [701] + [700] * 7 + [None] * 13
    ]
    mart_df = marts.build_metro_current(make_history_df(spark, rows)).select(
        "metro_name", "total_flats", "avg_walking_min"
    )
    assert mart_df.collect() == [("enough", 21, Decimal("700.13"))]


def test_price_drops_require_latest_change_to_exceed_threshold(spark):
    price_histories = {
        "at the limit": [1_100_000, 1_000_000],
        "beyond": [1_100_001, 1_000_000],
        "returned": [900_000, 1, 1],
    }
    rows = [
        version(
            0,
            flat_hash,
            price,
            start=2 * index,
            end=None if index == len(prices) - 1 else 2 * index + 1,
        )
        for flat_hash, prices in price_histories.items()
        for index, price in enumerate(prices)
    ]
    drops_df = marts.price_drops(make_history_df(spark, rows)).select(
        "flat_hash", "drop_abs", "drop_percent"
    )
    assert drops_df.collect() == [("beyond", 100_001, Decimal("9.09"))]


def test_district_history_for_sparse_dates_matches_full_range(spark, awkward_folder):
    dates = [day(day_number) for day_number in (-120, -90, -89, -88, -30, 0)]
    expected = [
        row
        for row in to_records(run_sql(awkward_folder, DISTRICTS_ON_ALL_DATES))
        if row["report_date"] in dates
    ]
    assert_same_rows(
        marts.district_history(
            read_table(spark, awkward_folder, "history_flats"), dates * 2
        ),
        expected,
    )


def test_outlier_trimming_runs_to_convergence_and_keeps_boundary_values(spark):
    prices_by_district = {
        "ladder": [100] * 30 + [10**power for power in range(4, 16, 2)],
        "on the limit": [100] * 9 + [777],
    }
    rows = [
        version(0, "a", price, area=Decimal(3), district=district)
        for district in prices_by_district
        for price in prices_by_district[district]
    ]
    trimmed_df = pricing.compute_trimmed_unit_prices(
        make_history_df(spark, rows)
    ).select("district", "kept_flats", "rounds")
    assert sorted(trimmed_df.collect()) == [("ladder", 30, 6), ("on the limit", 10, 0)]


def test_mispricing_requires_ten_peers_and_ignores_equal_unit_prices(spark):
    prices_by_district = {"nine": [100] * 8 + [900], "ten": [100] * 9 + [900]}
    rows = [
        version(0, "a", price, district=district)
        for district in prices_by_district
        for price in prices_by_district[district]
    ]
    # These unit prices (e.g. 5,030,000 / 50.3) are all exactly 100,000, but differ under floating-point division.
    rows += [
        version(0, "a", area_tenths * 10_000, area=Decimal(area_tenths) / 10)
        for area_tenths in range(300, 700)
    ]
    mispriced_df = pricing.find_mispriced_flats(make_history_df(spark, rows)).select(
        "district", "peers", "side"
    )
    assert mispriced_df.collect() == [("ten", 10, "high")]


def test_comparables_with_equal_area_use_five_lowest_other_ids(spark):
    rows = [version(0, "a", 1000 * 2**index, area=Decimal(1)) for index in range(8)]
    valuations = (
        pricing.value_by_comparables(make_history_df(spark, rows))
        .orderBy("id")
        .collect()
    )
    assert [row.estimated_price for row in valuations] == [8000] * 3 + [4000] * 5
    assert {(row.comparables, row.max_area_gap) for row in valuations} == {(5, 0)}


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_median_near_rounding_boundary_is_rounded_once(request, session, empty_folder):
    middle_flats_by_district = {
        "just above": [(19_940_025, "99.73"), (20_020_896, "100.07")],
        "just below, negative": [(-19_940_025, "99.73"), (-20_020_896, "100.07")],
        "half to even, down": [(600_001, "3"), (600_002, "3")],
        "half to even, up": [(1_400_010, "7"), (1_400_011, "7")],
        "beyond doubles": [(2**62 + 1, "2"), (2**62 + 5, "2")],
    }
    outliers = [(-(10**9), "1"), (2**62, "1")] * 4
    rows = [
        version(0, district, price, area=Decimal(area), district=district)
        for district, flats in middle_flats_by_district.items()
        for price, area in flats + outliers
    ]
    history_df = make_history_df(request.getfixturevalue(session), rows)
    expected = {
        (district, round(sum(price / Fraction(area) for price, area in flats) / 2))
        for district, flats in middle_flats_by_district.items()
    }
    assert ("just above", 200_005) in expected
    for mart_df in (
        marts.district_current(history_df),
        marts.district_history(history_df, [day(1), day(2)]),
    ):
        assert (
            set(mart_df.select("district", "median_price_per_meter").collect())
            == expected
        )
    reference_sql = f"SELECT district, median_price_per_meter FROM ({DISTRICT_CURRENT})"
    sql_result = run_sql(
        empty_folder, reference_sql, history_flats=history_df.toArrow()
    )
    assert {tuple(row.values()) for row in to_records(sql_result)} == expected
