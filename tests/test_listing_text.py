from decimal import Decimal

import pytest

from flatledger import schemas
from flatledger.operators import cleaning
from tests.builders import make_dataframe, key, make_raw_listing, make_crawl_timestamp
from tests.comparison import assert_same_rows, to_records

CASES = [
    (
        {"title": "2-комн. квартира, 54,3 м², 5/9 этаж"},
        {"rooms_count": 2, "area": Decimal("54.3"), "total_floors": 9},
    ),
    (
        {"title": "Студия, 1 024.5 м², 5/9 эт."},
        {"is_studio": True, "rooms_count": 0, "area": Decimal("1024.5")},
    ),
    (
        {"title": "АПАРТАМЕНТЫ-студия, 20,005 м², 1/1 этаж"},
        {"is_apartament": True, "area": Decimal("20.01")},
    ),
    (
        {"title": "2-комн. квартира, 54,3\xa0м², 5/9 этаж"},
        {"area": None, "rejected_for": "no_area"},
    ),
    (
        {"title": None},
        {
            "is_studio": False,
            "is_apartament": False,
            "floor": None,
            "rejected_for": "no_area",
        },
    ),
    (
        {"title": f"1{' ' * 10_000}к {'7' * 10_000} к, 54 м², 5/9 этаж"},
        {"area": Decimal(54), "floor": 5},
    ),
    ({"title": "Квартира, 54 м², 5/9 этаж"}, {"rejected_for": "no_rooms"}),
    ({"title": "1-комн. квартира, 54 м²"}, {"rejected_for": "no_floor"}),
    ({"title": "1-комн. квартира, 0 м², 1/2 этаж"}, {"rejected_for": "fake"}),
    ({"price": "от 12\xa0300\xa0000 ₽"}, {"price": 12_300_000, "rejected_for": None}),
    ({"price": "по запросу"}, {"price": None, "rejected_for": "no_price"}),
    ({"price": "9223372036854775808"}, {"price": None}),
    ({"price": "2 715 000 ₽"}, {"rejected_for": "fake"}),
    ({"price": "2 715 001 ₽"}, {"rejected_for": None}),
    (
        {"address": "Город, ЮЗАО, р-н Липки, 1"},
        {"city": "Город", "okrug": "ЮЗАО", "district": "Липки"},
    ),
    (
        {"address": "Город, ЮЗАО, Р-н Липки"},
        {"district": None, "rejected_for": "no_district"},
    ),
    (
        {"address": "Город, НАО, пос. Дальний"},
        {"district": "НАО", "is_new_moscow": True},
    ),
    (
        {"address": ""},
        {
            "city": "",
            "is_new_moscow": False,
            "flat_hash": key("|5|9|2"),
            "rejected_for": "no_okrug",
        },
    ),
    (
        {"address": "Город, ЮЗАО, ул. Ёлочная, 5к2 A"},
        {"flat_hash": key("городюзаоуллочная5к2|5|9|2")},
    ),
    (
        {"link": "https://listings.example/1/?a=1?b"},
        {"link": "https://listings.example/1/"},
    ),
    (
        {"metro": "Парковая15 минут пешком"},
        {"metro_name": "Парковая", "metro_min": 15, "metro_type": "walk"},
    ),
    (
        {"metro": "Цех 3612 минут на транспорте"},
        {"metro_name": "Цех ", "metro_min": 3612, "metro_type": "transport"},
    ),
    (
        {"metro": None},
        {
            "metro_name": None,
            "metro_min": None,
            "metro_type": None,
            "rejected_for": None,
        },
    ),
]


@pytest.fixture(scope="module")
def typed(spark):
    raw_df = make_dataframe(
        spark,
        [
            make_raw_listing(id=index, **overrides)
            for index, (overrides, _) in enumerate(CASES)
        ],
        schemas.RAW,
    )
    return {row["id"]: row for row in to_records(cleaning.parse_raw_listings(raw_df))}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_parses_raw_text_fields(typed, number):
    _, expected = CASES[number]
    assert {name: typed[number][name] for name in expected} == expected


def test_deduplication_keeps_latest_valid_row_and_reports_rejected_rows(spark):
    latest_valid_row = make_raw_listing(id=2, parsed_at=make_crawl_timestamp(1, 10))
    expected_rejections = [
        (make_raw_listing(id=9, parsed_at=make_crawl_timestamp(1, 5)), "duplicate"),
        (latest_valid_row | {"id": 1}, "duplicate"),
        (latest_valid_row | {"id": None}, "duplicate"),
        (latest_valid_row | {"price": "12 300 001"}, "duplicate"),
        (latest_valid_row | {"description": None}, "duplicate"),
        *[(latest_valid_row, "duplicate")] * 20,
        (
            latest_valid_row | {"parsed_at": make_crawl_timestamp(1, 99), "price": "1"},
            "fake",
        ),
    ]
    raw_df = make_dataframe(
        spark, [row for row, _ in expected_rejections] + [latest_valid_row], schemas.RAW
    )
    [cleaned_row] = to_records(cleaning.clean(raw_df))
    assert (cleaned_row["id"], cleaned_row["price"], cleaned_row["description"]) == (
        2,
        12_300_000,
        latest_valid_row["description"],
    )
    assert_same_rows(
        cleaning.get_rejected_rows(raw_df),
        [row | {"outcome": outcome} for row, outcome in expected_rejections],
    )


def test_normalise_spaces_fixes_titles_with_non_breaking_spaces(spark):
    raw_df = make_dataframe(
        spark,
        [make_raw_listing(title="2-комн. квартира, 54,3\xa0м², 5/9\xa0этаж")],
        schemas.RAW,
    )
    assert cleaning.clean(raw_df).isEmpty()
    assert cleaning.clean(cleaning.normalise_spaces(raw_df)).first().area == Decimal(
        "54.3"
    )


def test_deduplication_breaks_ties_by_raw_text_columns_in_fixed_order(spark):
    tiebreak_columns = ["link", "title", "address", "metro", "description"]
    rows = []
    for index, column in enumerate(tiebreak_columns):
        base_row = make_raw_listing(on=index)
        # The rejected row ranks lower on this column only, and higher on every later tie-breaker.
        rows.append(base_row | {column: base_row[column] + "!"})
        rows.append(
            base_row
            | {name: base_row[name] + "!" for name in tiebreak_columns[index + 1 :]}
        )
    expected = [row | {"outcome": "duplicate"} for row in rows[::2]]
    assert_same_rows(
        cleaning.get_rejected_rows(make_dataframe(spark, rows, schemas.RAW)), expected
    )
