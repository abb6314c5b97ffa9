"""Small edge-case input tables: nulls, ties, duplicates, boundary values and one hot key in a third of the rows.

All data is synthetic, including the deliberately malformed lines and pages.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import (
    OPEN_END_TIMESTAMP,
    render_card,
    day,
    key,
    make_raw_listing,
    make_crawl_timestamp,
    page,
    make_silver_row,
    version,
)

EDGE_CASE_TEXTS = {
    "title": [
        None,
        "",
        "Заезжай и живи",
        "СТУДИЯ, 1 024.5 м², 5/9 эт.",
        "Апартаменты-студия, 20,005 м², 1/1 этаж",
        "2-комн. квартира, 54,3\xa0м², 5/9 этаж",
        "1-комн. квартира, 0 м², 5/9 этаж",
        "квартира, 54. м², 5/9 этаж",
        "3-комн., м², 2/3 этаж",
        "1-комн. , м², 2/3 этаж",
        "1-комн. ,5 м², 02/03 этаж",
        "2-комн. квартира, 99999999,995 м², 5/9 этаж",
        "99999999999-комн. квартира, 54 м², 99999999999/99999999999 этаж",
        "2-комн. квартира,\n54 м²",
    ],
    "price": [
        None,
        "",
        "по запросу",
        "от 12\xa0300\xa0000 ₽",
        "2 715 000",
        "2 715 001",
        "9" * 19,
        f"{7_000_000:032}",
    ],
    "address": [
        "",
        "Ветрополь",
        "Ветрополь, НАО, пос. Дальний, 3",
        "Ветрополь, ЮЗАО, Р-н Липки",
        "Ветрополь, ЮЗАО, р-н  , 4",
        "Заречный край, р-нЛипки , 4",
        "ВЕТРОПОЛЬ, ЮЗАО, р-н Липки, ул ёлочная 1",
    ],
    "metro": [
        None,
        "",
        "5 минут пешком",
        "Промзона 75 минут на транспорте",
        "Две\nстроки3 минуты Пешком",
        "Две\rчасти3 минуты пешком",
        "Дальняя99999999999 минут пешком",
    ],
    "description": [None, "", ' "Кавычки" \\ и\nстроки 🏠 '],
    "link": ["nolink", "https://listings.example/promo/123456/?back=/7654321"],
    "id": [None, 7_000_001],
}

EDGE_CASE_PAGES = [
    None,
    "",
    "<h1>Кажется, у вас включён VPN</h1>",
    """<script>var stub = '<article data-name="CardComponent"></article>';</script>
       <style>a>b{content:'<article data-name="CardComponent">'}</style>
       <!-- <article data-name="CardComponent"></article> -->
       <article data-name="CardComponentTop"><a href="/1111111"></a></article>
       <article title='data-name="CardComponent"' xdata-name="CardComponent"></article>
       <article data-name="CardComponent"></article>""",
    """<div data-name="SummaryHeader"><div><h5>Найдено <b>1</b>&#160;234</h5></div><h5>9</h5></div>
       <ARTICLE class=top DATA-NAME = 'CardComponent'><a name="top" title="4 > 3 href='no'"></a>
       <a class=go href='/flat/7654321/?a=1&amp;b="2"'>…</a>
       <span data-mark="OfferTitle">Лозунг</span><span data-mark=OfferSubtitle></span>
       <span data-mark="MainPriceNote">торг</span>
       <span data-mark="MainPrice"><span>7&nbsp;000</span> 000<!-- --> &#8381;</span>
       <a data-name="GeoLabel"> А &amp;amp; Б </a><a data-name="GeoLabel"></a><a data-name="GeoLabel">&numero; 5</a>
       <div data-name="SpecialGeo"><div><div>Пар</div>ковая</div><br><div>3 < 4</div></div>
       <div data-name="Description">\n<p>&nbsp;Раз <b> два</b>  три </p> <!-- x --> и<!-- --> всё </div></ARTICLE>
       <div data-name="Description">вне карточки</div>
       <nav data-name="Pagination"><a>1</a><a><span>Даль</span>ше</a></nav>""",
    """<article data-name="CardComponent"><a href="">пусто</a><article><span data-mark="MainPrice">1</span></article>
       <span data-mark="OfferTitle">после вложенной</span></article>
       <article data-name="CardComponent"><a href="/promo/1/"></a><span data-mark="MainPrice">2</span></article>
       <div data-name="SummaryHeader"><h5>99999999999999999999</h5></div><nav><a>Дальше</a></nav>""",
]

_VALID_LINE_PREFIX = '{"id": 1, "link": "a", "parsed_at": "2025-12-17T23:00:00"'
EDGE_CASE_LINES = [
    "",
    " \t\r",
    "\xa0",
    "null",
    "[]",
    '"text"',
    "not json",
    "{}",
    _VALID_LINE_PREFIX,
    f" {_VALID_LINE_PREFIX}}} \r",
    f"{_VALID_LINE_PREFIX}}}{_VALID_LINE_PREFIX}}}",
    f"{_VALID_LINE_PREFIX}}},{_VALID_LINE_PREFIX}}}",
    f'{_VALID_LINE_PREFIX}}},{{"end":null}}]}}',
    f"{_VALID_LINE_PREFIX}}}]}}",
    f"{_VALID_LINE_PREFIX}}} tail",
    f"[{_VALID_LINE_PREFIX}}}]",
    f"{_VALID_LINE_PREFIX},}}",
    f"{_VALID_LINE_PREFIX}}}".replace('"', "'"),
    *(
        f"{_VALID_LINE_PREFIX}, {extra}}}"
        for extra in [
            '"x": NaN',
            '"x": 01',
            '"x": [1, }',
            '"x": {"y": tru}',
            '"x": "a\tb"',
            '"x": "\\x"',
            '"x": 1, "x": 2',
            '"": null, "Title": 5, "x": {"id": "inner", "y": [1.5e3, "\\""]}, "z": [], "t": true, "f": false',
            '"\\u0074itle": "\\u041a\\n\\"\\\\\\ud83c\\udfe0", "price": ""',
            '"price": 5',
            '"title": ["a"]',
            '"metro": false',
            '"big": 123456789012345678901234567890, "huge": -1e999',
        ]
    ),
    *(
        f'{{"id": {id_value}, "link": "a", "parsed_at": "2025-12-17T23:00:00.5"}}'
        for id_value in [
            "null",
            '"1"',
            "1.0",
            "1e2",
            "-0",
            "true",
            2**63 - 1,
            2**63,
            -(2**63),
        ]
    ),
    *(
        f'{{"link": "a", "parsed_at": "{timestamp}"}}'
        for timestamp in [
            "2025-02-30T23:00:00",
            "2025-12-17T24:00:00",
            "2025-12-17T23:59:60",
            "2025-12-17 23:00:00",
            "2025-12-17T23:00:00Z",
            "2025-12-17T23:00:00.1234567",
            "2025-12-17T23:00:00\\n",
            "2025-12-17",
            "0000-01-01T00:00:00",
            "2024-02-29T00:00:00.000001",
        ]
    ),
    '{"link": null, "parsed_at": 5}',
    '{"link": "a"}',
]

_HOT_FLAT_HASH = key("hot")
_FLAT_HASHES = [key(number) for number in range(90)]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_listings = _make_raw_listings(rng)
    return {
        "raw_listings": raw_listings,
        "search_pages": _make_search_pages(raw_listings),
        "raw_lines": _make_raw_lines(raw_listings),
        "silver_flats": _make_silver_flats(rng),
        "history_flats": _make_history_flats(rng),
    }


def _make_raw_listings(rng: random.Random) -> list[dict]:
    """Build raw listings: valid on days 1, 4 and 6, edge cases and a hot key on day 2, all invalid on day 3."""
    rows = [
        make_raw_listing(number, day_number, price=f"{rng.choice([11, 12])} 000 000 ₽")
        for day_number in (1, 2, 4, 6)
        for number in rng.sample(range(1, 40), 30)
    ]
    rows += [
        make_raw_listing(1, 2, **{name: value})
        for name, values in EDGE_CASE_TEXTS.items()
        for value in values
    ]
    rows += [
        make_raw_listing(50, 2, title="1-комн. квартира, 40\u2009м², 5/9\xa0этаж")
    ] * 2
    rows += [
        make_raw_listing(
            51, 2, address="ЦАО, м. Цех 7, 1", metro=f"Цех 7{suffix} минут"
        )
        for suffix in ("5", "12", " 3", "")
    ]
    rows += [make_raw_listing(number, 3, title="Без цифр") for number in range(5)]
    for _ in range(90):
        parsed_at = make_crawl_timestamp(2, rng.choice([0, 299.999999, 300, -82_000]))
        listing_id = rng.choice([None, 1, 2])
        price = f"{rng.randint(90, 120)}00000"
        rows.append(
            make_raw_listing(1, 2, id=listing_id, price=price, parsed_at=parsed_at)
        )
    rng.shuffle(rows)
    return rows


def _make_search_pages(raw_listings: list[dict]) -> list[dict]:
    pages = []
    for day_number in (1, 2):
        cards = [
            render_card(row)
            for row in raw_listings
            if row["snapshot_date"] == day(day_number)
        ]
        pages += [
            page(100 * day_number + start, "\n".join(cards[start::7]), day_number)
            for start in range(7)
        ]
    for index, markup in enumerate(EDGE_CASE_PAGES * 2):
        search_url = (
            f"https://listings.example/search?saved={index % len(EDGE_CASE_PAGES) + 2}"
        )
        pages.append(
            page(
                300 - index,
                markup,
                2,
                search_url=search_url,
                page_no=1,
                fetched_at=make_crawl_timestamp(2, 4000.000001),
            )
        )
    return pages


def _make_raw_lines(raw_listings: list[dict]) -> list[dict]:
    def get_file_path(row: dict) -> str:
        return row["snapshot_date"].strftime(
            "sales/year=%Y/month=%m/day=%d/flats.jsonl"
        )

    def to_json_line(row: dict) -> str:
        record = {name: value for name, value in row.items() if name != "snapshot_date"}
        return json.dumps(
            record | {"parsed_at": row["parsed_at"].isoformat()},
            ensure_ascii=row["id"] is None,
        )

    lines = [(get_file_path(row), to_json_line(row)) for row in raw_listings] + [
        (get_file_path(make_raw_listing()), line) for line in EDGE_CASE_LINES
    ]
    invalid_paths = [
        "temp.jsonl",
        "year=2025/month=02/day=30/year=2025/month=12/day=17/a",
        "year=2025/month=12/day=17",
    ]
    lines += [(path, to_json_line(make_raw_listing())) for path in invalid_paths]
    return [
        {"line_id": line_id, "file_path": path, "line_text": line}
        for line_id, (path, line) in enumerate(lines)
    ]


def _make_random_attributes(rng: random.Random) -> dict:
    choice = rng.choice
    street = choice(
        [
            "Лесная",
            "Лесовая",
            "Летняя",
            "Ёлочная",
            "Заозёрная набережная",
            "Заозерная набережн",
        ]
    )
    return {
        "price": choice(
            [9_000_000, 9_100_000, 9_100_001, 9_000_000, 12_000_025, 90_000_000, 0, -5][
                : choice([4, 4, 8])
            ]
        ),
        "area": Decimal(
            choice(
                [
                    "50",
                    "50",
                    "25.6",
                    "50.3",
                    "51",
                    "51.01",
                    f"{rng.randint(30, 90)}.5",
                    "0",
                    "-1",
                ]
            )
        ),
        "okrug": choice(["ЗАО", "ЗАО", "ЗАО", "ЗАО", "ЗАО", "ЦАО", "ЦАО", "зао"]),
        "district": choice(["Липки", "Липки", "Липки", "Липки", "Липки ", "", None]),
        "address": f"Ветрополь, ул. {street}, {choice(['1', '1', '1', '1к', '2'])}",
        "rooms_count": choice([1, 1, 1, 1, 1, 2, -1]),
        "floor": choice([1, 1, 1, 1, 1, 1, 9, 20]),
        "total_floors": choice([9, 9, 9, 9, 9, 9, 19, 0]),
        "is_apartament": rng.random() < 0.2,
        "metro_name": choice(
            [
                "Парковая",
                "Парковая",
                "Парковая ",
                "Парковая",
                None,
                "🏠" * 100,
                "я" * 101,
            ]
        ),
        "metro_min": choice([3, 15, 16, 700, None]),
        "metro_type": choice(
            ["walk", "walk", "walk", "walk", "transport", None, "Walk"]
        ),
    }


def _make_silver_flats(rng: random.Random) -> list[dict]:
    """Build silver rows. Day 3 has no snapshot, day 4 no rows valid for staging and day 5 only half of the flats."""
    rows = []
    for flat in [_HOT_FLAT_HASH, *_FLAT_HASHES, *map(key, range(100, 160))]:
        attributes = _make_random_attributes(rng)
        for day_number in (1, 2, 4, 5, 6):
            attributes = (
                _make_random_attributes(rng) if rng.random() < 0.3 else attributes
            )
            if rng.random() < (0.5 if day_number == 5 else 0.9):
                overrides = {
                    "parsed_at": make_crawl_timestamp(
                        day_number, rng.choice([rng.randint(0, 3000), -82_000])
                    ),
                    **attributes,
                }
                rows.append(
                    make_silver_row(flat, day_number, **overrides)
                    | ({"city": "г" * 51} if day_number == 4 else {})
                )
    rng.shuffle(rows)
    return rows


def _make_history_flats(rng: random.Random) -> list[dict]:
    rows = []
    for flat, version_count in [
        (_HOT_FLAT_HASH, 130),
        *((flat, rng.randint(1, 5)) for flat in _FLAT_HASHES),
    ]:
        effective_from = make_crawl_timestamp(
            -120 if flat == _HOT_FLAT_HASH else rng.randint(-120, -50)
        )
        for index in range(version_count):
            effective_to = effective_from + timedelta(
                hours=rng.choice([24, 24, 0, -30, 0.5] + [240] * (version_count < 9))
            )
            is_open = (
                index == version_count - 1 and rng.random() < 0.8 or rng.random() < 0.15
            )
            overrides = _make_random_attributes(rng) | {
                "link": rng.choice(
                    [
                        f"/{flat}",
                        f"/{flat}",
                        f"/{flat}",
                        "",
                        f"/shared/{rng.randint(0, 60)}",
                    ]
                ),
                "effective_from": effective_from,
                "effective_to": OPEN_END_TIMESTAMP if is_open else effective_to,
                "is_active": is_open != (rng.random() < 0.05),
            }
            rows.append(version(0, flat, **overrides))
            effective_from = effective_to + timedelta(
                days=rng.choice([0, 0, 0, 0, 0, 0, 0, 2, 3, -1])
            )
    ids = rng.sample(range(-50, 5000), len(rows))
    return [row | {"id": row_id} for row, row_id in zip(rows, ids, strict=True)]
