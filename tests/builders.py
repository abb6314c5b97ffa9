"""Test data builders. All listings, addresses and pages are synthetic."""

import hashlib
import html
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatledger.sources.tables import INPUT_SCHEMAS

OPEN_END_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-12-17."""
    return date(2025, 12, 16) + timedelta(number)


def make_crawl_timestamp(number: int, seconds: float = 0) -> datetime:
    return datetime.combine(day(number), time(23)) + timedelta(seconds=seconds)


def key(name: object) -> str:
    return hashlib.md5(str(name).encode()).hexdigest()


def make_raw_listing(number: int = 1, on: int = 1, **overrides) -> dict:
    """Build a valid raw listing. Each `number` identifies a distinct flat."""
    return {
        "snapshot_date": day(on),
        "id": 7_000_000 + number,
        "link": f"https://listings.example/sale/flat/{7_000_000 + number}/?from=list",
        "title": "2-комн. квартира, 54,3 м², 5/9 этаж",
        "price": "12 300 000 ₽",
        "address": f"Ветрополь, ЮЗАО, р-н Липки, ул. Ёлочная, {number}",
        "metro": "Парковая7 минут пешком",
        "parsed_at": make_crawl_timestamp(on, number),
        "description": "Светлая квартира",
    } | overrides


def _make_flat_attributes(flat: str) -> dict:
    return {
        "flat_hash": flat,
        "link": f"https://listings.example/sale/flat/{flat}/",
        "title": "2-комн. квартира, 50 м², 5/9 этаж",
        "is_apartament": False,
        "is_studio": False,
        "area": Decimal(50),
        "rooms_count": 2,
        "floor": 5,
        "total_floors": 9,
        "is_new_moscow": False,
        "address": "Ветрополь, ЮЗАО, р-н Липки, ул. Ёлочная, 1",
        "city": "Ветрополь",
        "okrug": "ЮЗАО",
        "district": "Липки",
        "metro_name": "Парковая",
        "metro_min": 7,
        "metro_type": "walk",
    }


def make_silver_row(flat: str, on: int, price: int = 10_000_000, **overrides) -> dict:
    """Build a cleaned row for the silver layer."""
    snapshot_fields = {
        "snapshot_date": day(on),
        "id": 1,
        "price": price,
        "parsed_at": make_crawl_timestamp(on),
        "description": None,
    }
    return _make_flat_attributes(flat) | snapshot_fields | overrides


def version(
    number: int,
    flat: str,
    price: int = 10_000_000,
    start: int = 0,
    end: int | None = None,
    **overrides,
) -> dict:
    """Build an SCD2 history row effective between the crawls on days `start` and `end`, or open if `end` is None."""
    validity = {
        "effective_from": make_crawl_timestamp(start),
        "effective_to": (
            OPEN_END_TIMESTAMP if end is None else make_crawl_timestamp(end)
        ),
    }
    return (
        _make_flat_attributes(flat)
        | {"id": number, "price": price, "is_active": end is None}
        | validity
        | overrides
    )


def render_card(row: dict) -> str:
    """Render a raw listing as an HTML card."""

    def render_field(tag: str, attribute: str, text: str | None) -> str:
        return "" if text is None else f"<{tag} {attribute}>{html.escape(text)}</{tag}>"

    return "".join(
        [
            f'<article data-name="CardComponent"><a href="{html.escape(row["link"])}"></a>',
            render_field("span", 'data-mark="OfferTitle"', row["title"]),
            render_field("span", 'data-mark="MainPrice"', row["price"]),
            *(
                render_field("a", 'data-name="GeoLabel"', part)
                for part in row["address"].split(", ")
                if part
            ),
            render_field("div", 'data-name="SpecialGeo"', row["metro"]),
            render_field("div", 'data-name="Description"', row["description"]),
            "</article>",
        ]
    )


def page(page_id: int, markup: str | None, on: int = 1, **overrides) -> dict:
    search_fields = {
        "search_url": "https://listings.example/search?saved=1",
        "page_no": page_id,
    }
    crawl_fields = {
        "page_id": page_id,
        "crawl_date": day(on),
        "fetched_at": make_crawl_timestamp(on, page_id),
        "html": markup,
    }
    return crawl_fields | search_fields | overrides


def make_search_page(on: int, **overrides) -> dict:
    """Build a search page with 30 listings for the given day."""
    return page(
        on,
        "".join(
            render_card(make_raw_listing(number, on, **overrides))
            for number in range(30)
        ),
        on,
    )


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all five input tables; those not given are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
