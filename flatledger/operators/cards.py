"""Extract listing cards and crawl coverage metrics from crawled search result pages."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    contains,
    desc,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
)
from pyspark.sql.pandas.types import from_arrow_type

from flatledger import schemas
from flatledger.functions import listing_text
from flatledger.functions.markup import Selector, parse
from flatledger.functions.validity import date_array
from flatledger.operators.keyed import (
    collect_distinct_dates,
    first_per_key,
    null_safe_join,
    filter_without_pushdown,
)
from flatledger.runtime import (
    limit_arrow_batch_size,
    materialize,
    pickle_module_by_value,
    repartition_if_small,
)

pickle_module_by_value(__name__)

# Selectors for result page elements, plus the site's text for the access-blocked notice and the next-page link.
CARD = Selector("article", "data-name", "CardComponent")
LINK = Selector("a", "href")
TITLE = Selector("span", "data-mark", "OfferTitle")
SUBTITLE = Selector("span", "data-mark", "OfferSubtitle")
PRICE = Selector("span", "data-mark", "MainPrice")
ADDRESS_PART = Selector("a", "data-name", "GeoLabel")
METRO = Selector("div", "data-name", "SpecialGeo")
DESCRIPTION = Selector("div", "data-name", "Description")
SUMMARY = Selector("div", "data-name", "SummaryHeader")
RESULT_COUNT = Selector("h5")
PAGINATION = Selector("nav", "data-name", "Pagination")
PAGE_LINK = Selector("a")
BLOCK_NOTICE = "Кажется, у вас включён VPN"
NEXT_PAGE = "Дальше"

_DAILY_AD_KEY = ["id", "crawl_date"]
_CARD_SORT_KEY = ["page_id", "position"]
_CARDS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(
            ["link", "title", "price", "address", "metro", "description"], pa.string()
        )
    )
)
_PAGE_METADATA_TYPE = pa.struct(
    {"heading": pa.string(), "has_next": pa.bool_(), "cards": pa.int32()}
)


def extract_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card, including duplicates. Missing fields are null; malformed pages never fail the job.

    `parsed_at` combines the crawl date with the fetch's time of day, so a crawl that runs past
    midnight still belongs to a single day.
    """

    @arrow_udf(from_arrow_type(_CARDS_TYPE))
    def parse_cards(html_batch: pa.Array) -> pa.Array:
        # Convert to Arrow one page at a time, since cards use far more memory as Python objects.
        page_arrays = [
            pa.array([list(_iter_page_cards(html.as_py() or ""))], _CARDS_TYPE)
            for html in html_batch
        ]
        return pa.chunked_array(page_arrays, _CARDS_TYPE).combine_chunks()

    cards = repartition_if_small(
        limit_arrow_batch_size(pages).select(
            "page_id", "crawl_date", "fetched_at", "html"
        )
    ).select(
        "page_id",
        "crawl_date",
        expr(
            "timestampadd(DAY, datediff(crawl_date, date(fetched_at)), fetched_at) AS parsed_at"
        ),
        posexplode(parse_cards("html")).alias("index", "card"),
    )
    return (
        cards.select("*", "card.*")
        .withColumn("id", listing_text.extract_ad_id("link"))
        .selectExpr(
            "page_id", "index + 1 AS position", "crawl_date", *schemas.RAW_RECORD.names
        )
    )


def first_sightings(cards: DataFrame) -> DataFrame:
    """Deduplicate to the first card per ad and day. Cards without a link are dropped; null ids count as one ad."""
    return first_per_key(
        filter_without_pushdown(cards, expr("link IS NOT NULL")),
        _DAILY_AD_KEY,
        _CARD_SORT_KEY,
    )


def as_raw_listings(cards: DataFrame) -> DataFrame:
    """Project cards to the raw layer schema, using the crawl date as the snapshot date."""
    return cards.selectExpr("crawl_date AS snapshot_date", *schemas.RAW_RECORD.names)


def skipped_cards(cards: DataFrame) -> DataFrame:
    """Return the cards that `first_sightings` drops, with the reason and the card retained instead."""
    report_cols = [*_CARD_SORT_KEY, "crawl_date", "id", "link"]
    cards = materialize(cards.select(*report_cols, "price"))
    retained_df = first_sightings(cards).selectExpr(
        *_DAILY_AD_KEY, "struct(page_id, position, price) AS kept"
    )
    duplicates_df = (
        null_safe_join(cards.where("link IS NOT NULL"), retained_df, _DAILY_AD_KEY)
        .where("page_id != kept.page_id OR position != kept.position")
        .selectExpr(
            *report_cols,
            "IF(id IS NULL, 'repeat_without_id', 'repeat') AS reason",
            "kept.page_id AS kept_page_id",
            "kept.position AS kept_position",
            "NOT price <=> kept.price AS price_differs",
        )
    )
    missing_link_df = cards.where("link IS NULL").selectExpr(
        *report_cols, "'no_link' AS reason"
    )
    return duplicates_df.unionByName(missing_link_df, allowMissingColumns=True)


def crawl_coverage(pages: DataFrame) -> DataFrame:
    """Report whether each saved search was fully crawled on each date.

    Ads missed by an incomplete crawl would appear as sold flats in the history. If a page was
    fetched more than once, the latest fetch is used.
    """
    search_key = ["crawl_date", "search_url"]
    latest_df = first_per_key(
        _extract_page_metadata(pages), [*search_key, "page_no"], [desc("page_id")]
    )
    crawled_df = latest_df.groupBy(*search_key).agg(
        expr("count(*) AS page_count"),
        expr("sum(cards) AS card_count"),
        expr("min_by(announced, page_no) AS announced"),
        expr(
            """CASE WHEN bool_or(blocked) THEN 'blocked' WHEN bool_or(failed) THEN 'failed'
                    WHEN max_by(has_next, page_no) THEN 'cut_short' ELSE 'complete' END AS status"""
        ),
    )
    dates = date_array(collect_distinct_dates(pages, "crawl_date"))
    expected_df = (
        pages.select("search_url").distinct().withColumn("crawl_date", explode(dates))
    )
    return expected_df.join(crawled_df, search_key, "left").fillna(
        {"page_count": 0, "card_count": 0, "status": "missing"}
    )


def _iter_page_cards(html: str) -> Iterator[dict]:
    page = parse(
        html, [CARD, LINK, TITLE, SUBTITLE, PRICE, ADDRESS_PART, METRO, DESCRIPTION]
    )
    for card in page.all(CARD):
        # When the title is marketing text, the listing details are in the subtitle.
        subtitle = card.first_text(SUBTITLE)
        yield {
            "link": card.first_value(LINK),
            "title": card.first_text(TITLE) if subtitle is None else subtitle,
            "price": card.first_text(PRICE),
            "address": ", ".join(part.text() for part in card.all(ADDRESS_PART)),
            "metro": card.first_text(METRO),
            "description": card.first_text(DESCRIPTION, strip_pieces=True),
        }
    # Break reference cycles between elements so the page is freed without waiting for the garbage collector.
    page.found.clear()


def _extract_page_metadata(pages: DataFrame) -> DataFrame:
    def parse_metadata(html: str) -> dict:
        page = parse(html, [CARD, SUMMARY, RESULT_COUNT, PAGINATION, PAGE_LINK])
        headings = (
            heading.text()
            for summary in page.all(SUMMARY)
            for heading in summary.all(RESULT_COUNT)
        )
        return {
            "heading": next(headings, None),
            "has_next": any(
                NEXT_PAGE in link.text()
                for nav in page.all(PAGINATION)
                for link in nav.all(PAGE_LINK)
            ),
            "cards": len(list(page.all(CARD))),
        }

    @arrow_udf(from_arrow_type(_PAGE_METADATA_TYPE))
    def parse_metadata_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_metadata(html.as_py() or "") for html in html_batch],
            _PAGE_METADATA_TYPE,
        )

    derived_cols = {
        "announced": listing_text.digits("heading").try_cast("bigint"),
        "blocked": contains("html", lit(BLOCK_NOTICE)),
        "failed": isnull("html"),
    }
    parsed_df = (
        repartition_if_small(limit_arrow_batch_size(pages))
        .withColumn("facts", parse_metadata_batch("html"))
        .select("*", "facts.*")
    )
    return parsed_df.withColumns(derived_cols).drop("html", "facts", "heading")
