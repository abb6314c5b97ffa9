import random
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flatledger import schemas
from flatledger.operators import cards
from flatledger.queries import ingestion, streams
from tests import brute_force
from tests.builders import (
    render_card,
    make_search_page,
    make_dataframe,
    make_raw_listing,
    page,
)
from tests.comparison import assert_same_rows, to_records, read_table_rows


def extract_card_records(spark, *html_pages: str) -> list[dict]:
    pages = [page(page_id, html) for page_id, html in enumerate(html_pages)]
    return to_records(
        cards.extract_cards(make_dataframe(spark, pages, schemas.SEARCH_PAGES)).orderBy(
            "page_id", "position"
        )
    )


def test_extract_cards_matches_reference_parser(spark, folder):
    assert_same_rows(
        ingestion.extract_cards(spark, folder),
        brute_force.extract_cards(read_table_rows(folder, "search_pages")),
    )


def test_card_udf_does_not_materialize_batch_as_python_objects(spark, monkeypatch):
    captured_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured_funcs.append(func)
        or arrow_udf(return_type)(func),
    )
    cards.extract_cards(make_dataframe(spark, [], schemas.SEARCH_PAGES))
    [parse_cards], html_batch = captured_funcs, pa.array(
        [make_search_page(1)["html"]] * 200 + [None]
    )
    [expected] = parse_cards(html_batch[:1]).to_pylist()
    tracemalloc.start()
    try:
        actual = parse_cards(html_batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < html_batch.nbytes / 3
    assert len(expected) == 30 and actual.to_pylist() == [expected] * 200 + [[]]
    assert parse_cards(html_batch[:0]).to_pylist() == []


@pytest.mark.parametrize("read", [cards.extract_cards, cards.crawl_coverage])
def test_page_readers_limit_arrow_batch_bytes(spark, read):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    session = spark.newSession()
    read(make_dataframe(session, [make_search_page(1)], schemas.SEARCH_PAGES))
    sizes_df = session.range(0, 300, 1, 1).select(
        batch_bytes(expr("rpad(id, 100000, ' ')")).alias("size")
    )
    assert sizes_df.selectExpr("max(size)").first()[0] < 9_000_000


def test_batch_and_stream_keep_first_card_per_listing(spark, folder):
    expected = brute_force.extract_raw_listings(read_table_rows(folder, "search_pages"))
    assert_same_rows(ingestion.raw_ingest_job(spark, folder), expected)
    assert_same_rows(streams.stream_raw_ingest(spark, folder), expected)


def test_skipped_cards_are_reported_with_reason(spark, folder):
    all_cards = brute_force.extract_cards(read_table_rows(folder, "search_pages"))
    deduplicated_cards = brute_force.deduplicate_cards(all_cards)
    expected = []
    for card in all_cards:
        kept_card = (
            {}
            if card["link"] is None
            else deduplicated_cards[card["crawl_date"], card["id"]]
        )
        if kept_card is not card:
            expected.append(
                {
                    name: card[name]
                    for name in ("page_id", "position", "crawl_date", "id", "link")
                }
                | {
                    "reason": (
                        "no_link"
                        if not kept_card
                        else "repeat_without_id" if card["id"] is None else "repeat"
                    ),
                    "kept_page_id": kept_card.get("page_id"),
                    "kept_position": kept_card.get("position"),
                    "price_differs": (
                        kept_card["price"] != card["price"] if kept_card else None
                    ),
                }
            )
    assert_same_rows(ingestion.skipped_cards(spark, folder), expected)


def compute_expected_coverage(pages: list[dict]) -> dict:
    documents = [brute_force.document(row["html"]) for row in pages]
    if not pages:
        return {
            "page_count": 0,
            "card_count": 0,
            "announced": None,
            "status": "missing",
        }
    headings = [
        text
        for header in documents[0].find_all("div", name="SummaryHeader")
        for text in header.texts("h5")
    ]
    digits = "".join(filter(str.isdigit, headings[0])) if headings else ""
    pagination_labels = [
        text
        for nav in documents[-1].find_all("nav", name="Pagination")
        for text in nav.texts("a")
    ]
    status_conditions = {
        "blocked": any(cards.BLOCK_NOTICE in (row["html"] or "") for row in pages),
        "failed": any(row["html"] is None for row in pages),
        "cut_short": any(cards.NEXT_PAGE in text for text in pagination_labels),
        "complete": True,
    }
    return {
        "page_count": len(pages),
        "card_count": len(brute_force.extract_cards(pages)),
        "announced": int(digits) if digits and int(digits) < 2**63 else None,
        "status": next(
            status for status, applies in status_conditions.items() if applies
        ),
    }


def test_crawl_coverage_reports_every_search_and_date(spark, folder):
    pages = sorted(
        read_table_rows(folder, "search_pages"),
        key=lambda row: (row["page_no"], row["page_id"]),
    )
    expected = []
    for crawl_date, url in product(
        {row["crawl_date"] for row in pages}, {row["search_url"] for row in pages}
    ):
        latest_pages = {
            row["page_no"]: row
            for row in pages
            if (row["crawl_date"], row["search_url"]) == (crawl_date, url)
        }
        expected.append(
            {"crawl_date": crawl_date, "search_url": url}
            | compute_expected_coverage(list(latest_pages.values()))
        )
    assert_same_rows(ingestion.crawl_coverage(spark, folder), expected)


def test_extract_cards_matches_reference_on_random_well_nested_html(spark):
    rng = random.Random(3)
    selectors = [
        cards.CARD,
        cards.TITLE,
        cards.SUBTITLE,
        cards.PRICE,
        cards.ADDRESS_PART,
        cards.METRO,
        cards.DESCRIPTION,
    ]
    texts = [
        " раз ",
        "два\n",
        "&nbsp;",
        "&lt;div&gt;",
        "1 < 2",
        "<!-- </div> -->",
        "<br>",
        "$1\\",
    ]
    texts.append("<script></div></script>")

    def generate_html(depth: int) -> str:
        if depth == 0 or rng.random() < 0.25:
            return rng.choice(texts)
        selector = rng.choice(selectors)
        quote = rng.choice(['"', "'", ""])
        selector_attribute = f"{selector.attribute}={quote}{selector.value}{rng.choice(['', '', 'X'])}{quote}"
        attributes = " ".join(
            rng.sample(
                [
                    selector_attribute,
                    'title="a > b"',
                    "hidden",
                    f'href="/{depth}234567?a&amp;b"',
                ],
                3,
            )
        )
        return f"<{selector.tag} {attributes}>{''.join(generate_html(depth - 1) for _ in range(3))}</{selector.tag}>"

    documents = [
        f'<article data-name="CardComponent">{generate_html(5)}</article>{generate_html(4)}'
        for _ in range(150)
    ]
    pages = [page(page_id, document) for page_id, document in enumerate(documents)]
    assert_same_rows(
        cards.extract_cards(make_dataframe(spark, pages, schemas.SEARCH_PAGES)),
        brute_force.extract_cards(pages),
    )


def test_extract_cards_handles_malformed_and_large_pages(spark):
    # Synthetic, deliberately malformed HTML.
    valid_card = render_card(make_raw_listing())
    long_text = "слово & " * 100_000 + "конец"
    malformed_fragments = ["<!--", "<script>", "&#" + "9" * 5000]
    malformed_fragments += [
        '<a href="' + "<a " * 20_000,
        "<div>" * 20_000,
        "<a " + "x=y " * 20_000,
    ]
    opening_tags = '<article data-name="CardComponent"><div data-name="Description">'
    actual = extract_card_records(
        spark,
        render_card(make_raw_listing(description=long_text)),
        *(valid_card + opening_tags + fragment for fragment in malformed_fragments),
    )
    assert actual[0]["description"] == long_text
    assert [row["price"] for row in actual if row["position"] == 1] == [
        make_raw_listing()["price"]
    ] * 7


def test_preserves_query_parameters_resembling_html_entities(spark):
    link = '<a href="/?a&copy=1&region=2&amp;b&#61;"></a>'
    [card] = extract_card_records(
        spark, f'<article data-name="CardComponent">{link}</article>'
    )
    assert card["link"] == "/?a&copy=1&region=2&b="


def test_preserves_deeply_nested_text_and_control_characters(spark):
    def render_description_card(content: str) -> str:
        return f'<article data-name="CardComponent"><div data-name="Description">{content}</div>after</article>'

    nested_html = [
        f"A{'<div>' * depth}B{'</div>' * depth}C" for depth in (65, 1000, 50_000)
    ]
    actual = extract_card_records(
        spark, *map(render_description_card, [*nested_html, "a\x0eb\x0fc"])
    )
    assert [row["description"] for row in actual] == [
        "ABC",
        "ABC",
        "ABC",
        "a\x0eb\x0fc",
    ]
