"""Slow, simple reference parsers for pages and lines, built on the standard library to verify the Spark jobs."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date, datetime
from html.parser import HTMLParser

from flatledger import schemas

FIELDS = schemas.RAW_RECORD.names


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find_all(self, tag: str, **data_attrs: str) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and all(
                    child.attributes.get(f"data-{name}") == data_attrs[name]
                    for name in data_attrs
                ):
                    yield child
                yield from child.find_all(tag, **data_attrs)

    def pieces(self) -> Iterator[str]:
        for child in self.children:
            yield from child.pieces() if isinstance(child, Element) else [child]

    def texts(self, tag: str, **data_attrs: str) -> list[str]:
        return [
            "".join(element.pieces()) for element in self.find_all(tag, **data_attrs)
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(element := Element(tag, dict(reversed(attrs))))
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_comment(self, data):
        self.open[-1].children.append(Element("!", {}))

    def handle_data(self, data):
        siblings = self.open[-1].children
        if self.open[-1].tag not in ("script", "style"):
            siblings.append(
                siblings.pop() + data
                if siblings and isinstance(siblings[-1], str)
                else data
            )


def document(markup: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    return builder.open[0]


def first(values):
    return next(iter(values), None)


def extract_cards(pages: list[dict]) -> list[dict]:
    rows = []
    for page in sorted(pages, key=lambda page: page["page_id"]):
        for position, card in enumerate(
            document(page["html"]).find_all("article", name="CardComponent"), 1
        ):
            link = first(
                anchor.attributes["href"] or ""
                for anchor in card.find_all("a")
                if "href" in anchor.attributes
            )
            descriptions = card.find_all("div", name="Description")
            rows.append(
                {
                    "page_id": page["page_id"],
                    "position": position,
                    "crawl_date": page["crawl_date"],
                    "id": first(map(int, re.findall("/([0-9]{7,15})", link or ""))),
                    "link": link,
                    "title": first(
                        card.texts("span", mark="OfferSubtitle")
                        + card.texts("span", mark="OfferTitle")
                    ),
                    "price": first(card.texts("span", mark="MainPrice")),
                    "address": ", ".join(card.texts("a", name="GeoLabel")),
                    "metro": first(card.texts("div", name="SpecialGeo")),
                    "parsed_at": datetime.combine(
                        page["crawl_date"], page["fetched_at"].time()
                    ),
                    "description": first(
                        "".join(map(str.strip, element.pieces()))
                        for element in descriptions
                    ),
                }
            )
    return rows


def deduplicate_cards(cards: list[dict]) -> dict[tuple, dict]:
    return {
        (card["crawl_date"], card["id"]): card
        for card in reversed(cards)
        if card["link"] is not None
    }


def extract_raw_listings(pages: list[dict]) -> list[dict]:
    unique_cards = deduplicate_cards(extract_cards(pages)).values()
    return [
        {"snapshot_date": card["crawl_date"], **{name: card[name] for name in FIELDS}}
        for card in unique_cards
    ]


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_line(line: dict) -> dict | str:
    """Parse a raw line and return its row, or the rejection reason if it is invalid."""
    try:
        day = date(
            *map(
                int,
                re.findall(r"year=(\d{4})/month=(\d\d)/day=(\d\d)/", line["file_path"])[
                    0
                ],
            )
        )
    except (IndexError, ValueError):
        return "bad_path"
    if not line["line_text"].strip(" \t\r\n"):
        return "blank"
    if (record := parse_json_object(line["line_text"])) is None:
        return "not_object"
    row = {name: record.get(name) for name in FIELDS}
    for name, value in row.items():
        has_valid_type = (
            type(value) is int and -(2**63) <= value < 2**63
            if name == "id"
            else type(value) is str
        )
        if value is not None and not has_valid_type:
            return "bad_type"
    if row["link"] is None:
        return "no_link"
    try:
        timestamp = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", row["parsed_at"], re.ASCII
        )[0]
        return row | {
            "line_id": line["line_id"],
            "snapshot_date": day,
            "parsed_at": datetime.fromisoformat(timestamp),
        }
    except (TypeError, ValueError):
        return "bad_time"


def loaded_lines(lines: list[dict]) -> list[dict]:
    return [row for row in map(read_line, lines) if isinstance(row, dict)]
