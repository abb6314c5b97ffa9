"""Parse a web page into text blocks, each with its path of block-level elements from the root."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout columns may differ only by id. On other elements, an id is just a link target.
_LAYOUT_TAGS = frozenset("div table td".split())

# Elements with optional end tags: start tag -> (open tags it closes, enclosing tags that limit its scope).
_IMPLICIT_CLOSE_RULES = {
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class names with these prefixes describe a layout or a topic, not the element's role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `block` is its nearest block-level ancestor or itself; `chars` is its non-link text length."""

    tag: str
    parent: "Element | None"
    path: int
    block: "Element | None" = None
    is_link: bool = False
    is_unread: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    is_article: bool = False
    has_headline: bool = False
    has_story: bool = False
    chars: int = 0


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_chars: int


@dataclass
class Page:
    """Elements and blocks in document order. Paths have integer ids, and a parent's id is lower than its children's."""

    elements: list[Element]
    blocks: list[Block]
    parent_paths: list[int]


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Open elements are closed at EOF, unmatched end tags are ignored, depth is unlimited."""
    parser = _PageParser()
    # As browsers do, treat a marked section as a comment up to the next '>' and discard an unterminated tag.
    parser.feed(html.replace("<![", "<!?") + " <")
    parser.close_to(1)
    parser.end_block()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("", None, 0)
        root.block = root
        self.page = Page([root], [], [0])
        self._open = [root]
        self._depths = defaultdict(list)
        self._paths = {}
        self._pieces = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        self._close_implied(tag)
        parent, attr_map = self._open[-1], dict(attrs)
        element = Element(tag, parent, parent.path, parent.block)
        class_words = _tokenize_names(attr_map.get("class"))
        words = class_words + _tokenize_names(attr_map.get("id"))
        if tag in _BLOCK_TAGS:
            element.block = element
            path_words = words if tag in _LAYOUT_TAGS else class_words
            element.path = self._paths.setdefault(
                (parent.path, tag, *path_words[:2]), len(self._paths) + 1
            )
            if element.path == len(self.page.parent_paths):
                self.page.parent_paths.append(parent.path)
        role = attr_map.get("role")
        has_boilerplate_name = (
            tag not in _HEADING_TAGS and not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attr_map)
        element.is_unread = (
            parent.is_unread
            or tag in _SKIPPED_TAGS
            or (bool(attr_map) and _is_hidden(attr_map))
        )
        element.is_unread |= (
            has_boilerplate_name
            and tag not in _BLOCK_TAGS
            and not self._depth("code", "pre")
        )
        element.is_furniture = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        element.is_suspect = has_boilerplate_name or tag == "form"
        element.is_article = (
            tag in ("article", "main")
            or role == "main"
            or attr_map.get("itemprop") == "articleBody"
        )
        if (tag == "header" or "header" in words) and tag not in _HEADING_TAGS:
            element.is_suspect |= not self._depth("article", "main")
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self.page.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self.close_to(
            self._depth(*_HEADING_TAGS) if tag in _HEADING_TAGS else self._depth(tag),
            tag,
        )

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if element.is_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Block(self._open[-1].block, text, min(self._link_chars, len(text)))
            block.element.chars += len(text) - block.link_chars
            self.page.blocks.append(block)
        self._pieces, self._link_chars = [], 0

    def close_to(self, depth: int, tag: str = "div") -> None:
        """Close the open element at `depth` (unless 0) and its descendants. Formatting tags never close a block."""
        is_formatting = (
            tag not in _BLOCK_TAGS and tag != "a" and not self._open[depth].is_unread
        )
        if not depth or (
            is_formatting and self._open[depth].block is not self._open[-1].block
        ):
            return
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS and self._pieces:
                self.end_block()
            element = self._open.pop()
            self._depths[element.tag].pop()
            element.has_headline |= element.tag == "h1"
            element.has_story |= element.tag == "main" or (
                element.is_article and element.has_headline
            )
            element.parent.chars += 0 if element.is_furniture else element.chars
            element.parent.has_headline |= element.has_headline
            element.parent.has_story |= element.has_story

    def _close_implied(self, tag: str) -> None:
        if tag == "a":
            self.close_to(self._depth("a"), "span")
        elif tag in _BLOCK_TAGS and (block_tag := self._open[-1].block.tag) in (
            "p",
            *_HEADING_TAGS,
        ):
            if not self._open[-1].is_unread or self._open[-1].block.is_unread:
                self.close_to(self._depth(block_tag))
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES[tag]
            if (depth := self._depth(*tags_to_close)) > self._depth(*scope_tags):
                self.close_to(depth)

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )


def _tokenize_names(names: str | None) -> list[str]:
    if not names:
        return []
    return [
        w.lower()
        for name in names.split()
        if not name.startswith(_MODIFIER_PREFIXES)
        for w in _NAME_WORDS.findall(name)
    ]


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    style_match = _HIDING_STYLE.search(attrs.get("style") or "")
    return bool(style_match) or "hidden" in attrs or attrs.get("aria-hidden") == "true"
