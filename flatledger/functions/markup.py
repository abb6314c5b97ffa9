"""Extract selected elements and their text from HTML in a single pass over the tags, at any nesting depth."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from flatledger.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# The rest of a tag, up to the first '>' outside a quoted value.
_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# A comment, a script or style with its content, a tag (groups 2 to 4), or a declaration. Each may be truncated.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style)(?=[\s/>]){_TAG_BODY}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>=]*+)({_TAG_BODY})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
# In an attribute '&copy=1' is a query parameter, not a copyright sign.
_BARE_AMPERSAND = re.compile(r"&(?!#|[A-Za-z0-9]++;)")


class Selector(NamedTuple):
    """Matches elements by tag name and, optionally, by an attribute and its exact value."""

    tag: str
    attribute: str | None = None
    value: str | None = None


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text nodes `pieces[start:end]`, at index `number` in the `found` list."""

    selector: Selector | None
    attributes: dict[str, str]
    pieces: list[str]
    start: int
    end: int
    found: list["Element"]
    number: int

    def all(self, selector: Selector) -> Iterator["Element"]:
        """Yield matching descendants in document order. An unclosed descendant ends where this element does."""
        for index in range(self.number + 1, len(self.found)):
            if (element := self.found[index]).start >= self.end:
                return
            if element.selector == selector:
                element.end = min(element.end, self.end)
                yield element

    def text(self, strip_pieces: bool = False) -> str:
        """Return the unescaped text content, optionally stripping whitespace around each text node."""
        text_nodes = map(_unescape_html, self.pieces[self.start : self.end])
        return "".join(map(str.strip, text_nodes) if strip_pieces else text_nodes)

    def first_text(self, selector: Selector, strip_pieces: bool = False) -> str | None:
        return next(
            (element.text(strip_pieces) for element in self.all(selector)), None
        )

    def first_value(self, selector: Selector) -> str | None:
        """Return the unescaped value of the selector's attribute in the first match."""
        values = (
            element.attributes[selector.attribute] for element in self.all(selector)
        )
        return next(
            (_unescape_html(_BARE_AMPERSAND.sub("&amp;", value)) for value in values),
            None,
        )


def parse(page: str, selectors: Iterable[Selector]) -> Element:
    """Parse the page into a root element queryable by these selectors, ignoring comments, scripts and styles."""
    parts = _MARKUP.split(page)
    selectors_by_tag = defaultdict(list)
    for selector in selectors:
        selectors_by_tag[selector.tag].append(selector)
    text_nodes = parts[::5]
    matches = []
    open_elements = {tag: [] for tag in selectors_by_tag}
    for node_index, (is_closing, name, body) in enumerate(
        zip(parts[2::5], parts[3::5], parts[4::5], strict=True), 1
    ):
        if name is None or (name := name.lower()) not in selectors_by_tag:
            continue
        if is_closing:
            for element in open_elements[name].pop() if open_elements[name] else ():
                element.end = node_index
            continue
        attributes = {
            key.lower(): "".join(value)
            for key, *value in reversed(_ATTRIBUTE.findall(body))
        }
        first_new_match = len(matches)
        for selector in selectors_by_tag[name]:
            value = attributes.get(selector.attribute)
            if selector.attribute is None or (
                value is not None and selector.value in (None, value)
            ):
                matches.append(
                    Element(
                        selector,
                        attributes,
                        text_nodes,
                        node_index,
                        len(text_nodes),
                        matches,
                        len(matches),
                    )
                )
        open_elements[name].append(matches[first_new_match:])
    return Element(None, {}, text_nodes, 0, len(text_nodes), matches, -1)


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        return text
