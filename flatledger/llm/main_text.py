"""Extract the main text of a web page using tag-path ratios (based on Wu et al., CIKM 2013).

An article's paragraphs share a tag path with high text length and punctuation counts, both in total and per
container. These four features are aggregated by path, smoothed so that headings, lists and tables benefit
from the surrounding prose, combined into one score, and compared with the page's highest score.

Semantic markup weights the features: menus, adverts and comments get zero weight, and content outside
a marked-up article is down-weighted.

The top-scoring path also locates the article. All its other parts get the top score, regardless of length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from flatledger.llm.frames import text_or_empty
from flatledger.llm.page_blocks import Block, Element, Page, parse_page

_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？،؟।]")

_WEIGHT_OUTSIDE_STORY = 0.001
_WEIGHT_OUTSIDE_ARTICLES = 0.25
# Standard deviation, in blocks, of the Gaussian kernel that decays a container's features beyond its prose.
_SMOOTHING_DISTANCE = 3.0
_MAX_LINK_DENSITY = 0.5

PathFeatures = tuple[float, float, float, float]
_ZERO_FEATURES = (0.0, 0.0, 0.0, 0.0)


@dataclass(slots=True)
class _PathStats:
    """Aggregates over a tag path's blocks. `first` and `last` are the indices of its first and last block."""

    first: int
    last: int = 0
    chars: int = 0
    link_chars: int = 0
    length: float = 0
    punctuation: float = 0
    weight: float = 0
    is_headline: bool = False
    containers: set[Element | None] = field(default_factory=set)

    def figures(self) -> PathFeatures:
        punctuation = self.punctuation + self.weight
        num_containers = len(self.containers)
        return (
            self.length,
            self.length / num_containers,
            punctuation,
            punctuation / num_containers,
        )

    def is_mostly_links(self) -> bool:
        return self.link_chars > _MAX_LINK_DENSITY * self.chars


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add a `text` column with the article extracted from `html`; empty if `html` is null or has no article.

    Blocks are joined with newlines in document order, and a `<br>` ends a block. Within a block, character
    references are decoded and whitespace is collapsed. Each row is parsed independently, without truncation.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [main_text(html.as_py(), threshold) for html in batch], pa.string()
            )

    return pages.withColumn("text", extract(text_or_empty("html")))


def main_text(html: str, threshold: float = 0.4) -> str:
    """Return the article text around the best path, plus paths scoring at least `threshold` times the best score."""
    page = parse_page(html)
    weights = _compute_element_weights(page)
    blocks = [block for block in page.blocks if weights[block.element]]
    if not blocks:
        return ""
    path_stats = _aggregate_by_path(blocks, weights)
    scores = {
        path_id: _geometric_mean(features)
        for path_id, features in _smooth_path_features(
            path_stats, page.parent_paths
        ).items()
    }
    article = _select_article_elements(page, blocks, path_stats)
    best_score = max(scores.values())
    scored = (
        (block, best_score if block.element in article else scores[block.element.path])
        for block in blocks
    )
    return "\n".join(
        block.text for block, score in scored if score >= threshold * best_score > 0
    )


def _compute_element_weights(page: Page) -> dict[Element, float]:
    """Weight elements by their markup. Forms and boilerplate-named elements are kept if they wrap the main content."""
    root = page.elements[0]
    dropped = {root: False}
    in_article = {root: False}
    in_story = {root: False}
    for element in page.elements[1:]:
        is_wrapper = element.has_story or (
            element.has_headline and 2 * element.chars > root.chars
        )
        dropped[element] = (
            dropped[element.parent]
            or element.is_furniture
            or (element.is_suspect and not is_wrapper)
        )
        is_article = element.is_article and element.chars > 0 and not dropped[element]
        in_article[element] = in_article[element.parent] or is_article
        in_story[element] = in_story[element.parent] or (
            is_article and element.has_story
        )
    outside_story_weight = _WEIGHT_OUTSIDE_STORY if any(in_story.values()) else 1
    return {
        element: (not dropped[element])
        * (1 if in_story[element] else outside_story_weight)
        * (1 if in_article[element] else _WEIGHT_OUTSIDE_ARTICLES)
        for element in page.elements
    }


def _aggregate_by_path(
    blocks: list[Block], weights: dict[Element, float]
) -> dict[int, _PathStats]:
    path_stats: dict[int, _PathStats] = {}
    for index, block in enumerate(blocks):
        element = block.element
        num_chars = len(block.text)
        stats = path_stats.get(element.path) or path_stats.setdefault(
            element.path, _PathStats(index)
        )
        block_weight = weights[element] * (1 - block.link_chars / num_chars)
        stats.last, stats.weight, stats.is_headline = (
            index,
            max(stats.weight, weights[element]),
            element.tag == "h1",
        )
        stats.chars += num_chars
        stats.link_chars += block.link_chars
        stats.length += block_weight * num_chars
        stats.punctuation += block_weight * len(_PUNCTUATION.findall(block.text))
        stats.containers.add(element.parent)
    return path_stats


def _smooth_path_features(
    path_stats: dict[int, _PathStats], parents: list[int]
) -> dict[int, PathFeatures]:
    """Raise each path's features towards the top-scoring path among its siblings and its ancestors' siblings.

    A path inherits the source path's features in full if their block ranges overlap, decayed by distance if
    not, and not at all if it is mostly links. A headline may be in another container, so its source is the
    top-scoring path on the page.
    """
    scores = {
        path_id: _geometric_mean(stats.figures())
        for path_id, stats in path_stats.items()
    } | {None: -1}
    best_by_parent: list[int | None] = [None] * len(parents)
    for path_id in path_stats:
        best_by_parent[parents[path_id]] = max(
            best_by_parent[parents[path_id]], path_id, key=scores.get
        )
    for path_id, parent in enumerate(parents):
        best_by_parent[path_id] = max(
            best_by_parent[path_id], best_by_parent[parent], key=scores.get
        )

    smoothed = {}
    best_path = max(scores, key=scores.get)
    for path_id, stats in path_stats.items():
        source = path_stats[
            best_path if stats.is_headline else best_by_parent[parents[path_id]]
        ]
        gap = max(source.first - stats.last, stats.first - source.last, 0)
        decay = math.exp(-((gap / _SMOOTHING_DISTANCE) ** 2) / 2) * min(
            stats.weight / source.weight, 1
        )
        is_menu = stats.is_mostly_links() and not (stats.is_headline and gap <= 2)
        inherited = _ZERO_FEATURES if is_menu else source.figures()
        smoothed[path_id] = tuple(
            max(own, decay * other)
            for own, other in zip(stats.figures(), inherited, strict=True)
        )
    return smoothed


def _select_article_elements(
    page: Page, blocks: list[Block], path_stats: dict[int, _PathStats]
) -> set[Element]:
    """Return the elements in the same article as the top-scoring path, excluding paths that are mostly links.

    With article markup, select everything in the article except other articles nested in it. Otherwise, select
    prose with the same tag sequence under the same headline, plus adjacent content in that prose's containers.
    """
    best_path = max(
        path_stats, key=lambda path_id: _geometric_mean(path_stats[path_id].figures())
    )
    elements = [block.element for block in blocks]
    chars_by_parent = Counter()
    for block in blocks:
        if block.element.path == best_path:
            chars_by_parent[block.element.parent] += len(block.text)
    anchor = max(
        (e for e in elements if e.path == best_path),
        key=lambda e: (chars_by_parent[e.parent], e.chars),
    )
    ancestors = [anchor]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    menu_paths = {
        path_id for path_id, stats in path_stats.items() if stats.is_mostly_links()
    }

    if articles := [element for element in ancestors if element.is_article]:
        article_root = max(
            articles,
            key=lambda element: 2 if element.has_headline else element.tag == "article",
        )
        subtree = _collect_subtrees(page, {article_root}, set(articles))
        return {
            element
            for element in elements
            if element in subtree and element.path not in menu_paths
        }

    article_root = next(
        (element for element in ancestors if element.has_headline), ancestors[-1]
    )
    subtree, tags = _collect_subtrees(page, {article_root}, set()), _tag_sequences(page)
    prose = {
        e
        for e in elements
        if e in subtree and tags[e.path] == tags[best_path] and e.path not in menu_paths
    }
    if anchor.tag != "p":
        # Tags alone can't distinguish bare text in one div or table cell from another, so require the exact path.
        prose = {element for element in prose if element.path == best_path}
    containers = {element.parent for element in prose if element.tag == "p"} - {
        page.elements[0]
    }
    nearby = _collect_subtrees(page, prose | containers, set()) | {
        element for element in subtree if element.tag == "h1"
    }
    runs = (
        set(run)
        for eligible, run in groupby(
            elements, lambda e: e in nearby and e.path not in menu_paths
        )
        if eligible
    )
    return {element for run in runs if not run.isdisjoint(prose) for element in run}


def _collect_subtrees(
    page: Page, roots: set[Element], allowed_articles: set[Element]
) -> set[Element]:
    """Return `roots` and their descendants, skipping nested articles that are not in `allowed_articles`."""
    collected = set(roots)
    for element in page.elements:
        if element.parent in collected and (
            element.tag != "article" or element in allowed_articles
        ):
            collected.add(element)
    return collected


def _tag_sequences(page: Page) -> dict[int, int]:
    """Map each path to a tag sequence id, shared by paths that differ only in their class and id attributes."""
    ids_by_path, sequence_ids = {0: 0}, {}
    for element in page.elements:
        if element.path not in ids_by_path:
            key = ids_by_path[element.parent.path], element.tag
            ids_by_path[element.path] = sequence_ids.setdefault(
                key, len(sequence_ids) + 1
            )
    return ids_by_path


def _geometric_mean(features: PathFeatures) -> float:
    return math.prod(features) ** (1 / len(features))
