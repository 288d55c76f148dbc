"""Extract the main content of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Article text has many characters per tag and few links; menus and teasers are the opposite. Each element gets a
density from those counts, and the one with the highest sum of child densities contains the article. The minimum
density on the path from that element up to the body is the threshold applied to other parts of the page.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import dropwhile, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.expressions import text_or_empty
from ledgerflow.llm.frames import prepare_for_python_workers
from ledgerflow.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_page,
)
from ledgerflow.llm.page_frame import remove_boilerplate, find_titled_articles

# Minimum density sum, as a fraction of the article's, for a sibling to count as a continuation.
CONTINUATION_RATIO = 0.1
# Untitled text shorter than this may just be a notice, regardless of its density.
NOTICE_CHARS = 400

# Without a floor, the log base would be 1 on a page with no links, and near 1 short text scores as dense as long text.
_MIN_LINK_RATIO = 0.1


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, from running ``extract_article_text`` on each full page, and ``n_chars``, its code point count.

    Null pages, empty pages and pages without an article yield an empty string. Rows are processed independently,
    including duplicates. Existing columns with the same names are replaced.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py()) for page in batch),
            pa.string(),
            size=len(batch),
        )

    extracted = prepare_for_python_workers(pages).withColumn(
        "text", extract(text_or_empty(html_col))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Return a page's article text in document order, one block per line, with whitespace normalized."""
    body = parse_page(html)
    remove_boilerplate(body)
    stats = compute_density_stats(body)
    if not stats[body].chars:
        return ""
    elements = body.walk()
    densest = max(reversed(elements), key=lambda element: stats[element].density_sum)
    candidate = _find_enclosing_article(
        _find_content_container(densest, body, stats), stats
    )
    articles = _reconcile_with_article_element(candidate, body, stats)
    threshold = min(_get_density_threshold(article, stats) for article in articles)

    def is_content(element: Element) -> bool:
        element_stats = stats[element]
        if (
            element.tag not in BLOCK_TAGS
            or element.tag == "h1"
            or element_stats.density >= threshold
        ):
            return True
        # Allow a higher link ratio in paragraphs than in lists or containers.
        return (
            element_stats.link_chars
            <= (0.8 if element.tag == "p" else 0.5) * element_stats.chars
        )

    selected = {
        part for article in articles for part in _collect_article_parts(article, stats)
    }
    selected = {part for part in selected if not stats[part].is_all_links()}
    parts = [
        part
        for part in elements
        if part in selected and selected.intersection(part.lineage()) == {part}
    ]
    return "\n".join(
        line for part in parts for line in _iter_block_texts(part, is_content) if line
    )


@dataclass
class DensityStats:
    """Character, tag and link counts for an element's subtree, and the densities derived from them."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    # The portion of density_sum from non-container children, such as paragraphs and lists.
    paragraph_sum: float = 0.0

    def composite_density(self, page_link_ratio: float) -> float:
        """Return characters per tag, weighted by the log text-to-link ratio, with a base that grows with link text."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        link_penalty = (
            self.chars / max(self.chars - self.link_chars, 1) * self.link_chars
            + page_link_ratio * self.chars
        )
        text_to_link_ratio = (
            self.chars / max(self.link_chars, 1) * tags / max(self.link_tags, 1)
        )
        return (
            self.chars
            / tags
            * math.log(text_to_link_ratio)
            / math.log(math.log(link_penalty + math.e))
        )

    def is_all_links(self) -> bool:
        return self.link_chars > 0.9 * self.chars


def compute_density_stats(body: Element) -> dict[Element, DensityStats]:
    """Compute density statistics for every element. A container's direct text counts as an additional child."""
    elements = body.walk()
    stats = {}
    own_chars = {}
    in_link = {None: False}
    for element in elements:
        in_link[element] = element.tag == "a" or in_link[element.parent]
        own_chars[element] = element.own_chars()
        stats[element] = DensityStats(
            own_chars[element], link_chars=own_chars[element] * in_link[element]
        )
    for element in reversed(elements[1:]):
        element_stats = stats[element]
        parent_stats = stats[element.parent]
        parent_stats.chars += element_stats.chars
        parent_stats.tags += element_stats.tags + 1
        parent_stats.link_chars += element_stats.link_chars
        parent_stats.link_tags += element_stats.link_tags + (element.tag == "a")

    link_ratio = max(
        stats[body].link_chars / max(stats[body].chars, 1), _MIN_LINK_RATIO
    )
    for element in elements:
        element_stats = stats[element]
        element_stats.density = element_stats.composite_density(link_ratio)
        if element.tag in CONTAINER_TAGS and not in_link[element]:
            element_stats.density_sum = element_stats.paragraph_sum = DensityStats(
                own_chars[element]
            ).composite_density(link_ratio)
        if element is not body:
            stats[element.parent].density_sum += element_stats.density
            stats[element.parent].paragraph_sum += element_stats.density * (
                element.tag not in CONTAINER_TAGS
            )
    return stats


def _get_density_threshold(
    article: Element, stats: dict[Element, DensityStats]
) -> float:
    return min(stats[element].density for element in article.lineage())


def _reconcile_with_article_element(
    candidate: Element, body: Element, stats: dict[Element, DensityStats]
) -> list[Element]:
    """Choose what to keep when the density-based candidate is disjoint from the page's only titled ``<article>``.

    A short ``<article>`` next to a long candidate with an h1 is treated as a teaser card. An untitled candidate is
    treated as a notice or terms of use, unless only it is long. Otherwise either may be the article, so keep both.
    """
    titled_articles = find_titled_articles(body)
    if (
        len(titled_articles) != 1
        or titled_articles[0] in candidate.lineage()
        or candidate in titled_articles[0].lineage()
    ):
        return [candidate]
    article = titled_articles[0]
    if not any(node.tag == "p" for node in article.walk()):
        return [candidate]
    parts = set(_collect_article_parts(candidate, stats)).difference(article.lineage())
    is_long = sum(stats[part].chars for part in parts) >= NOTICE_CHARS
    only_candidate_is_long = is_long and stats[article].chars < NOTICE_CHARS
    # Short text with a linked title is a teaser for another page.
    tags = {
        node.tag
        for part in parts
        for node in part.walk()
        if is_long or not stats[node].is_all_links()
    }
    if only_candidate_is_long and "h1" in tags:
        return [candidate]
    return (
        [candidate, article]
        if only_candidate_is_long or tags & {"h1", "h2"}
        else [article]
    )


def _find_content_container(
    densest: Element, body: Element, stats: dict[Element, DensityStats]
) -> Element:
    """Select the densest element, unless it is a layout wrapper or a notice next to a short, titled article."""

    def max_by_paragraph_sum(elements: list[Element]) -> Element:
        return max(elements, key=lambda element: stats[element].paragraph_sum)

    if "h1" in densest.child_tags():
        return densest
    container = max_by_paragraph_sum(
        [densest, *(node for node in densest.walk() if node.tag in CONTAINER_TAGS)]
    )
    if stats[container].chars >= NOTICE_CHARS:
        return container
    return max_by_paragraph_sum(
        [node for node in body.walk() if {"h1", "p"} <= node.child_tags()]
        or [container]
    )


def _find_enclosing_article(
    densest: Element, stats: dict[Element, DensityStats]
) -> Element:
    """Return the enclosing ``<article>``, or else the nearest container with any wrappers that add no text.

    A ``<section>`` with a sibling h1 is only part of the article, so its parent is used unless that is the body.
    """
    ancestors = list(densest.lineage())
    if article := next(
        (element for element in ancestors if element.tag == "article"), None
    ):
        return article
    container = next(element for element in ancestors if element.tag in CONTAINER_TAGS)
    if (
        container.tag == "section"
        and container.parent.tag != "body"
        and "h1" in container.parent.child_tags()
    ):
        container = container.parent
    return [
        ancestor
        for ancestor in container.lineage()
        if stats[ancestor].chars == stats[container].chars
    ][-1]


def _collect_article_parts(
    article: Element, stats: dict[Element, DensityStats]
) -> list[Element]:
    """Return the article, continuation siblings with the same tag and signature, and any preceding title and lead."""
    has_title = _has_title(article)
    if article.parent is None or (has_title and not article.kind):
        return [article]
    threshold = _get_density_threshold(article, stats)

    def is_continuation(sibling: Element) -> bool:
        sibling_stats = stats[sibling]
        same_signature = (sibling.tag, sibling.kind) == (article.tag, article.kind)
        has_enough_content = (
            sibling_stats.density_sum >= CONTINUATION_RATIO * stats[article].density_sum
        )
        return (
            same_signature
            and article.tag != "article"
            and sibling_stats.density >= threshold
            and has_enough_content
        )

    siblings = article.parent.elements()
    parts = [
        sibling
        for sibling in siblings
        if sibling is article or is_continuation(sibling)
    ]
    return parts if has_title else [*_find_title_and_lead(parts[0], stats), *parts]


def _find_title_and_lead(
    first_part: Element, stats: dict[Element, DensityStats]
) -> list[Element]:
    """Find the title, lead paragraphs and subheadings among the siblings preceding an article's first part.

    If that part starts with its own heading, a title separated from it by a menu is treated as the site title.
    """
    siblings = first_part.parent.elements()
    preceding = siblings[: siblings.index(first_part)][::-1]
    if any(child.tag in HEADING_TAGS for child in first_part.elements()[:1]):
        preceding = list(
            takewhile(lambda sibling: not stats[sibling].is_all_links(), preceding)
        )
    adjacent = list(
        takewhile(
            lambda sibling: sibling.tag == "p" or sibling.tag in HEADING_TAGS, preceding
        )
    )
    for index, sibling in enumerate(preceding):
        if _has_title(sibling) and not stats[sibling].link_chars:
            lead = [
                *adjacent[:index],
                *(
                    other
                    for other in preceding[len(adjacent) : index]
                    if other.tag == "p"
                ),
            ]
            return [sibling, *reversed(lead)]
    return list(
        dropwhile(
            lambda sibling: sibling.tag == "p" or stats[sibling].link_chars,
            reversed(adjacent),
        )
    )


def _has_title(element: Element) -> bool:
    return any(node.tag == "h1" for node in element.walk())


def _iter_block_texts(
    root: Element, should_visit: Callable[[Element], bool]
) -> Iterator[str]:
    """Yield the possibly empty text of each block under ``root``. One ``<br>`` is a space; two in a row end a block."""
    fragments = []
    stack = [None, *reversed(root.children)]
    after_break = False
    while stack:
        node = stack.pop()
        if node is None:
            yield " ".join("".join(fragments).split())
            fragments = []
        elif type(node) is str:
            fragments.append(node)
            after_break = after_break and not node.strip()
        elif node.tag == "br":
            stack.append(None if after_break else " ")
            after_break = True
        else:
            children = node.children[::-1] if should_visit(node) else []
            stack += [None, *children, None] if node.tag in BLOCK_TAGS else children
