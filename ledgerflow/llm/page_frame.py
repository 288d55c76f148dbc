"""Remove boilerplate that text density cannot distinguish from an article: long notices, sidebars and user comments."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile, groupby, takewhile

from ledgerflow.llm.html_tree import BLOCK_TAGS, CONTAINER_TAGS, HEADING_TAGS, Element

_BYLINE_TAGS = frozenset("a b cite small span strong time".split())
_PARAGRAPHS_PER_POST = 4
# Headings that introduce a comment section.
_COMMENT_HEADING_RE = re.compile(
    r"(\d+ |reader |user )?comments?( \(\d+\))?:?|\d+ (reply|replies|responses?)|(add|leave|post) a (comment|reply)",
    re.IGNORECASE,
)


def remove_boilerplate(body: Element) -> None:
    """Remove elements marked as boilerplate, such as menus and ads, then remove unmarked user comments."""
    _remove_elements(_find_marked_boilerplate(body))
    _remove_elements(set(_find_unmarked_comments(body)))


def _find_marked_boilerplate(body: Element) -> set[Element]:
    """Return elements with boilerplate markers, except those that wrap the content or contain the article title."""
    elements = body.walk()
    char_counts = Counter()
    protected = set()
    for element in reversed(elements):
        char_counts[element] += element.own_chars()
        char_counts[element.parent] += char_counts[element]
    paragraph_parents = {
        element.parent for element in elements if element.tag == "p"
    } - {body}
    for ancestor in {
        ancestor
        for element in elements
        if element.tag == "h1"
        for ancestor in element.lineage()
    }:
        is_large = (
            ancestor.tag in CONTAINER_TAGS
            and 2 * char_counts[ancestor] > char_counts[body]
        )
        if is_large or (
            ancestor.signs == {"header"} and ancestor.parent in paragraph_parents
        ):
            protected.add(ancestor)
    if len(articles := find_titled_articles(body)) == 1:
        protected.update(
            ancestor
            for ancestor in articles[0].lineage()
            if ancestor.tag in CONTAINER_TAGS
        )
    return {element for element in elements if element.signs} - protected


def find_titled_articles(body: Element) -> list[Element]:
    """Return ``<article>`` elements with their own h1. Linked titles are ignored because they indicate teasers."""
    titles = (
        element
        for element in body.walk()
        if element.tag == "h1" and "a" not in element.child_tags()
    )
    articles = (
        next((node for node in title.lineage() if node.tag == "article"), None)
        for title in titles
    )
    return list(dict.fromkeys(filter(None, articles)))


def _find_unmarked_comments(body: Element) -> Iterator[Element]:
    """Yield elements after the article's first paragraph that look like user comments."""
    elements = body.walk()
    from_title = (
        list(dropwhile(lambda element: element.tag != "h1", elements)) or elements
    )
    from_lead = list(dropwhile(lambda element: element.tag != "p", from_title))
    if not from_lead:
        return
    after_lead = set(from_lead[1:])
    lead_ancestors = set(from_lead[0].lineage())
    paragraph_parents = {element.parent for element in from_lead if element.tag == "p"}
    content_lists = {
        child
        for element in paragraph_parents
        for child in _find_lists_between_paragraphs(element)
    }
    for element in {element.parent for element in after_lead} - content_lists:
        children = [
            child
            for child in element.elements()
            if child in after_lead and child.children
        ]
        comments = set(_find_comment_sections(children))
        if element in lead_ancestors and CONTAINER_TAGS.isdisjoint(
            child.tag for child in comments
        ):
            # A comment heading above the article's own plain paragraphs is just a section title.
            comments = set()
        comments.update(_find_consecutive_posts(children))
        # If a container is mostly comments, remove all of it, including its reply count and reply prompt.
        yield from (
            [element]
            if element not in lead_ancestors and 2 * len(comments) > len(children)
            else comments
        )


def _find_lists_between_paragraphs(element: Element) -> list[Element]:
    children = element.elements()
    paragraph_indices = [
        index for index, child in enumerate(children) if child.tag == "p"
    ]
    return [
        child
        for child in children[paragraph_indices[0] : paragraph_indices[-1]]
        if child.tag in ("ol", "ul")
    ]


def _find_comment_sections(siblings: list[Element]) -> Iterator[Element]:
    """Yield each comment heading and the siblings after it, up to the next heading of the same or higher level."""
    heading_tag = None
    for sibling in siblings:
        if sibling.tag in HEADING_TAGS and (
            heading_tag is None or sibling.tag <= heading_tag
        ):
            heading_tag = (
                sibling.tag if _COMMENT_HEADING_RE.fullmatch(sibling.text()) else None
            )
        if heading_tag:
            yield sibling


def _find_consecutive_posts(siblings: list[Element]) -> Iterator[Element]:
    """Yield runs of two or more posts with the same tag and signature, plus the headings directly before them."""
    previous_run = []
    for (tag, _), group in groupby(
        siblings, lambda sibling: (sibling.tag, sibling.kind)
    ):
        run = list(group)
        if (
            len(run) > 1
            and (tag in CONTAINER_TAGS or tag == "li")
            and all(map(_is_post, run))
        ):
            yield from takewhile(
                lambda sibling: sibling.tag in HEADING_TAGS, previous_run
            )
            yield from run
        previous_run = run


def _is_post(element: Element) -> bool:
    """Return whether an element has a few paragraphs, a byline (name, time or link) and no title."""
    containers = [
        element,
        *(child for child in element.elements() if child.tag in CONTAINER_TAGS),
    ]
    tags = [
        child.tag
        for parent in containers
        for child in parent.elements()
        if child.tag in BLOCK_TAGS or child.text()
    ]
    has_byline = not _BYLINE_TAGS.isdisjoint(tags)
    return (
        has_byline
        and 0 < tags.count("p") <= _PARAGRAPHS_PER_POST
        and {"h1", "h2"}.isdisjoint(tags)
    )


def _remove_elements(to_remove: set[Element]) -> None:
    for parent in {element.parent for element in to_remove}:
        parent.children = [
            _make_placeholder(child) if child in to_remove else child
            for child in parent.children
        ]


def _make_placeholder(element: Element) -> Element | str:
    """Return a placeholder for a removed element. Blocks become ``<hr>`` to keep the surrounding text separated."""
    return Element("hr", element.parent) if element.tag in BLOCK_TAGS else ""
