"""Lenient HTML parser that builds a tree of elements and text, dropping hidden and non-content elements."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements that can hold a whole article, as opposed to one of its paragraphs, lists or quotations.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as article text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist dialog iframe label noscript object script select style svg template textarea "
    "title video".split()
)
# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Class/id keywords that mark a header as part of the article, e.g. entry-header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAG_RULES = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS)),
}
# Unterminated markup consumes the rest of the input, as in a browser, so no text is scanned twice.
_MARKUP_RE = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<rest>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Python rejects integers with thousands of digits, so long references are cut to eight, already beyond Unicode's range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*+")
# Limit nesting depth, as browsers do. Deeper elements become siblings, so no text is lost.
_MAX_DEPTH = 256
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as has-sidebar describe the page, not the element.
_MODIFIER_CLASS_RE = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An HTML element. ``children`` holds elements and text nodes; ``signs`` holds its boilerplate markers."""

    def __init__(
        self,
        tag: str,
        parent: "Element | None",
        signs: frozenset[str] = frozenset(),
        kind: str = "",
    ):
        self.tag = tag
        self.parent = parent
        self.signs = signs
        self.kind = kind
        self.children: list[Element | str] = []

    def elements(self) -> list["Element"]:
        return [child for child in self.children if type(child) is not str]

    def child_tags(self) -> set[str]:
        return {child.tag for child in self.elements()}

    def own_chars(self) -> int:
        """Return the total length of this element's direct text nodes, ignoring surrounding whitespace."""
        return sum(len(child.strip()) for child in self.children if type(child) is str)

    def text(self) -> str:
        """Return the text of this element and its descendants, with whitespace normalized."""
        return " ".join(
            " ".join(
                child if type(child) is str else child.text() for child in self.children
            ).split()
        )

    def walk(self) -> list["Element"]:
        """Return this element and its descendants in document order."""
        visited, stack = [], [self]
        while stack:
            visited.append(element := stack.pop())
            stack += reversed(element.elements())
        return visited

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


def parse_page(html: str) -> Element:
    """Parse HTML into a body element, inferring missing end tags, ignoring unmatched ones and decoding entities."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            builder.end(tag)
        elif tag:
            builder.start(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE_RE.findall(markup["rest"])
                },
            )
            if markup["rest"].endswith("/") and tag in IGNORED_TAGS:
                builder.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return builder.open[0]


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body", None)]
        self._open_tags = Counter()

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            self._close({"title"})
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, BLOCK_TAGS)
        if tag in _IMPLIED_END_TAG_RULES:
            self._close(*_IMPLIED_END_TAG_RULES[tag])
        if len(self.open) > _MAX_DEPTH:
            self._close({self.open[-1].tag})
        element = Element(
            tag,
            self.open[-1],
            self._signs_of_frame(tag, attributes),
            _get_element_signature(attributes),
        )
        if tag == "main" or attributes.get("role", "").lower() == "main":
            # The main element and its ancestors are never boilerplate, regardless of their markers.
            for ancestor in element.lineage():
                ancestor.signs = frozenset()
        if tag not in IGNORED_TAGS and not _is_hidden(attributes):
            self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self._close(
            {tag},
            (
                ()
                if tag in BLOCK_TAGS or tag in IGNORED_TAGS or tag == "a"
                else BLOCK_TAGS
            ),
        )

    def add_text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(
                unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
            )

    def _close(self, tags: set[str], boundary_tags: set[str] | tuple = ()) -> None:
        """Close the innermost open element in ``tags`` and its descendants. The search stops at ``boundary_tags``."""
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self._open_tags[self.open.pop().tag] -= 1
                return
            if self.open[depth].tag in boundary_tags:
                return

    def _signs_of_frame(self, tag: str, attributes: dict[str, str]) -> frozenset[str]:
        if self._open_tags["pre"] or (
            self._open_tags["code"] and tag not in BLOCK_TAGS
        ):
            return frozenset()
        markers = BOILERPLATE_TAGS & {tag}
        keywords = set()
        if attributes:
            # Skip heading ids, which are just slugs of the heading text, e.g. related-work.
            class_and_id = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
            keywords = set(
                map(
                    str.lower,
                    _NAME_PART_RE.findall(_MODIFIER_CLASS_RE.sub("", class_and_id)),
                )
            )
            markers |= BOILERPLATE_KEYWORDS & keywords | BOILERPLATE_ROLES & {
                attributes.get("role", "").lower()
            }
        # An article's own header contains its title, so it is not boilerplate.
        in_article = (
            self._open_tags["article"]
            or self._open_tags["main"]
            or keywords & ARTICLE_KEYWORDS
        )
        return markers - {"header"} if in_article else markers


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _get_element_signature(attributes: dict[str, str]) -> str:
    """Return the letters of the class and id, so numbered elements such as post-1 and post-2 share a signature."""
    return (
        "".join(
            _NAME_PART_RE.findall(
                attributes.get("class", "") + attributes.get("id", "")
            )
        )
        if attributes
        else ""
    )
