"""Split an HTML page into text blocks annotated with metadata from the markup."""

import html
import re
import string
import zlib
from collections import Counter
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)>?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|itemprop|style|hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z][A-Z0-9]*")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Void elements, inline elements, and elements whose end tag is optional.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th".split())

# Tags and class/id/role tokens that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_HINTS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, numbered in document order. Its descendants span ``(number, last]``.

    ``path`` hashes the tag names from the root to this element; ``look`` also includes their classes.
    ``scope`` is the nearest enclosing element marked as an article or as the main content.
    ``furniture`` is true if the markup identifies the element as boilerplate.
    """

    name: str
    number: int
    parent: "Element | None" = None
    block: "Element | None" = None
    last: float = float("inf")
    path: int = 0
    look: int = 0
    scope: "Element | None" = None
    furniture: bool = False
    wraps_content: bool = False
    link: bool = False

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class Block:
    """The words between two block boundaries, with their enclosing block-level element."""

    words: list[str]
    element: Element
    furniture: bool
    mostly_links: bool


def split_blocks(page: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded. Accepts any string as HTML."""
    tree = _TreeBuilder()
    text_runs = [[]]
    position = 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            text_runs[-1].append((page[position : match.start()], tree.current))
        position = match.end()
        if tag := match["name"]:
            tag = tag.lower()
            if match["end"]:
                tree.close(tag)
            elif tag not in _VOID_TAGS:
                tree.open(tag, match["rest"])
            if text_runs[-1] and tag not in _INLINE_TAGS:
                text_runs.append([])
    text_runs[-1].append((page[position:], tree.current))
    tree.spread_furniture()
    return [block for text_run in text_runs for block in _blocks(text_run)]


class _TreeBuilder:
    """Build the element tree, recovering from unclosed and unmatched tags much as browsers do."""

    def __init__(self) -> None:
        self.current = Element("", 0)
        self.current.block = self.current
        self._elements = [self.current]
        self._open: Counter[str] = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("svg", "math") and attributes.endswith("/"):
            return
        block_tag = self.current.block.name
        if tag not in _INLINE_TAGS and (
            block_tag == "p" or {tag, block_tag} <= _IMPLICITLY_CLOSED_TAGS
        ):
            self.close(block_tag)
        parent = self.current
        element = Element(tag, len(self._elements), parent, scope=parent.scope)
        element.block = parent.block if tag in _INLINE_TAGS else element
        element.path = zlib.crc32(tag.encode(), parent.path)
        element.look = zlib.crc32(tag.encode(), parent.look)
        element.link = parent.link or tag == "a"
        _classify_element(element, attributes)
        self._elements.append(element)
        self._open[tag] += 1
        self.current = element

    def close(self, tag: str) -> None:
        while self._open[tag]:
            closed, self.current = self.current, self.current.parent
            closed.last = len(self._elements) - 1
            self._open[closed.name] -= 1
            if closed.name == tag:
                return

    def spread_furniture(self) -> None:
        for element in self._elements[1:]:
            is_boilerplate = element.furniture and not element.wraps_content
            element.furniture = is_boilerplate or element.parent.furniture


def _classify_element(element: Element, attributes: str) -> None:
    """Set the element's boilerplate flag and content scope from its tag and attributes."""
    tag, attrs = element.name, {}
    element.furniture = tag in _BOILERPLATE_TAGS
    if (
        attributes
        and tag not in ("html", "body")
        and _RELEVANT_ATTRIBUTE.search(attributes)
    ):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        hints = (
            part.lower().rstrip(string.digits)
            for part in _NAME_PART.findall(identifiers)
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        element.furniture |= is_hidden or not _BOILERPLATE_HINTS.isdisjoint(hints)
        element.look = zlib.crc32(attrs.get("class", "").encode(), element.look)
    in_article = element.scope and element.scope.name == "article"
    if tag == "article" or attrs.get("itemprop") == "articleBody" and not in_article:
        element.scope = element
    elif "main" in (tag, attrs.get("role")):
        element.scope = element.scope or element
        _mark_wrappers(element)
    elif tag == "h1" and element.parent.name == "article":
        _mark_wrappers(element.parent)


def _mark_wrappers(element: Element | None) -> None:
    """Mark the element and its ancestors as content wrappers, stopping at an aside, footer or nav.

    A form or a "has-sidebar" element that wraps the main content is layout, not boilerplate.
    """
    while (
        element
        and not element.wraps_content
        and element.name not in ("aside", "footer", "nav")
    ):
        element.wraps_content = True
        element = element.parent


def _blocks(text_run: list[tuple[str, Element]]) -> list[Block]:
    """Build blocks from the text between two boundaries. Inline boilerplate gets its own block."""
    blocks = []
    for is_boilerplate in (False, True):
        parts = [
            (_decode_entities(text), node.link)
            for text, node in text_run
            if node.furniture == is_boilerplate
        ]
        if parts and (words := "".join([text for text, _ in parts]).split()):
            link_word_count = sum(
                len(text.split()) for text, is_link in parts if is_link
            )
            blocks.append(
                Block(
                    words,
                    text_run[0][1].block,
                    is_boilerplate,
                    2 * link_word_count > len(words),
                )
            )
    return blocks


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    Overlong numeric references are truncated first, because Python refuses to parse integers with
    thousands of digits.
    """
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )
