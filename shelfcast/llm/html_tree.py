"""Parse HTML into a tree of block elements with text blocks as leaves.

Inline markup is flattened into the text, and icons, controls and media players do not split a
block. Elements marked as boilerplate by their tag, ARIA role or class name are pruned. The parser
accepts any input and runs in linear time.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator

TEXT_TAG = "#text"

# Deeper elements are flattened into their parent, as in browsers. This also bounds recursion.
MAX_DEPTH = 100

# Standard HTML elements, grouped by how they affect text extraction.
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output
    picture q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set("script style title textarea noscript iframe".split())
EMBEDDED_TAGS = set("audio button canvas object select svg template video".split())
BOILERPLATE_TAGS = set("nav aside footer header form menu dialog".split())
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Words in a class, id or role that commonly indicate boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary
    related share sharing social cookie cookies consent notice newsletter subscribe popup modal
    dialog comment comments replies""".split()
)

TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
# Class names that describe an element's layout or topic, not its own role.
MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


class Node:
    """An HTML element, or a text block if its tag is ``TEXT_TAG``."""

    __slots__ = ("tag", "label", "marks", "children", "text", "link_chars", "slot")

    def __init__(
        self, tag: str, label: str = "", marks: frozenset[str] = frozenset()
    ) -> None:
        self.tag = tag
        self.label = label or tag
        self.marks = marks
        self.children: list[Node] = []
        self.text, self.link_chars, self.slot = "", 0, 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def blocks(self) -> list["Node"]:
        """Return the text blocks of this subtree in document order."""
        return [node for node in self.walk() if node.tag == TEXT_TAG]

    def n_chars(self) -> int:
        """Return the total text length of this subtree."""
        return sum(len(node.text) for node in self.walk())


def parse(page: str) -> Node:
    """Parse a page into a block tree with boilerplate removed."""
    builder, pos = _TreeBuilder(), 0
    while tag_match := TAG_PATTERN.search(page, pos):
        builder.add_text(page[pos : tag_match.start()])
        pos = tag_match.end()
        tag = (tag_match["name"] or "").lower()
        if tag_match["end"]:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS and not tag_match["attributes"].endswith("/"):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, pos
            )
            pos = end_match.start() if end_match else len(page)
        elif tag:
            builder.open(tag, tag_match["attributes"])
    builder.add_text(page[pos:])
    builder.end_block()
    _prune(builder.root, builder.root.n_chars(), in_article=False)
    return builder.root


def _make_element(tag: str, attributes: str) -> Node:
    """Create a node marked with its tag, role, boilerplate words and, if applicable, ``hidden``."""
    if not attributes:
        return Node(tag, tag, frozenset((tag,)))
    attrs = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # A heading's id is usually generated from its text, so it does not indicate a role.
    element_id = "" if tag in HEADING_TAGS else attrs.get("id", "")
    id_and_classes = MODIFIER_PATTERN.sub("", f"{element_id} {attrs.get('class', '')}")
    words = re.findall("[a-z]+", id_and_classes)
    marks = {tag, attrs.get("role", tag), *BOILERPLATE_WORDS.intersection(words)}
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        marks.add("hidden")
    return Node(tag, " ".join((tag, *words[:2])), frozenset(marks))


def _is_boilerplate(node: Node) -> bool:
    is_marked = "hidden" in node.marks or not BOILERPLATE_WORDS.isdisjoint(node.marks)
    return is_marked or node.tag in BOILERPLATE_TAGS


class _TreeBuilder:
    """Builds a tree from a stream of tags and text, closing any unclosed elements."""

    def __init__(self) -> None:
        self.root = Node("html")
        self.stack, self.n_open = [self.root], Counter()
        self.pieces: list[str] = []
        self.link_chars, self.in_link = 0, False
        self.muted: list[str] = []
        # Open tag counts within embedded content. The first key is the outermost element.
        self.embedded: Counter[str] = Counter()

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.muted and not self.embedded:
            self.pieces.append(_unescape(raw_text))
            self.link_chars += len(self.pieces[-1].strip()) * self.in_link

    def end_block(self) -> None:
        if self.pieces:
            block = Node(TEXT_TAG)
            block.text, block.link_chars = (
                " ".join("".join(self.pieces).split()),
                self.link_chars,
            )
            if block.text:
                self.stack[-1].children.append(block)
            self.pieces, self.link_chars = [], 0
        self.muted.clear()

    def open(self, tag: str, attributes: str) -> None:
        has_content = tag not in VOID_TAGS and not attributes.endswith("/")
        if self.embedded or tag in EMBEDDED_TAGS:
            self.add_text(" ")
            if has_content:
                self.embedded[tag] += 1
        elif tag in INLINE_TAGS:
            self.in_link |= tag == "a" and "href" in attributes.lower()
            # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
            should_check_attrs = attributes and not self.n_open["pre"]
            if tag in self.muted or (
                should_check_attrs and _is_boilerplate(_make_element(tag, attributes))
            ):
                self.muted.append(tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag in ("hr", "html", "head", "body"):
            self.end_block()
        elif has_content:
            self.end_block()
            while self.stack[-1].tag == "p" or self.stack[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if len(self.stack) < MAX_DEPTH:
                self.stack[-1].children.append(_make_element(tag, attributes))
                self.stack.append(self.stack[-1].children[-1])
                self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if self.embedded[tag]:
            self.embedded[tag] -= 1
            if not next(iter(self.embedded.values())):
                self.embedded.clear()
        elif tag in INLINE_TAGS:
            self.in_link &= tag != "a"
            if self.muted and self.muted[-1] == tag:
                self.muted.pop()
        elif tag not in VOID_TAGS and tag not in RAW_TEXT_TAGS:
            self.end_block()
            self.in_link = False
            while self.n_open[tag] and self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self.n_open[tag] -= 1
        self.embedded.clear()
        return tag


def _unescape(text: str) -> str:
    # Truncate numeric references to avoid Python's int digit limit. Code points need at most seven.
    return (
        html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
        if "&" in text
        else text
    )


def _prune(node: Node, page_chars: int, in_article: bool) -> None:
    """Remove boilerplate and elements without text, keeping the headings of an article's header."""
    retained = []
    for child in node.children:
        if _is_boilerplate(child) and not _wraps_main_content(child, page_chars):
            if in_article and "header" in child.marks:
                retained += [
                    element for element in child.walk() if element.tag in HEADING_TAGS
                ]
            continue
        _prune(
            child,
            page_chars,
            in_article or not child.marks.isdisjoint(("article", "main")),
        )
        if child.text or child.children:
            retained.append(child)
    node.children = retained


def _wraps_main_content(node: Node, page_chars: int) -> bool:
    """Check whether an element flagged as boilerplate, such as a form, wraps the main content."""
    if node.tag not in ("div", "form", "section", "article", "main"):
        return False
    tags = {element.tag for element in node.walk()}
    return "main" in tags or ("h1" in tags and 2 * node.n_chars() > page_chars)
