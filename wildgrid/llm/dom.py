"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
# Elements nested deeper than this keep their text, but get no node of their own.
MAX_DEPTH = 100

PROSE_TAGS = {
    TEXT_TAG,
    *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split(),
}
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
TABLE_TAGS = set("table caption thead tbody tfoot tr td th".split())
CONTAINER_TAGS = set(
    "main article section div center details summary address hgroup fieldset".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | TABLE_TAGS | CONTAINER_TAGS | {"hr"}
# Tags never pushed onto the open element stack: void elements, plus html, head and body.
VOID_AND_ROOT_TAGS = set(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
NON_CONTENT_TAGS = set(
    """title script style noscript template svg canvas iframe object audio video button select
    textarea""".split()
)
# Elements implicitly closed by each start tag. Other block tags close only an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Class names that describe a page's layout or topic, not the element itself.
DESCRIPTIVE_NAME = re.compile(r"\S*\b(?:has|with|no|tag|category)-\S*")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python will not parse integers with thousands of digits; eight already exceed the Unicode range.
OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>)", re.DOTALL)
MARKUP_START = re.compile("<[A-Za-z/!?]")


@dataclass(eq=False)
class Node:
    """A block element, or a ``text`` block with ``linked`` characters inside links.

    ``is_furniture`` is true if the markup identifies the node as boilerplate: a menu, header,
    footer, sidebar, notice, advert, form or comment.
    """

    tag: str
    classes: tuple[str, ...] = ()
    is_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element and the parser state that applies to its text."""

    tag: str
    node: Node
    block_tag: str = ""
    depth: int = 0
    is_unseen: bool = False
    is_link: bool = False


def walk(node: Node, excluded: Container[Node] = ()) -> Iterator[Node]:
    """Yield a node and its descendants in pre-order, skipping boilerplate and excluded subtrees."""
    stack = [node]
    while stack:
        yield (node := stack.pop())
        stack += (
            n
            for n in reversed(node.children)
            if not n.is_furniture and n not in excluded
        )


def has_headline(node: Node) -> bool:
    """Return whether the subtree contains an ``h1`` heading."""
    return any(descendant.tag == "h1" for descendant in walk(node))


def has_landmark(node: Node) -> bool:
    """Return whether semantic markup places the main content in this subtree."""
    if node.tag == "article":
        return any(descendant.tag in ("main", "h1") for descendant in walk(node))
    return node.tag == "main" or any(
        has_landmark(n) for n in node.children if not n.is_furniture
    )


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, tolerating malformed markup and decoding character references."""
    builder = _TreeBuilder()
    builder.feed(OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_block()
    root = builder.open[0].node
    _unmark_content_containers(root, _text_length(root))
    return root


def _text_length(node: Node) -> int:
    return len(node.text) + sum(map(_text_length, node.children))


def _unmark_content_containers(
    node: Node, page_length: int, in_article: bool = False
) -> None:
    """Clear the boilerplate flag on nodes that contain the article, such as a page-wide form.

    Within an article's own header, only the headline is kept.
    """
    for child in node.children:
        _unmark_content_containers(
            child, page_length, in_article or node.tag == "article"
        )
    if not node.is_furniture:
        return
    may_wrap_page = (
        node.tag == "form" or node.tag not in BOILERPLATE_TAGS
    ) and has_headline(node)
    if has_landmark(node) or may_wrap_page and 2 * _text_length(node) > page_length:
        node.is_furniture = False
    elif (
        in_article
        and "header" in " ".join([node.tag, *node.classes])
        and has_headline(node)
    ):
        node.is_furniture = False
        for child in node.children:
            child.is_furniture |= not has_headline(child)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [_OpenElement("", Node("body"))]
        self.open_tags = Counter()
        self.after_break = False
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self.open[-1].block_tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self.handle_endtag(self.open[-1].block_tag)
        if tag == "br":
            self._break_line()
        if tag not in VOID_AND_ROOT_TAGS:
            self.open.append(
                self._opened(tag, {name: value or "" for name, value in attrs})
            )
            self.open_tags[tag] += 1

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self.after_break:
            self.end_block()
        self.handle_data(" ")
        self.after_break = True

    def _opened(self, tag: str, attrs: dict[str, str]) -> _OpenElement:
        _, node, block_tag, depth, is_ignored, is_link = self.open[-1]
        is_hidden = "hidden" in attrs or HIDING_STYLE.search(attrs.get("style", ""))
        is_ignored = bool(is_ignored or is_hidden or tag in NON_CONTENT_TAGS)
        is_boilerplate = (
            tag in BOILERPLATE_TAGS or bool(attrs) and _has_boilerplate_name(tag, attrs)
        )
        if tag not in BLOCK_TAGS:
            # Exempt source code, since syntax highlighters use class names such as 'comment'.
            is_ignored |= is_boilerplate and not (
                self.open_tags["pre"] or self.open_tags["code"]
            )
            return _OpenElement(
                tag, node, block_tag, depth, is_ignored, is_link or "href" in attrs
            )
        if not is_ignored and depth < MAX_DEPTH:
            node_tag = (
                attrs["role"] if attrs.get("role") in ("main", "article") else tag
            )
            node.children.append(
                Node(node_tag, tuple(attrs.get("class", "").split()), is_boilerplate)
            )
            node = node.children[-1]
        return _OpenElement(tag, node, tag, depth + 1, is_ignored, is_link)

    def handle_endtag(self, tag: str) -> None:
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining, 0):
            if self.open[-1].tag in BLOCK_TAGS:
                self.end_block()
            self.open_tags[self.open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unseen:
            self.pieces.append(data)
            self.after_break &= data.isspace()
            self.linked += len(data) if self.open[-1].is_link else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method rejects unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Also accept ``<!-->`` and ``--!>`` as comment terminators, as browsers do."""
        comment = COMMENT.match(self.rawdata, start)
        return comment.end() if comment else -1

    def close(self) -> None:
        """Drop an unterminated tag or comment at the end of the input, as browsers do.

        The inherited method may emit it as text, which can take quadratic time.
        """
        if MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            block = Node(TEXT_TAG, text=text, linked=min(self.linked, len(text)))
            self.open[-1].node.children.append(block)
        self.pieces, self.linked = [], 0


def _has_boilerplate_name(tag: str, attrs: dict[str, str]) -> bool:
    # Ignore ids on tags such as headings and spans, where they are anchors derived from the text.
    attr_keys = (
        ("class", "role", "id")
        if tag in CONTAINER_TAGS | TABLE_TAGS | {"ul"}
        else ("class", "role")
    )
    names = DESCRIPTIVE_NAME.sub("", " ".join(attrs.get(key, "") for key in attr_keys))
    return any(word.lower() in BOILERPLATE_NAMES for word in NAME_WORD.findall(names))
