"""Parse a web page into a tree of block elements and a list of their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by their role in text layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FLOW_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary th tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article center details div fieldset header hgroup main section table td".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript object select svg template".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BLOCK_TAGS = _FLOW_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Keywords in a class, id or role that indicate boilerplate, the site header, or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert aside breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer discussion footer gdpr login menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sidebar signup social sponsor "
    "sponsored subscribe topbar widget".split()
)
_MASTHEAD_WORDS = frozenset("banner header logo masthead".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

FURNITURE = "furniture"
MASTHEAD = "masthead"
SUSPECT = "suspect"

# Elements beyond these depth and distinct-sibling limits are merged into shared nodes. Their text is preserved.
_MAX_DEPTH = 100
_MAX_CHILDREN = 50

_MARKUP = re.compile(
    r"""<(?:(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Name fragments that do not identify the element's role: numeric IDs and modifiers such as "has-sidebar".
_LABEL_NOISE = re.compile(r"[-_][0-9]{3,}|\b(?:has|no|with)[-_][a-z]+")


class NodeLabel(NamedTuple):
    """Comparison key for tree matching: the tag, the words in its class, id and role, and a boilerplate hint."""

    tag: str
    words: tuple[str, ...] = ()
    hint: str | None = None


@dataclass(eq=False, slots=True)
class Node:
    """An element, or `repeats` merged siblings with the same label, such as all paragraphs in a container."""

    label: NodeLabel
    parent: "Node | None" = None
    depth: int = 0
    hint: str | None = None
    repeats: int = 1
    children: list["Node"] = field(default_factory=list)

    @property
    def is_flow(self) -> bool:
        """Whether this is a text element rather than a layout container."""
        return self.label.tag in _FLOW_TAGS

    def lineage(self) -> list["Node"]:
        """Return this node followed by its ancestors."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


class TextBlock(NamedTuple):
    """The text between two block boundaries, and the fraction of it that is not link text."""

    node: Node
    text: str
    unlinked: float


class Page:
    """A leniently parsed HTML page. Any string is accepted.

    An end tag closes all elements up to the nearest matching open tag. Unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.root = Node(NodeLabel("body"))
        self.nodes = [self.root]
        self.blocks: list[TextBlock] = []
        self._stack = [("", self.root)]
        self._n_open = Counter()
        self._pieces, self._n_linked = [], 0
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, slash, tag, attributes = markup.groups()
            if slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(_unescape_entities(text))
        if self._n_open["a"]:
            self._n_linked += len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces:
            raw = "".join(self._pieces)
            if text := " ".join(raw.split()):
                self.blocks.append(
                    TextBlock(self._stack[-1][1], text, 1 - self._n_linked / len(raw))
                )
            self._pieces, self._n_linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and tag == "svg")
        ):
            return
        label = _build_label(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (current_tag := self._stack[-1][1].label.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(current_tag)
        node = self._stack[-1][1]
        if (tag in _BLOCK_TAGS or label.hint) and (
            node.depth < _MAX_DEPTH or (label.hint and node.depth == _MAX_DEPTH)
        ):
            self._end_block()
            node = self._child(node, label)
        self._stack.append((tag, node))
        self._n_open[tag] += 1

    def _child(self, parent: Node, label: NodeLabel) -> Node:
        if is_full := len(parent.children) >= _MAX_CHILDREN:
            label = NodeLabel(label.tag, (), label.hint)
        candidates = (
            parent.children
            if label.tag in _FLOW_TAGS or is_full
            else parent.children[-1:] if label.words else ()
        )
        for sibling in candidates:
            if sibling.label == label:
                sibling.repeats += 1
                return sibling
        is_article_header = (
            label.hint == MASTHEAD
            and self._n_open["article"]
            and "banner" not in label.words
        )
        node = Node(
            label, parent, parent.depth + 1, None if is_article_header else label.hint
        )
        parent.children.append(node)
        self.nodes.append(node)
        if label.tag in ("main", "h1"):
            # A class such as "sidebar-layout", or a form wrapping the page, must not mark the article as boilerplate.
            for ancestor in parent.lineage():
                ancestor.hint = None if ancestor.hint == SUSPECT else ancestor.hint
        return node

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if (
                self._stack[-1][0] in _BLOCK_TAGS
                or self._stack[-1][1] is not self._stack[-2][1]
            ):
                self._end_block()
            closed_tag, _ = self._stack.pop()
            self._n_open[closed_tag] -= 1


def _build_label(tag: str, attributes: str) -> NodeLabel:
    hint = (
        SUSPECT
        if tag == "form"
        else (
            FURNITURE
            if tag in _BOILERPLATE_TAGS
            else MASTHEAD if tag == "header" else None
        )
    )
    if not attributes:
        return NodeLabel(tag, (), hint)
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    label_text = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    words = tuple(
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+|[0-9]+", _LABEL_NOISE.sub("", label_text)
        )
    )
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        hint = FURNITURE
    elif hint is None and not _BOILERPLATE_WORDS.isdisjoint(words):
        hint = SUSPECT
    elif hint is None and not _MASTHEAD_WORDS.isdisjoint(words):
        hint = MASTHEAD
    return NodeLabel(
        tag,
        words,
        None if hint == MASTHEAD and not _ARTICLE_WORDS.isdisjoint(words) else hint,
    )


def _unescape_entities(text: str) -> str:
    # Numeric references with thousands of digits exceed Python's int conversion limit and are not valid characters.
    return unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
