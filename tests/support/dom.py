"""A minimal DOM tree built with the standard library's HTML parser."""

from html.parser import HTMLParser

VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


class Element:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in attributes}
        self.classes = self.attributes.get("class", "").split()
        self.id = self.attributes.get("id")

    def nodes(self):
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack += node.children[::-1]

    def all(self, predicate):
        return [
            node
            for node in self.nodes()
            if isinstance(node, Element) and predicate(node)
        ]

    def first(self, predicate):
        return next(iter(self.all(predicate)), None)

    def first_text(self, predicate):
        element = self.first(predicate)
        return element and element.text()

    def text(self, normalize=str.strip):
        return "".join(
            normalize(node) for node in self.nodes() if isinstance(node, str)
        )

    def child_elements(self, tag):
        return [
            child
            for child in self.children
            if isinstance(child, Element) and child.tag == tag
        ]

    def elder_siblings(self):
        preceding_nodes = self.parent.children[: self.parent.children.index(self)]
        return [node for node in preceding_nodes if isinstance(node, Element)]

    def is_inside(self, predicate):
        ancestor = self.parent
        while ancestor and not predicate(ancestor):
            ancestor = ancestor.parent
        return ancestor is not None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element()
        self.in_text = False

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        self.current.children.append(Element(tag, attrs, self.current))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID:
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        self.in_text = False
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(
                self.current.children.pop() + data if self.in_text else data
            )
            self.in_text = True


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
