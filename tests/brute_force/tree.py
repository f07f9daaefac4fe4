"""An HTML tree built with the standard library's parser."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict[str, str]
    parent: "Node | None"
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def elements(self) -> list["Node"]:
        return [node for node in self.walk() if isinstance(node, Node)]

    def all(self, tag: str, class_name: str | None = None) -> list["Node"]:
        nodes = [node for node in self.elements() if node.tag == tag]
        return [
            node
            for node in nodes
            if class_name is None
            or class_name in node.attributes.get("class", "").split()
        ]

    def first(self, tag: str, class_name: str | None = None) -> "Node":
        return next(iter(self.all(tag, class_name)), MISSING)

    def get(self, attribute: str) -> str | None:
        return self.attributes.get(attribute)

    def text(self) -> str | None:
        return (
            None
            if self is MISSING
            else "".join(node for node in self.walk() if isinstance(node, str)).strip()
        )

    def tight_text(self) -> str | None:
        return (
            None
            if self is MISSING
            else "".join(node.strip() for node in self.walk() if isinstance(node, str))
        )


MISSING = Node("", {}, None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("", {}, None)]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in ("img", "br", "hr", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        self._end_text()
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_comment(self, data):
        self._end_text()

    def handle_decl(self, decl):
        self._end_text()

    def _end_text(self):
        """End the current text node. Any markup does this, even an unmatched end tag."""
        self.open[-1].children.append(None)

    def handle_data(self, data):
        siblings = self.open[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        elif self.open[-1].tag not in ("script", "style"):
            siblings.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    # A tag truncated at the end of the page is not text, but some HTMLParser versions would flush it as text on close.
    if not re.match("</?[a-zA-Z]", builder.rawdata):
        builder.close()
    return builder.open[0]
