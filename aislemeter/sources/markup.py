"""A small, forgiving reader for one HTML page. It runs inside tasks and only finds elements and their raw text."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

from aislemeter.functions.text import WHITE_SPACE

# The HTML elements that never hold anything.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
# A tag, which for a script or style takes in all of its code; a comment; or a declaration.
_MARKUP = re.compile(
    rf"""<(?:
        (?i:(?=(script|style)[\s>]))?+ (/?)([a-zA-Z][^\s/>]*+)({_TAG_BODY_PATTERN})(>?) (?(1)(?i:.*?(?=</\1\s*>|\Z)))
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""(?:^|["'\s])/\Z""")
# Eight digits already lie beyond Unicode, and Python refuses to convert some thousands of them.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Tags with at most this much inside are mostly a site's layout, which comes again on every page, so they are kept.
_MAX_CACHED_TAG_LENGTH = 100
_MAX_CACHED_TAGS = 2_000
_attribute_cache: dict[str, tuple[dict[str, str], list[str]]] = {}


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    if "&#" in text:
        text = _LONG_CHAR_REFERENCE.sub(r"&#\1", text)
    # JSON in an attribute is mostly quotes, and a plain replacement is far quicker than the general decoder.
    return html.unescape(text.replace("&quot;", '"'))


def _parse_attributes(inside: str) -> tuple[dict[str, str], list[str]]:
    attributes = {
        name.lower(): double or single or bare
        for name, double, single, bare in _ATTRIBUTE.findall(inside)
    }
    read = attributes, _unescape_html(attributes.get("class", "")).split()
    if len(inside) <= _MAX_CACHED_TAG_LENGTH:
        if len(_attribute_cache) >= _MAX_CACHED_TAGS:
            _attribute_cache.clear()
        _attribute_cache[inside] = read
    return read


@dataclass(slots=True, eq=False)
class Element:
    """An element, with the ranges of its page's elements and text nodes that lie inside it."""

    tag: str
    attributes: dict[str, str]
    classes: list[str]
    parent: "Element | None"
    first_child: int
    first_text: int
    end_child: int | None = None
    end_text: int | None = None

    def attribute(self, name: str) -> str | None:
        """The decoded, untrimmed value of an attribute; None if the element doesn't have it."""
        value = self.attributes.get(name)
        return value and _unescape_html(value)


class Page:
    """The elements and text of a page. An element left open ends with its parent or with the page."""

    def __init__(self, markup: str):
        self.root = Element("", {}, [], None, 0, 0)
        self._elements: list[Element] = []
        self._texts: list[str] = []
        self._read(markup)

    def _read(self, markup: str) -> None:
        elements = self._elements
        texts = self._texts
        current = self.root
        pieces = iter(_MARKUP.split(markup))
        texts.append(next(pieces))
        for _, closing, tag, inside, complete, text in zip(
            *[pieces] * (_MARKUP.groups + 1)
        ):
            if complete and closing:
                if tag == current.tag:
                    current.end_child, current.end_text, current = (
                        len(elements),
                        len(texts),
                        current.parent,
                    )
                else:
                    current = self._close(current, tag.lower())
            elif complete:
                attributes, classes = _attribute_cache.get(inside) or _parse_attributes(
                    inside
                )
                element = Element(
                    tag.lower(),
                    attributes,
                    classes,
                    current,
                    len(elements) + 1,
                    len(texts),
                )
                elements.append(element)
                if element.tag in VOID_TAGS or (
                    inside.endswith("/") and _SELF_CLOSING.search(inside[-2:])
                ):
                    element.end_child, element.end_text = (
                        element.first_child,
                        element.first_text,
                    )
                else:
                    current = element
            if text:
                texts.append(text)

    def _close(self, current: Element, tag: str) -> Element:
        """End the innermost open `tag` with all that is open inside it, and return the element that goes on."""
        closed = current
        while closed.tag != tag:
            closed = closed.parent
            if closed is None:
                return current
        while current is not closed.parent:
            current.end_child, current.end_text = len(self._elements), len(self._texts)
            current = current.parent
        return current

    def inside(self, scope: Element | None) -> list[Element]:
        """All elements inside `scope`, in page order."""
        return self._elements[scope.first_child : scope.end_child] if scope else []

    def find_all(self, scope: Element | None, selector: str) -> Iterator[Element]:
        """The elements inside `scope` that match 'tag' or 'tag.class-word', in page order."""
        tag, _, word = selector.partition(".")
        return (
            found
            for found in self.inside(scope)
            if found.tag == tag and (not word or word in found.classes)
        )

    def find(self, scope: Element | None, *selectors: str) -> Element | None:
        """Step from `scope` to the first match of each selector in turn."""
        for selector in selectors:
            tag, _, word = selector.partition(".")
            scope = scope and self.first(scope, tag, word)
        return scope

    def first(self, scope: Element, tag: str, word: str) -> Element | None:
        """The first `tag` inside `scope` that has the class `word`, or any class if that is empty."""
        for found in self._elements[scope.first_child : scope.end_child]:
            if found.tag == tag and (not word or word in found.classes):
                return found
        return None

    def with_whole_class(self, tag: str, classes: str) -> list[Element]:
        """The elements whose class is `classes` and nothing more."""
        words = classes.split()
        return [
            element
            for element in self._elements
            if element.classes == words and element.tag == tag
        ]

    def next_sibling(self, element: Element, tag: str) -> Element | None:
        """The next `tag` that has the same parent as `element`."""
        later = self._elements[element.first_child : element.parent.end_child]
        return next(
            (
                other
                for other in later
                if other.parent is element.parent and other.tag == tag
            ),
            None,
        )

    def text(self, element: Element) -> str:
        """All text inside `element`, joined and then trimmed."""
        return "".join(
            map(_unescape_html, self._texts[element.first_text : element.end_text])
        ).strip(WHITE_SPACE)

    def tight_text(self, element: Element) -> str:
        """All text inside `element`, each piece trimmed and then joined."""
        pieces = self._texts[element.first_text : element.end_text]
        return "".join([_unescape_html(piece).strip(WHITE_SPACE) for piece in pieces])
