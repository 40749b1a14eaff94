"""Web pages as trees of elements, with a feature row for each."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head title script style template noscript svg math iframe object canvas select datalist".split())
#: Elements that do not break the line they stand in.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark
    q s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that end an open paragraph.
_ENDS_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4
    h5 h6 header hr main menu nav ol p pre section table ul""".split())
#: Elements that end an open element of the same group, up to the list or table they are in.
_SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
             "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Elements that can stand in a head; any other one ends it.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements of other languages, which a slash in the start tag closes.
_FOREIGN = frozenset({"svg", "math"})
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    parent: Element | None
    tokens: tuple[str, ...] = ()
    content: list[Element | str] = field(default_factory=list)
    number: int = 0

    def children(self) -> list[Element]:
        return [c for c in self.content if isinstance(c, Element)]


def attribute_tokens(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """The element's name and the words of its class, id and role, in lower
    case; ``siteMenu-item`` has ``site``, ``menu`` and ``item``."""
    words = [w.lower() for name, value in attributes if name in ("class", "id", "role", "itemprop", "aria-label")
             for w in _TOKEN.findall(value or "")]
    return (f"<{tag}>", *dict.fromkeys(words))


class PageParser(HTMLParser):
    """Builds the tree; elements left open are closed where HTML closes them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, ("<html>",))

    def _inside(self, names: set[str] | frozenset[str], stop: set[str]) -> Element | None:
        at = self.open
        while at.parent and at.tag not in stop:
            if at.tag in names:
                return at
            at = at.parent
        return None

    def _end_head(self) -> None:
        """Closes the head, unless an element in it is still open."""
        if self.open.tag == "head":
            self.open = self.open.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        ended = None
        if tag in _ENDS_PARAGRAPH:
            ended = self._inside({"p"}, {"td", "th", "li", "div", "button"})
        elif tag in _SIBLINGS:
            ended = self._inside(*_SIBLINGS[tag])
        if ended:
            self.open = ended.parent
        made = Element(tag, self.open, attribute_tokens(tag, attrs))
        self.open.content.append(made)
        if tag not in VOID:
            self.open = made

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._inside(_FOREIGN, set()) and self.open.tag == tag:
            self.open = self.open.parent

    def handle_endtag(self, tag: str) -> None:
        ended = self._inside({tag}, set())
        if ended:
            self.open = ended.parent

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        self.open.content.append(data)


def parse_page(html: str) -> list[Element]:
    """All elements that may show text, parents before children."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    elements, waiting = [], [parser.root]
    while waiting:
        element = waiting.pop()
        element.number = len(elements)
        elements.append(element)
        element.content = [c for c in element.content if isinstance(c, str) or c.tag not in HIDDEN]
        waiting += reversed(element.children())
    return elements


def block_text(element: Element, dropped: set[int]) -> str:
    """The text below an element in page order, without the dropped ones:
    blocks joined by a space, white space within them made one space."""
    parts: list[str] = []
    waiting: list[Element | str] = [element]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item.number not in dropped:
            edge = [] if item.tag in INLINE else [" "]
            waiting += [*edge, *reversed(item.content), *edge]
    return " ".join("".join(parts).split())


def element_features(elements: list[Element], weights: dict[str, float]) -> list[list[float]]:
    """For each element: sizes and densities of its subtree, what its name
    and attributes suggest (``weights``), depth, and its place among its
    siblings."""
    count = len(elements)
    chars, linked, marks, tags, paragraphs = ([0] * count for _ in range(5))
    for e in reversed(elements):
        own = " ".join("".join(c for c in e.content if isinstance(c, str)).split())
        chars[e.number] += len(own)
        marks[e.number] += sum(map(own.count, ".,;"))
        if e.tag == "a":
            linked[e.number] = chars[e.number]
        if e.tag == "p":
            paragraphs[e.number] += 1
        if e.parent:
            up = e.parent.number
            tags[up] += tags[e.number] + 1
            for table in (chars, linked, marks, paragraphs):
                table[up] += table[e.number]
    total = max(1, chars[0])
    rows: list[list[float]] = []
    hints, depths = [0.0] * count, [0] * count
    for e in elements:
        i, told = e.number, [weights.get(t, 0.0) for t in e.tokens]
        own = sum(told)
        up = e.parent.number if e.parent else 0
        depths[i] = depths[up] + 1
        hints[i] = min(hints[up], own) if e.parent else own
        siblings = e.parent.children() if e.parent else [e]
        size = max(1, chars[i])
        rows.append([chars[i], linked[i] / size, marks[i] / size, chars[i] / (tags[i] + 1), paragraphs[i], tags[i],
                     min(told), max(told), own, hints[i], depths[i], len(siblings), chars[i] / total,
                     chars[i] / max(1, chars[up])])
    return rows
