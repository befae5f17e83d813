"""Lenient extraction of repeated records ("cards") from HTML pages.

This is the only per-row Python in the pipeline.  It runs inside a
function of the HTML column on executors and emits raw, nullable strings;
defaults, trimming, rating words and URL building are Spark column expressions
applied afterwards.

Parsing uses the standard library's ``html.parser`` with a stack of open
elements.  Elements close implicitly the way browsers close them (a new block
closes an open ``p``, a new ``li`` closes the previous one, an end tag closes
everything opened after its element, the end of the page closes the rest),
entities are decoded, and comments and ``script``/``style`` text hold no
elements.

Selectors are a small CSS subset, enough for listing pages: ``tag``,
``tag.class``, ``.class``, ``*``, joined by ``>`` (child) or white space
(descendant).  A field takes the first element matching its selector inside
the card, in document order, and reads either an attribute (``@name``) or the
element's whole text content (``text``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open p element.
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt"
    ).split()
)

# Start tag -> open elements it closes when it is the innermost such element
# (only until one of the listed boundary elements is met).
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

_SPACE = re.compile(r"[ \t\n\f\r]+")


def class_tokens(value: str | None) -> list[str]:
    return [t for t in _SPACE.split(value or "") if t]


@dataclass(frozen=True)
class Simple:
    tag: str | None
    classes: tuple[str, ...]

    def matches(self, tag: str, classes: set[str]) -> bool:
        if self.tag is not None and self.tag != tag:
            return False
        return all(c in classes for c in self.classes)


@dataclass(frozen=True)
class Selector:
    """Compound selector: steps[i] is (combinator before it, simple); the last step is the subject."""

    steps: tuple[tuple[str, Simple], ...]

    def matches(self, stack: list[tuple[str, set[str]]]) -> bool:
        """Whether the innermost element of ``stack`` matches."""
        return _match(self.steps, len(self.steps) - 1, stack, len(stack) - 1)


def _match(steps, si: int, stack, ei: int) -> bool:
    comb, simple = steps[si]
    tag, classes = stack[ei]
    if not simple.matches(tag, classes):
        return False
    if si == 0:
        return True
    if comb == ">":
        return ei > 0 and _match(steps, si - 1, stack, ei - 1)
    return any(_match(steps, si - 1, stack, j) for j in range(ei - 1, -1, -1))


_TOKEN = re.compile(r"\s*(>)\s*|\s+|([^\s>]+)")


def parse_simple(text: str) -> Simple:
    parts = text.split(".")
    tag = parts[0].lower() or None
    if tag == "*":
        tag = None
    return Simple(tag, tuple(p for p in parts[1:] if p))


def parse_selector(text: str) -> Selector:
    steps: list[tuple[str, Simple]] = []
    comb = " "
    for m in _TOKEN.finditer(text.strip()):
        if m.group(1):
            comb = ">"
        elif m.group(2):
            steps.append((comb, parse_simple(m.group(2))))
            comb = " "
    if not steps:
        raise ValueError(f"empty selector: {text!r}")
    return Selector(tuple(steps))


@dataclass(frozen=True)
class Field:
    """One output field: the first element matching ``selector`` and what to read from it."""

    name: str
    selector: Selector
    read: str  # "text" or "@attribute"

    @staticmethod
    def of(name: str, selector: str, read: str = "text") -> "Field":
        return Field(name, parse_selector(selector), read)


class _Card:
    __slots__ = ("depth", "values", "pending")

    def __init__(self, depth: int, fields: list[Field]):
        self.depth = depth
        self.values: list[str | None] = [None] * len(fields)
        # Fields not found yet, grouped by the tag their selector's subject needs
        # (None: any tag), so a start tag only tries the fields it can match.
        self.pending: dict[str | None, list[int]] = {}
        for i, f in enumerate(fields):
            self.pending.setdefault(f.selector.steps[-1][1].tag, []).append(i)


class CardParser(HTMLParser):
    """Collect one value list per card element, in document order of the cards' start tags."""

    def __init__(self, card: Selector, fields: list[Field]):
        super().__init__(convert_charrefs=True)
        self.card = card
        self.card_tag = card.steps[-1][1].tag
        self.fields = fields
        self.stack: list[tuple[str, set[str]]] = []
        self.open_cards: list[_Card] = []
        self.cards: list[_Card] = []
        # stack depth -> [(card, field index, text parts)] of text fields being read
        self.collecting: dict[int, list[tuple[_Card, int, list[str]]]] = {}

    # Element stack.

    def _pop(self) -> None:
        depth = len(self.stack)
        done = self.collecting.pop(depth, None)
        if done:
            for card, i, parts in done:
                card.values[i] = "".join(parts)
        self.stack.pop()
        while self.open_cards and self.open_cards[-1].depth >= depth:
            self.open_cards.pop()

    def _close_until(self, index: int) -> None:
        while len(self.stack) > index:
            self._pop()

    def _implied_end(self, tag: str) -> None:
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, -1, -1):
                name = self.stack[i][0]
                if name == "p":
                    self._close_until(i)
                    break
                if name in ("button", "table", "td", "th", "html", "template"):
                    break
        rule = IMPLIED_END.get(tag)
        if rule:
            closes, boundary = rule
            for i in range(len(self.stack) - 1, -1, -1):
                name = self.stack[i][0]
                if name in closes:
                    self._close_until(i)
                    break
                if name in boundary:
                    break

    def handle_starttag(self, tag, attrs):
        self._implied_end(tag)
        first: dict[str, str] = {}
        for k, v in attrs:
            if k not in first:
                first[k] = "" if v is None else v
        cls = first.get("class")
        self.stack.append((tag, set(class_tokens(cls)) if cls else set()))
        depth = len(self.stack)
        for card in self.open_cards:
            for key in (tag, None):
                waiting = card.pending.get(key)
                if not waiting:
                    continue
                for i in list(waiting):
                    f = self.fields[i]
                    if not f.selector.matches(self.stack):
                        continue
                    waiting.remove(i)
                    if f.read != "text":
                        card.values[i] = first.get(f.read[1:])
                    elif tag in VOID_ELEMENTS:
                        card.values[i] = ""
                    else:
                        self.collecting.setdefault(depth, []).append((card, i, []))
        if (self.card_tag is None or self.card_tag == tag) and self.card.matches(self.stack):
            c = _Card(depth, self.fields)
            self.cards.append(c)
            self.open_cards.append(c)
        if tag in VOID_ELEMENTS:
            self._pop()

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the self-closing slash on ordinary elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_until(i)
                return

    def handle_data(self, data):
        if self.collecting:
            for entries in self.collecting.values():
                for _, _, parts in entries:
                    parts.append(data)

    def finish(self) -> list[list[str | None]]:
        self.close()
        self._close_until(0)
        return [c.values for c in self.cards]


def may_hold(html: str, card: Selector) -> bool:
    """Cheap test that a page can contain a card at all: its tag occurs in the text.

    Pages that fail it (error pages, other templates) skip the parser entirely.
    """
    _, subject = card.steps[-1]
    return subject.tag is None or f"<{subject.tag}" in html.lower()


def extract_cards(html: str | None, card: Selector, fields: list[Field]) -> list[list[str | None]]:
    """Field values of every card of one page; an unparseable or empty page gives no cards."""
    if not html or not may_hold(html, card):
        return []
    parser = CardParser(card, fields)
    parser.feed(html)
    return parser.finish()


# The product cards of a catalogue listing page.
PRODUCT_CARD = "article.product_pod"
PRODUCT_FIELDS = [
    ("title_attr", "h3 > a", "@title"),
    ("href", "h3 > a", "@href"),
    ("price_text", "p.price_color", "text"),
    ("rating_class", "p.star-rating", "@class"),
    ("availability_text", "p.availability", "text"),
]
