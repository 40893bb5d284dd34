"""Per-page HTML helpers that run inside UDFs.

Stored pages are raw, often malformed markup (unclosed `p` tags, entities, scripts), and Spark's
XPath functions need well-formed XML, so each page is parsed once here with the standard library's
tolerant `html.parser`. Only the selectors the job board's pages need are supported. The helpers
return candidate strings; every rule that accepts or rejects a candidate is a Spark Column
expression applied afterwards.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open <p> (HTML's optional end tag rule).
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li".split())
# Elements whose boundaries start a new line of rendered text.
BLOCK = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section table tbody "
    "thead tfoot tr ul caption summary".split())
# Elements that are never rendered.
NOT_RENDERED = frozenset("head script style noscript template title meta link iframe svg".split())
_DISPLAY_NONE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACES = re.compile(r"[ \t\n\r\f\v\u200b]+")
# Elements that break the rendered line at their start and end.
BREAKS = BLOCK | {"td", "th", "br"}


class Node:
    """An element: where its subtree lies among the page's elements, rendered pieces and characters."""

    __slots__ = ("tag", "attrs", "parent", "first_text", "index", "last", "pieces", "chars")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None", index: int, piece: int, char: int):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.first_text = ""  # the first direct text, which an XPath text() test sees
        self.index = self.last = index
        self.pieces = (piece, piece)
        self.chars = (char, char)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def attr(self, name: str) -> str:
        return self.attrs.get(name) or ""

    def hidden(self) -> bool:
        if self.tag in NOT_RENDERED:
            return True
        attrs = self.attrs
        return bool(attrs) and ("hidden" in attrs or "hidden" in self.classes or bool(_DISPLAY_NONE.search(self.attr("style"))))


class Document(HTMLParser):
    """A parsed page, laid out while it is read: every element knows its ranges, so no subtree is walked again."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Node] = []  # in document order
        self._pieces: list[str] = []  # rendered text and line breaks, hidden parts included
        self._raw: list[str] = []
        self._length = 0
        self._hidden: list[int] = []  # indexes of elements that are not rendered
        self._open = [Node("#document", {}, None, -1, 0, 0)]
        self.feed(html)
        self.close()
        self._leave(0)
        self.characters = "".join(self._raw)

    # ----- reading -----

    def _leave(self, depth: int) -> None:
        """Closes the open elements from `depth` on, the innermost first."""
        for node in reversed(self._open[depth:]):
            if node.tag in BREAKS:
                self._pieces.append("\n")
            node.last = len(self.elements) - 1
            node.pieces = (node.pieces[0], len(self._pieces))
            node.chars = (node.chars[0], self._length)
        del self._open[depth:]

    def _close(self, tag: str, boundary=()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                return self._leave(depth)
            if self._open[depth].tag in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close("p", ("html", "table", "td", "th", "button"))
        if tag == "li":
            self._close("li", ("ul", "ol", "html"))
        node = Node(tag, {k: v or "" for k, v in attrs}, self._open[-1], len(self.elements), len(self._pieces), self._length)
        self.elements.append(node)
        if node.hidden():
            self._hidden.append(node.index)
        if tag in BREAKS:
            self._pieces.append("\n")
        self._open.append(node)
        if tag in VOID:
            self._leave(len(self._open) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._leave(len(self._open) - 1)

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        parent = self._open[-1]
        parent.first_text = parent.first_text or data
        self._pieces.append(_SPACES.sub(" ", data))
        self._raw.append(data)
        self._length += len(data)

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    # ----- selection -----

    def matches(self, tags=None, class_token=None, class_substrings=None, href_substrings=None,
                scope: "Node | None" = None) -> Iterator[Node]:
        """Elements in document order filtered by tag, whole class token, class-attribute substring
        or href substring; within `scope` (its descendants) if given."""
        within = self.elements if scope is None else self.elements[scope.index + 1:scope.last + 1]
        for el in within:
            if tags is not None and el.tag not in tags:
                continue
            if class_token is not None and set(class_token).isdisjoint(el.classes):
                continue
            if class_substrings is not None:
                classes = el.attrs.get("class")
                if not classes or not any(s in classes for s in class_substrings):
                    continue
            if href_substrings is not None and not any(s in el.attr("href") for s in href_substrings):
                continue
            yield el

    def first(self, **kw) -> "Node | None":
        return next(self.matches(**kw), None)

    def following(self, node: Node, window: int | None = None) -> list[Node]:
        """Elements after `node` in document order, excluding its descendants; at most `window` of them."""
        start = node.last + 1
        return self.elements[start:None if window is None else start + window]

    def labelled(self, label: str) -> "Node | None":
        """The first next sibling of an element whose first text contains `label`."""
        for el in self.elements:
            if label in el.first_text:
                for sibling in self.following(el, 1):
                    if sibling.parent is el.parent:
                        return sibling
        return None

    def mentioning(self, word: str) -> Iterator[Node]:
        """Elements whose text contains `word` (lower-case letters) in any case, found in one pass over the page."""
        places = [m.start() for m in re.finditer(re.escape(word), self.characters, re.I | re.A)]
        for el in self.elements:
            start, end = el.chars
            at = bisect_left(places, start)
            if at < len(places) and places[at] + len(word) <= end:
                yield el

    # ----- text -----

    def content(self, node: Node) -> str:
        """All descendant text, entities decoded (an element's text content)."""
        return self.characters[slice(*node.chars)]

    def text(self, node: Node) -> str:
        """Rendered text: hidden parts skipped, a line per block, white space collapsed."""
        at, end = node.pieces
        shown: list[str] = []
        for index in self._hidden[bisect_left(self._hidden, node.index):bisect_right(self._hidden, node.last)]:
            start, stop = self.elements[index].pieces
            if start >= at:
                shown += self._pieces[at:start]
                at = stop
        shown += self._pieces[at:end]
        lines = (line.strip(" ") for line in "".join(shown).replace("\xa0", " ").split("\n"))
        return "\n".join(line for line in lines if line)

    def body(self) -> "Node | None":
        return self.first(tags=("body",)) or self.first(tags=("html",))


def parse(html: str) -> Document:
    return Document(html)


# ----- search-result cards -----------------------------------------------------------------------

CARD_FIELDS = (
    ("job_title", ("a",), "title"),
    ("company", ("a",), "comp-name"),
    ("location", ("span",), "locWdth"),
    ("experience", ("span",), "expwdth"),
    ("posted_time", ("span",), "job-post-day"),
)


def _strip_or_none(s: str | None) -> str | None:
    if s is None:
        return None
    s = s.strip()
    return s or None


def listing_cards(html: str | None, page_url: str | None, card_classes=("cust-job-tuple", "srp-job-promotion")):
    """Cards of a search-result page in document order, as dicts of the card's fields.

    Each field is the stripped text of the first matching element inside the card. job_url is the
    first non-empty href of the title anchor, else of an anchor whose href contains
    'job-listings', resolved against the page address.
    """
    if html is None:
        return None
    doc = parse(html)
    cards = []
    for card in doc.matches(tags=("div",), class_token=card_classes):
        row = {"promoted": "srp-job-promotion" in card.classes}
        for name, tags, cls in CARD_FIELDS:
            el = doc.first(tags=tags, class_token=(cls,), scope=card)
            row[name] = _strip_or_none(doc.content(el)) if el is not None else None
        href = None
        title = doc.first(tags=("a",), class_token=("title",), scope=card)
        if title is not None:
            href = _strip_or_none(title.attrs.get("href"))
        if href is None:
            for anchor in doc.matches(tags=("a",), href_substrings=("job-listings",), scope=card):
                href = _strip_or_none(anchor.attrs.get("href"))
                if href:
                    break
        row["job_url"] = urljoin(page_url or "", href) if href else None
        cards.append(row)
    return cards


def count_cards(html: str | None, card_classes=("cust-job-tuple", "srp-job-promotion")) -> int | None:
    if html is None:
        return None
    return sum(1 for _ in parse(html).matches(tags=("div",), class_token=card_classes))


# ----- detail pages ------------------------------------------------------------------------------

def _lines(text: str) -> list[str]:
    return [p.strip() for p in text.splitlines() if p.strip()]


def _heading_and_text(doc: Document) -> dict:
    body, heading = doc.body(), doc.first(tags=("h1",))
    return {"title": doc.text(heading).strip() if heading is not None else None,
            "body_text": doc.text(body) if body is not None else ""}


def heading_and_text(html: str) -> dict | None:
    """Main heading and visible text of a page; None for a page that cannot be parsed."""
    try:
        return _heading_and_text(parse(html))
    except Exception:
        return None


def detail_candidates(html: str | None, following_window: int = 6) -> dict:
    """Everything the detail-page rules need, from one parse of the page.

    Company, location and experience candidates are the rendered texts of the first element of
    each selector, in selector order (None where a selector finds nothing). Salary lines come from
    elements whose text mentions 'salary' and the few elements after each (tier 1), and from
    elements whose class mentions salary, ctc or pay (tier 2); each distinct line once, in
    first-seen order. Skill anchors are the texts of all anchors after each 'key skills' label.
    """
    out = {"title": None, "body_text": None, "error": None, "company_cands": None,
           "location_cands": None, "experience_cands": None, "salary_label_lines": None,
           "salary_class_lines": None, "skill_anchor_groups": None}
    if html is None:
        out["error"] = "no page"
        return out
    try:
        doc = parse(html)
    except Exception as exc:  # a page that cannot be parsed is reported, not fatal
        out["error"] = f"parse error: {type(exc).__name__}"
        return out
    out.update(_heading_and_text(doc))

    def text_of(node):
        return doc.text(node) if node is not None else None

    out["company_cands"] = [
        text_of(doc.first(tags=("a", "div", "span"), class_token=("comp-name",))),
        text_of(doc.first(tags=("a",), href_substrings=("/company/", "/cmp/"))),
        text_of(doc.first(class_substrings=("companyName", "comp-name"))),
        text_of(doc.labelled("Company:")),
    ]
    out["location_cands"] = [
        text_of(doc.first(tags=("span", "div"), class_token=("loc", "location"))),
        text_of(doc.first(class_substrings=("loc", "location"))),
        text_of(doc.labelled("Location:")),
    ]
    out["experience_cands"] = [
        text_of(doc.labelled("Experience")),
        text_of(doc.first(class_substrings=("exp", "experience"))),
    ]

    near = {node.index: node for el in doc.mentioning("salary") for node in [el, *doc.following(el, following_window)]}
    out["salary_label_lines"] = list(dict.fromkeys(line for node in near.values() for line in _lines(doc.text(node))))

    class_lines: dict[str, None] = {}
    for el in doc.matches(class_substrings=("salary", "ctc", "pay")):
        for line in _lines(doc.text(el)):
            class_lines.setdefault(line, None)
    out["salary_class_lines"] = list(class_lines)

    groups = []
    for el in doc.elements:
        if "key skills" in el.first_text.lower():
            anchors = [a for a in doc.following(el) if a.tag == "a"]
            groups.append([doc.text(a).strip() for a in anchors])
    out["skill_anchor_groups"] = groups
    return out
