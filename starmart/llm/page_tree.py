"""Lenient single-pass HTML parser that builds a tree of block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup li main menu nav ol pre section summary table td"
    " th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Form controls and media elements, whose text is excluded from the page content.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Classes and ids that mark any element as an advert, including inline elements.
ADVERT_NAMES = frozenset("ad ads adsbygoogle advert advertisement sponsored".split())

# Elements that a start tag implicitly closes, innermost first, after closing any open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# ``unescape`` rejects very long decimal references; eight digits are already out of range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its class, id, role and itemprop values."""

    tag: str
    parent: "Element | None" = None
    names: tuple[str, ...] = ()
    is_leaf: bool = True


@dataclass(eq=False)
class TextBlock:
    """Text directly inside ``element``, delimited by block boundaries or line breaks."""

    element: Element
    text: str
    link_chars: int


class PageTree:
    """A parsed page with ``elements`` (root first) and text ``blocks`` in document order.

    Scripts, styles, comments, inline adverts and hidden elements are skipped. Missing and unmatched
    end tags are tolerated. Parsing is iterative, so nesting depth is unlimited.
    """

    def __init__(self, html: str):
        self.elements = [Element("")]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_within: Element | None = None
        self._silenced_by: Element | None = None

        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._silenced_by:
            self._parts.append(text := _decode_entities(text))
            if self._link_within:
                self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._parts and not self._silenced_by:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(self._current, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS or (raw_attrs.endswith("/") and tag in IGNORED_TAGS):
            return
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_ignored = tag in IGNORED_TAGS or (
            tag not in ("html", "body") and _is_hidden(attrs)
        )
        names = _extract_names(attrs)
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._current.tag in PARAGRAPH_TAGS:
                self._close_current()
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._current.tag == implied_tag:
                    self._close_current()
        elif tag != "html" and ADVERT_NAMES.intersection(names):
            is_ignored = True
        elif not is_ignored and not self._open_tags[tag]:
            if tag == "a" and "href" in attrs:
                self._link_within = self._current
            return

        self._current = Element(tag, self._current, names)
        self._open_tags[tag] += 1
        if is_ignored:
            self._silenced_by = self._silenced_by or self._current
        if not self._silenced_by:
            self._current.parent.is_leaf = False
            self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_within = None
        if self._open_tags[tag]:
            while self._close_current().tag != tag:
                pass

    def _close_current(self) -> Element:
        self._end_block()
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        if closed is self._silenced_by:
            self._silenced_by = None
        if closed is self._link_within:
            self._link_within = None
        return closed


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _extract_names(attrs: dict[str, str]) -> tuple[str, ...]:
    if not attrs:
        return ()
    values = (attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
    return tuple(" ".join(values).split())


def _is_hidden(attrs: dict[str, str]) -> bool:
    return bool(attrs) and (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
