"""Parse an HTML page into an outline: its text blocks and a hash of every block-level subtree.

Like a browser, the parser tolerates missing and unmatched end tags, unescaped ``<`` and ``&``, and truncated
pages. It builds no DOM tree and does not recurse, so it runs in linear time regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import takewhile
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that contain prose, elements that group prose blocks, and void elements.
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PROSE_TAGS = frozenset(
    [*HEADING_TAGS, *"blockquote caption dd dt figcaption li p pre summary th".split()]
)
LIST_TAGS = frozenset("dl ol table tbody tfoot thead tr ul".split())
CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset figure footer form header hgroup html main menu "
    "nav section td".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = PROSE_TAGS | LIST_TAGS | CONTAINER_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Words that introduce a topic or state rather than a role, as in "tag-cookies" and "has-sidebar".
_QUALIFIER_WORDS = frozenset("category has no tag topic with without".split())
# Generic suffixes that do not change a name's meaning, as in "comments-area".
_CONTAINER_WORDS = frozenset(
    "area block box container links list posts section thread wrap wrapper".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])"
    rf"(?:{_ATTRIBUTES}(?<=/)>|.*?(?:</\1\s*+>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMERIC_SUFFIX = re.compile(r"(?<=[a-z])[0-9]$")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element whose text is in the outline's ``blocks[first:end]``."""

    tag: str
    style: str
    role: str
    parent: "Element | None"
    first: int
    end: int = 0
    digest: int = 0


class TextBlock(NamedTuple):
    """Whitespace-normalized text between two block-level tags."""

    text: str
    links: int
    link_chars: int
    holder: Element


def _tokenize_name(name: str) -> list[str]:
    """Split a class name or id into lowercase words, dropping numbering and stopping at the first qualifier."""
    words = (
        _NUMERIC_SUFFIX.sub("", word.lower())
        for word in _NAME_WORD.findall(name)
        if not word.isdigit()
    )
    return list(takewhile(lambda word: word not in _QUALIFIER_WORDS, words))


def _tokenize_id(tag: str, element_id: str) -> list[str]:
    """Tokenize an id. To avoid matching title slugs, skip headings and keep only a section's last non-generic word."""
    if tag == "section":
        return [
            word for word in _tokenize_name(element_id) if word not in _CONTAINER_WORDS
        ][-1:]
    return [] if tag in HEADING_TAGS else _tokenize_name(element_id)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's CSS class and role: ``furniture`` (boilerplate), ``article``, ``main``, ``link`` or empty."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    css_class = attrs.get("class", "")
    words = {
        word
        for name in f"{css_class} {attrs.get('role', '')}".split()
        for word in _tokenize_name(name)
    }
    if "id" in attrs:
        words.update(_tokenize_id(tag, attrs["id"]))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag == "main" or attrs.get("role") == "main":
        return css_class, "main"
    if tag not in ("html", "body") and (
        tag in _BOILERPLATE_TAGS or is_hidden or words & _BOILERPLATE_WORDS
    ):
        return css_class, "furniture"
    if tag == "a":
        return css_class, (
            "link" if "href" in attrs or attrs.keys().isdisjoint(("name", "id")) else ""
        )
    return css_class, (
        "article" if tag == "article" or attrs.get("itemprop") == "articleBody" else ""
    )


class Outline:
    """A parsed page: text ``blocks`` in document order, and the ``elements`` containing text in post-order.

    A digest covers an element's tag, text and descendants. It excludes attributes and inline markup,
    which often vary between pages that share a template. Scripts, styles, comments and inline boilerplate
    such as buttons are dropped during parsing. Span classes in ``<pre>`` are ignored as syntax highlighting.
    """

    def __init__(self, html: str):
        self.blocks: list[TextBlock] = []
        self.elements: list[Element] = []
        self._holder = Element("", "", "", None, 0)
        self._open: list[tuple[str, str, Element | None]] = [("", "", self._holder)]
        self._open_counts = Counter({"": 1})
        self._contents: list[list[str]] = [[]]
        self._pieces: list[str] = []
        self._link_holder: Element | None = None
        self._links = self._link_chars = self._muted = 0

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end("")

    def _add_text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._link_holder:
            self._link_chars += len(text)

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(
                        text,
                        self._links,
                        min(self._link_chars, len(text)),
                        self._holder,
                    )
                )
                self._contents[-1].append(text)
            self._pieces, self._links, self._link_chars = [], 0, 0

    def _start(self, tag: str, attributes: str) -> None:
        """Open an element. Plain inline ones are not tracked, so a misplaced end tag of theirs closes no block."""
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        css_class, role = _classify_element(tag, attributes)
        element = None
        if tag == "a":
            self._link_holder = self._holder if role == "link" else None
            self._links += role == "link"
        elif tag == "span" and self._open_counts.get("pre"):
            role = ""
        if tag in _BLOCK_TAGS:
            while self._holder.tag == "p" or self._holder.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(self._holder.tag)
            self._finish_block()
            element = self._holder = Element(
                tag, css_class, role, self._holder, len(self.blocks)
            )
            self._contents.append([tag])
        elif role == "furniture":
            self._muted += 1
        elif not self._open_counts.get(tag):
            return
        self._open.append((tag, role, element))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        if tag == "a":
            self._link_holder = None
        if not self._open_counts.get(tag):
            if tag in _BLOCK_TAGS or tag == "br":
                self._add_text(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, role, element = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if element:
                self._finish_element(element)
            elif role == "furniture":
                self._muted -= 1

    def _finish_element(self, element: Element) -> None:
        self._finish_block()
        if self._link_holder is element:
            self._link_holder = None
        contents, element.end, self._holder = (
            self._contents.pop(),
            len(self.blocks),
            element.parent,
        )
        if element.end > element.first:
            element.digest = xxh3_64_intdigest("\n".join(contents).encode()) >> 1
            self.elements.append(element)
            if element.parent:
                self._contents[-1].append(f" {element.digest}")
