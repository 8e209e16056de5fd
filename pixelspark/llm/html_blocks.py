"""Parse possibly malformed HTML into blocks of text nodes, each annotated with its ancestor elements."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Element categories from the HTML standard: elements whose content is never rendered as text, void elements, and
# block-level elements. All others are inline.
NON_RENDERED_TAGS = (
    "script style title template textarea noscript noframes iframe svg".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr head html body".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search "
    "section select summary table tbody td tfoot th thead tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes and the elements that limit the scope of that search.
IMPLIED_END_TAGS = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("ul", "ol", "menu")),
    "option": (("option",), ("select",)),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, ("div", "section", "table"))),
}

# Paths are truncated to this many markers at each end, so parsing stays linear-time on deeply nested pages.
PATH_END_MARKERS = 32

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_RE = re.compile(
    rf"<(?:({'|'.join(NON_RENDERED_TAGS)})(?=[\s/>]){ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
MARKER_ATTRIBUTE_RE = re.compile("class|id|role|style", re.IGNORECASE)
NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_RE = re.compile(r"(?<=&#)[0-9]{9,}")

Path = tuple[str, ...]


class Leaf(NamedTuple):
    """A text node between two tags.

    ``path`` lists the markers of its ancestors, outermost first: tag names, ``.word`` tokens from their class, id and
    role attributes, and ``hidden``. ``block`` is the tag of the innermost block element. ``closed`` is the number of
    blocks enclosing the previous leaf that have since been closed.
    """

    text: str
    path: Path
    block: str
    closed: int
    opened: int


class Block(NamedTuple):
    text: str
    leaves: list[Leaf]


def parse_blocks(page: str) -> Iterator[Block]:
    """Yield the non-empty text blocks in document order, with character references decoded and whitespace collapsed.

    A single ``<br>`` counts as whitespace, and two in a row end the block.
    """
    page = page.removeprefix("\N{BYTE ORDER MARK}")
    stack = _OpenElementStack()
    fragments = []
    leaves = []
    pos = 0
    after_break = False
    for match in [*MARKUP_RE.finditer(page), None]:
        if fragment := page[pos : match.start() if match else None]:
            fragments.append(
                fragment := _unescape_html(fragment) if "&" in fragment else fragment
            )
            if fragment and not fragment.isspace():
                leaves.append(stack.leaf(fragment))
                after_break = False
        pos, closing, tag, attributes = (
            (match.end(), *match.group(2, 3, 4)) if match else (None, "/", "html", "")
        )
        if not tag:
            continue
        tag = tag.lower()
        if leaves and (tag in BLOCK_TAGS or tag == "br" and after_break):
            yield Block(_collapse_whitespace("".join(fragments)), leaves)
            fragments, leaves = [], []
        if tag == "br":
            fragments.append(" ")
            after_break = True
        elif closing:
            stack.close(tag)
        else:
            stack.open(tag, attributes)


class _OpenElementStack:
    """Stack of open elements, with a simplified version of the HTML standard's rules for omitted and stray end tags."""

    def __init__(self) -> None:
        self.tags = ["body"]
        self.paths = [()]
        self.blocks = [0]
        self.places = defaultdict(list)
        self.last_depth = self.least_depth = 1

    def leaf(self, text: str) -> Leaf:
        depth = len(self.blocks)
        common_depth = self.least_depth
        n_closed, self.last_depth, self.least_depth = (
            self.last_depth - common_depth,
            depth,
            depth,
        )
        return Leaf(
            text,
            self.paths[-1],
            self.tags[self.blocks[-1]],
            n_closed,
            depth - common_depth,
        )

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and self.tags[self.blocks[-1]] == "p":
            self._close_from(self.blocks[-1])
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            if (index := max(map(self._place, tags_to_close))) and index > max(
                map(self._place, scope_tags)
            ):
                self._close_from(index)
        if tag in VOID_TAGS:
            return
        path = self.paths[-1] if tag in self.paths[-1] else (*self.paths[-1], tag)
        if attributes and MARKER_ATTRIBUTE_RE.search(attributes):
            path = tuple(dict.fromkeys((*path, *_extract_markers(attributes))))
        self.places[tag].append(len(self.tags))
        if tag in BLOCK_TAGS:
            self.blocks.append(len(self.tags))
        self.tags.append(tag)
        self.paths.append(
            path
            if len(path) <= 2 * PATH_END_MARKERS
            else path[:PATH_END_MARKERS] + path[-PATH_END_MARKERS:]
        )

    def close(self, tag: str) -> None:
        if (index := self._place(tag)) > (0 if tag in BLOCK_TAGS else self.blocks[-1]):
            self._close_from(index)

    def _place(self, tag: str) -> int:
        return indices[-1] if (indices := self.places.get(tag)) else 0

    def _close_from(self, index: int) -> None:
        for tag in self.tags[index:]:
            self.places[tag].pop()
        del self.tags[index:], self.paths[index:]
        while self.blocks[-1] >= index:
            self.blocks.pop()
        self.least_depth = min(self.least_depth, len(self.blocks))


def _extract_markers(attributes: str) -> Iterator[str]:
    for name, value in ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            yield from (f".{part.lower()}" for part in NAME_PART_RE.findall(value))
        elif name == "hidden" or name == "style" and HIDDEN_STYLE_RE.search(value):
            yield "hidden"


def _collapse_whitespace(text: str) -> str:
    """Strip the text and collapse runs of whitespace to single spaces.

    Printable text contains no whitespace other than spaces, so most inputs can skip the split.
    """
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating overlong numeric ones first.

    Python rejects integer strings with thousands of digits, and eight digits already exceed the maximum code point.
    """
    return html.unescape(
        OVERLONG_CHARREF_RE.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    )
