"""Parse an HTML page into plain-text blocks and the elements that contain them."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Standard HTML tag names, grouped by how they are handled here.
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
LAYOUT_TAGS = set("article center div form main section td th".split())
_UNRENDERED_TAGS = (
    "script style title textarea noscript noframes noembed iframe template".split()
)
_CONTROL_TAGS = set(
    "audio button canvas datalist label object select svg video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_CHROME_TAGS = ("aside", "footer", "header", "menu", "nav")
_BLOCK_TAGS = {*LAYOUT_TAGS, *HEADING_TAGS, *_PAGE_CHROME_TAGS} | set(
    "address blockquote body caption dd details dialog dl dt fieldset figcaption figure hgroup hr"
    " li ol p pre summary table tr ul".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "a": {"a"},
}

_MARKUP_RE = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<unrendered>{"|".join(_UNRENDERED_TAGS)})(?=[\s/>])
      (?:[^>]*+(?<=/)>|.*?(?:</(?P=unrendered)\b[^>]*+>?|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A text block with its innermost block-level tag, its non-link text and its link count."""

    text: str
    tag: str
    unlinked: str
    links: int


@dataclass(slots=True)
class Element:
    """An HTML element containing the blocks from index ``start`` to ``stop`` (exclusive).

    ``landmark`` is 'article' or 'main' if the element has such an ancestor, and empty otherwise.
    """

    tag: str
    attributes: dict[str, str]
    landmark: str
    depth: int
    start: int
    stop: int = 0


def parse_page(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks in order, and the block-level elements containing them.

    Character references are decoded and whitespace is collapsed. Malformed markup is handled
    roughly as a browser would handle it, in time linear in its length.
    """
    page_lower = page.lower()
    parser = _BlockParser(
        [tag for tag in _PAGE_CHROME_TAGS if f"</{tag}" not in page_lower]
    )
    position = 0
    for match in _MARKUP_RE.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        if match["slash"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[position:])
    return parser.finish()


class _OpenElement(NamedTuple):
    element: Element
    block_tag: str
    in_link: bool
    is_muted: bool


class _BlockParser:
    def __init__(self, unclosed_tags: list[str]) -> None:
        self._never_closed = unclosed_tags
        self._stack = [_OpenElement(Element("", {}, "", 0, 0), "body", False, False)]
        self._open = Counter()
        self._pieces: list[tuple[str, bool]] = []
        self._links = 0
        self._after_break = False
        self._blocks: list[Block] = []
        self._elements: list[Element] = []

    def add_text(self, raw_text: str) -> None:
        if not self._stack[-1].is_muted:
            self._pieces.append((_decode_entities(raw_text), self._stack[-1].in_link))
            self._after_break &= raw_text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in ("article", "main"):
            for unclosed_tag in self._never_closed:
                self.close(unclosed_tag)
        while self._stack[-1].element.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag == "br":
            if self._after_break:
                self._end_block()
            self.add_text(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            pairs = _ATTRIBUTE_RE.findall(attributes)
            self._push(tag, {key.lower(): value.strip("\"'") for key, value in pairs})

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_count = self._open[tag] - 1
        while 0 <= target_count < self._open[tag]:
            self._pop()

    def finish(self) -> tuple[list[Block], list[Element]]:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        return self._blocks, self._elements

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        landmark = (
            "article" if self._open["article"] else "main" if self._open["main"] else ""
        )
        element = Element(
            tag, attributes, landmark, len(self._stack), len(self._blocks)
        )
        is_link = tag == "a" and "href" in attributes
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
            attributes.get("style", "")
        )
        skip_text = tag in _CONTROL_TAGS or bool(
            is_hidden and tag not in ("html", "body")
        )
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        self._stack.append(
            _OpenElement(
                element,
                block_tag,
                parent.in_link | is_link,
                parent.is_muted | skip_text,
            )
        )
        self._open[tag] += 1
        self._links += is_link

    def _pop(self) -> None:
        element = self._stack[-1].element
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            element.stop = len(self._blocks)
            if element.stop > element.start:
                self._elements.append(element)
        self._stack.pop()
        self._open[element.tag] -= 1

    def _end_block(self) -> None:
        if self._pieces and (
            text := " ".join("".join(piece for piece, _ in self._pieces).split())
        ):
            unlinked_pieces = [piece for piece, in_link in self._pieces if not in_link]
            unlinked = (
                text
                if len(unlinked_pieces) == len(self._pieces)
                else " ".join("".join(unlinked_pieces).split())
            )
            self._blocks.append(
                Block(text, self._stack[-1].block_tag, unlinked, self._links)
            )
        self._pieces, self._links = [], 0


def _decode_entities(raw_text: str) -> str:
    """Decode HTML character references, including numeric ones too long for Python to parse."""
    if "&#" in raw_text:
        raw_text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text)
    return html.unescape(raw_text)
