"""Convert an HTML page into the lines used by the sliding-window extractor.

Source line breaks are ignored because pages are often minified. Instead, each text block becomes
one line and the markup between blocks becomes blank lines, as if the page were pretty-printed with
one tag per line. The more content an element groups, the more blank lines surround it.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import replace
from itertools import accumulate, compress, filterfalse, groupby, pairwise
from typing import NamedTuple

from faultscope.llm.html_blocks import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    Block,
    Element,
    parse_page,
)

MIN_PARAGRAPH_CHARS = 80
# Blank lines at the boundary of a single-block element, at the boundary of a multi-block element,
# before each record in a series with bylines, and around a complete article, respectively.
WRAPPER_GAP = 1
GROUP_GAP = 2
RECORD_GAP = 3
STORY_GAP = 9

_COMPETING_CONTENT_RATIO = 0.2
_LINK_DENSITY_THRESHOLD = 0.6
_MIN_MENU_LINKS = 3
_BYLINE_RE = re.compile(r".{0,39}[^.?!]")

# Tags and roles that the HTML and ARIA standards define as peripheral to the main content, and
# the equivalent class and id names used on divs in legacy markup.
_CHROME_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_CHROME_NAMES = {"footer", "menu", "nav", "sidebar"}
_CHROME_ROLES = set(
    "alertdialog banner complementary contentinfo dialog menu navigation".split()
)
# Class or id keywords that suggest ads, reader comments or other boilerplate.
_AD_AND_COMMENT_WORDS = set(
    "ad ads advert advertisement adverts comment commentlist comments".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | set(
    "alert banner breadcrumb breadcrumbs consent cookie cookies copyright footer masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " search share sidebar signup social sponsored subscribe widget".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the page, not the element.
_PAGE_MODIFIER_RE = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """A block's text and tag, and the ``length`` it contributes to a window sum."""

    text: str = ""
    length: int = 0
    tag: str = ""


def extract_page_lines(html: str) -> list[Line]:
    """Return a page's blocks in order, replacing markup, menus and page chrome with blank lines.

    A class or id keyword such as "social" is only a hint. A matching element with little text is
    removed. Dense prose is retained, but down-weighted so that it cannot reach the density
    threshold if the page has other prose. The same applies to a series of records with bylines,
    which is how reader comments appear when no keyword identifies them.
    """
    blocks, elements = parse_page(html)
    hinted = [
        (elem, hints) for elem in elements if (hints := _get_boilerplate_hints(elem))
    ]
    stats = _BlockPrefixSums(blocks, elements)
    boilerplate = [elem for elem, hints in hinted if stats.is_furniture(elem, hints)]
    removed = [*filter(_is_page_chrome, elements), *boilerplate]
    if not any(elem.tag in ("article", "main") for elem in elements):
        removed = _exclude_article_headers(removed, blocks)
    is_removed = _flag_covered_blocks(len(blocks), removed)
    keep_mask = [
        not any(flags)
        for flags in zip(
            is_removed, _flag_menu_blocks(blocks), _flag_byline_blocks(blocks)
        )
    ]

    records = _find_bylined_records(blocks, elements)
    is_suspect = _flag_covered_blocks(
        len(blocks), records + [elem for elem, _ in hinted if stats.is_apart(elem)]
    )
    in_article = _flag_covered_blocks(
        len(blocks), (elem for elem in elements if elem.tag == "article")
    )
    has_other_prose = _has_content_outside_boilerplate(
        compress(zip(blocks, is_suspect, in_article), keep_mask)
    )

    lines = []
    gaps = _count_blank_lines(blocks, elements, records, keep_mask)
    for (block, suspect), gap in zip(
        compress(zip(blocks, is_suspect), keep_mask), gaps
    ):
        length = 1 if suspect and has_other_prose else max(len(block.unlinked), 1)
        lines += [*[Line()] * gap, Line(block.text, length, block.tag)]
    return lines


class _BlockPrefixSums:
    """Prefix sums over the blocks, for computing element statistics in constant time."""

    def __init__(self, blocks: list[Block], elements: list[Element]) -> None:
        self._blocks = blocks
        self._chars = [0, *accumulate(len(block.unlinked) for block in blocks)]
        self._paragraphs = [0, *accumulate(map(_is_paragraph, blocks))]
        self._headlines = [0, *accumulate(block.tag == "h1" for block in blocks)]
        group_starts = {
            elem.start
            for elem in elements
            if elem.tag in LAYOUT_TAGS or elem.tag == "li"
        }
        self._groups = [0, *accumulate(i in group_starts for i in range(len(blocks)))]

    def paragraphs(self, element: Element) -> int:
        return self._paragraphs[element.stop] - self._paragraphs[element.start]

    def has_headline(self, element: Element) -> bool:
        is_outer_article = element.tag == "article" and element.landmark != "article"
        has_title = is_outer_article and self._blocks[element.start].tag == "h2"
        return (
            has_title or self._headlines[element.stop] > self._headlines[element.start]
        )

    def is_furniture(self, element: Element, hints: set[str]) -> bool:
        """Return whether an element with the given hints is boilerplate.

        Ads and comments can be dense too, so they are retained only if also structured as a section.
        """
        if not hints <= _BOILERPLATE_WORDS:
            is_prose = False
        elif hints & _AD_AND_COMMENT_WORDS:
            is_prose = self._is_dense(element) and self._is_section(element)
        else:
            is_semantic_section = element.tag == "section" and element.landmark
            is_prose = self._is_dense(element) or (
                is_semantic_section and self._is_section(element)
            )
        return not (is_prose or self._wraps_story(element))

    def is_apart(self, element: Element) -> bool:
        """Return whether an element appears neither to contain the article nor to be part of it."""
        is_article_part = element.landmark == "article" or (
            element.landmark and self._is_section(element)
        )
        return not (is_article_part or self._wraps_story(element))

    def _wraps_story(self, element: Element) -> bool:
        has_most_text = 2 * self._size(element) > self._chars[-1]
        if self.has_headline(element):
            return has_most_text or self._is_dense(element)
        return element.tag == "form" and has_most_text and not self._headlines[-1]

    def _is_section(self, element: Element) -> bool:
        is_flat = self._groups[element.stop] == self._groups[element.start + 1]
        return is_flat and self._blocks[element.start].tag in HEADING_TAGS

    def _size(self, element: Element) -> int:
        return self._chars[element.stop] - self._chars[element.start]

    def _is_dense(self, element: Element) -> bool:
        return (
            self.paragraphs(element) > 0
            and self._size(element) >= 2 * MIN_PARAGRAPH_CHARS
        )


def _has_content_outside_boilerplate(
    flagged_blocks: Iterable[tuple[Block, bool, bool]],
) -> bool:
    """Return whether the main content lies outside the suspected boilerplate.

    Each input item is a ``(block, is_suspect, in_article)`` tuple.
    """
    prose_chars, prev_tag = Counter(), ""
    for block, is_suspect, in_article in flagged_blocks:
        if (
            block.tag == "p"
            and not is_suspect
            and (in_article or (prev_tag == "h1" and prose_chars[True]))
        ):
            return True
        prose_chars[is_suspect] += len(block.unlinked) * _is_paragraph(block)
        prev_tag = block.tag
    return prose_chars[False] >= max(
        2 * MIN_PARAGRAPH_CHARS, _COMPETING_CONTENT_RATIO * prose_chars[True]
    )


def _count_blank_lines(
    blocks: list[Block],
    elements: list[Element],
    records: list[Element],
    keep_mask: list[bool],
) -> list[int]:
    """Count blank lines before each retained block: largest closing gap plus largest opening gap."""
    positions, blocks = [0, *accumulate(keep_mask)], list(compress(blocks, keep_mask))
    tags = [block.tag for block in blocks] + [""]
    groups = [
        replace(elem, start=positions[elem.start], stop=positions[elem.stop])
        for elem in elements
        if elem.tag in LAYOUT_TAGS and positions[elem.stop] > positions[elem.start]
    ]
    open_gaps = [0] * len(tags)
    close_gaps = [0] * len(tags)
    stats = _BlockPrefixSums(blocks, groups)

    def widen_gap(gaps: list[int], position: int, gap: int) -> None:
        gaps[position] = max(gaps[position], gap)

    for group in groups:
        in_content = group.landmark == "article" or (
            group.landmark and group.tag == "section"
        )
        before = after = (
            WRAPPER_GAP if in_content or group.stop - group.start == 1 else GROUP_GAP
        )
        is_full_article = stats.has_headline(group) and stats.paragraphs(group) > 1
        may_continue = (
            group.landmark or group.tag == "section" or tags[group.stop] == "h2"
        )
        if group.tag in ("article", "main"):
            before = STORY_GAP if stats.has_headline(group) else RECORD_GAP
            after = STORY_GAP
        elif is_full_article and not may_continue:
            before = after = STORY_GAP
        elif tags[group.stop - 1] in HEADING_TAGS[:2]:
            after = 0
        widen_gap(open_gaps, group.start, before)
        widen_gap(close_gaps, group.stop, after)
    for position, is_kept in zip(positions, keep_mask):
        widen_gap(
            open_gaps,
            position,
            GROUP_GAP if tags[position] == "h1" else 0 if is_kept else WRAPPER_GAP,
        )
    for record in records:
        widen_gap(
            open_gaps, positions[record.start], RECORD_GAP * keep_mask[record.start]
        )
    if tags.count("h1") == 1 and close_gaps[tags.index("h1")]:
        widen_gap(open_gaps, tags.index("h1"), STORY_GAP)
    return [
        close_gap + open_gap
        for close_gap, open_gap in zip(close_gaps, open_gaps, strict=True)
    ]


def _find_bylined_records(
    blocks: list[Block], elements: list[Element]
) -> list[Element]:
    """Find adjacent, similarly structured divs that each start with a byline (a name or date)."""
    by_signature = defaultdict(list)
    for elem in elements:
        if elem.tag == blocks[elem.start].tag == "div" and elem.stop - elem.start > 1:
            first, second = blocks[elem.start : elem.start + 2]
            if _BYLINE_RE.fullmatch(first.text) and second.tag not in HEADING_TAGS:
                by_signature[
                    elem.depth, elem.attributes.get("class"), second.tag
                ].append(elem)
    pairs = (
        pair for candidates in by_signature.values() for pair in pairwise(candidates)
    )
    return [elem for pair in pairs if pair[0].stop == pair[1].start for elem in pair]


def _is_paragraph(block: Block) -> bool:
    return len(block.unlinked) >= MIN_PARAGRAPH_CHARS and block.tag not in HEADING_TAGS


def _is_page_chrome(element: Element) -> bool:
    if element.tag == "header":
        return not element.landmark
    return (
        element.tag in _CHROME_TAGS or element.attributes.get("role") in _CHROME_ROLES
    )


def _is_header(element: Element) -> bool:
    names = " ".join(element.attributes.get(key, "") for key in ("class", "id")).split()
    return (
        "header" in (element.tag, *names)
        and element.attributes.get("role") not in _CHROME_ROLES
    )


def _exclude_article_headers(
    removal_candidates: list[Element], blocks: list[Block]
) -> list[Element]:
    """Exclude article headers from the elements marked for removal.

    An article header has a title but no menu, and is immediately followed by a paragraph.
    """
    non_header_mask = _flag_covered_blocks(
        len(blocks), filterfalse(_is_header, removal_candidates)
    )
    boilerplate_counts = [
        0,
        *accumulate(map(max, non_header_mask, _flag_menu_blocks(blocks))),
    ]
    title_counts = [0, *accumulate(block.tag in HEADING_TAGS[:2] for block in blocks)]
    last_headline = max(
        (i for i, block in enumerate(blocks) if block.tag == "h1"), default=0
    )

    def is_article_header(element: Element) -> bool:
        return (
            last_headline < element.stop < len(blocks)
            and title_counts[element.stop] > title_counts[element.start]
            and boilerplate_counts[element.stop + 1]
            == boilerplate_counts[element.start]
            and _is_paragraph(blocks[element.stop])
        )

    return list(filterfalse(is_article_header, removal_candidates))


def _get_boilerplate_hints(element: Element) -> set[str]:
    """Return the boilerplate keywords found in an element's attributes.

    Return the tag instead for elements that are always boilerplate unless they wrap the main
    content. This includes nested articles, which the HTML standard uses for comments.
    """
    if element.tag == "form" or element.tag == element.landmark == "article":
        return {element.tag}
    if element.tag in ("body", "main", "pre") or not element.attributes:
        return set()
    # Skip heading ids, which repeat the heading text, and multi-word labels, which are free text.
    keys = ("class",) if element.tag in HEADING_TAGS else ("class", "id", "itemprop")
    names = " ".join(element.attributes.get(key, "") for key in keys).split()
    is_page_header = "header" in names and not element.landmark
    if element.tag == "div" and (is_page_header or _CHROME_NAMES.intersection(names)):
        return {element.tag}
    names += filter(str.isalpha, [element.attributes.get("aria-label", "")])
    words = _NAME_WORD_RE.findall(
        " ".join(name for name in names if not _PAGE_MODIFIER_RE.search(name))
    )
    return _BOILERPLATE_WORDS.intersection(map(str.lower, words))


def _flag_menu_blocks(blocks: list[Block]) -> list[bool]:
    """Flag runs of same-tag blocks with high link density and enough links to be a menu."""

    def get_link_dense_tag(block: Block) -> str | None:
        if not block.links or block.tag in HEADING_TAGS[:2]:
            return None
        if block.tag == "p":
            return None if any(map(str.isalnum, block.unlinked)) else block.tag
        return (
            block.tag
            if len(block.unlinked) < (1 - _LINK_DENSITY_THRESHOLD) * len(block.text)
            else None
        )

    flags = []
    for tag, run in groupby(blocks, get_link_dense_tag):
        link_counts = [block.links for block in run]
        flags += [tag is not None and sum(link_counts) >= _MIN_MENU_LINKS] * len(
            link_counts
        )
    return flags


def _flag_byline_blocks(blocks: list[Block]) -> list[bool]:
    """Flag short layout blocks between a headline and the following paragraph."""
    tags = ["", *(block.tag for block in blocks), ""]
    return [
        (prev_tag, next_tag) == ("h1", "p")
        and block.tag in LAYOUT_TAGS
        and not _is_paragraph(block)
        for prev_tag, block, next_tag in zip(tags, blocks, tags[2:])
    ]


def _flag_covered_blocks(num_blocks: int, elements: Iterable[Element]) -> list[bool]:
    """Flag each block contained in any of the elements, at any nesting depth."""
    depth_deltas = [0] * (num_blocks + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
