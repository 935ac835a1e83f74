"""Extract the main text of web pages using the line-block distribution algorithm.

Once markup is stripped, an article is a region of high text density under a sliding window of
lines. It starts where the window sum reaches a threshold and ends where the sum drops to zero.
Notices, captions and short comments either never reach the threshold or lie beyond a long gap.
"""

import re
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from faultscope.llm.batches import with_arrow_columns
from faultscope.llm.frames import sanitize_text
from faultscope.llm.html_blocks import HEADING_TAGS
from faultscope.llm.html_lines import (
    MIN_PARAGRAPH_CHARS,
    STORY_GAP,
    Line,
    extract_page_lines,
)

# Comment section headings (counts or reply prompts) in English, German, French and Spanish.
_COMMENTS_HEADING_RE = re.compile(
    r"\d+ (comments?|replies|responses|kommentare|commentaires|comentarios):?"
    r"|(comments|kommentare|commentaires|comentarios) \(\d+\):?"
    r"|reader comments:?|leave a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters of the line-block distribution algorithm.

    A window of ``window`` lines is dense once it reaches ``surge`` characters, or the page's
    maximum window sum if that is lower; a headline always counts as dense. Dense regions merge
    into one passage, including everything between them, until a gap of ``long_dive`` blank lines.
    The longest passage is selected as the article. A passage with a headline has its score doubled
    for each paragraph, up to three times.
    """

    window: int = 3
    surge: int = 2 * MIN_PARAGRAPH_CHARS
    long_dive: int = STORY_GAP

    def main_text(self, html: str) -> str:
        """Return the text of the highest-scoring passage."""
        lines = extract_page_lines(html)
        passages = self.passages(lines) or [(0, 0)]
        start, stop = max(
            passages, key=lambda bounds: _score_passage(lines[slice(*bounds)])
        )
        blocks = [line for line in lines[start:stop] if line.text]
        has_trailing_text = any(
            line.text for line in lines[stop : stop + self.long_dive]
        )
        return "\n\n".join(
            line.text for line in blocks[: _find_content_end(blocks, has_trailing_text)]
        )

    def passages(self, lines: list[Line]) -> list[tuple[int, int]]:
        """Return the ``(start, stop)`` line range of each candidate passage."""
        lengths = [self.surge if line.tag == "h1" else line.length for line in lines]
        prefix_sums = [0] * self.window + [
            *accumulate(lengths + [0] * (self.window - 1))
        ]
        # window_sums[i] covers the window that ends at line i.
        window_sums = [
            after - before
            for before, after in zip(prefix_sums, prefix_sums[self.window :])
        ]
        threshold = min(self.surge, max(window_sums, default=0))

        passages, in_passage = [], False
        for has_text, run in groupby(enumerate(window_sums), lambda pair: pair[1] > 0):
            indices, run_sums = zip(*run, strict=True)
            if not has_text:
                in_passage &= len(indices) + self.window - 1 < self.long_dive
            elif max(run_sums) >= threshold:
                start = passages.pop()[0] if in_passage else indices[0]
                passages.append((start, indices[-1] - self.window + 2))
                in_passage = True
        return passages


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    config: LineBlockConfig = LineBlockConfig(),
) -> DataFrame:
    """Add each full page's main text, with blocks separated by blank lines, without a shuffle.

    A null, empty or boilerplate-only page yields an empty string, and a page without markup is a
    single block. If two passages tie, the first is selected. All rows are preserved, including
    duplicates, and ``text_col`` overwrites any existing column of that name.
    """
    return with_arrow_columns(
        pages,
        lambda batch: [[config.main_text(html) for html in batch.to_pylist()]],
        f"`{text_col}` string",
        sanitize_text(html_col),
    )


def _score_passage(passage: list[Line]) -> int:
    num_paragraphs = sum(line.length >= MIN_PARAGRAPH_CHARS for line in passage)
    boost_exponent = (
        min(num_paragraphs, 3) if any(line.tag == "h1" for line in passage) else 0
    )
    return sum(line.length for line in passage) << boost_exponent


def _find_content_end(blocks: list[Line], has_trailing_text: bool) -> int:
    """Return the end index after trimming trailing comment sections and headings of excluded text."""
    body_start = next(
        (i for i, line in enumerate(blocks) if line.tag not in HEADING_TAGS),
        len(blocks),
    )
    end, max_level = len(blocks), len(HEADING_TAGS)
    for i in reversed(range(body_start, len(blocks))):
        if blocks[i].tag in HEADING_TAGS[:max_level]:
            if (has_trailing_text and i == end - 1) or _COMMENTS_HEADING_RE.fullmatch(
                blocks[i].text
            ):
                end, max_level = i, len(HEADING_TAGS)
            else:
                max_level = HEADING_TAGS.index(blocks[i].tag)
    return end
