r"""Chat template with typed content parts, a visitor that flattens them, and a parser for the output.

A turn is rendered as ``<|im_start|>role\ncontent<|im_end|>\n``, with a placeholder such as
``<|image|>`` for each attachment. Every special token starts with ``<|``, so text is escaped by
inserting one backslash between those two characters, and unescaped by removing one.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_RE = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for which roles contribute to the loss and how many tokens each placeholder uses.

    An image uses one token per square patch, up to ``max_image_tokens``. A size that is missing,
    non-positive or non-finite falls back to that limit for images, ``default_seconds`` for audio
    and one page for documents.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    max_image_tokens: int = 1280
    tokens_per_second: int = 25
    default_seconds: int = 30
    tokens_per_page: int = 768


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: "TurnFlattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "TurnFlattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "TurnFlattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "TurnFlattener") -> None:
        visitor.visit_document(self)


_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


class Attachment(NamedTuple):
    """Metadata for the attachment whose placeholder is at code point offset ``start``."""

    type: str
    uri: str | None
    start: int
    n_tokens: int


class TurnFlattener:
    """Visitor that renders one turn's parts in order and records its loss spans and attachments.

    ``prose`` holds the text between special tokens, which still needs to be tokenized, and
    ``fixed_tokens`` counts the tokens of turn markers and expanded placeholders.
    """

    def __init__(
        self, template: ChatTemplate, role: str, parts: Iterable[dict | None]
    ) -> None:
        self._template = template
        self._is_learned = role in template.loss_roles
        self.formatted = ""
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self.prose: list[str] = []
        self.fixed_tokens = 0

        self._add_control(TURN_START)
        self._add_prose(quote(role, safe="") + "\n")
        for part in _parse_parts(parts):
            part.accept(self)
        self._add_control(TURN_END)
        self._add_prose("\n")

    def visit_text(self, part: Text) -> None:
        start = len(self.formatted)
        self._add_prose(escape(part.text))
        if self._is_learned and part.text:
            self.loss_spans.append((start, len(self.formatted)))

    def visit_image(self, part: Image) -> None:
        n_tokens = self._template.max_image_tokens
        patch_size = self._template.patch_pixels
        if _is_positive_int32(part.width) and _is_positive_int32(part.height):
            n_tokens = min(
                n_tokens,
                math.ceil(part.width / patch_size)
                * math.ceil(part.height / patch_size),
            )
        self._attach("image", part.uri, n_tokens)

    def visit_audio(self, part: Audio) -> None:
        seconds = (
            part.seconds
            if _is_positive_int32(part.seconds)
            else self._template.default_seconds
        )
        self._attach(
            "audio", part.uri, math.ceil(seconds * self._template.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        pages = part.pages if _is_positive_int32(part.pages) else 1
        self._attach("document", part.uri, pages * self._template.tokens_per_page)

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        self.attachments.append(
            Attachment(part_type, uri, len(self.formatted), n_tokens)
        )
        self._add_control(f"<|{part_type}|>", n_tokens)

    def _add_control(self, special_token: str, n_tokens: int = 1) -> None:
        self.formatted += special_token
        self.fixed_tokens += n_tokens
        self.prose.append("")

    def _add_prose(self, text: str) -> None:
        self.formatted += text
        self.prose[-1] += text


def escape(text: str) -> str:
    """Escape text so that it cannot contain a special token."""
    return re.sub(r"<(\\*+)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse the role and content of each turn, leaving placeholders in the content."""
    return [
        (unquote(role), unescape(content))
        for role, content in _TURN_RE.findall(formatted)
    ]


def _parse_parts(
    parts: Iterable[dict | None],
) -> Iterator[Text | Image | Audio | Document]:
    """Parse parts, merging adjacent text so that a special token split across parts gets escaped."""
    for part_cls, group in groupby((_parse_part(part) for part in parts if part), type):
        if part_cls is Text:
            yield Text("".join(part.text or "" for part in group))
        else:
            yield from group


def _parse_part(part: dict) -> Text | Image | Audio | Document:
    part_cls = _PART_TYPES.get(part.get("type"), Document if part.get("uri") else Text)
    return part_cls(*(part.get(field.name) for field in fields(part_cls)))


def _is_positive_int32(value: float | None) -> bool:
    return value is not None and 0 < value < 2**31
