r"""Vectorized word boundary detection for byte-level tokenizers, over a batch of texts.

Boundaries are the start positions of matches of the pre-tokenization regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on the classes of a few neighbouring characters.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _OTHER, _WHITE = range(4)
_char_class_cache: dict[int, int] = {}


def mark_word_starts(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Return a byte mask of the word starts in UTF-8 ``data``, plus an entry marking its end.

    ``is_text_boundary`` is a mask of the same shape that separates independent texts.
    """
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    chars = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    result = np.zeros(len(data) + 1, bool)
    result[is_char_start] = _mark_char_word_starts(
        chars, is_text_boundary[is_char_start]
    )
    return result


def _mark_char_word_starts(
    chars: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    classes = _classify_chars(chars)
    is_word_start = is_text_boundary.copy()
    # A word starts where the character class changes, but includes a single leading space.
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (chars[:-1] != ord(" "))
    # Split off the last character of a whitespace run that precedes a word.
    is_word_start[:-2] |= (
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_boundary[1:-1]
    )

    apostrophes = np.flatnonzero(is_word_start[:-1] & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[chars[positions + offset] == ord(letter)]
        is_word_start[positions + 1] = False
        is_word_start[positions + 1 + len(suffix)] = True
    return is_word_start


def _classify_chars(chars: np.ndarray) -> np.ndarray:
    lookup = np.zeros(chars.max(initial=127) + 1, np.uint8)
    for code_point in [*range(128), *np.unique(chars[chars > 127]).tolist()]:
        if code_point not in _char_class_cache:
            _char_class_cache[code_point] = _classify_char(chr(code_point))
        lookup[code_point] = _char_class_cache[code_point]
    return lookup[chars]


def _classify_char(char: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode tables differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            kind
            for kind, example in examples.items()
            if len(pre_tokenize(example + char)) == 1
        ),
        _WHITE,
    )
