"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so it is always safe
to split between them. These split points, together with the tokenizer's word boundaries,
break a batch of texts into short, independent fragments. Each distinct fragment
is encoded once, and the results are concatenated.
"""

import heapq
import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.batches import BATCH_BYTES, lengths_to_offsets, with_arrow_columns
from faultscope.llm.frames import sanitize_text
from faultscope.llm.word_boundaries import mark_word_starts

DEFAULT_FILE = "byte_bpe_50k.json"
_LONGEST_SIDE_BY_SIDE = 4096
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """An array-backed byte-level BPE tokenizer."""

    token_bytes: pa.Array  # indexed by token id
    byte_tokens: np.ndarray  # indexed by byte value
    joinable: (
        np.ndarray
    )  # whether any token contains a byte pair, indexed by 256 * first + second
    pair_keys: np.ndarray  # sorted keys of the mergeable token pairs
    pair_ranks: np.ndarray  # aligned with pair_keys
    merged_tokens: np.ndarray  # indexed by merge rank
    added_tokens: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Only the driver reads the file. Tokenizers with features beyond plain
        byte-level BPE are rejected rather than approximated.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_bytes())
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {ids[token]: bytes(map(alphabet.__getitem__, token)) for token in ids}
        tokens |= {token_id: content for content, token_id in added.items()}

        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        left, right, merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        ).T
        rank_by_token = np.full(max(tokens) + 1, -1)
        rank_by_token[merged] = np.arange(len(merged))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")

        joinable = np.zeros(256 * 256, bool)
        joinable[
            [
                256 * a + b
                for merged_id in merged.tolist()
                for a, b in pairwise(tokens[merged_id])
            ]
        ] = 1
        keys = _pair_key(left, right)
        return cls(
            token_bytes=pa.array(
                [tokens.get(i, b"") for i in range(len(rank_by_token))], pa.binary()
            ),
            byte_tokens=np.array(
                [ids[c] for c in sorted(alphabet, key=alphabet.get)], np.int32
            ),
            joinable=joinable,
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_tokens=merged.astype(np.int32),
            added_tokens=added,
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        boundaries = self.cuts(data, text_offsets)
        # A single text can far exceed the batch size, so merge fragments in batch-sized chunks.
        chunk_bounds = np.searchsorted(
            boundaries, np.arange(BATCH_BYTES, len(data), BATCH_BYTES)
        )
        ids = pa.concat_arrays(
            [
                self._encode_fragments(data, boundaries[first : last + 1])
                for first, last in pairwise(
                    [0, *chunk_bounds[:-1], len(boundaries) - 1]
                )
            ]
        )
        first_fragments = boundaries.searchsorted(text_offsets)
        return pa.ListArray.from_arrays(ids.offsets.take(first_fragments), ids.values)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. All ids must be in the vocabulary."""
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().to_numpy()), pa.int32()
        )
        tokens = pa.ListArray.from_arrays(offsets, self.token_bytes.take(ids.flatten()))
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, b"").to_pylist()
        ]

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets in the concatenated texts that no token spans, including both ends."""
        added_spans = self._find_added_tokens(data, text_offsets)
        is_segment_edge = np.zeros(len(data) + 1, bool)
        is_segment_edge[text_offsets] = True
        is_segment_edge[[offset for span in added_spans for offset in span]] = True

        is_boundary = mark_word_starts(data, is_segment_edge)
        is_boundary[1:-1] |= ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _find_added_tokens(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> list[tuple]:
        if not self.added_tokens:
            return []
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        text_spans = pairwise(text_offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]

    def _encode_fragments(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> pa.ListArray:
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct = fragments.dictionary
        lengths = pc.binary_length(distinct).to_numpy()
        offsets = lengths_to_offsets(lengths)
        tokens = self.byte_tokens[
            np.frombuffer(distinct.buffers()[2], np.uint8, offsets[-1])
        ]
        is_short = lengths <= _LONGEST_SIDE_BY_SIDE
        short_mask = np.repeat(is_short, lengths)
        tokens[short_mask] = self._merge_side_by_side(
            tokens[short_mask], lengths[is_short]
        )
        for start, end in zip(
            offsets[:-1][~is_short], offsets[1:][~is_short], strict=True
        ):
            tokens[start:end] = self._merge_by_queue(tokens[start:end].tolist())
        for content, token_id in self.added_tokens.items():
            if (fragment_idx := distinct.index(content).as_py()) >= 0:
                tokens[offsets[fragment_idx] : offsets[fragment_idx + 1]] = -1
                tokens[offsets[fragment_idx]] = token_id
        is_token = tokens >= 0
        token_offsets = pa.array(lengths_to_offsets(is_token)[offsets], pa.int32())
        return pa.ListArray.from_arrays(token_offsets, tokens[is_token]).take(
            fragments.indices
        )

    def _merge_side_by_side(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized BPE merges; return each token at its first byte and -1 elsewhere.

        Each pass merges all occurrences of the lowest-ranked pair in every unfinished fragment.
        """
        result = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        is_last = np.zeros(len(tokens), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = self._ranks(tokens, is_last, positions)
        while len(tokens):
            offsets = np.concatenate(([0], np.flatnonzero(is_last) + 1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = tokens[finished]

            to_merge = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[to_merge] = self.merged_tokens[ranks[to_merge]]
            is_last[to_merge] = is_last[to_merge + 1]
            is_active[to_merge + 1] = False
            ranks[to_merge] = -1
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            positions = positions[active]
            is_last = is_last[active]
            ranks = ranks[active]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate((merged - 1, merged))
            ranks[changed] = self._ranks(tokens, is_last, changed)
        return result

    def _merge_by_queue(self, tokens: list[int]) -> list[int]:
        """Merge one long fragment with a priority queue, since one pass per rank is too slow."""
        size = len(tokens)
        merged_ids = self.merged_tokens.tolist()
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def get_rank(at: int) -> int | None:
            is_pair = at >= 0 and tokens[at] >= 0 and next_pos[at] < size
            return (
                self._rank_by_key.get(tokens[at] << 32 | tokens[next_pos[at]])
                if is_pair
                else None
            )

        queue = [
            rank * size + pos
            for pos in range(size)
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = divmod(heapq.heappop(queue), size)
            if rank == get_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = merged_ids[rank], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed in (prev_pos[pos], pos):
                    if (rank := get_rank(changed)) is not None:
                        heapq.heappush(queue, rank * size + changed)
        return tokens

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist(), strict=True))

    def _ranks(
        self, tokens: np.ndarray, is_last: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the token pairs starting at the indices in ``at``."""
        keys = pa.array(
            _pair_key(tokens[at], tokens.take(at + 1, mode="clip"))
        ).dictionary_encode()
        distinct = keys.dictionary.to_numpy()
        key_idx = self.pair_keys.searchsorted(distinct).clip(
            max=len(self.pair_keys) - 1
        )
        ranks = np.where(
            self.pair_keys[key_idx] == distinct, self.pair_ranks[key_idx], _NO_MERGE
        )
        return np.where(is_last[at], _NO_MERGE, ranks[keys.indices.to_numpy()])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add each text's token ids, matching the ``tokenizers`` library's output, without a shuffle.

    No tokens are inserted, truncated or padded; a special token that appears in a text maps to its
    id. Null and empty texts have no tokens. All rows are kept, including duplicates, and
    ``ids_col`` replaces any existing column of that name.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [vocabulary.encode(texts.to_pylist())],
        f"`{ids_col}` array<int>",
        sanitize_text(text_col).cast("binary"),
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Like :func:`encode`, but add only ``n_tokens`` to avoid serializing ids back to the JVM."""
    return with_arrow_columns(
        docs,
        lambda texts: [vocabulary.encode(texts.to_pylist()).value_lengths().to_numpy()],
        "n_tokens bigint",
        sanitize_text(text_col).cast("binary"),
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add the text decoded from each row's token ids, including special tokens.

    Null and empty lists decode to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 bytes become U+FFFD. ``text_col`` replaces any existing column of that name.
    """

    def decode_known_ids(ids: pa.ListArray) -> list[list[str]]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(vocabulary.token_bytes))
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        known_ids = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), flat_ids[is_known]
        )
        return [vocabulary.decode(known_ids)]

    return with_arrow_columns(
        docs, decode_known_ids, f"`{text_col}` string", F.col(ids_col)
    )


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, such as the overlapping pairs in "aaaa"."""
    starts_run = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(starts_run, positions, 0))
    return positions[(positions - run_start) & 1 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes: visible Latin-1 as is, the rest starting at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
