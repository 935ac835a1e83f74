"""Word shingle sets, one-permutation MinHash, and an exact upper bound on Jaccard similarity."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import xxhash

_EMPTY_BIN = np.iinfo(np.uint64).max
# The odd multipliers of the SplitMix64 generator.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_MIN_PARITY_BITS = 256
_THRESHOLD_STEPS = 10**6


class Outline(NamedTuple):
    """Parity sketch of a set: its size and the count parity of each of ``width`` hash buckets."""

    size: int
    width: int
    parities: int

    @classmethod
    def unpack(cls, size: int, parities: bytes) -> "Outline":
        """Deserialize the size and packed parity bits returned by :meth:`MinHash.sketch`."""
        return cls(size, 8 * len(parities), int.from_bytes(parities, "little"))

    def least_difference(self, other: "Outline") -> int:
        """Return a lower bound on the symmetric difference: each shingle flips at most one bit."""
        diff_bits = self.parities ^ other.parities
        width = max(self.width, other.width)
        while width > min(self.width, other.width):
            width //= 2
            diff_bits = diff_bits >> width ^ diff_bits & (1 << width) - 1
        return diff_bits.bit_count()

    def words(self) -> np.ndarray:
        """Return the parity bits as 64-bit words."""
        return np.frombuffer(
            self.parities.to_bytes(self.width // 8, "little"), np.uint64
        )


class OutlineBatch:
    """Parity sketches stored as arrays for vectorized comparison against another sketch."""

    def __init__(self, sketches: Sequence[Outline]) -> None:
        self.sizes = np.array([sketch.size for sketch in sketches], np.int64)
        widths = np.array([sketch.width for sketch in sketches])
        width_groups = (np.flatnonzero(widths == width) for width in np.unique(widths))
        self._by_width = [
            (indices, np.stack([sketches[i].words() for i in indices]))
            for indices in width_groups
        ]

    def least_differences(self, other: Outline) -> np.ndarray:
        """Return each sketch's :meth:`Outline.least_difference` from ``other``."""
        differences = np.zeros_like(self.sizes)
        other_words = other.words()[np.newaxis]
        for indices, batch_words in self._by_width:
            num_words = min(batch_words.shape[1], other_words.shape[1])
            diff_bits = _folded(batch_words, num_words) ^ _folded(
                other_words, num_words
            )
            differences[indices] = np.bitwise_count(diff_bits).sum(axis=1)
        return differences


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash LSH signature used to find candidate pairs.

    Words are split on ASCII whitespace, with A-Z lowercased. Texts are near duplicates if the
    Jaccard similarity of their shingle sets is at least ``threshold``. A pair with similarity s
    shares no band with probability (1 - s ** rows) ** bands: by default 3 in a million at 0.8, and
    7 in a billion at 0.85. A lower threshold needs more bands or fewer rows.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 32
    rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors in comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def sketch(self, text: bytes) -> tuple[int, np.ndarray, bytes]:
        """Return a text's shingle count, its LSH bucket in each band and its packed parity bits."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, np.zeros(0, np.int64), b""
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in self.signature(hashes).reshape(self.rows, self.bands):
            buckets = buckets * _MULTIPLIERS[0] + row
        width = max(_MIN_PARITY_BITS, 2 << len(hashes).bit_length())
        counts = np.bincount(
            (hashes >> 32).astype(np.intp) & width - 1, minlength=width
        )
        parities = np.packbits(counts.astype(np.uint8) & 1, bitorder="little")
        return len(hashes), buckets.view(np.int64), parities.tobytes()

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes, which serve as the single permutation."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = _mix_hash(
                hashes * _MULTIPLIERS[0] + word_hashes[offset : offset + len(hashes)]
            )
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin, filling empty bins by optimal densification.

        Each empty bin probes the others in its own random order and copies the first non-empty
        one (Shrivastava, 2017). Copying from a neighbour would correlate adjacent bins.
        """
        min_hashes = np.full(self.bands * self.rows, _EMPTY_BIN)
        np.minimum.at(min_hashes, (hashes % len(min_hashes)).astype(np.intp), hashes)
        is_filled = min_hashes != _EMPTY_BIN
        probes = self._probe_orders[~is_filled]
        min_hashes[~is_filled] = min_hashes[
            probes[np.arange(len(probes)), is_filled[probes].argmax(axis=1)]
        ]
        return min_hashes

    def leeway(self, left: Outline, right: Outline) -> int:
        """Return a pair's best-case margin over the threshold. A negative one rules out a match."""
        numerator, denominator = self.ratio
        if (
            denominator * left.size < numerator * right.size
            or denominator * right.size < numerator * left.size
        ):
            return -1
        return self._leeway(left.size + right.size, left.least_difference(right))

    def leeways(self, query: Outline, candidates: OutlineBatch) -> np.ndarray:
        """Like :meth:`leeway`, vectorized for one set against a batch of candidates.

        The threshold is rounded down to millionths, which avoids overflow without false negatives.
        """
        scaled_threshold = self.ratio[0] * _THRESHOLD_STEPS // self.ratio[1]
        total_sizes = candidates.sizes + query.size
        differences = np.maximum(
            candidates.least_differences(query), abs(candidates.sizes - query.size)
        )
        return _THRESHOLD_STEPS * (total_sizes - differences) - scaled_threshold * (
            total_sizes + differences
        )

    def links(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""
        left_set = self._shingles(left)
        right_set = self._shingles(right)
        return (
            bool(left_set)
            and self._leeway(len(left_set) + len(right_set), len(left_set ^ right_set))
            >= 0
        )

    def _leeway(self, total_size: int, difference: int) -> int:
        numerator, denominator = self.ratio
        return denominator * (total_size - difference) - numerator * (
            total_size + difference
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        return set(
            zip(*(islice(words, offset, None) for offset in range(shingle_size)))
        )

    @cached_property
    def _probe_orders(self) -> np.ndarray:
        num_bins = self.bands * self.rows
        return (
            _mix_hash(np.arange(num_bins * num_bins, dtype=np.uint64))
            .reshape(num_bins, num_bins)
            .argsort()
        )


def _folded(parities: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold each row of parity bits down to ``num_words`` words."""
    if parities.shape[1] == num_words:
        return parities
    return np.bitwise_xor.reduce(parities.reshape(len(parities), -1, num_words), axis=1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _MULTIPLIERS:
        values = (values ^ values >> 31) * multiplier
    return values ^ values >> 31
