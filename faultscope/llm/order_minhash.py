"""Order MinHash: fingerprints whose likeness follows edit distance, in built-in functions only.

A k-mer is ``k`` consecutive words or characters, numbered by how often it has occurred before.
Each entry of a fingerprint takes the few least k-mers under a random order of its own, puts them
back in text order and hashes that tuple (Marçais, DeBlasio, Pandey and Kingsford, 2019). Unlike
plain MinHash, it changes when passages are repeated or swapped.

Ranking all k-mers once per entry would multiply the work by the number of entries. Instead each
k-mer throws a dart with a random priority at one random entry, and a short text throws several
volleys, of which the earlier ranks first (Dahlgaard, Knudsen and Thorup, 2017). The cost is two
sorts of the text's length, inside the row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.frames import count_below, let, sanitize_text

_SEPARATORS = {"word": r"\s+", "character": ""}
# Scripts that are written without spaces: Thai to Burmese, Khmer, and Chinese and Japanese.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF61-\uFF9F\x{20000}-\x{3FFFF}]"

# Arrays of longs sort far faster than arrays of structs, so fields are packed into 63 bits:
# a k-mer is (identity, position) and a dart is (entry, volley, priority, index of its k-mer).
_INDEX_BITS = 30
_IDENTITY_BITS = 63 - _INDEX_BITS
_INDEX_MASK = 2**_INDEX_BITS - 1

# An entry gets this many darts for each that it needs, on average.
_OVERSAMPLING_FACTOR = 4


@dataclass(frozen=True)
class OrderMinHash:
    """The shape of a fingerprint. Only fingerprints of one shape can be compared.

    A ``unit`` is a word or a character. In a script without spaces, each character is a word.
    """

    k: int = 2
    tuple_size: int = 2
    entries: int = 64
    unit: str = "word"

    def __post_init__(self) -> None:
        if self.unit not in _SEPARATORS:
            raise ValueError(f"unit must be one of {', '.join(_SEPARATORS)}")
        if min(self.k, self.tuple_size, self.entries) < 1 or self._priority_bits < 8:
            raise ValueError(
                "k, tuple_size and entries must be positive, and entries moderate"
            )

    def of(self, text: Column) -> Column:
        """Fingerprint a text that is not null, as an array of ``entries`` integers."""
        if self.unit == "word":
            text = F.regexp_replace(text, _UNSPACED_SCRIPT_PATTERN, " $0 ")
        units = F.array_remove(F.split(text, _SEPARATORS[self.unit]), "")
        return let(let(units, self._sorted_kmers), self._fingerprint)

    @property
    def _darts_needed(self) -> int:
        return _OVERSAMPLING_FACTOR * self.entries * self.tuple_size

    @property
    def _entry_shift(self) -> int:
        return 63 - (self.entries - 1).bit_length()

    @property
    def _priority_bits(self) -> int:
        return self._entry_shift - (self._darts_needed - 1).bit_length() - _INDEX_BITS

    def _sorted_kmers(self, units: Column) -> Column:
        """Sort the k-mers so that equal ones are neighbours, in text order."""

        def kmer(position: Column) -> Column:
            identity = F.xxhash64(
                *(F.get(units, position + step) for step in range(self.k))
            )
            return identity.bitwiseAND(2**63 - 1 - _INDEX_MASK) + position

        positions = F.sequence(F.lit(0), F.greatest(F.size(units) - self.k, F.lit(0)))
        return F.sort_array(F.transform(positions, kmer))

    def _fingerprint(self, kmers: Column) -> Column:
        darts = let(_number_occurrences(kmers), self._sorted_darts)
        return let(
            let(darts, self._least_per_entry),
            lambda least: self._hash_tuples(least, kmers),
        )

    def _sorted_darts(self, numbered: Column) -> Column:
        priority_mask = (2**self._priority_bits - 1) << _INDEX_BITS

        def throw(volley: Column) -> Column:
            return F.transform(
                numbered,
                lambda kmer, index: (
                    F.shiftleft(
                        F.pmod(F.xxhash64(kmer, volley), self.entries),
                        self._entry_shift,
                    )
                    + F.shiftleft(volley, self._priority_bits + _INDEX_BITS)
                    + F.xxhash64(volley, kmer).bitwiseAND(priority_mask)
                    + index
                ),
            )

        volleys = F.sequence(
            F.lit(0), F.ceil(self._darts_needed / F.size(numbered)) - 1
        )
        return F.sort_array(F.flatten(F.transform(volleys, throw)))

    def _entry(self, dart: Column) -> Column:
        return F.shiftright(dart, self._entry_shift)

    def _least_per_entry(self, darts: Column) -> Column:
        def is_among_least(dart: Column, index: Column) -> Column:
            return ~self._entry(F.get(darts, index - self.tuple_size)).eqNullSafe(
                self._entry(dart)
            )

        return F.filter(darts, is_among_least)

    def _hash_tuples(self, least: Column, kmers: Column) -> Column:
        def position_first(dart: Column) -> Column:
            kmer = kmers[dart.bitwiseAND(_INDEX_MASK).cast("int")]
            position = kmer.bitwiseAND(_INDEX_MASK)
            return F.shiftleft(position, _IDENTITY_BITS) + F.shiftright(
                kmer, _INDEX_BITS
            )

        def hash_tuple(entry: Column, owners: Column) -> Column:
            first = F.greatest(F.array_position(owners, entry).cast("int"), F.lit(1))
            nearby = F.slice(least, first, self.tuple_size)
            own = F.filter(nearby, lambda dart: self._entry(dart) == entry)
            in_text_order = F.sort_array(F.transform(own, position_first))
            identities = F.transform(
                in_text_order, lambda k: k.bitwiseAND(2**_IDENTITY_BITS - 1)
            )
            # The rare entry that no dart hit must not make unrelated texts agree.
            return F.when(
                F.array_contains(owners, entry), F.hash(identities)
            ).otherwise(F.hash(kmers))

        entries = F.sequence(F.lit(0).cast("long"), F.lit(self.entries - 1))
        return let(
            F.transform(least, lambda dart: self._entry(dart)),
            lambda owners: F.transform(
                entries, lambda entry: hash_tuple(entry, owners)
            ),
        )


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    fingerprint_col: str = "fingerprint",
    shape: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add the fingerprint of each whole text, without a shuffle.

    Equal texts have equal fingerprints. Null is the empty text, and a text of fewer than ``k``
    units is its own single k-mer. K-mers of equal priority go by their hash and then by
    their place. Every row is kept, and ``fingerprint_col`` replaces a column of that name.
    """
    return docs.withColumn(fingerprint_col, shape.of(sanitize_text(text_col)))


def likeness(first: Column, second: Column) -> Column:
    """The share of entries on which two fingerprints agree, from 0 to 1; null if one is null."""
    agreements = F.filter(
        F.zip_with(first, second, lambda a, b: a == b), lambda agrees: agrees
    )
    return F.array_size(agreements) / F.array_size(first)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Spell a fingerprint with eight lowercase hexadecimal digits per entry."""
    digits = F.transform(
        fingerprint, lambda n: F.lpad(F.hex(n.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _number_occurrences(kmers: Column) -> Column:
    """Replace the position of each sorted k-mer by the number of its earlier occurrences."""

    def number(kmer: Column, index: Column) -> Column:
        identity = kmer.bitwiseAND(~_INDEX_MASK)
        is_repeat = F.get(kmers, index - 1) >= identity
        return identity + F.when(
            is_repeat, index - count_below(kmers, identity)
        ).otherwise(0)

    return F.transform(kmers, number)
