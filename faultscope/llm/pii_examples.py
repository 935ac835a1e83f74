"""Generate labelled PII examples by inserting synthetic values among an unlabelled corpus's words.

Values include PII identifiable by format and hard negatives such as dates, prices and other
numbers. The rest have ambiguous formats and appear under both labels, distinguished only by the
preceding keyword. All values are randomly generated and do not come from real people.
"""

import random
import re
import string
import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.batches import with_arrow_columns
from faultscope.llm.frames import sample_by_hash, sanitize_text
from faultscope.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    Span,
    find_rule_based_spans,
    iban_remainder,
    is_card_number,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
NUM_EXAMPLES = 3000
MAX_PASSAGES = 500

# Random formats are split into folds: one for calibration, three for training and one for testing.
CALIBRATION_FOLD, TEST_FOLD = 0, 4

_PASSAGE_CHARS = 200
_JOINERS = (" ", " ", ": ", " is ", " no. ", " number is ", " = ", ' = "')

# Format templates by kind, with None for hard negatives. Placeholders: # = digit, N = digit 2-9,
# B = integer 0-255, X = hex digit, A = letter, W = word, Y = year, M = month, D = day.
_FORMATS = {
    "email": [
        "W.W@W.com",
        "W##@W.W.org",
        "W @ W.net",
        "W [at] W [dot] com",
        "W.W(at)W.de",
        "W[at]W[dot]fr",
        "W at W dot com",
    ],
    "ip": [
        "B.B.B.B",
        "2XXX:XXX:XXXX:X:XXXX:XX:XXXX:XXXX",
        "2XXX:XXX::XXXX:XXX",
        "fe80::XXXX:X",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N# ### ### ###",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/#######",
        "(0N#) #######",
    ],
    "national_id": ["N##-##-####", "N## ## ####"],
    "iban": [
        "de## #### #### #### #### ##",
        "es######################",
        "fr## #### #### #### #### #### ###",
    ],
    None: [
        "Y-M-D",
        "D.M.Y",
        "D/M/Y M:D:D",
        "Y-M-D M:D",
        "Y-Y",
        "Y Y Y",
        "1#########",
        "N######",
        "N########",
        "N###########",
        "1############",
        "N### #### #### ####",
        "978-#-###-#####-#",
        "N ### ###",
        "N## ### ###",
        "N#.###.###",
        "N.#######",
        "N####.##",
        "N#.###### N#.######",
        "N.#.####.####",
        "N####-####",
        "N# N# N# N# N# N#",
        "N## N# N N### N##",
        "XXXXXXXX-####-####-####-XXXXXXXXXXXX",
        "XX#########aXXXXXXXXX",
        "W=0##############cXX",
        "XX:XX:XX:XX:XX:XX",
        "W@N.#.#",
        "10.####/######",
        "W-N######",
    ],
}
_WELL_KNOWN_FORMATS = {
    re.sub("[0N]", "#", fmt) for fmt in _FORMATS["phone"] + _FORMATS["national_id"]
}


def generate_synthetic_examples(
    docs: DataFrame,
    text_col: str = "text",
    examples: int = NUM_EXAMPLES,
    max_passages: int = MAX_PASSAGES,
    folds: Sequence[int] = range(TEST_FOLD),
) -> DataFrame:
    """Generate ``examples`` rows of ``text`` and ``spans`` from up to ``max_passages`` passages.

    Only alphabetic words from the passages are used, to keep unlabelled PII out of the examples.
    An empty corpus falls back to a filler word. Each example draws its random formats from one of
    ``folds``, and examples in ``CALIBRATION_FOLD`` are marked ``held_out``.
    """
    text = sanitize_text(text_col)
    passages = docs.select(
        F.substring(text, (F.length(text) / 2).cast("int"), _PASSAGE_CHARS)
    )
    sampled = sample_by_hash(passages.toDF("middle"), max_passages).collect()
    words = [
        word
        for row in sampled
        for word in row.middle.split()
        if word.rstrip(".,").isalpha()
    ]

    def generate_batch(seeds: pa.Array) -> list[list]:
        generated = [
            _generate_example(
                random.Random(seed), words or ["and"], folds[seed % len(folds)]
            )
            for seed in seeds.to_pylist()
        ]
        return [[example[i] for example in generated] for i in range(3)]

    seeds = docs.sparkSession.range(examples)
    schema = f"text string, spans {SPANS_TYPE}, held_out boolean"
    return with_arrow_columns(seeds, generate_batch, schema, seeds.id).drop("id")


def _generate_example(
    rng: random.Random, words: list[str], fold: int
) -> tuple[str, list[Span], bool]:
    """Generate a labelled sentence with one to three values, which may be adjacent."""
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, keyword_kind, value = (
            _generate_ambiguous_value(rng, fold)
            if rng.random() < 0.35
            else _generate_typical_value(rng)
        )
        if keyword_kind or rng.random() < 0.7:
            text += " ".join(rng.choices(words, k=rng.randint(1, 6))) + " "
        if keyword_kind:
            text += rng.choice(CONTEXT_KEYWORDS[keyword_kind]) + rng.choice(_JOINERS)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
    return text + rng.choice(words), spans, fold == CALIBRATION_FOLD


def _generate_typical_value(rng: random.Random) -> tuple[str | None, str | None, str]:
    """Sample a kind, keyword kind and standard-format value; the keyword may override the label."""
    kind = rng.choice([*_FORMATS, "phone", "phone"]) if rng.random() < 0.6 else None
    value = _generate_value(rng, kind, _FORMATS[kind])
    keyword_kind = rng.choices([None, kind, "other"], [6, 2, 2])[0]
    is_overridden = (
        keyword_kind == "other" and kind in ("phone", "national_id") and value[0] != "+"
    )
    return None if is_overridden else kind, keyword_kind, value


def _generate_ambiguous_value(
    rng: random.Random, fold: int
) -> tuple[str | None, str | None, str]:
    """Sample a value that is labelled as PII only if the preceding keyword matches its kind."""
    formats = {
        "phone": [_random_digit_groups(rng, fold)],
        "national_id": ["#########", "### ### ###", "###-###-###"],
        "secret": [group * rng.randint(5, 16) for group in ("XX#X", "AAA#")],
    }
    kind = rng.choices(list(formats), [3, 1, 1])[0]
    keyword_kind = rng.choices([kind, "other", None], [5, 3, 2])[0]
    return (
        kind if keyword_kind == kind else None,
        keyword_kind,
        _generate_value(rng, None, formats[kind]),
    )


def _random_digit_groups(rng: random.Random, fold: int) -> str:
    while True:
        num_groups = rng.randint(1, 4)
        group_sizes = [rng.randint(2, 14 // num_groups) for _ in range(num_groups)]
        # Four dot-separated groups would look like an IP address.
        separator = rng.choice("   --/." if num_groups < 4 else "   --/")
        pattern = separator.join("#" * size for size in group_sizes)
        in_fold = zlib.crc32(pattern.encode()) % (TEST_FOLD + 1) == fold
        if (
            in_fold
            and 7 <= sum(group_sizes) <= 12
            and pattern not in _WELL_KNOWN_FORMATS
        ):
            return rng.choice("0##") + pattern[1:]


def _generate_value(rng: random.Random, kind: str | None, formats: list[str]) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "B": lambda: str(rng.randrange(256)),
        "X": lambda: f"{rng.randrange(16):x}",
        "A": lambda: rng.choice(string.ascii_letters),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        "Y": lambda: str(rng.randint(1900, 2030)),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
    }
    value = "".join(
        generators[c]() if c in generators else c for c in rng.choice(formats)
    )
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            card for card in candidates if is_card_number(re.sub(r"\D", "", card))
        )
    if kind == "iban":
        country, account = value[:2].upper(), value[4:]
        check_digits = 98 - iban_remainder(f"{country}00{account}".replace(" ", ""))
        return f"{country}{check_digits:02}{account}"
    # Resample negatives that happen to match a rule (e.g. a valid card) to avoid label noise.
    return (
        _generate_value(rng, None, formats)
        if kind is None and find_rule_based_spans(value)
        else value
    )
