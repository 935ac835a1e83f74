"""Rule-based PII matching, candidate span generation and feature extraction."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*RULE_BASED_KINDS, "national_id", "iban", "secret")

# Texts that do not match this pattern contain no rule-based or candidate spans.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({]\s?at\s?[\])}]| dot "

# Callers must check that the capture group matched. Making it optional lets a failed attempt
# consume the whole character run, giving the same spans as the plain pattern in linear time.
_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IPV4_RE = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER_RUN_RE = re.compile(r"[0-9]++(?:[ ()./-]{1,2}+[0-9]++)*+")
_DIGITS_RE = re.compile(r"[0-9]+")
_AT_SIGN_RE = re.compile(
    r"@|[\[({]\s?at\s?[\])}]|(?<= )at(?= [\w-]{1,63} dot )", re.IGNORECASE
)
_LOCAL_PART_RE = re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?\Z")
_DOMAIN_RE = re.compile(
    r" ?[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[\w-]++)++", re.IGNORECASE
)
_IPV6_CANDIDATE_RE = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])"
)
_IBAN_RE = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+")
_IBAN_GROUP_RE = re.compile(r"[A-Z0-9]+")
_SECRET_CANDIDATE_RE = re.compile(r"(?<![\w+/-])[\w+/-]{20,}+={0,2}", re.ASCII)

_CONTEXT_CHARS = 32
# English, German, French and Spanish keywords that often precede each PII kind or non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email kontakt mail write".split(),
    "ip": "client host ip ipv login server".split(),
    "card": "amex card carte credit karte kreditkarte mastercard tarjeta visa".split(),
    "phone": "call cell fax handy mobile móvil phone portable tel telefon teléfono tél".split(),
    "national_id": "insurance security social ssn taxpayer".split(),
    "iban": "account bank compte cuenta iban konto".split(),
    "secret": "apikey bearer clave key passwd password passwort secret token".split(),
    "other": (
        "bestellung build checksum commande commit date doi factura facture hash invoice isbn item"
        " model order part pedido price rechnung ref release section serial sha sku ticket total"
        " tracking version"
    ).split(),
}
_KIND_BY_KEYWORD = {
    word: kind for kind, words in CONTEXT_KEYWORDS.items() for word in words
}


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_rule_based_spans(text: str) -> list[Span]:
    """Find well-formed email and IPv4 addresses, card numbers and international phone numbers.

    For each kind, find the leftmost non-overlapping matches and drop those that fail validation.
    """
    matches = {
        "email": (m for m in _EMAIL_RE.finditer(text) if m[1]) if "@" in text else (),
        "ip": (
            m
            for m in _IPV4_RE.finditer(text)
            if m[1] and _are_valid_octets(m[0].split("."))
        ),
        "card": (
            m for m in _CARD_RE.finditer(text) if is_card_number(_extract_digits(m[0]))
        ),
        "phone": (
            m for m in _PHONE_RE.finditer(text) if 9 <= len(_extract_digits(m[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span())
        for kind in RULE_BASED_KINDS
        for match in matches[kind]
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield high-recall PII candidates; spans may overlap and most are false positives."""
    for match in _NUMBER_RUN_RE.finditer(text):
        yield from _find_number_candidates(
            text, list(_DIGITS_RE.finditer(text, *match.span()))
        )
    for at_sign in _AT_SIGN_RE.finditer(text):
        local_part = _LOCAL_PART_RE.search(
            text, max(0, at_sign.start() - 66), at_sign.start()
        )
        if local_part and (domain := _DOMAIN_RE.match(text, at_sign.end())):
            yield Span("email", local_part.start(), domain.end())
    for match in _IPV6_CANDIDATE_RE.finditer(text) if text.count(":") > 1 else ():
        if _DIGITS_RE.search(match[0]):
            yield Span("ip", *match.span())
    for match in _IBAN_RE.finditer(text):
        ends = (group.end() for group in _IBAN_GROUP_RE.finditer(text, *match.span()))
        yield from (
            Span("iban", match.start(), end)
            for end in ends
            if end - match.start() >= 15
        )
    for match in _SECRET_CANDIDATE_RE.finditer(text):
        if _DIGITS_RE.search(match[0]) and not match[0].isdigit():
            yield Span("secret", *match.span())


def features(text: str, span: Span) -> list[float]:
    """Extract format and context features for a candidate span."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    digit_groups = _DIGITS_RE.findall(value) or [""]
    group_sizes = [len(group) for group in digit_groups]
    # Use the nearest preceding keyword, unless another number lies between it and the span.
    words = re.findall(r"[^\W\d_]+", re.split(r"\d\d", before.lower())[-1])[-4:]
    keyword_kind = next(
        (
            _KIND_BY_KEYWORD[word]
            for word in reversed(words)
            if word in _KIND_BY_KEYWORD
        ),
        None,
    )
    return [
        *(span.kind == kind for kind in PII_KINDS),
        _passes_check(span.kind, value, digit_groups),
        len(value),
        sum(group_sizes),
        len(group_sizes),
        group_sizes[0],
        group_sizes[len(group_sizes) // 2],
        group_sizes[-1],
        min(group_sizes),
        max(group_sizes),
        int(digit_groups[0][:1] or -1),
        *(value.count(char) for char in "+( .-/:@"),
        value.count("(") != value.count(")"),
        value.startswith(("+", "(", "0")),
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(
            re.search(r"(\w[./:-]|[+(#$€£]|\) ?)\Z", before)
            or re.match(r"[,./:-]\d", after)
        ),
        bool(re.search(r"\d \Z", before)),
        bool(re.match(r" \d", after)),
        keyword_kind == span.kind,
        keyword_kind == "other",
        keyword_kind is None,
    ]


def is_card_number(digits: str) -> bool:
    """Return whether the string has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_number_candidates(text: str, digit_groups: list[re.Match]) -> Iterator[Span]:
    """Yield spans of consecutive digit groups whose digit count fits a PII kind."""
    for i, first_group in enumerate(digit_groups):
        start, num_digits = first_group.start(), 0
        for num_groups, last_group in enumerate(digit_groups[i : i + 19], 1):
            num_digits += len(last_group[0])
            if num_digits > 19:
                break
            end = last_group.end()
            if 7 <= num_digits <= 15:
                has_prefix = text[start - 1 : start] == "+" or (
                    text[start - 1 : start] == "(" and ")" in text[start:end]
                )
                yield Span("phone", start - has_prefix, end)
            if num_digits >= 13:
                yield Span("card", start, end)
            if num_digits == 9 and num_groups in (1, 3):
                yield Span("national_id", start, end)
            if (
                num_groups == 4
                and text.count(".", start, end) == 3 == end - start - num_digits
            ):
                yield Span("ip", start, end)


def _passes_check(kind: str, value: str, digit_groups: list[str]) -> bool:
    match kind:
        case "card":
            return is_card_number("".join(digit_groups))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ip" if ":" in value:
            try:
                return bool(ipaddress.IPv6Address(value))
            except ValueError:
                return False
        case "ip":
            return _are_valid_octets(digit_groups)
        case "email":
            return value[-2:].isalpha()
        case "secret":
            return len(set(value)) >= 10
        case "national_id":
            return [len(group) for group in digit_groups] == [3, 2, 4]
    return [len(group) for group in digit_groups[-3:]] == [3, 3, 4]


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS_RE.findall(value))


def _are_valid_octets(octets: list[str]) -> bool:
    unpadded = (octet.lstrip("0") or "0" for octet in octets)
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in unpadded)
