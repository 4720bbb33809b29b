"""Rule-based PII detection, candidate generation and feature extraction for the PII classifier."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from tillbook.llm.boosting import NUM_BINS

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

TRIGGER_PATTERN = r"[0-9@]+|[\[({](?:at|AT)[\])}]| (?:dot|DOT) "
"""Prefilter: candidates are only generated near a match of this pattern."""

_TRIGGER_WINDOW_CHARS = 100
_CONTEXT_CHARS = 32


class Span(NamedTuple):
    """The code point range `[start, end)`. `kind` is an index into `KINDS`."""

    start: int
    kind: int
    end: int


_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring to the start of a run of local-part characters finds the same matches in linear time.
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_STRICT_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_NAME = r"[\w+-]{1,40}+"
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_PATTERNS = (
    (
        "email",
        rf"(?i:(?<![.+-]){_NAME}(?:{_DOT}{_NAME}){{0,3}}{_AT}(?:{_NAME}{_DOT}){{1,4}}[a-z]{{2,12}})",
    ),
    ("ip", r"(?<!:)(?:[0-9A-Fa-f]{1,4}::?){1,7}[0-9A-Fa-f]{1,4}"),
    ("ip", r"[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3}"),
    (
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}",
    ),
    ("phone", r"(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"),
    (
        "phone",
        r"(?=[+(0-9) ./-]{7})\+?(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}",
    ),
    ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
    ("ssn", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
)
# Capture inside a zero-width lookahead so that candidates can start at any word and overlap.
_CANDIDATE_PATTERNS = [
    (KINDS.index(kind), re.compile(rf"(?<!\w)(?=({pattern})(?!\w))"))
    for kind, pattern in _LOOSE_PATTERNS
]

CUES = {
    "email": "email mail e-mail contact write correo courriel",
    "ip": "ip ipv6 host client address adresse login",
    "card": "card visa mastercard amex payment karte carte tarjeta",
    "phone": "phone tel call mobile fax cell telefon téléphone teléfono",
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security taxpayer",
}
"""Context words that typically precede each kind of PII."""

NEGATIVE_CUES = "order invoice serial tracking isbn sku ref ticket version build total price timestamp patent mac doi"
"""Context words that typically precede a non-PII number."""

UNITS = "usd eur km kg bytes units people views"

_CUE_SETS = [set(CUES[kind].split()) for kind in KINDS]
_COUNTER_CUE_SET = set(NEGATIVE_CUES.split())
_UNIT_SET = set(UNITS.split())
_WORD = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]+")
_YEAR = r"(?:1[5-9]|20)\d\d"
_DATE = re.compile(
    rf"{_YEAR}[ ./-]?[01]\d[ ./-]?[0-3]\d|\d\d?[./-]\d\d?[./-]{_YEAR}|{_YEAR}\W{_YEAR}\b"
)
_NUMBER_BEFORE = re.compile(r"[0-9][ ).,:/-]{1,2}\Z")
_NUMBER_AFTER = re.compile(r"[ .,:/-][0-9]")


def find_certain_spans(text: str) -> list[Span]:
    """Find well-formed PII that needs no classifier. Matches are leftmost and non-overlapping within each kind."""
    spans, position = [], 0
    last_at = text.rfind("@")
    while position < last_at and (
        match := _EMAIL.match(text, position)
        or _EMAIL_AT_BOUNDARY.search(text, position)
    ):
        position = match.end()
        spans.append(Span(match.start(), KINDS.index("email"), position))
    for kind, pattern in _STRICT_NUMBER_PATTERNS.items():
        valid_matches = (
            match for match in pattern.finditer(text) if is_valid(kind, match[0])
        )
        spans += [
            Span(match.start(), KINDS.index(kind), match.end())
            for match in valid_matches
        ]
    return spans


def find_candidates(text: str) -> list[Span]:
    """Return the sorted, distinct spans that match any loose PII pattern."""
    candidates = {
        Span(match.start(1), kind, match.end(1))
        for start, end in _candidate_windows(text)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text, start, end)
    }
    return sorted(candidates)


def features(text: str, span: Span) -> list[int]:
    """Extract features from a candidate's format and its surrounding characters and words."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    sizes = list(map(len, groups))
    digits = "".join(groups)
    words_before = _WORD.findall(before.lower())[::-1]

    def get_cue_distance(cues: set[str]) -> int:
        return next(
            (i for i, word in enumerate(words_before) if word in cues), NUM_BINS
        )

    raw_features = [
        *(span.kind == kind for kind in range(len(KINDS))),
        *(
            len(value),
            len(digits),
            len(set(digits)),
            len(groups),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *map(value.count, " .-/:(+@["),
        int(digits[:1] or 10),
        is_valid(KINDS[span.kind], value),
        bool(_DATE.match(value)),
        " dot " in value.lower(),
        bool(_NUMBER_BEFORE.search(before)) + before.endswith(tuple(".,-/")),
        bool(_NUMBER_AFTER.match(after)) * (1 + (after[:1] != " ")),
        before.rstrip().endswith(tuple("$€£#")),
        get_cue_distance(_CUE_SETS[span.kind]),
        get_cue_distance(_COUNTER_CUE_SET),
        not _UNIT_SET.isdisjoint(_WORD.findall(after.lower())[:1]),
    ]
    return [min(int(feature), NUM_BINS - 1) for feature in raw_features]


def is_valid(kind: str, value: str) -> bool:
    """Return whether a value passes the format, checksum or range validation for its kind."""
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    match kind:
        case "email":
            return bool(_EMAIL.fullmatch(value))
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                len(group.lstrip("0")) <= 3 and int(group[-3:]) <= 255
                for group in groups
            )
        case "card":
            return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 10 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case _:
            return (
                "000" < digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )


def luhn_remainder(digits: str) -> int:
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _candidate_windows(text: str) -> Iterator[tuple[int, int]]:
    start = end = 0
    for match in re.finditer(TRIGGER_PATTERN, text):
        if match.start() - _TRIGGER_WINDOW_CHARS > end:
            yield start, end
            start = match.start() - _TRIGGER_WINDOW_CHARS
        end = match.end() + _TRIGGER_WINDOW_CHARS
    yield start, end
