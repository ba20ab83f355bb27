"""Find candidate spans of personal data (PII) in a text. Every pattern runs in time linear in the text length."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from sigwin.llm.pii_lexicon import (
    CONTEXT_KEYWORDS,
    GIVEN_NAMES,
    STREET_PREFIXES,
    STREET_SUFFIXES,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "birth_date", "address", "name")

_CONTEXT_CHARACTERS = 40
_YEAR = "(?:19|20)[0-9]{2}"
_CAPITALISED_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_ROMANCE_STREET = rf"(?i:{'|'.join(sorted(STREET_PREFIXES))})(?: (?:de[ls]?|du|las?|los))*(?: {_CAPITALISED_WORD}){{1,3}}"
_GERMAN_STREET = (
    rf"[A-ZÄÖÜ][a-zäöüß]{{2,20}}[ -]?(?i:{'|'.join(map(re.escape, STREET_SUFFIXES))})"
)

# Matches a street name and house number in French, Spanish or German format.
NAMED_STREET_PATTERN = rf"\b(?:[0-9]{{1,4}},? {_ROMANCE_STREET}|(?:{_ROMANCE_STREET}|{_GERMAN_STREET}),? [0-9]{{1,4}}[a-z]?)\b"


class Candidate(NamedTuple):
    """A candidate span and its context. A ``base`` span passed format validation and is reported regardless of votes."""

    kind: str
    start: int
    end: int
    base: bool
    value: str
    before: str
    after: str


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def has_valid_octets(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


# Prefilter that a text must match to be searched -> (kind, pattern, validator that marks a match as a base span).
# The first pattern consumes the local part even when no domain follows, so that long words are not rescanned.
_PATTERN_SPECS = {
    "@": [
        (
            "email",
            r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|(?P<skip>))",
            bool,
        )
    ],
    r"at[\])]": [
        (
            "email",
            r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)+",
            None,
        )
    ],
    "[0-9]": [
        ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", has_valid_octets),
        (
            "ip",
            r"(?<![\w:])[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){3,7}(?<!:)(?![\w:])",
            None,
        ),
        (
            "card",
            r"[0-9](?:[ -]?[0-9]){12,}+",
            lambda value: 14 <= len(digits := extract_digits(value)) <= 19
            and passes_luhn(digits),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
        (
            "phone",
            r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])?[0-9]{3,5}[ .-][0-9]{4,8}(?![\w-]|\.\d)",
            None,
        ),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b", None),
        ("ssn", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", None),
        (
            "birth_date",
            rf"\b(?:[0-3]?[0-9][./][0-3]?[0-9][./]{_YEAR}|{_YEAR}-[01][0-9]-[0-3][0-9])\b",
            None,
        ),
        ("address", rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}\b", None),
    ],
    r"\pL[.,]? [0-9]|[0-9],? \pL": [("address", NAMED_STREET_PATTERN, None)],
}
_PATTERNS = {
    prefilter: [
        (kind, re.compile(pattern), is_base) for kind, pattern, is_base in specs
    ]
    for prefilter, specs in _PATTERN_SPECS.items()
}
NAME_PREFILTER = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+ [A-ZÀ-ÖØ-Þ]|(?:Mr|Ms|Dr|Mrs|Prof)\. "
_NAME_SEQUENCE_PATTERN = re.compile(
    rf"{_CAPITALISED_WORD}(?:(?:(?<=Mr|Ms|Dr)\.|(?<=Mrs)\.|(?<=Prof)\.| [A-Z]\.)? {_CAPITALISED_WORD})++"
)

PREFILTERS = (*_PATTERN_SPECS, NAME_PREFILTER)


def _find_name_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of consecutive capitalised words, starting after the last title, or else at the first given name."""
    for match in _NAME_SEQUENCE_PATTERN.finditer(text):
        words = match[0].split(" ")
        normalized = [word.lower().rstrip(".") for word in words]
        given_name_indices = (
            i for i, word in enumerate(normalized) if word in GIVEN_NAMES
        )
        after_title_indices = (
            i + 1
            for i, word in enumerate(normalized[:-1])
            if word in CONTEXT_KEYWORDS["name"]
        )
        start_index = max(after_title_indices, default=next(given_name_indices, 0))
        if normalized[start_index] not in CONTEXT_KEYWORDS["name"]:
            yield match.end() - len(" ".join(words[start_index:])), match.end()


def find_candidates(text: str, prefilters: list[str]) -> list[Candidate]:
    """Return base spans and other candidates that overlap no base span, given the ``PREFILTERS`` the text matched."""
    spans = (
        [("name", start, end, False) for start, end in _find_name_spans(text)]
        if NAME_PREFILTER in prefilters
        else []
    )
    for prefilter in prefilters:
        for kind, pattern, is_base in _PATTERNS.get(prefilter, ()):
            matches = (
                match for match in pattern.finditer(text) if match.lastgroup != "skip"
            )
            spans += [
                (kind, *match.span(), bool(is_base and is_base(match[0])))
                for match in matches
            ]
    spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))

    base_starts = [start for _, start, _, base in spans if base]
    max_base_ends = list(
        accumulate((end for _, _, end, base in spans if base), max, initial=0)
    )
    return [
        Candidate(
            kind,
            start,
            end,
            base,
            value=text[start:end],
            before=text[max(start - _CONTEXT_CHARACTERS, 0) : start],
            after=text[end : end + _CONTEXT_CHARACTERS],
        )
        for kind, start, end, base in spans
        if base or max_base_ends[bisect_right(base_starts, end - 1)] <= start
    ]
