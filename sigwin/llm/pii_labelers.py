"""Cheap, noisy labeling functions that vote on whether a candidate is PII."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from sigwin.llm import pii_lexicon as lexicon
from sigwin.llm.pii_candidates import (
    NAMED_STREET_PATTERN,
    Candidate,
    extract_digits,
    has_valid_octets,
    passes_luhn,
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")

# The standard format of each PII kind.
_FORMAT_PATTERNS = {
    "email": re.compile(r"[\w.%+-]+ ?(?:@|[\[(]at[\])]).*[A-Za-z]{2}"),
    "ip": re.compile(
        r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}|[23f][0-9a-f]{3}(?::[0-9a-f]*)+",
        re.IGNORECASE,
    ),
    "card": re.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(
        r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
    ),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "address": re.compile(NAMED_STREET_PATTERN),
    "name": re.compile(r"\w+ \w\. \w+"),
}


@dataclass(frozen=True)
class Labeler:
    """A labeling function and its prior accuracy.

    ``vote`` returns True, False or None (abstain). ``trust`` is the accuracy assumed before fitting on the corpus.
    """

    vote: Callable[[Candidate], bool | None]
    trust: float = 0.8


def words_of(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def usual_layout(candidate: Candidate) -> bool | None:
    pattern = _FORMAT_PATTERNS.get(candidate.kind)
    return True if pattern and pattern.fullmatch(candidate.value) else None


def valid_number(candidate: Candidate) -> bool | None:
    """Validate card and IBAN checksums, IPv4 octet ranges and international phone number lengths."""
    value = candidate.value
    if candidate.kind == "card":
        return len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)
    if candidate.kind == "iban":
        return (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (value[4:] + value[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )
    if candidate.kind == "ip" and "." in value:
        return has_valid_octets(value)
    return (
        8 <= len(extract_digits(value)) <= 15
        if candidate.kind == "phone" and value[0] == "+"
        else None
    )


def filler(candidate: Candidate) -> bool | None:
    """Reject placeholder values: a single repeated digit, or the same word twice in a row."""
    if candidate.kind in ("name", "address"):
        return False if re.search(r"\b(\w++) \1\b", candidate.value) else None
    return (
        False
        if candidate.kind != "email" and len(set(extract_digits(candidate.value))) == 1
        else None
    )


def known_name(candidate: Candidate) -> bool | None:
    """Accept names found in the gazetteer, and reject candidates of five or more words as headings.

    Abstains on unlisted names: no gazetteer is complete, so they are left to the context labelers.
    """
    if candidate.kind != "name":
        return None
    words = words_of(candidate.value)
    if len(words) > 4:
        return False
    return (
        True
        if words[0] in lexicon.GIVEN_NAMES or words[-1] in lexicon.SURNAMES
        else None
    )


def impersonal_name(candidate: Candidate) -> bool | None:
    return (
        False
        if candidate.kind == "name"
        and lexicon.NON_PERSON_WORDS & set(words_of(candidate.value))
        else None
    )


def known_prefix(candidate: Candidate) -> bool | None:
    if candidate.kind == "card":
        return candidate.value.startswith(lexicon.CARD_PREFIXES)
    return (
        True
        if candidate.kind == "phone"
        and candidate.value.startswith(lexicon.DIALLING_CODES)
        else None
    )


def known_ending(candidate: Candidate) -> bool | None:
    suffixes = {"email": lexicon.EMAIL_TLDS, "address": lexicon.STREET_TYPES}.get(
        candidate.kind
    )
    if suffixes is None or _FORMAT_PATTERNS["address"].fullmatch(candidate.value):
        return None
    return not suffixes.isdisjoint(words_of(candidate.value)[-1:])


def announced(candidate: Candidate) -> bool | None:
    """Accept candidates closely preceded by a context keyword, and reject birth dates without one."""
    window_size = 2 if candidate.kind == "name" else 4
    if not lexicon.CONTEXT_KEYWORDS[candidate.kind].isdisjoint(
        words_of(candidate.before)[-window_size:]
    ):
        return True
    return False if candidate.kind == "birth_date" else None


def announced_otherwise(candidate: Candidate) -> bool | None:
    return (
        None
        if lexicon.NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(words_of(candidate.before)[-2:])
        else False
    )


def inside_a_token(candidate: Candidate) -> bool | None:
    return (
        False
        if candidate.before[-1:].isalnum() or candidate.after[:1].isalnum()
        else None
    )


REGEX_LABELERS = (
    Labeler(usual_layout),
    Labeler(valid_number, 0.95),
    Labeler(filler, 0.95),
)
GAZETTEER_LABELERS = (
    Labeler(known_name),
    Labeler(impersonal_name, 0.9),
    Labeler(known_prefix, 0.7),
    Labeler(known_ending),
)
CONTEXT_LABELERS = (
    Labeler(announced, 0.9),
    Labeler(announced_otherwise, 0.9),
    Labeler(inside_a_token, 0.99),
)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
