"""Candidate PII span detection, and labeling functions that vote positive (1), negative (-1) or abstain (0)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Words that precede a person's name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Madame Monsieur Sr Sra Señor Señora".split()
GREETINGS = "Dear Hi Hello Contact Call Ask Thanks Regards Hallo Liebe Lieber Bonjour Cher Chère Hola".split()

# Common given names, and words indicating that a capitalised phrase is not a person's name.
GIVEN_NAMES = frozenset(
    """ahmed alejandro alice amina andrea andrew anna antonio barbara bob carlos carmen catherine charles chinedu
    christopher claire daniel david elizabeth emily emma fatima françois george hans helen isabel jacques james jane
    javier jean jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda lisa lucía luis manuel
    margaret maria maría marie mary matthew michael miguel mohammed monika ngozi nicolas olivia patricia paul peter
    pierre priya richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
IMPERSONAL_WORDS = frozenset(
    """airport avenue bank church city college commons company corporation county foundation general hospital inc
    institute island lake library licence license ltd museum national park public river road saint school software
    state street the united university""".split()
)
STREET_WORDS = (
    "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Court Close Way".split()
)
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)

# Issuer prefixes of the major card networks, and well-known API key prefixes.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Reserved IP ranges and role-based email addresses, which are not PII.
IMPERSONAL_PREFIXES = {
    "ip": ("0.", "127.", "255."),
    "email": ("noreply@", "no-reply@", "postmaster@"),
}

# Context words indicating that the following number or code is not PII.
NEGATIVE_CUES = frozenset(
    "build checksum commit doi hash invoice isbn md5 order release sha1 sha256 version".split()
)

_CONTEXT_CHARS = 40
_WORD_PATTERN = regex.compile(r"[\p{L}\p{N}]+")


class Span(NamedTuple):
    """A candidate PII match with its code point offsets ``start`` and ``end``, ``value`` and surrounding context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str
    exact: bool

    def words_before(self) -> list[str]:
        return _WORD_PATTERN.findall(self.before.lower())[-3:]

    def words(self) -> list[str]:
        return _WORD_PATTERN.findall(self.value.lower())

    def is_base(self) -> bool:
        """Return whether the span matched an exact pattern and passes validation, making it a definite match."""
        return self.exact and passes_check(self) > 0


class Pattern(NamedTuple):
    """A PII regex. ``trigger`` is a cheap prefilter with no false negatives, so most texts skip the full scan."""

    kind: str
    trigger: str
    pattern: str
    exact: bool = False


_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_AT, _DOT = r"[\[(]at[\])]", r"[\[(]dot[\])]"
_LETTER_AND_DIGIT_LOOKAHEAD = r"(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])"
_GROUPED_CARD_PATTERN = (
    r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5}"
)
_ISSUED_CARD_PATTERN = (
    rf"\b(?={'|'.join(CARD_PREFIXES)})(?:{_GROUPED_CARD_PATTERN}|[0-9]{{15,16}})\b"
)
_TITLE, _NO_NAME, _STREET = (
    "|".join(words) for words in (TITLES, TITLES + GREETINGS, STREET_WORDS)
)

# Lookbehinds in the exact patterns do not affect the matches. They avoid retrying at every character of a long run.
PATTERNS = (
    Pattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        True,
    ),
    Pattern("ip", r"\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    Pattern("card", r"(?:[0-9][ -]?){12}", r"[0-9](?:[ -]?[0-9]){11,}", True),
    Pattern("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", True),
    # Fallback for when the exact pattern consumes an adjacent number, such as an expiry date, and fails validation.
    Pattern("card", r"(?:[0-9][ -]?){15}", _ISSUED_CARD_PATTERN),
    Pattern(
        "email",
        _AT,
        rf"(?<![\w.+-])[\w.+-]++ ?{_AT} ?[\w-]++(?:(?:\.| ?{_DOT} ?)[\w-]++)+",
    ),
    Pattern(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    ),
    Pattern("phone", r"\b0[0-9]", r"(?<![0-9][ ./-]?)\b0[0-9](?:[ ./-]?[0-9]){7,11}\b"),
    Pattern("national_id", r"-[0-9]{2}-[0-9]{4}", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    Pattern(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    Pattern(
        "secret",
        r"[0-9]|A[KS]IA",
        rf"(?<![\w-])(?:{_LETTER_AND_DIGIT_LOOKAHEAD}|(?=A[KS]IA))[A-Za-z0-9_-]{{20,}}",
    ),
    Pattern(
        "address",
        rf" (?:{_STREET})\b",
        rf"\b[0-9]{{1,5}} (?:{_NAME_PATTERN} ){{1,3}}(?:{_STREET})\b",
    ),
    Pattern(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        rf"\b(?=\p{{Lu}})(?!(?:{_NO_NAME})\b){_NAME_PATTERN}(?: {_NAME_PATTERN})+\b",
    ),
    Pattern(
        "name",
        rf"\b(?:{_TITLE})\.? \p{{Lu}}",
        rf"\b(?:{_TITLE})\.? \K(?!(?:{_TITLE})\b){_NAME_PATTERN}\b(?! {_NAME_PATTERN})",
    ),
)

KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))

# Context words that typically precede each kind of PII.
CUES = {
    "email": "contact correo courriel email mail mailto write",
    "ip": "client host ip login server",
    "card": "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax handy mobile móvil phone tel tél telefon teléfono telephone téléphone",
    "national_id": "security social ssn taxpayer",
    "iban": "account compte cuenta iban konto",
    "secret": "apikey auth bearer credential key passwd password secret token",
    "address": "address deliver lives living moved ship",
    "name": " ".join(["author name named patient signed", *TITLES, *GREETINGS]).lower(),
}

# The typical format of each kind of PII.
FORMAT_PATTERNS = {
    "email": r".*[A-Za-z]{2}",
    "ip": r"(?:(?:0|[1-9][0-9]{0,2})\b\.?){4}",
    "card": _GROUPED_CARD_PATTERN,
    "phone": r"\+.*|\([0-9]{3}\).*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "secret": r"A[KS]IA[A-Z0-9]{16}|gh[po]_\w{36}|AIza[\w-]{35}",
    "address": r".*",
}


def find_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield ``(text index, span)`` for the leftmost non-overlapping matches of each pattern."""
    for kind, trigger, pattern, exact in PATTERNS:
        for row in np.flatnonzero(pc.match_substring_regex(texts, trigger)).tolist():
            text = texts[row].as_py()
            for match in regex.finditer(pattern, text):
                start, end = match.span()
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                yield row, Span(kind, start, end, match[0], before, after, exact)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


def _is_iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97 == 1


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: True,
    "ip": lambda value: all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
    ),
    "card": _is_card_number,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    "iban": _is_iban,
}


def passes_check(span: Span) -> int:
    """Validate the checksum or range, if any. Abstain on national phone numbers, where any nine digits would pass."""
    if span.kind not in _VALIDATORS or (span.kind == "phone" and not span.exact):
        return 0
    return 1 if _VALIDATORS[span.kind](span.value) else -1


def has_usual_layout(span: Span) -> int:
    """Vote for spans in a typical format. Abstain if validation failed, since serial numbers and versions look similar."""
    if span.kind not in FORMAT_PATTERNS or passes_check(span) < 0:
        return 0
    return int(regex.fullmatch(FORMAT_PATTERNS[span.kind], span.value) is not None)


def is_repetitive(span: Span) -> int:
    words = span.words()
    return -(len(set("".join(words))) <= 2 or (len(words) > 1 and len(set(words)) == 1))


def is_in_gazetteer(span: Span) -> int:
    match span.kind:
        case "name":
            return int(span.words()[0] in GIVEN_NAMES)
        case "email":
            return int(not MAIL_PROVIDERS.isdisjoint(span.words()[1:]))
        case "card":
            return int(
                span.value.startswith(CARD_PREFIXES)
                and len(_extract_digits(span.value)) in (15, 16)
            )
        case "secret":
            return int(span.value.startswith(KEY_PREFIXES))
    return 0


def is_known_impersonal(span: Span) -> int:
    if span.kind == "name":
        return -(len(span.words()) > 4 or not IMPERSONAL_WORDS.isdisjoint(span.words()))
    return -span.value.lower().startswith(IMPERSONAL_PREFIXES.get(span.kind, ()))


def follows_cue(span: Span) -> int:
    return int(not set(CUES[span.kind].split()).isdisjoint(span.words_before()))


def follows_counter_cue(span: Span) -> int:
    return -(
        span.kind not in ("name", "address")
        and not NEGATIVE_CUES.isdisjoint(span.words_before()[-2:])
    )


def is_inside_longer_token(span: Span) -> int:
    return -any(
        char.isalnum() or char in "/_" for char in span.before[-1:] + span.after[:1]
    )


# The first three labelers use the span's format, the next two use word lists, and the last three use its context.
LABELERS = (
    passes_check,
    has_usual_layout,
    is_repetitive,
    is_in_gazetteer,
    is_known_impersonal,
    follows_cue,
    follows_counter_cue,
    is_inside_longer_token,
)
