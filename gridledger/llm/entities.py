"""PII entity types: detection, normalisation, surrogate generation and formatting.

A *mention* is a span of text. Its *value* is the normalised form shared by all spellings of the
same entity, such as the digits of a phone number. A surrogate is generated for the value and then
formatted to match each mention.
"""

from __future__ import annotations

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterator
from functools import cache
from random import Random
from typing import NamedTuple

from gridledger.llm.personal_names import (
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    CONSONANTS_AND_VOWELS,
    TITLES,
)

# After this many collisions, assume the format's values are exhausted and lengthen the surrogate.
ATTEMPTS_PER_LENGTH = 6

NAME_GROUPS = {
    name.lower(): (gender, group.lower().split())
    for gender, groups in GIVEN_NAMES.items()
    for group in groups
    for name in group.split()
}
TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}

_GIVEN_NAME_PATTERN = "|".join(name.capitalize() for name in NAME_GROUPS)
_TITLE_PATTERN = "|".join(TITLE_GENDERS)
_CAPITALISED_WORD_PATTERN = r"(?:O'|Ma?c)?[A-ZÀ-ÖØ-ÞČŁŠŽΆ-ΩЁА-Я][a-zß-öø-žά-ώа-яё]+"
_NAME_PATTERN = rf"{_CAPITALISED_WORD_PATTERN}(?:-{_CAPITALISED_WORD_PATTERN})?\b"
_TOKEN_PREFIX = "AIza|gh[opsu]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abp]-"
_KEY_PREFIX = f"AKIA|ASIA|eyJ|{_TOKEN_PREFIX}"
_SECRET_LABEL = (
    "(?i:password|passwd|passphrase|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Each group is named after the entity type it matches. Earlier patterns take precedence.
ENTITY_PATTERNS = (
    r"(?P<email>\w[\w.+%-]{0,63}@[\w-]{1,63}(?:\.[\w-]{1,63})+)",
    rf"(?P<access_key>A[KS]IA[A-Z0-9]{{16}}\b|(?:{_TOKEN_PREFIX})[A-Za-z0-9_-]{{20,}}"
    r"|eyJ[A-Za-z0-9_-]{8,1024}+(?:\.[A-Za-z0-9_-]{8,}+){2})",
    # After a colon, a secret must be quoted or contain a digit, to avoid matching prose.
    rf"""{_SECRET_LABEL}["']?(?: ?= ?["']?|: ?["']|: ?(?=\S{{0,64}}[0-9]))"""
    r"""(?P<secret>(?=\S{0,8}[^\W_])[^\s"']{3,}[^\s"'.,;)])""",
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b)",
    # A mistyped card number is still sensitive, so the check digit is not validated.
    r"(?P<card>(?:[0-9]{16}|(?:2[2-7]|[3-6][0-9])[0-9]{2}(?:[ -][0-9]{4}){3}"
    r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b)",
    r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4}\b)",
    r"(?P<phone>(?:\+?1[ .-]?)?(?:\([0-9]{3}\)\s?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}\b"
    r"|\+1(?:[ .-]?[0-9]){10}\b|\+[2-9](?:[ ()-]{0,2}[0-9]){7,13}\b)",
    rf"(?P<ipv4>(?<![0-9]\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.?[0-9]))",
    r"(?P<ipv6>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b)",
    rf"(?P<person>(?:(?P<title>{_TITLE_PATTERN})\.? (?:(?P<first>{_NAME_PATTERN}) (?={_NAME_PATTERN}))?"
    rf"|(?P<given>{_GIVEN_NAME_PATTERN}) (?:(?P<middle>{_GIVEN_NAME_PATTERN}) |[A-Z]\. )?)(?P<family>{_NAME_PATTERN}))",
)
ENTITY_RE = re.compile(rf"(?<![^\W_])(?:{'|'.join(ENTITY_PATTERNS)})")
NAME_WORD_RE = re.compile(rf"\b{_NAME_PATTERN}")

# Every entity match contains one of these, and Arrow finds them far faster than the full patterns.
PREFILTER_PATTERN = rf"[0-9]|@|[A-Fa-f]:[A-Fa-f:]|{_KEY_PREFIX}|{_SECRET_LABEL}|(?:{_TITLE_PATTERN})\.? |(?:{_GIVEN_NAME_PATTERN}) "

# Entity types that normalise to their letters and digits, ignoring separators.
KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")


class Mention(NamedTuple):
    """A text span that refers to an entity. ``gender`` is known only for some given names."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = "unknown"


def _iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalise_entity(kind: str, raw_text: str) -> str | None:
    """Return the normalised value of an entity, or None if it fails validation."""
    if kind in KINDS_WITH_SEPARATORS:
        value = "".join(filter(str.isalnum, raw_text))
        if kind == "phone":
            return value if raw_text[0] == "+" else "1" + value[-10:]
        return None if kind == "iban" and _iban_remainder(value) != 1 else value
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_text).compressed
        except ValueError:
            return None
    return raw_text.lower() if kind == "email" else raw_text


def _extract_name_parts(match: re.Match) -> Iterator[Mention]:
    for group in ("first", "given", "middle"):
        if name := (match[group] or "").lower():
            gender = (
                NAME_GROUPS[name][0]
                if name in NAME_GROUPS
                else TITLE_GENDERS[match["title"]]
            )
            yield Mention(*match.span(group), "given_name", name, gender)
    yield Mention(*match.span("family"), "family_name", match["family"].lower())


def find_mentions(text: str) -> list[Mention]:
    """Return a text's mentions in order, including standalone parts of a detected person's name."""
    mentions, names, pos = [], {}, 0
    while match := ENTITY_RE.search(text, pos):
        kind, pos = match.lastgroup, match.end()
        if kind == "person":
            for part in _extract_name_parts(match):
                names.setdefault(part.value, part)
                mentions.append(part)
        elif value := _normalise_entity(kind, match[kind]):
            mentions.append(Mention(*match.span(kind), kind, value))
        else:
            # A false positive may still contain an entity of another type.
            pos = match.start() + 1
    if names:
        boundaries = [
            0,
            *(offset for mention in mentions for offset in mention[:2]),
            len(text),
        ]
        for start, end in zip(boundaries[0::2], boundaries[1::2], strict=True):
            for word in NAME_WORD_RE.finditer(text, start, end):
                if name_mention := names.get(word[0].lower()):
                    mentions.append(
                        name_mention._replace(start=word.start(), end=word.end())
                    )
    return sorted(mentions)


@cache
def _replacement_alphabet(char: str) -> str:
    """Return replacement characters with the same script, case and category as ``char``."""
    if not char.isalnum():
        return char
    script = unicodedata.name(char, "").partition(" ")[0]
    if script in CONSONANTS_AND_VOWELS:
        consonants, vowels = CONSONANTS_AND_VOWELS[script]
        letters = (
            vowels
            if unicodedata.normalize("NFD", char.lower())[0] in vowels
            else consonants
        )
        return letters.upper() if char.isupper() else letters
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        c for c in block if unicodedata.category(c) == unicodedata.category(char)
    )


def _randomise_chars(text: str, rng: Random) -> str:
    return "".join(rng.choice(_replacement_alphabet(char)) for char in text)


def _luhn_check_digit(digits: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(term // 10 + term % 10 for term in weighted) % 10)


def _preserved_affix_lengths(kind: str, value: str) -> tuple[int, int]:
    """Return the lengths of the prefix and suffix to preserve, as they are non-identifying."""
    if kind == "email":
        return 0, len(value) - value.rindex(".")
    if kind == "access_key":
        return re.match(_KEY_PREFIX, value).end(), 0
    if kind == "phone":
        return 1 if value[0] in "17" else 2, 0
    if kind.endswith("_name"):
        suffix_lengths = (
            len(suffix) for suffix in GENDERED_ENDINGS if value[2:].endswith(suffix)
        )
        return 0, next(suffix_lengths, 0)
    return {"card": 1, "iban": 4}.get(kind, 0), 0


def _random_octet(n_digits: int, rng: Random) -> str:
    return str(rng.randrange(10 ** (n_digits - 1), min(10**n_digits, 255)))


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str, attempt: int
) -> str:
    """Generate a value of the same type, script and format, reproducible only with ``key``."""
    if kind == "given_name" and value in NAME_GROUPS and attempt == 0:
        # Map each name to its predecessor in a keyed cyclic order of its group, so none collide.
        shuffled = sorted(
            NAME_GROUPS[value][1],
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        return shuffled[shuffled.index(value) - 1]

    rng = Random(hmac.digest(key, f"{kind} {attempt} {value}".encode(), "sha256"))
    extra_len = attempt // ATTEMPTS_PER_LENGTH
    if kind == "ipv4":
        return ".".join(
            _random_octet(min(len(octet) + extra_len, 3), rng)
            for octet in value.split(".")
        )
    if kind == "ipv6":
        return re.sub("[^:]", lambda _: rng.choice("123456789abcdef"), value)
    if kind == "secret" and not value.strip(string.hexdigits) and not value.isdigit():
        surrogate = "".join(rng.choices("0123456789abcdef", k=len(value) + extra_len))
        return surrogate.upper() if value.isupper() else surrogate

    prefix_len, suffix_len = _preserved_affix_lengths(kind, value)
    body = value[prefix_len : len(value) - suffix_len]
    body += next(filter(str.isalnum, reversed(body)), "0") * extra_len
    surrogate = (
        value[:prefix_len]
        + _randomise_chars(body, rng)
        + value[len(value) - suffix_len :]
    )
    if kind == "card":
        return surrogate[:-1] + _luhn_check_digit(surrogate[:-1])
    if kind == "iban":
        return f"{surrogate[:2]}{98 - _iban_remainder(f'{surrogate[:2]}00{surrogate[4:]}'):02d}{surrogate[4:]}"
    if kind == "phone" and surrogate[0] == "1":
        area, exchange = rng.choices("23456789", k=2)
        return f"1{area}{surrogate[2:4]}{exchange}{surrogate[5:]}"
    if (
        kind == "given_name"
        and not suffix_len
        and surrogate[-1] in string.ascii_lowercase
    ):
        return surrogate[:-1] + {"female": "a", "male": "o"}.get(gender, surrogate[-1])
    return surrogate


def format_surrogate(raw_text: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the spacing, punctuation and case of the original mention."""
    if kind in KINDS_WITH_SEPARATORS:
        implicit_prefix_len = len(_normalise_entity(kind, raw_text)) - sum(
            map(str.isalnum, raw_text)
        )
        chars = iter(surrogate[implicit_prefix_len:])
        return "".join(
            [next(chars) if char.isalnum() else char for char in raw_text] + list(chars)
        )
    if kind in ("access_key", "secret"):
        return surrogate
    template = raw_text.ljust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new for new, old in zip(surrogate, template)
    )
