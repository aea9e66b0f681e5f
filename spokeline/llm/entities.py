"""The kinds of personal data: how each is recognised, and how a stand-in for it is made.

All of it is column expressions. A mention is what a text says, its identity is what all spellings
of one entity have in common, and a surrogate is a made-up identity of the same shape.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from spokeline.llm.corpus import let

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah "
        "Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Monika Olivia Petra Sarah "
        "Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antoine Antonio Carlos Charles Daniel David Diego François George Hans James "
        "Javier John José Juan Klaus Lukas Mark Michael Paul Peter Pierre Richard Robert Stefan "
        "Thomas William"
    ).split(),
    ("Cyrillic", "female"): (
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна"
    ).split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей"
    ).split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Honorifics that precede a name.
_TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
# Family name suffixes that indicate gender and are therefore preserved.
_GENDERED_ENDING = (
    "(?<=..)(?:[oe]va?|ová|sk[ia]|[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|dóttir|sson)$"
)


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# A character's replacement is drawn from the first alphabet whose pattern it matches.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouyà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζκλμνπρτφ",
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsHebrew}": _char_range("א", "י"),
    r"\p{IsHan}": _char_range("一", "丿"),
    r"\p{L}": "bcdfghklmnprstvz",
}

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_PATTERN = r"(?:Ma?c|O['’])?\p{Lu}\p{Ll}++"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = rf"(?:{'|'.join(_TITLES)})\.? "
# A name must follow a title or start with a known given name. Group 1 is the name without titles.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}[\p{{Ll}}.]++ \p{{Lu}})(?:(?:{_TITLE_PATTERN}){{1,3}}+|(?=(?:{_GIVEN_NAME_PATTERN}) {NAME_PATTERN}))"
    rf"((?:(?:{_GIVEN_NAME_PATTERN}) ){{0,3}}{NAME_PATTERN}(?:-{NAME_PATTERN})?){WORD_END}"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE_PATTERN = r"^(?:\+\d{1,3}(?=\D)|\+\d)?"
# After this many collisions, treat the format's value space as exhausted and lengthen surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type.

    ``invent`` generates a surrogate from an identity, a seed and a number of extra characters.
    """

    pattern: str
    identify: Callable[[Column], Column]
    invent: Callable[[Column, Column, Column], Column]
    spell: Callable[[Column, Column], Column]

    def candidate(self, identity: Column, seed: Column, attempt: int) -> Column:
        return self.invent(
            identity, seed, lit(attempt // _MAX_FORMAT_PRESERVING_ATTEMPTS)
        )


def _scramble(text: Column, seed: Column) -> Column:
    """Replace vowels, consonants and digits, preserving character class, script and punctuation."""

    def replace_char(char: Column, position: Column) -> Column:
        cases = (
            when(char.rlike(pattern), alphabet)
            for pattern, alphabet in _ALPHABETS.items()
        )
        return let(
            coalesce(*cases, char),
            lambda alphabet: alphabet.substr(
                _hash_to_index(seed, position, length(alphabet)) + 1, lit(1)
            ),
        )

    return array_join(transform(_split_characters(text), replace_char), "")


def _hash_to_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _normalise_number(mention: Column) -> Column:
    """Strip separators and any country code from a number."""
    return regexp_replace(regexp_replace(mention, _COUNTRY_CODE_PATTERN, ""), r"\D", "")


def _generate_digits(digits: Column, seed: Column, extra: Column) -> Column:
    return _scramble(concat(digits, repeat(lit("0"), extra)), seed)


def _generate_card_number(digits: Column, seed: Column, extra: Column) -> Column:
    """Generate a card number with the original first (network) digit and a Luhn check digit."""

    def compute_luhn_value(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (2 - position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def append_check_digit(payload: Column) -> Column:
        values = transform(reverse(_split_characters(payload)), compute_luhn_value)
        total = aggregate(values, lit(0), lambda acc, value: acc + value)
        return concat(payload, pmod(-total, 10).cast("string"))

    account_digits = _generate_digits(substr(digits, lit(3)), seed, extra)
    return let(concat(left(digits, lit(1)), account_digits), append_check_digit)


def _format_number(mention: Column, surrogate: Column) -> Column:
    separators = split(regexp_replace(mention, _COUNTRY_CODE_PATTERN, ""), r"\d")
    parts = zip_with(
        separators,
        _split_characters(surrogate),
        lambda sep, digit: concat_ws("", sep, digit),
    )
    return concat(
        regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0), array_join(parts, "")
    )


def _generate_ip_address(address: Column, seed: Column, extra: Column) -> Column:
    """Generate an IP address, preserving octet widths where possible.

    Falls back to the IPv6 documentation range as a last resort.
    """

    def generate_octet(original: Column, position: Column) -> Column:
        width = when(extra == 0, length(original)).otherwise(0)
        return lit([0, 0, 10, 100])[width] + _hash_to_index(
            seed, position, lit([256, 10, 90, 156])[width]
        )

    ipv6_groups = (substring(seed, start, 4) for start in range(1, 24, 4))
    octets = transform(split(address, r"\."), generate_octet).cast("array<string>")
    return when(extra < 2, array_join(octets, ".")).otherwise(
        concat_ws(":", lit("2001:db8"), *ipv6_groups)
    )


def _generate_email(address: Column, seed: Column, extra: Column) -> Column:
    tld_pattern = r"\.[^.]+$"
    prefix = concat(repeat(lit("x"), extra), regexp_replace(address, tld_pattern, ""))
    return concat(_scramble(prefix, seed), regexp_extract(address, tld_pattern, 0))


def _format_email(mention: Column, surrogate: Column) -> Column:
    return when(mention == upper(mention), upper(surrogate)).otherwise(surrogate)


def _family_stem(name: Column) -> Column:
    return regexp_replace(lower(name), _GENDERED_ENDING, "")


def _generate_stem(stem: Column, seed: Column, extra: Column) -> Column:
    """Generate a surrogate family name stem.

    Returns null if the result ends in a gendered suffix, since it could collide with another name.
    """
    scrambled = _scramble(concat(stem, repeat(right(stem, lit(2)), extra)), seed)
    return let(
        scrambled, lambda candidate: when(~candidate.rlike(_GENDERED_ENDING), candidate)
    )


def _format_family_name(mention: Column, stem: Column) -> Column:
    return concat(initcap(stem), regexp_extract(mention, _GENDERED_ENDING, 0))


# When patterns overlap, the earlier entry takes precedence.
FORMATTED_KINDS = {
    "email": EntityKind(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,16}",
        lower,
        _generate_email,
        _format_email,
    ),
    "ip": EntityKind(
        rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.?\d)",
        lambda mention: mention,
        _generate_ip_address,
        lambda mention, surrogate: surrogate,
    ),
    "card": EntityKind(
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        _normalise_number,
        _generate_card_number,
        _format_number,
    ),
    "ssn": EntityKind(
        r"\d{3}-\d{2}-\d{4}", _normalise_number, _generate_digits, _format_number
    ),
    "phone": EntityKind(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
        _normalise_number,
        _generate_digits,
        _format_number,
    ),
}
KINDS = FORMATTED_KINDS | {
    "family_name": EntityKind(
        NAME_PATTERN, _family_stem, _generate_stem, _format_family_name
    )
}
