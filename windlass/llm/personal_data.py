"""Detect personal data (PII) in text and normalize each mention to a canonical entity value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.llm.frames import text_digest, sanitize_text
from windlass.llm.given_names import (
    CUES_AFTER,
    CUES_BEFORE,
    FAMILY_NAMES,
    GIVEN_NAMES,
    NAME_STOP_WORDS,
    TITLES,
)


def _regex_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


# Scripts that put no spaces around numbers or addresses. _LETTER covers all other scripts.
_UNSPACED_SCRIPTS = r"[฀-๿ぁ-ヺー㐀-鿿가-힣]"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS[1:]}]"
_OPENS = rf"(?<![{_LETTER}\p{{N}}])"
_CLOSES = rf"(?![{_LETTER}\p{{N}}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|0?\d?\d)"
_GROUP = r"\p{XDigit}{1,4}+"
# Order matters: the first pattern that matches at a position takes precedence.
PII_PATTERNS = {
    "email": (
        rf"(?:[{_LETTER}\d][{_LETTER}\d._%+-]{{0,63}}+|{_UNSPACED_SCRIPTS}{{1,16}}+)"
        rf"@(?:[\p{{L}}\p{{M}}\d-]{{1,63}}+\.){{1,8}}(?:{_LETTER}{{2,24}}|{_UNSPACED_SCRIPTS}{{2,3}})"
    ),
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": (
        rf"(?<!:)[23fF]\p{{XDigit}}{{3}}(?:(?::{_GROUP}){{7}}"
        rf"|(?::{_GROUP}){{0,5}}:(?::{_GROUP}){{1,6}})(?!:\p{{XDigit}})"
    ),
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]*\d)[A-Z\d]{1,4}){2,7})",
    "card": r"[2-6]\d{12,18}|[2-6]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\.\d)"
    ),
}
COUNTRY_CODE = r"^(?:\+[17]|\+\d{2,3}(?=[ .(-])|\+\d\d|1(?=[ .(-]))"

_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_NAME_PART = r"\p{Lu}\p{Ll}{1,30}+"
_NAME_WORD = rf"(?:O['’]|Ma?c)?{_NAME_PART}(?:-{_NAME_PART})?"
_DEGREE = r"\.? (?:(?:Dr|Prof)\.? )?"
# Match two capitalized words as a name if they follow a title, include a known name, or are
# adjacent to a context cue.
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}[\p{{L}}'’.-]{{1,64}}+ \p{{Lu}}){_OPENS}"
    rf"(?:{_regex_alternation(_ALL_TITLES)}{_DEGREE}{_NAME_WORD}"
    rf"|(?<given>{'|'.join(_ALL_GIVEN_NAMES)})(?= )(?! \k<given>{_CLOSES}) {_NAME_WORD}"
    rf"|(?!{_regex_alternation(NAME_STOP_WORDS)} )(?!\S+ {_regex_alternation([*_ALL_TITLES, *NAME_STOP_WORDS])}{_CLOSES})"
    rf"(?:(?<=\b(?i:{'|'.join(CUES_BEFORE)}) ){_NAME_WORD} {_NAME_WORD}"
    rf"|{_NAME_WORD} (?:{_regex_alternation(FAMILY_NAMES)}|{_NAME_WORD}(?= {_regex_alternation(CUES_AFTER)}\b))))"
    rf"(?: {_NAME_WORD})?{_CLOSES}"
)


def find_mentions(documents: DataFrame) -> DataFrame:
    """Extract each row's PII ``mentions`` in order, with the ``aliases`` used in matching.

    Aliases are variants of entities detected in the same text: the individual words of each name,
    their uppercase forms, and digits-only phone numbers. ``titled`` holds the given names whose
    gender can be inferred from a title.
    """
    text, persons = F.col("text"), F.col("persons")
    name_parts = F.regexp_extract_all(persons, F.lit(rf"{_NAME_PART}{_CLOSES}"), 0)
    names = F.array_except(name_parts, F.lit(_ALL_TITLES))
    has_digits = text.rlike(r"\d\d")
    phones = F.regexp_extract_all(
        text, F.lit(rf"(?=[\d+(]){_OPENS}(?:{PII_PATTERNS['phone']})"), 0
    )
    phone_digits = F.when(has_digits, F.transform(phones, _normalize_digits)).otherwise(
        F.array()
    )
    aliases = F.array_distinct(
        F.concat(names, F.transform(names, lambda n: F.upper(n)), phone_digits)
    )

    def extract_titled_names(gender: str) -> Column:
        title = f"{_OPENS}{_regex_alternation(TITLES[gender])}{_DEGREE}"
        pattern = rf"{title}(?=\p{{IsLatin}})({_NAME_PART}) \p{{Lu}}"
        return F.transform(
            F.regexp_extract_all(persons, F.lit(pattern), 1),
            lambda name: F.struct(
                F.lower(name).alias("value"), F.lit(gender).alias("gender")
            ),
        )

    may_contain_pii = (F.col("aliases") != "") | text.rlike("[0-9@]")
    mentions = F.regexp_extract_all(text, mention_pattern(F.col("aliases")), 0)
    return (
        documents.select(
            "doc_id", text_digest().alias("digest"), sanitize_text().alias("text")
        )
        .withColumn(
            "persons",
            F.array_join(F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 0), ";"),
        )
        .withColumn("aliases", F.array_join(aliases, "|"))
        .select(
            *["doc_id", "digest", "aliases"],
            F.concat(
                extract_titled_names("female"), extract_titled_names("male")
            ).alias("titled"),
            F.when(may_contain_pii, mentions).alias("mentions"),
        )
    )


def mention_pattern(aliases: Column) -> Column:
    base_pattern = f"{_OPENS}{_regex_alternation(PII_PATTERNS.values())}{_CLOSES}"
    prefix = rf"{base_pattern}|(?:{_OPENS}|(?<=M[cC]|Mac|MAC|{_OPENS}1))(?:"
    pattern_with_aliases = F.concat(F.lit(prefix), aliases, F.lit(f"){_CLOSES}"))
    return F.when(aliases != "", pattern_with_aliases).otherwise(base_pattern)


def with_entities(mentions: DataFrame) -> DataFrame:
    """Add the entity ``kind`` and canonical ``value`` of each ``mention``."""
    mention, kind = F.col("mention"), F.col("kind")
    pattern_kinds = [
        F.when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in PII_PATTERNS.items()
    ]
    alias_kind = F.when(mention.rlike(r"^\d+$"), "phone").otherwise("name")
    # Uppercasing is lossy for letters such as ß, so look up the name's original spelling.
    spellings = F.filter(
        F.split("aliases", r"\|"), lambda alias: F.upper(alias) == mention
    )
    original_spelling = F.when(mention == F.upper(mention), F.get(spellings, 0))
    value = (
        F.when(kind == "name", F.lower(F.coalesce(original_spelling, mention)))
        .when(kind.isin("email", "iban"), F.lower(F.replace(mention, F.lit(" "))))
        .when(kind == "ip", F.regexp_replace(mention, r"\b0+(?=\d)", ""))
        .when(kind == "ipv6", _expand_ipv6(F.lower(mention)))
        .otherwise(_normalize_digits(mention))
    )
    return mentions.withColumn(
        "kind", F.coalesce(*pattern_kinds, alias_kind)
    ).withColumn("value", value)


def is_personal() -> Column:
    """Return a predicate that rejects card numbers and IBANs with an invalid checksum.

    Most numbers in these formats are actually order or tracking numbers.
    """
    kind, value = F.col("kind"), F.col("value")
    check_digit = luhn_digit(F.left(value, F.length(value) - 1)).cast("string")
    return (
        F.when(kind == "card", value.endswith(check_digit))
        .when(kind == "iban", value == with_iban_check(value))
        .otherwise(True)
    )


def luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.pmod(
        -F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x), F.lit(10)
    )


def with_iban_check(iban: Column) -> Column:
    """Return the IBAN with recomputed ISO 13616 check digits after the country code."""

    def update_mod97(acc: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(number < 10, 10).otherwise(100) + number) % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _normalize_digits(number: Column) -> Column:
    return F.regexp_replace(number, rf"{COUNTRY_CODE}|\D", "")


def _expand_ipv6(address: Column) -> Column:
    """Expand ``::`` in an IPv6 address and strip leading zeros from each group."""
    zeros = F.repeat(F.lit(":0"), 8 - F.regexp_count(address, F.lit(":")))
    expanded = F.replace(address, F.lit("::"), F.concat(zeros, F.lit(":")))
    return F.regexp_replace(expanded, r"\b0+(?=\w)", "")
