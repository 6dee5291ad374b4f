"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hmac
import ipaddress
import re
import unicodedata

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.builders import collect_row_counts, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from windlass.llm import plans
from windlass.llm.given_names import GIVEN_NAMES, FALLBACK_NAMES
from windlass.llm.surrogates import _hmac, replace_personal_data

TEXTS = {
    "email": "Write to Kim.Lo42@mail.example.com, or KIM.LO42@MAIL.EXAMPLE.COM.",
    "phone": "+1 (988) 555-2485 10.0.0.7 is 988.555.2485, not +49 30 9018-2000.",
    "order": "Order 4111111111111112 was paid with 4111111111111111.",
    "card": "Pay with 4111 1111 1111 1111 or 4111111111111111; id 078-05-1120.",
    "people": "Maria Kellerman met Mr. Peter McDougal. Kellerman thanked Peter, and Maria left.",
    "elsewhere": "Dr. Kellerman lives here.",
    "cyrillic": "Ольга Петрова и Иван Петров.",
    "greek": "Ο Νικόλαος Παπαδάκης ήρθε.",
    "scripts": "张伟@例子.中国 محمد@example.com राहुल@example.in 김민수@example.kr Արամ@example.am",
    "capitals": "Maria Kellerman wrote. MARIA KELLERMAN signed. Herr Weiß ist WEISS.",
    "digits": "Call +1 555-123-4567, or dial 5551234567 or 15551234567.",
    "unspaced": "电话555-123-4567谢谢，邮箱kim.lo42@mail.example.com谢谢",
    "untitled": "Kevin Brown met Wei Zhang and Chloe Martin. Zork Blenn replied.",
    "titled": "Mrs. Chloe Martin and Mr. Tavish Blenn",
    "accounts": "DE89 3704 0044 0532 0130 00 is DE89370400440532013000 not DE00370400440532013000",
    "ipv6": "2001:db8::8a2e:370:7334 is 2001:0DB8:0:0:0:8A2E:0370:7334 at 12:30:45",
    "clean": "Version 1.2.3.4.5 of May 2024 costs 1234567 at 12:30, says Apache License Paul.",
}


def replaced(spark, texts, key: str = "key") -> list[str]:
    result = replace_personal_data(documents(spark, enumerate(texts)), key)
    return [text for _, text in collect_rows(result, "doc_id", "text")]


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    return dict(zip(TEXTS, replaced(spark, TEXTS.values())))


def format_mask(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def passes_luhn_check(card: str) -> bool:
    doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(card))]
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def test_email_preserves_format_and_is_consistent_across_case(new):
    first, second = re.fullmatch(r"Write to (\S+), or (\S+)\.", new["email"]).groups()
    assert format_mask(first) == "aaa.aa99@aaaa.aaaaaaa.aaa" and first.endswith(".com")
    assert second == first.upper() and "kim" not in first


def test_phone_number_preserves_country_code_and_format(new):
    pattern = r"\+1 \((\d{3})\) (\d{3})-(\d{4}) (\S+) is \1\.\2\.\3, not \+49 \d\d (\d{4}-\d{4})\."
    *digits, address, german_number = re.fullmatch(pattern, new["phone"]).groups()
    assert "".join(digits) != "9885552485" and german_number != "9018-2000"
    assert str(ipaddress.IPv4Address(address)) == address != "10.0.0.7"


def test_card_number_preserves_network_and_passes_luhn_check(new):
    pattern = r"Pay with ((?:\d{4} ?){4}) or (4\d{15}); id (\d{3}-\d\d-\d{4})\."
    spaced, card, ssn = re.fullmatch(pattern, new["card"]).groups()
    assert (
        spaced.replace(" ", "") == card != "4111111111111111" and ssn != "078-05-1120"
    )
    assert passes_luhn_check(card)


def test_names_preserve_gender_and_coreference(new):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) Mc(\w+)\. \2 thanked \3, and \1 left\."
    female_name, surname, male_name, surname_stem = re.fullmatch(
        pattern, new["people"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert not {female_name, surname, male_name, surname_stem} & {
        "Maria",
        "Kellerman",
        "Peter",
        "Dougal",
    }
    assert (
        new["elsewhere"] == f"Dr. {surname} lives here."
        and format_mask(surname) == "Aaaaaaaaa"
    )


def test_names_preserve_script_and_gendered_suffixes(new):
    pattern = r"(\w+) [А-Я][а-я]{3}ова и (\w+) [А-Я][а-я]{3}ов\."
    female_name, male_name = re.fullmatch(pattern, new["cyrillic"]).groups()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    (greek_name,) = re.fullmatch(
        r"Ο (\w+) [Α-Ω][α-ω]{6}ης ήρθε\.", new["greek"]
    ).groups()
    assert greek_name in GIVEN_NAMES["greek", "male"] and "Петр" not in new["cyrillic"]


def test_non_latin_email_characters_are_replaced_within_their_script(new):
    for original, surrogate in zip(
        TEXTS["scripts"].lower().split(), new["scripts"].split(), strict=True
    ):
        for before, after in zip(
            original.split("@")[0], surrogate.split("@")[0], strict=True
        ):
            scripts = {unicodedata.name(char).split()[0] for char in (before, after)}
            assert before != after and len(scripts) == 1
    assert "例子" not in new["scripts"]


def test_uppercase_names_and_unformatted_phones_reuse_surrogates(new):
    pattern = r"(.+) wrote\. (.+) signed\. Herr (.+) ist (.+)\."
    name, upper_name, surname, upper_surname = re.fullmatch(
        pattern, new["capitals"]
    ).groups()
    assert (
        upper_name == name.upper() != "MARIA KELLERMAN"
        and upper_surname == surname.upper()
    )
    pattern = r"Call \+1 (\d+)-(\d+)-(\d+), or dial \1\2\3 or 1\1\2\3\."
    assert "".join(re.fullmatch(pattern, new["digits"]).groups()) != "5551234567"


def test_replaces_pii_in_text_without_spaces(new):
    phone = new["digits"][8:20]
    address = new["email"].split()[2][:-1]
    assert new["unspaced"] == f"电话{phone}谢谢，邮箱{address}谢谢"


def test_detects_names_by_surname_or_context_and_infers_gender_from_titles(new):
    unchanged_words = set(new["untitled"].split()) & set(TEXTS["untitled"].split())
    assert unchanged_words == {"met", "and", "replied."}
    _, female_name, surname, _, _, male_name, _ = new["titled"].split()
    assert (
        female_name in FALLBACK_NAMES["female"] and male_name in FALLBACK_NAMES["male"]
    )
    assert f"{female_name} {surname}." in new["untitled"]


def test_iban_and_ipv6_surrogates_are_valid_and_consistent_across_formats(new):
    pattern = r"(DE.{25}) is (\w+) not DE00370400440532013000"
    spaced, iban = re.fullmatch(pattern, new["accounts"]).groups()
    assert spaced.replace(" ", "") == iban != "DE89370400440532013000"
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    first, second = re.fullmatch(r"(\S+) is (\S+) at 12:30:45", new["ipv6"]).groups()
    assert (
        ipaddress.IPv6Address(first) == ipaddress.IPv6Address(second)
        and "8a2e" not in first
    )


def test_surrogates_match_python_reference(new):
    def make_surrogate(kind: str, prefix: str, body: str, suffix: str = "") -> str:
        seed = hmac.new(
            b"key", f"{kind}|{prefix}{body}{suffix}|0".encode(), "sha256"
        ).hexdigest()
        seed = xxhash.xxh64_intdigest(seed.encode(), 42)
        chars = []
        for i, char in enumerate(body):
            alphabet = (
                "aeiou"
                if char in "aeiouy"
                else "bcdfghklmnprstvz" if char.isalpha() else char
            )
            alphabet = "0123456789" if char.isdigit() else alphabet
            hash_value = int.from_bytes(
                xxhash.xxh64_digest(i.to_bytes(4, "little"), seed), signed=True
            )
            chars.append(alphabet[hash_value % len(alphabet)])
        return prefix + "".join(chars) + suffix

    assert (
        new["email"].split()[2]
        == make_surrogate("email", "", "kim.lo42@mail.example", ".com") + ","
    )
    assert new["digits"].split()[5] == make_surrogate("phone", "5", "551234567")
    assert (
        new["elsewhere"].split()[1] == make_surrogate("name", "", "kellerman").title()
    )
    assert new["order"].split()[-1][:15] == make_surrogate("card", "4", "1" * 15)[:15]


def test_values_that_only_resemble_pii_are_unchanged(new):
    assert new["clean"] == TEXTS["clean"]
    assert (
        new["order"].startswith("Order 4111111111111112 was")
        and new["order"] != TEXTS["order"]
    )


def test_surrogates_are_deterministic_per_key(spark, new):
    assert replaced(spark, [TEXTS["card"]]) == [new["card"]]
    assert replaced(spark, [TEXTS["card"]], "another key") != [new["card"]]


@pytest.mark.parametrize("key", [b"short", b"long" * 40])
def test_hmac_matches_standard_library(spark, key):
    (digest,) = spark.range(1).select(_hmac(key, F.lit("mañana"))).first()
    assert digest == hmac.new(key, "mañana".encode(), "sha256").hexdigest()


@pytest.mark.usefixtures("no_broadcasts")
def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    """The input uses 90 of this format's 100 addresses, so most surrogates must be longer."""
    originals = [f"{n // 10}@{n % 10}.org" for n in range(90)]
    surrogates = replaced(spark, originals)
    assert len(set(surrogates) - set(originals)) == 90
    assert all(re.fullmatch(r"\d+@\d\.org", surrogate) for surrogate in surrogates)


def test_preserves_edge_case_rows_and_other_columns(spark, new):
    long_text = make_text(60_000, 1)

    def make_corpus(card: str):
        pii_rows = [
            (1, f"{long_text} {card}"),
            (2, card),
            (2, card),
            (2, "no data"),
            (None, card, None),
        ]
        return with_conflicting_columns(
            documents(spark, make_edge_case_rows() + pii_rows)
        )

    result = replace_personal_data(make_corpus(TEXTS["card"]), "key")
    assert collect_row_counts(result) == collect_row_counts(make_corpus(new["card"]))
    assert replace_personal_data(documents(spark, []), "key").collect() == []


def test_report_contains_no_original_pii(spark, data_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|\b[2-6]\d{15}\b"
    )
    before = collect_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    after = collect_rows(plans.pseudonymized_documents(spark, data_dir))
    assert any(count for _, _, count in after)
    for (_, original), (_, text, count) in zip(before, after, strict=True):
        matches = pii_pattern.findall(original)
        pii_values = [
            value
            for value in matches
            if not value.isdigit() or passes_luhn_check(value)
        ]
        assert count == len(pii_values) and all(
            (value in text) != (value in pii_values) for value in matches
        )
        assert pii_pattern.split(text) == pii_pattern.split(original)
