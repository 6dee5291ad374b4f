"""Keyed pseudonymization of personal data (PII) using native Spark expressions.

Surrogates preserve format: an address maps to another address, a phone number to another number in
the same format, and a female Cyrillic name to another such name. The mapping is one-to-one, and an
entity gets the same surrogate regardless of where it appears or how it is formatted.

- Known given names are permuted within the list for their script and gender.
- A given name identified only by a title gets a fallback name of that title's gender.
- All other values are randomized from an HMAC of the value, replacing digits with digits and
  letters with letters of the same script. A candidate that collides with a real value in the corpus
  or with another surrogate is rejected, and the entity is retried with a new hash.
"""

from __future__ import annotations

import hashlib
import hmac
import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import local_frame, union_all
from windlass.llm.frames import join_lookup, sanitize_text, join_findings, replace_text
from windlass.llm.given_names import GENDERED_ENDINGS, GIVEN_NAMES, FALLBACK_NAMES
from windlass.llm.personal_data import (
    COUNTRY_CODE,
    find_mentions,
    is_personal,
    luhn_digit,
    mention_pattern,
    with_entities,
    with_iban_check,
)
from windlass.schemas import TEXT, schema_of
from windlass.storage import ScratchScope, materialize

# (pattern, pool) pairs. A character's replacement comes from the first matching pattern's pool.
_CHARACTER_POOLS = (
    (r"\d", string.digits),
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvz"),
    ("[аеёиоуыэюяіїє]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてとなにぬねのまみむめも"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテトナニヌネノマミムメモ"),
    (r"\p{IsArmenian}", "աբգդեզիլկհմնոպսվտր"),
    (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"),
)
# Any other letter is replaced from its own page of this many code points, which nearly always
# holds a single script. Han and Hangul span many pages, so one of their pages is sampled first.
_UNICODE_PAGE_SIZE = 128
_LARGE_SCRIPT_RANGES = ((0x4E00, 0x9F80), (0xAC00, 0xD780))
# After this many collisions a format is considered saturated, and each retry adds one character.
_FORMAT_PRESERVING_ATTEMPTS = 6
_MAX_ATTEMPTS = 64


def replace_personal_data(
    documents: DataFrame, key: str | bytes, counts_column: str | None = None
) -> DataFrame:
    """Replace personal data in ``documents`` (``doc_id``, ``text``) with surrogates.

    Detects email and IP addresses, valid card and account numbers, social security and phone
    numbers, and names (capitalized words with a title, a known name or a cue such as "wrote"). The
    words of a name and the digits of a phone number are then also matched elsewhere in that text.

    All rows are returned. Rows without personal data, including null and empty texts, are
    unchanged. Other columns pass through, except ``n_chars``, which is updated to match the text.
    Duplicate rows get the same surrogates, long texts are not truncated, and empty input produces
    empty output.

    Args:
        key: The secret from which all surrogates are derived. It can be recovered from query plans
            and event logs, so protect those as well.
        counts_column: Name of an optional output column holding the number of replacements.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    key = key.encode() if isinstance(key, str) else key
    with ScratchScope() as scratch:
        detections = scratch.store(find_mentions(documents), "personal-data")
        matched_docs = (
            detections.filter(F.size("mentions") > 0).drop("titled").distinct()
        )
        mentions = matched_docs.select(
            "*", F.posexplode("mentions").alias("at", "mention")
        )
        mentions = with_entities(mentions.drop("mentions"))
        titled_names = detections.select(
            F.lit("name").alias("kind"), F.inline("titled")
        )
        entities = union_all(
            [mentions.filter(is_personal()).select("kind", "value"), titled_names]
        )
        lookup = build_surrogate_table(entities, key, scratch)
        formatted = F.coalesce(
            _match_mention_format(F.col("mention"), F.col("surrogate")), "mention"
        )
        ordered = F.sort_array(F.collect_list(F.struct("at", formatted.alias("text"))))
        plan = F.struct(
            F.first("aliases").alias("aliases"),
            ordered["text"].alias("texts"),
            F.count("surrogate").cast("int").alias("replaced"),
        )
        by_text = join_lookup(mentions, lookup, "kind", "value", how="left").groupBy(
            "doc_id", "digest"
        )
        replacements = by_text.agg(plan.alias("plan")).filter("plan.replaced > 0")
        joined, plan = join_findings(
            documents, materialize(replacements, "surrogates"), "plan"
        )
    unmatched_segments = F.split(sanitize_text(), mention_pattern(plan["aliases"]))
    segments = F.zip_with(unmatched_segments, plan["texts"], _concat_non_null)
    result = replace_text(joined, F.array_join(segments, ""), plan.isNotNull())
    if counts_column is not None:
        result = result.withColumn(
            counts_column, F.coalesce(plan["replaced"], F.lit(0))
        )
    return result.drop(joined.columns[-1])


def build_surrogate_table(
    entities: DataFrame, key: bytes, scratch: ScratchScope
) -> DataFrame:
    """Map each (``kind``, ``value``) pair to a ``surrogate`` that is unique within its kind.

    A value's ``gender`` is resolved by majority vote over its rows, with ties going to female.
    """
    given_names = local_frame(
        entities.sparkSession,
        [
            ("name", name, surrogate)
            for name, surrogate in _permute_given_names(key).items()
        ],
        schema_of(kind=TEXT, value=TEXT, surrogate=TEXT),
    )
    n_female, n_male = (
        F.count_if(F.col("gender") == gender) for gender in ("female", "male")
    )
    gender = (
        F.when(n_male > n_female, "male").when(n_female > 0, "female").alias("gender")
    )
    distinct_entities = entities.groupBy("kind", "value").agg(gender)
    unmapped = distinct_entities.join(given_names, ["kind", "value"], "left_anti")
    pending = real_values = scratch.store(unmapped, "entities")
    assigned = [given_names]
    for attempt in itertools.count():
        if pending.isEmpty():
            return union_all(assigned)
        if attempt == _MAX_ATTEMPTS:
            raise RuntimeError(
                "The corpus uses up all values of a format; none are left to give"
            )
        reserved = union_all(
            [real_values.drop("gender").toDF("kind", "surrogate"), *assigned]
        )
        seed = _hmac(key, F.concat_ws("|", "kind", "value", F.lit(attempt)))
        # Explode to evaluate the seed once per row; Spark would otherwise rehash per character.
        seeded = pending.withColumn("seed", F.array(seed)).select(
            "kind", "value", "gender", F.explode("seed").alias("seed")
        )
        candidates = seeded.withColumn("surrogate", _candidate_surrogate(attempt)).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        accepted = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        assigned.append(scratch.store(accepted, "granted"))
        rejected = pending.join(assigned[-1], ["kind", "value"], "left_anti")
        pending = scratch.store(rejected, "waiting")


def _concat_non_null(kept: Column, new: Column) -> Column:
    return F.concat_ws("", kept, new)


def _permute_given_names(key: bytes) -> dict[str, str]:
    """Map each name to the next in its list, ordered by keyed hash, so none maps to itself."""
    permutation = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        permutation |= dict(zip(cycle, [*cycle[1:], cycle[0]]))
    return permutation


def _hmac(key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of ``message``, per RFC 2104."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def _seeded_index(salt: Column | int, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(n_choices)).cast("int")


def _randomize_characters(template: Column) -> Column:
    def replace_character(character: Column, position: Column) -> Column:
        def sample_from(pool: Column) -> Column:
            return F.substr(
                pool,
                _seeded_index(position, F.greatest(F.length(pool), F.lit(1))) + 1,
                F.lit(1),
            )

        pools = [
            F.when(character.rlike(pattern), pool) for pattern, pool in _CHARACTER_POOLS
        ]
        fallback_pool = F.when(
            character.rlike(r"[\p{L}\p{M}]"),
            _same_script_characters(character, position),
        )
        return F.transform(
            F.array(F.coalesce(*pools, fallback_pool, character)), sample_from
        )[0]

    return F.array_join(F.transform(F.split(template, ""), replace_character), "")


def _same_script_characters(character: Column, position: Column) -> Column:
    """Return other letters of the same script (marks for a mark), falling back to Latin letters."""
    code_point = F.ascii(character)
    sampled_starts = [
        F.when(
            code_point.between(start, end - 1),
            start
            + _UNICODE_PAGE_SIZE
            * _seeded_index(-1 - position, (end - start) // _UNICODE_PAGE_SIZE),
        )
        for start, end in _LARGE_SCRIPT_RANGES
    ]
    page_start = F.coalesce(
        *sampled_starts, code_point - code_point % _UNICODE_PAGE_SIZE
    )
    page = F.transform(
        F.sequence(page_start, page_start + _UNICODE_PAGE_SIZE - 1),
        lambda n: F.lpad(F.hex(n), 8, "0"),
    )
    exclude_pattern = F.when(character.rlike(r"\p{M}"), r"\P{M}").otherwise(
        r"[^\p{Ll}\p{Lo}]"
    )
    pool = F.regexp_replace(
        F.decode(F.unhex(F.array_join(page, "")), "UTF-32"), exclude_pattern, ""
    )
    return F.coalesce(F.nullif(F.replace(pool, character), F.lit("")), F.lit("xz"))


def _fallback_name(attempt: int) -> Column:
    """Generate a name for the row's gender, adding a hyphenated part after every two collisions."""
    names_by_gender = F.create_map(
        *[F.lit(x) for pair in FALLBACK_NAMES.items() for x in pair]
    )
    names = names_by_gender[F.col("gender")]
    parts = [
        names[_seeded_index(part, F.size(names))] for part in range(attempt // 2 + 1)
    ]
    return F.lower(F.concat_ws("-", *parts))


def _candidate_surrogate(attempt: int) -> Column:
    kind, value = F.col("kind"), F.col("value")
    pad_length = max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0)

    def randomize_between(prefix: Column, suffix: Column) -> Column:
        """Randomize the value between a fixed prefix and suffix, padding saturated formats."""
        body = F.substr(
            F.left(value, F.length(value) - F.length(suffix)), F.length(prefix) + 1
        )
        pad_unit = F.left(body, F.when(kind == "name", 2).otherwise(1))
        padding = F.left(F.repeat(pad_unit, pad_length), F.lit(pad_length))
        return F.concat(prefix, _randomize_characters(F.concat(padding, body)), suffix)

    empty = F.lit("")
    first_char = F.left(value, F.lit(1))
    gendered_ending = F.regexp_extract(
        value, f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$", 0
    )
    octets = [
        _seeded_index(0, 223) + 1,
        _seeded_index(1, 256),
        _seeded_index(2, 256),
        _seeded_index(3, 254) + 1,
    ]
    card_payload = F.regexp_replace(randomize_between(first_char, empty), ".$", "")
    hextets = [F.lower(F.hex(_seeded_index(i, 2**16))) for i in range(7)]
    return (
        F.when(F.col("gender").isNotNull(), _fallback_name(attempt))
        .when(kind == "name", randomize_between(empty, gendered_ending))
        .when(
            kind == "email",
            randomize_between(empty, F.regexp_extract(value, r"\.[^.]+$", 0)),
        )
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "ipv6", F.concat_ws(":", F.left(value, F.lit(4)), *hextets))
        .when(
            kind == "iban",
            with_iban_check(randomize_between(F.left(value, F.lit(4)), empty)),
        )
        .when(
            kind == "card",
            F.concat(card_payload, luhn_digit(card_payload).cast("string")),
        )
        .otherwise(randomize_between(first_char, empty))
    )


def _match_mention_format(mention: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the mention's case, or its country code and separators."""
    kind = F.col("kind")
    country_code = F.regexp_extract(mention, COUNTRY_CODE, 0)
    separators = F.split(F.substr(mention, F.length(country_code) + 1), r"[\dA-Z]")
    symbols = F.zip_with(separators, F.split(F.upper(surrogate), ""), _concat_non_null)
    name_parts = F.transform(F.split(surrogate, "-"), lambda part: F.initcap(part))
    is_uppercase = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return (
        F.when(kind.isin("name", "email", "ipv6") & is_uppercase, F.upper(surrogate))
        .when(kind == "name", F.array_join(name_parts, "-"))
        .when(kind.isin("email", "ip", "ipv6"), surrogate)
        .otherwise(F.concat(country_code, F.array_join(symbols, "")))
    )
