"""Detect secrets in text and classify them by how many repositories and owners share the value.

A value copied by many owners is treated as a documentation example. A random-looking value with a
single owner is probably a live credential. Only hashes of values are shuffled or stored, and all
processing uses native Spark expressions.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.functions.times import floor_div
from windlass.llm.frames import (
    join_lookup,
    text_digest,
    sanitize_text,
    join_findings,
    replace_text,
)
from windlass.storage import ScratchScope, materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule. Capture group ``group`` is a candidate if its length is at least ``shortest``."""

    kind: str
    pattern: str
    shortest: int
    group: int = 0


# Candidates from these detectors are always reported. This order breaks ties on start offset.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=12,
        group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", shortest=18),
    Detector("hex", r"[0-9a-f]{16,}", shortest=16),
)
# A bare mixed-case alphanumeric token is ambiguous, so it is reported only if classified as live.
_TOKEN_CHAR_CLASS = "[A-Za-z0-9+_-]"
BARE_TOKEN_DETECTOR = Detector(
    "token",
    rf"(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}*?[0-9])(?={_TOKEN_CHAR_CLASS}*?[A-Z])(?={_TOKEN_CHAR_CLASS}*?[a-z]){_TOKEN_CHAR_CLASS}{{20,}}",
    20,
)
_DETECTORS = (*BASE_DETECTORS, BARE_TOKEN_DETECTOR)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|12345678"
)
_ALPHABET = string.ascii_letters + string.digits + "+/_.=-"
_BLOCK_CHARACTERS = 256

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SHARED = "shared"
LIVE = "live"


@dataclass(frozen=True)
class OwnershipPolicy:
    """Rules for classifying a value by how widely it occurs. The first matching verdict applies:

    - ``example``: the value has at least ``example_owners`` owners.
    - ``placeholder``: it matches a known placeholder or has under ``min_entropy`` bits per character.
    - ``shared``: it has multiple owners, for example after a fork.
    - ``live``: it has a single owner, in any number of repositories.

    All nulls together count as one distinct owner or repository.
    """

    repository: Column | str = "repository"
    owner: Column | str = "owner"
    example_owners: int = 5
    min_entropy: float = 2.5


def scan_secrets(
    documents: DataFrame, policy: OwnershipPolicy = OwnershipPolicy()
) -> DataFrame:
    """Scan ``documents`` and return each row's ``doc_id``, text ``digest`` and ``findings``.

    A finding has the value's ``start`` and ``end`` offsets in code points, its ``kind``, the
    corpus-wide counts of ``repositories`` and ``owners`` with that value, and a ``verdict``.
    ``match_start`` is the offset of the full match, which may include the variable name in an
    assignment. Findings are sorted by offset. A bare token is included only if it is live and
    overlaps no other finding.

    Null and empty texts have no findings, and duplicate rows produce duplicate results. Columns
    other than ``doc_id``, ``text`` and those referenced by ``policy`` are ignored.
    """
    scanned = documents.select(
        "doc_id",
        text_digest().alias("digest"),
        F.xxhash64(policy.repository).alias("repository"),
        F.xxhash64(policy.owner).alias("owner"),
        sanitize_text().alias("text"),
    ).withColumn("candidates", _find_candidates(F.col("text"), policy.min_entropy))
    with ScratchScope() as scratch:
        # Materialize first so that downstream filters do not make Spark re-evaluate the regexes.
        rows = scanned.drop("text").withColumn("row", F.monotonically_increasing_id())
        rows = scratch.store(rows, "secret-candidates")
        candidates = rows.select("row", "repository", "owner", F.inline("candidates"))
        ownership_counts = scratch.store(
            ownership_frequency(candidates), "secret-ownership"
        )
        classified = join_lookup(candidates, ownership_counts, "value_hash").withColumn(
            "verdict",
            F.when(F.col("owners") >= policy.example_owners, EXAMPLE)
            .when(~F.col("looks_random"), PLACEHOLDER)
            .when(F.col("owners") > 1, SHARED)
            .otherwise(LIVE),
        )
        reported = classified.filter(
            (F.col("kind") != BARE_TOKEN_DETECTOR.kind) | (F.col("verdict") == LIVE)
        )
        position_columns = ["start", "order", "end", "match_start"]
        finding = F.struct(
            *position_columns, "kind", "repositories", "owners", "verdict"
        )
        findings_by_row = reported.groupBy("row").agg(
            F.sort_array(F.collect_list(finding)).alias("findings")
        )
        findings = F.coalesce(
            "findings", F.array().cast(findings_by_row.schema["findings"].dataType)
        )
        results = rows.join(findings_by_row, "row", "left").select(
            "doc_id", "digest", _drop_overlapping_tokens(findings).alias("findings")
        )
        return materialize(results, "secret-findings")


def ownership_frequency(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` for each ``value_hash``.

    Each step uses map-side aggregation, so even a value in a third of all rows causes no skew.
    """
    locations = candidates.select("value_hash", "owner", "repository").distinct()
    counts_by_owner = locations.groupBy("value_hash", "owner").count()
    return counts_by_owner.groupBy("value_hash").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def redact_secrets(
    documents: DataFrame,
    policy: OwnershipPolicy = OwnershipPolicy(),
    marker: str = "<SECRET>",
) -> DataFrame:
    """Return all rows, replacing every finding except widely copied examples with ``marker``.

    Overlapping findings are merged into one marker, and ``n_chars`` is updated if present. Rows
    with nothing to redact, and all other columns, are unchanged.
    """
    sensitive_findings = F.filter(
        "findings", lambda finding: finding["verdict"] != EXAMPLE
    )
    spans = scan_secrets(documents, policy).select(
        "doc_id", "digest", sensitive_findings.alias("spans")
    )
    spans = materialize(spans.filter(F.size("spans") > 0).distinct(), "secret-spans")
    joined, spans_column = join_findings(documents, spans, "spans")
    redacted_text = _replace_spans(sanitize_text(), spans_column, marker)
    return replace_text(joined, redacted_text, spans_column.isNotNull()).drop(
        joined.columns[-1]
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling; appending each element would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")

        def combine_at_stride(element: Column, index: Column) -> Column:
            return F.when(index < stride, element).otherwise(
                combine(element, acc[index - stride])
            )

        return F.transform(acc, combine_at_stride)

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return _let(values, scan)


def _find_candidates(text: Column, min_entropy: float) -> Column:
    """Run all detectors and return the candidates with their spans and value hashes."""

    def detect(order: int, detector: Detector) -> Column:
        pattern = F.lit(detector.pattern)

        def locate_matches(matches: Column) -> Column:
            # A match's end offset is the cumulative length of the gaps and matches so far.
            gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
            lengths = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            ends = F.when(
                F.size(matches) > 0, _prefix_scan(lengths, lambda a, b: a + b)
            )
            return F.zip_with(
                matches,
                F.coalesce(ends, F.array().cast("array<int>")),
                extract_candidate,
            )

        def extract_candidate(match: Column, end: Column) -> Column:
            value = F.regexp_extract(match, detector.pattern, detector.group)
            return _let(
                value,
                lambda bound: build_candidate_struct(bound, end - F.length(match), end),
            )

        def build_candidate_struct(
            value: Column, match_start: Column, end: Column
        ) -> Column:
            looks_random = (_entropy(value) >= min_entropy) & ~value.rlike(
                _PLACEHOLDER_PATTERN
            )
            return F.struct(
                (end - F.length(value)).alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                match_start.alias("match_start"),
                F.lit(detector.kind).alias("kind"),
                F.unhex(F.sha2(value, 256)).alias("value_hash"),
                looks_random.alias("looks_random"),
            )

        candidates = _let(F.regexp_extract_all(text, pattern, 0), locate_matches)
        return F.filter(
            candidates,
            lambda candidate: candidate["end"] - candidate["start"]
            >= detector.shortest,
        )

    return F.concat(
        *[detect(*indexed_detector) for indexed_detector in enumerate(_DETECTORS)]
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - F.when(
            probability > 0, probability * F.log2(probability)
        ).otherwise(0)

    return F.aggregate(F.split(F.lit(_ALPHABET), ""), F.lit(0.0), add_entropy_term)


def _drop_overlapping_tokens(findings: Column) -> Column:
    """Drop bare tokens that overlap the previous or next finding."""

    def should_keep(array: Column, finding: Column, index: Column) -> Column:
        overlaps = (F.get(array, index - 1)["end"] > finding["start"]) | (
            F.get(array, index + 1)["start"] < finding["end"]
        )
        return (finding["kind"] != BARE_TOKEN_DETECTOR.kind) | ~F.coalesce(
            overlaps, F.lit(False)
        )

    return _let(
        findings,
        lambda array: F.filter(
            array, lambda finding, index: should_keep(array, finding, index)
        ),
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace ``spans``, which must be sorted by start offset, with ``marker``.

    Seeking to a code point requires a linear scan from the start of the string. The text is
    therefore split into blocks, and each substring is read only from the blocks that contain it.
    """

    def rebuild_text(blocks: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                floor_div(offset, _BLOCK_CHARACTERS).cast("int")
                for offset in (start, end)
            )
            selected_blocks = F.transform(
                F.sequence(first_block, last_block), lambda index: F.get(blocks, index)
            )
            return F.substr(
                F.array_join(selected_blocks, ""),
                start % _BLOCK_CHARACTERS + 1,
                end - start,
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            start = span["start"]
            return F.when(
                start >= prev_end, F.concat(slice_text(prev_end, start), F.lit(marker))
            )

        tail = slice_text(
            F.element_at(running_max_ends, -1), F.size(blocks) * _BLOCK_CHARACTERS
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    text_blocks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0
    )
    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    return _let(
        text_blocks,
        lambda blocks: _let(running_max_ends, lambda ends: rebuild_text(blocks, ends)),
    )
