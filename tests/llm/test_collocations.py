"""Tests for collocation mining, checked against a brute-force n-gram count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_rows
from tests.comparison import assert_matches_sql
from tests.event_log import record_event_log
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from windlass.llm import bloom, plans, plans_sql
from windlass.llm.collocations import PhraseSearch, split_score, mine_collocations
from windlass.llm.phrase_sums import sum_counts
from windlass.session import session_settings
from windlass.storage import ScratchScope


def brute_force(rows: list[tuple], top: int, min_count: int) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for text, lang in rows:
        lang_counts = counts_by_lang["und" if lang is None else lang]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens = tuple(re.findall(r"[^\x20\x09]+", segment))
            lang_counts.update(
                tokens[i : i + n]
                for n in range(1, 6)
                for i in range(len(tokens) - n + 1)
            )
    result = []
    for lang, freqs in sorted(counts_by_lang.items()):
        n = sum(count for phrase, count in freqs.items() if len(phrase) == 1)
        candidates = {
            " ".join(ngram): ngram
            for ngram in freqs
            if len(ngram) > 1 and freqs[ngram] >= min_count
        }
        scored = []
        for text, phrase in candidates.items():
            freq, split_counts = freqs[phrase], [
                (freqs[phrase[:k]], freqs[phrase[k:]]) for k in range(1, len(phrase))
            ]
            superphrases = [
                ngram
                for ngram_text, ngram in candidates.items()
                if f" {text} " in f" {ngram_text} "
            ]
            if not any(
                freqs[other] >= freq for other in superphrases if other != phrase
            ):
                left, right = min(
                    split_counts,
                    key=lambda split: 1000 * freq * n // (split[0] * split[1]),
                )
                scored.append(
                    (text, freq, left, right, n, 1000 * freq * n // (left * right))
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return result


def make_idiom_rows(num_rows: int) -> list[tuple]:
    """Generate texts of common words and idioms; some idioms always follow or precede a common word."""
    rng = random.Random(5)
    common_words = [
        "the",
        "Of",
        "É",
        "é",
        "la la la",
        "😀",
        "～",
        "a\xa0b",
        *words(12, "common"),
    ]
    idioms = [" ".join(words(2 + n % 5, n)) for n in range(12)]
    idioms += [f"the {' '.join(words(2, -n))}" for n in (1, 2)] + [
        "tit for tat of",
        "～ x",
        "😀 x",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", "\n", "?!", "\x0b"]

    def generate_text() -> str:
        terms = [
            rng.choice(idioms if rng.random() < 0.1 else common_words)
            for _ in range(30)
        ]
        return "".join(term + rng.choice(separators) for term in terms)

    return [
        (n, generate_text(), "web", ("en", None, "und", "")[n % 4])
        for n in range(num_rows)
    ]


@pytest.mark.parametrize(("top", "first_wave"), [(7, 8), (5000, 10_000)])
def test_matches_brute_force_on_idioms_and_edge_cases(spark, top, first_wave):
    corpus = with_conflicting_columns(
        documents(spark, make_idiom_rows(200) + make_edge_case_rows())
    )
    expected = brute_force(collect_rows(corpus, "text", "lang"), top, 5)
    result_df = mine_collocations(
        corpus.repartition(3), top=top, min_count=5, first_wave=first_wave
    )
    assert len(expected) >= 21 and collect_rows(result_df) == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_breaks_ties_at_last_rank_with_saturated_bloom_filters(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_FILTER_BITS", range(6, 7))
    rows = [(n, f"a{n % 30} b{n % 30}. c d e. c d e f") for n in range(90)]
    corpus = documents(spark, rows)
    expected = brute_force(collect_rows(corpus, "text", "lang"), 4, 3)
    assert [row[2] for row in expected] == ["a0 b0", "a1 b1", "a10 b10", "a11 b11"]
    assert (
        collect_rows(mine_collocations(corpus, top=4, min_count=3, first_wave=1))
        == expected
    )


def test_prunes_prefixes_with_low_score_bound(spark):
    rows = [(n, f"rare{n % 8} pair{n % 8}. to be or not to be") for n in range(80)]
    with ScratchScope() as scratch:
        search = PhraseSearch(
            documents(spark, rows).select("lang", "text"), 3, 5, 5, scratch
        )
        while search.expand(16 if search.leaders.isEmpty() else 1000):
            pass
        counted_phrases = {phrase for (phrase,) in collect_rows(search.known, "phrase")}
        assert collect_rows(search.leaders, "phrase") == [
            (f"rare{n} pair{n}",) for n in range(3)
        ]
        assert "to" in counted_phrases and "to be or" not in counted_phrases


def test_defers_low_bound_prefixes_before_top_phrases_are_known(spark):
    rows = [(n, f"rare{n % 8} pair{n % 8}. to be or not to be") for n in range(80)]
    with ScratchScope() as scratch:
        search = PhraseSearch(
            documents(spark, rows).select("lang", "text"), 3, 5, 5, scratch
        )
        while search.expand(1000):
            pass
        assert collect_rows(search.leaders, "phrase") == [
            (f"rare{n} pair{n}",) for n in range(3)
        ]
        assert ("to be or",) not in collect_rows(search.known, "phrase")


def test_deferred_prefixes_rank_first_when_top_bigrams_are_dropped(spark):
    corpus = documents(
        spark, [(n, f"the a{n % 6} b{n % 6}. c{n % 2} d{n % 2}") for n in range(30)]
    )
    expected = brute_force(collect_rows(corpus, "text", "lang"), 2, 5)
    assert [row[2] for row in expected] == ["c0 d0", "c1 d1"]
    assert collect_rows(mine_collocations(corpus, top=2, min_count=5)) == expected


def test_finds_bigram_spread_across_documents_without_shuffling_rare_bigram_text(
    spark, tmp_path
):
    rng = random.Random(3)
    vocabulary = [f"word{n}" for n in range(1000)]
    words_per_doc = 10_000
    texts = [
        " ".join(rng.choices(vocabulary, k=words_per_doc)) + ". just enough"
        for _ in range(30)
    ]
    corpus = documents(spark, [*[(1, text) for text in texts], (2, None), (3, "")])
    with record_event_log(spark, tmp_path) as log:
        result_df = mine_collocations(corpus, min_count=30, most_words=2)
    assert collect_rows(result_df, "phrase", "occurrences") == [("just enough", 30)]
    assert log.bytes_shuffled() < 4 * words_per_doc * len(texts)


def test_sum_counts_handles_input_larger_than_task_buffer(spark):
    def generate_counts(batches):
        for _ in batches:
            for phrase_ids in np.array_split(np.arange(1_200_000), 4):
                constant_columns = {
                    "lang": ["en"] * len(phrase_ids),
                    "leftward": phrase_ids < 0,
                }
                phrases = pa.array(phrase_ids).cast("string")
                counts = 1 + (phrase_ids % 1000 == 7)
                yield pa.record_batch(
                    {"phrase": phrases, "occurrences": counts, **constant_columns}
                )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        totals_df = sum_counts(
            spark.range(2, numPartitions=2), generate_counts, least=3
        )
        assert collect_rows(totals_df.groupBy("occurrences").count()) == [(4, 1200)]


def test_scores_are_exact_beyond_64_bits(spark):
    counts = (10**15 + 1, 9 * 10**16 + 7, 3 * 10**15 + 3, 3 * 10**15 + 1)
    expected = 1000 * counts[0] * counts[1] // (counts[2] * counts[3])
    assert collect_rows(spark.range(1).select(split_score(*map(F.lit, counts)))) == [
        (expected,)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " . ")]])
def test_corpus_without_words_returns_no_phrases(spark, rows):
    assert mine_collocations(documents(spark, rows), min_count=1).collect() == []


def test_collocations_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        plans.collocations(spark, data_dir), plans_sql.COLLOCATIONS_SQL, data_dir
    )
