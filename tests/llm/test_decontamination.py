"""Tests for benchmark overlap detection, checked against a brute-force alignment search."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_row_counts, collect_column, frame, collect_rows
from tests.event_log import record_event_log
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
    words,
)
from windlass.llm import decontamination, plans
from windlass.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    item_groups,
)
from windlass.session import session_settings

ITEMS_SCHEMA = "item_id long, text string"


def has_overlap(text: list[str], item: list[str]) -> bool:
    """Return whether any alignment matches 11 of 13 tokens, or every token of an item under 11."""
    for shift in range(-len(item), len(text)):
        matches = [
            0 <= shift + i < len(text) and text[shift + i] == w
            for i, w in enumerate(item)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, len(item)) for i in range(len(item))
        ):
            return True
    return False


def test_matches_any_two_substitutions_but_not_three(spark):
    item = words(13, "item")
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    "start",
                    *["x" if i in positions else w for i, w in enumerate(item)],
                    "end",
                ]
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    overlaps = benchmark_overlaps(
        documents(spark, rows), frame(spark, ITEMS_SCHEMA, [(1, " ".join(item))])
    )
    assert collect_column(overlaps, "doc_id") == list(range(78))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("crowded", [False, True])
def test_overlaps_of_noisy_excerpts_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(decontamination, "_MOST_PLACES", 0)
    rng = random.Random(3)
    items = [words(length, length) for length in (2, 5, 7, 9, 12, 13, 20, 40, 60)]
    items += [items[1], items[-1][:15] + words(9, "another end")]
    texts = []
    for n in range(200):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 2, 9]) :][: rng.choice([10, 14, 60])]
        noisy_excerpt = [
            word if rng.random() > n % 4 / 10 else "other" for word in excerpt
        ]
        texts.append(words(n % 3 * 5, n) + noisy_excerpt + words(n % 2 * 5, -n))
    corpus, benchmark = (
        [*enumerate(map(" ".join, token_lists))] for token_lists in (texts, items)
    )
    overlaps = benchmark_overlaps(
        documents(spark, corpus), frame(spark, ITEMS_SCHEMA, benchmark)
    )
    members = item_groups(frame(spark, ITEMS_SCHEMA, benchmark)).toDF(
        "item_group", "member"
    )
    expanded = overlaps.join(members, "item_group", "left")
    overlaps = expanded.select(
        "doc_id", F.coalesce("member", "item_id").alias("item_id")
    )
    overlaps = overlaps.distinct() if crowded else overlaps
    pairs = itertools.product(enumerate(texts), enumerate(items))
    expected = [(n, k) for (n, text), (k, item) in pairs if has_overlap(text, item)]
    assert (
        40 < len(expected) < 160
        and collect_rows(overlaps, "doc_id", "item_id") == expected
    )


def test_matching_handles_case_punctuation_and_cjk_text(spark):
    question = "Which river runs through the old town of Quill and where does it end"
    chinese = "哪条河流穿过羽毛镇的老城区最后流向哪里"
    quoted = (
        "😀 “WHICH river — runs through the old\ntown of Quill, and where does it end?”"
    )
    corpus = documents(spark, [(1, quoted), (2, f"问题：{chinese}？")])
    overlaps = benchmark_overlaps(
        corpus, frame(spark, ITEMS_SCHEMA, [(7, question), (8, chinese)])
    )
    expected_spans = [(1, 7, 3, len(quoted) - 2, 14, 14), (2, 8, 3, 22, 19, 19)]
    assert collect_rows(overlaps) == [(*span, 1, None) for span in expected_spans]


def test_short_items_require_a_full_match(spark):
    question = "Who wrote the novel Finnegans Wake?"
    corpus = documents(
        spark, [(1, f"Q: {question} A: Joyce"), (2, "Who wrote the novel A Wake")]
    )
    overlaps = benchmark_overlaps(
        corpus, frame(spark, ITEMS_SCHEMA, [(7, question), (8, "joyce")])
    )
    assert collect_rows(overlaps, "doc_id", "start", "item_tokens") == [
        (1, 3, 6),
        (1, 42, 1),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_shared_template_yields_one_row_per_document_with_bounded_shuffle(
    spark, tmp_path
):
    template, count = make_text(12, "template"), 3000
    items = [
        (n, f"{template} own{n} words{n} {make_text(10, n)}") for n in range(count)
    ]
    texts = [(n, f"{template} other{n} text{n}") for n in range(count)]
    corpus = documents(spark, [*texts, (-1, items[17][1])])
    benchmark = frame(spark, ITEMS_SCHEMA, items)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), record_event_log(
        spark, tmp_path
    ) as log:
        overlaps = benchmark_overlaps(corpus, benchmark)
    template_matches = collect_rows(
        overlaps.filter("doc_id >= 0"), "doc_id", "item_id", "n_items"
    )
    assert template_matches == [(n, 0, count) for n in range(count)]
    assert collect_column(overlaps.filter("n_items = 1"), "item_id") == [17]
    assert log.most_rows_shuffled_to_a_task() < count**2 / 20


def test_matches_do_not_cross_document_boundaries(spark):
    item = words(12, "item")
    corpus = documents(
        spark, [(1, " ".join(item[:6])), (2, " ".join(item[6:]))]
    ).coalesce(1)
    assert benchmark_overlaps(
        corpus, frame(spark, ITEMS_SCHEMA, [(1, " ".join(item))])
    ).isEmpty()


def test_drops_contaminated_rows_and_preserves_edge_case_rows(spark):
    item = make_text(20, "item")
    benchmark = frame(
        spark, ITEMS_SCHEMA, [(1, item), (1, item), (2, None), (3, ""), (None, item)]
    )
    clean = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    contaminated = documents(
        spark, [(1, f"{make_text(60_000, 1)} {item}"), (2, item), (2, item)]
    )
    corpus = clean.union(with_conflicting_columns(contaminated))
    overlaps = benchmark_overlaps(corpus, with_conflicting_columns(benchmark))
    assert collect_row_counts(
        drop_contaminated(corpus, overlaps)
    ) == collect_row_counts(clean)
    flags = flag_contaminated(corpus, overlaps)
    assert flags.count() == 11
    assert collect_rows(flags.filter("contaminated")) == [
        (n, True, [1], 20) for n in (1, 2, 2)
    ]


def test_empty_inputs_return_no_overlaps(spark):
    rows = [(1, make_text(20, 1))]
    corpus = documents(spark, rows)
    benchmark = frame(spark, ITEMS_SCHEMA, rows)
    assert benchmark_overlaps(corpus, benchmark.limit(0)).isEmpty()
    assert benchmark_overlaps(corpus.limit(0), benchmark).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SpacedSeeds(masks=("1111111",))


def test_report_flags_documents_containing_a_benchmark_item(spark, data_dir):
    texts = collect_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    items = collect_column(plans.read_table(spark, data_dir, "benchmark"), "text")
    expected = {n for n, text in texts if any(item in text for item in items)}
    report = plans.contaminated_documents(spark, data_dir)
    flagged = set(collect_column(report.filter("contaminated"), "doc_id"))
    assert (
        expected and expected <= flagged and len(flagged - expected) <= len(texts) / 100
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_report_lists_all_items_sharing_a_passage(spark, tmp_path, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    first = make_text(13, "first")
    second = make_text(13, "second")
    unique = make_text(13, "single")
    items = [
        (n, f"{first if n < 40 else second} {make_text(10, n)}") for n in range(70)
    ]
    texts = [
        first,
        f"{second} or {unique}",
        f"{first} and {second}",
        unique,
        make_text(30, "clean"),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, ITEMS_SCHEMA, [*items, (70, unique)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    report = plans.contaminated_documents(spark, str(tmp_path))
    expected_item_ids = [range(40), range(40, 71), range(70), [70], []]
    assert collect_rows(report, "doc_id", "item_ids") == [
        *enumerate(map(list, expected_item_ids))
    ]


def test_flagging_grouped_overlaps_requires_item_groups(spark):
    template = make_text(13, "template")
    corpus = documents(spark, [(1, template)])
    benchmark = frame(
        spark, ITEMS_SCHEMA, [(n, f"{template} own{n}") for n in range(20)]
    )
    with pytest.raises(ValueError, match="item_groups"):
        flag_contaminated(corpus, benchmark_overlaps(corpus, benchmark))
