"""Test token counts and IDs against the tokenizer library, and packing against a reference scheduler."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from windlass.llm import plans
from windlass.llm.packing import (
    QueueParams,
    DeficitRoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from windlass.llm.token_counts import TokenCounter, token_count
from windlass.llm.token_ids import Encoder
from windlass.llm.vocabulary import (
    STABLE_CHARACTERS,
    Vocabulary,
    resolve_tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x01\x85\xa0 　aZé9٣'.<中😀\U0001e4d0́",
    *["  ", "\n\n", "'s", "'LL", " the", "<|endoftext|>", "<|", "aaaaaaa"],
]


@pytest.fixture(scope="module")
def agrees(tokenizer_path, encode):
    """Return a function that asserts token IDs and counts match the tokenizer library."""
    vocabulary = Vocabulary(Path(tokenizer_path).read_text())
    encoder = Encoder(vocabulary)
    counter = TokenCounter(vocabulary)

    def assert_matches_library(texts: list[str]) -> None:
        expected = [encode(text) for text in texts]
        array = pa.array(["skipped", *texts])[1:]
        blobs = encoder.encode(array, end_id=7).to_pylist()
        assert blobs == [np.array([*ids, 7], "<u2").tobytes() for ids in expected]
        assert counter.count(array).tolist() == list(map(len, expected))

    return assert_matches_library


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_mixed_whitespace_scripts_and_special_tokens_match_library(agrees, texts):
    agrees(texts)


def test_stable_character_classes_match_library(agrees):
    stable_chars = regex.findall(
        f"[{STABLE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    agrees(
        [
            f"a{character}s 1{character}2 .{character}'s  {character}"
            for character in stable_chars
        ]
    )


def test_long_words_and_whitespace_runs_match_library(agrees):
    agrees(
        [
            "ab" * 100_000,
            " " * 50_000 + "x",
            "\n" * 20_001,
            make_text(20_000, 1).replace(" ", ""),
        ]
    )


def test_token_count_matches_library_for_each_row(spark, tokenizer_path, encode):
    corpus = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    count_col = token_count(spark, "text", tokenizer_path)
    assert all(
        n == len(encode(text)) for text, n in corpus.select("text", count_col).collect()
    )
    assert corpus.limit(0).select(count_col).collect() == []


def test_rejects_normalizing_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_count(spark, "text", resolve_tokenizer_path("word_bpe_49k.json"))


def test_report_counts_bytes_and_tokens(spark, data_dir, encode):
    texts = dict(
        collect_rows(plans.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    counts = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert collect_rows(plans.token_counts(spark, data_dir)) == expected


INITIAL_DEFICITS = [0.0314159, 0.9718281, 0.5772156, 0.2360679]


def deficit_round_robin(
    totals: list[int], weights: list[int], sequence_tokens: int, run_tokens: int
) -> list[int]:
    """Return each token's queue index by simulating deficit round-robin one round at a time."""
    pending_runs = [
        [*map(len, np.array_split(range(n), -(-n // run_tokens)))] if n else []
        for n in totals
    ]
    run_costs = [
        Fraction(total, max(len(runs), 1)) for total, runs in zip(totals, pending_runs)
    ]
    deficits = [
        cost * Fraction(initial) for cost, initial in zip(run_costs, INITIAL_DEFICITS)
    ]
    unallocated = list(map(Fraction, totals))
    token_queues = []
    while any(pending_runs):
        budget = Fraction(sequence_tokens)
        while budget and (
            active := [queue for queue, credit in enumerate(unallocated) if credit]
        ):
            max_shares = [unallocated[queue] / weights[queue] for queue in active]
            share = min(budget / sum(weights[queue] for queue in active), *max_shares)
            for queue in active:
                unallocated[queue] -= share * weights[queue]
                deficits[queue] += share * weights[queue]
                budget -= share * weights[queue]
        for queue, cost in enumerate(run_costs):
            while pending_runs[queue] and deficits[queue] >= cost:
                token_queues += [queue] * pending_runs[queue].pop(0)
                deficits[queue] -= cost
    return token_queues


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(1, 40), max_size=5), st.sampled_from([1, 2, 4, 64])
        ),
        min_size=1,
        max_size=4,
    ).filter(lambda queues: any(lengths for lengths, _ in queues)),
    st.sampled_from([1, 7, 16]),
    st.sampled_from([1, 3]),
)
def test_scheduling_documents_independently_matches_reference(
    queues, sequence_tokens, run_tokens
):
    totals = [sum(lengths) for lengths, _ in queues]
    weights = [weight for _, weight in queues]
    schedule = DeficitRoundRobinSchedule(
        np.array(totals), np.array(weights, float), sequence_tokens, run_tokens
    )
    turns = []
    for queue, (lengths, weight) in enumerate(queues):
        params = QueueParams(
            *map(np.array, ([totals[queue]], [weight], [INITIAL_DEFICITS[queue]]))
        )
        for offset, length in zip(np.cumsum([0, *lengths]), lengths):
            _, rounds, sizes = schedule.turns(
                params, np.array([offset]), np.array([length])
            )
            assert sizes.sum() == length and (np.diff(rounds) > 0).all()
            turns += [
                (round_index, queue, count) for round_index, count in zip(rounds, sizes)
            ]
    token_queues = [queue for _, queue, count in sorted(turns) for _ in range(count)]
    assert token_queues == deficit_round_robin(
        totals, weights, sequence_tokens, run_tokens
    )


def collect_sequences(pieces, sequence_tokens: int) -> list[list]:
    """Group pieces by sequence, asserting there are no gaps and only the last sequence may be partial."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences.values()
    ]
    assert set(lengths[:-1]) <= {sequence_tokens} and lengths[-1] <= sequence_tokens
    return list(sequences.values())


@pytest.mark.usefixtures("no_broadcasts")
def test_packing_edge_case_rows_emits_each_token_once(spark, tokenizer_path, encode):
    rows = [
        *make_edge_case_rows(),
        *[(n, make_text(40, n), f"site{n % 9}") for n in range(40)],
    ]
    corpus = with_conflicting_columns(documents(spark, rows)).repartition(5)
    packed_df = pack_documents(
        corpus, tokenizer_path, sequence_tokens=256, run_tokens=20
    )
    pieces = packed_df.collect()
    sequences = collect_sequences(pieces, 256)
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded_docs = [(row[0], [*encode(row[1]), 0]) for row in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )

    assembled = (
        assemble_sequences(packed_df, 256, pad_id=9).orderBy("sequence_id").collect()
    )
    for row, sequence in zip(assembled, sequences, strict=True):
        ids = np.frombuffer(b"".join(piece.ids for piece in sequence), "<u4").tolist()
        assert row.input_ids == ids + [9] * (256 - len(ids))
        assert row.offsets == [piece.offset for piece in sequence]


def test_sequences_match_target_mixture_until_a_source_is_exhausted(
    spark, tokenizer_path
):
    rows = [(n, make_text(50, n), ("code", "books", "web")[n % 3]) for n in range(90)]
    packed_df = pack_documents(
        documents(spark, rows).repartition(7),
        tokenizer_path,
        sequence_tokens=128,
        shares={"code": 0.6, "books": 0.3},
        run_tokens=1,
    )
    mixtures = [
        Counter(piece.source for piece in sequence for _ in range(piece.length))
        for sequence in collect_sequences(packed_df.collect(), 128)
    ]
    with_code = [mixture for mixture in mixtures if mixture["code"]][:-1]
    for source, share in {"code": 0.6, "books": 0.3, "web": 0.1}.items():
        assert all(abs(mixture[source] - 128 * share) <= 3 for mixture in with_code)
        total = sum(mixture[source] for mixture in with_code)
        assert abs(total - 128 * share * len(with_code)) <= 3
    assert len(with_code) > 50 and set(mixtures[-1]) == {"web"}


@pytest.mark.parametrize("run_tokens", [1, 32])
def test_packing_preserves_proportions_across_many_sources(
    spark, tokenizer_path, run_tokens
):
    rows = [
        (n, make_text(30, n), f"site{n}" if n < 1000 else "large") for n in range(1500)
    ]
    corpus = documents(spark, rows).repartition(5)
    packed_df = pack_documents(corpus, tokenizer_path, run_tokens=run_tokens)
    pieces = collect_rows(packed_df, "sequence_id", "source", "length")
    totals = Counter()
    first_third = Counter()
    cutoff = pieces[-1][0] // 3
    for sequence_id, source, length in pieces:
        totals[source] += length
        first_third[source] += length * (sequence_id < cutoff)
    progress = first_third["large"] / totals["large"]
    assert (
        progress == pytest.approx(1024 * cutoff / totals.total(), rel=0.02)
        and len(totals) == 1001
    )
    assert all(
        abs(first_third[name] - progress * totals[name]) <= run_tokens + 1
        for name in totals
    )
    assert totals.total() / len(pieces) > run_tokens / 2


def test_packing_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path).collect() == []


@pytest.mark.parametrize("wrong", [{"shares": {"a": 0.7, "b": 0.7}}, {"run_tokens": 0}])
def test_rejects_invalid_packing_options(spark, tokenizer_path, wrong):
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), tokenizer_path, **wrong)


def test_report_checksums_match_library_token_ids(spark, data_dir, encode):
    texts = collect_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    ids = {doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts}
    pieces = plans.packed_pieces(spark, data_dir).collect()
    collect_sequences(pieces, 1024)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
