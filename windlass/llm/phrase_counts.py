"""Corpus passes that count words and the one-word extensions of selected phrases.

Hashes are only used to prefilter candidates. Counts are keyed by the phrase text, so they are
exact. They are pre-aggregated within each task before the shuffle, so a phrase that appears in
every document does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.llm.arrays import (
    lengths_to_offsets,
    cut_bytes,
    flatten_bytes,
    mix64,
    slice_by_bytes,
    hash_texts,
)
from windlass.llm.bloom import BloomFilter
from windlass.llm.frames import Batches, map_batches
from windlass.llm.frequent_hashes import FrequentHashes
from windlass.llm.phrase_sums import sum_counts

# Sentinel phrase whose count is the total number of words in a language.
EMPTY_PHRASE = ""

# Bytes that end a text segment, and bytes that only end a word.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_DELIMITERS = b" \t"

_LETTER, _WORD_END, _PIECE_END = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(_WORD_DELIMITERS)], _BYTE_CLASSES[list(_SEGMENT_DELIMITERS)] = (
    _WORD_END,
    _PIECE_END,
)
_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class _TokenizedTexts:
    """The words of a batch of texts in order, dictionary-encoded as ``ids`` into ``spellings``.

    For each word, ``language_ids`` indexes into ``languages`` and ``opens`` flags whether it starts
    a segment. A phrase is identified by the position of its first word and its length.
    """

    spellings: pa.Array
    ids: np.ndarray
    languages: pa.Array
    language_ids: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _TokenizedTexts:
        terminated = pc.binary_join_element_wise(batch["text"], "", ".")
        content, offsets = flatten_bytes(pc.ascii_lower(terminated))
        byte_classes = _BYTE_CLASSES.take(content)
        delimiter_positions = np.flatnonzero(byte_classes)
        lengths = np.diff(delimiter_positions, prepend=-1) - 1
        word_end_idx = np.flatnonzero(lengths)
        segment_ids = lengths_to_offsets(
            byte_classes[delimiter_positions] == _PIECE_END
        )[word_end_idx]
        word_bytes = content[byte_classes == _LETTER]
        words = cut_bytes(
            word_bytes, lengths_to_offsets(lengths[word_end_idx])
        ).dictionary_encode()
        languages = batch["lang"].dictionary_encode()
        return cls(
            words.dictionary.view(pa.string()),
            words.indices.to_numpy(),
            languages.dictionary,
            languages.indices.to_numpy().repeat(
                np.diff(np.searchsorted(delimiter_positions[word_end_idx], offsets))
            ),
            np.diff(segment_ids, prepend=-1) > 0,
        )

    def hashes(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-position n-gram hashes and a validity mask for n from 1 to ``max_words``."""
        hashes = self._word_hashes
        is_valid = np.ones(len(self.ids), bool)
        for length in range(1, max_words + 1):
            if length > 1:
                hashes = mix64(mix64(hashes[:-1]) + self._word_hashes[length - 1 :])
                is_valid = is_valid[:-1] & ~self.opens[length - 1 :]
            yield hashes, is_valid

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of all bigrams."""
        _, (hashes, is_valid) = self.hashes(2)
        return np.flatnonzero(is_valid), hashes[is_valid]

    def count(self, positions: np.ndarray, length: int) -> pa.RecordBatch:
        """Count the occurrences of each distinct ``length``-word phrase at ``positions``."""
        groups = self._grouped(positions, length, positions)
        return self._rows(
            groups["value_min"].to_numpy(), length, groups["count_all"], False
        )

    def count_sole_openers(self, positions: np.ndarray, length: int) -> pa.RecordBatch:
        """Count left extensions of phrases that always follow the same word at ``positions``."""
        prev_word_ids = np.where(
            self.opens[positions], -1, self.ids[positions - 1]
        ).astype(np.int64)
        groups = self._grouped(positions, length, prev_word_ids << 32 | positions)
        min_values = groups["value_min"].to_numpy()
        max_values = groups["value_max"].to_numpy()
        has_unique_prev = (min_values >= 0) & (min_values >> 32 == max_values >> 32)
        starts = (min_values[has_unique_prev] & 2**32 - 1) - 1
        return self._rows(
            starts, length + 1, groups["count_all"].filter(has_unique_prev), True
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        vocab_hashes = hash_texts(self.spellings)
        language_hashes = mix64(hash_texts(self.languages))
        return mix64(vocab_hashes[self.ids] + language_hashes[self.language_ids])

    def _grouped(
        self, positions: np.ndarray, length: int, values: np.ndarray
    ) -> pa.Table:
        key = {f"word_{step}": self.ids[positions + step] for step in range(length)}
        key["language"] = self.language_ids[positions]
        groups = pa.table({**key, "value": values}).group_by(
            list(key), use_threads=False
        )
        return groups.aggregate([("value", "min"), ("value", "max"), ([], "count_all")])

    def _rows(
        self,
        positions: np.ndarray,
        length: int,
        counts: pa.ChunkedArray,
        is_left_extension: bool,
    ) -> pa.RecordBatch:
        words = [
            self.spellings.take(self.ids[positions + step]) for step in range(length)
        ]
        return pa.record_batch(
            {
                "lang": self.languages.take(self.language_ids[positions]),
                "phrase": pc.binary_join_element_wise(*words, " "),
                "leftward": np.full(len(positions), is_left_extension),
                "occurrences": counts.to_numpy(),
            }
        )


def build_bigram_filter(texts: DataFrame, min_count: int) -> FrequentHashes:
    """Build a filter that accepts every bigram with at least ``min_count`` occurrences."""

    def hash_bigrams(batches: Batches) -> Iterator[np.ndarray]:
        return (words.pairs()[1] for words in _tokenize_batches(batches))

    # Each bigram adds at least two bytes to its text: a delimiter and a letter.
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    return FrequentHashes.of(texts, hash_bigrams, (total_bytes or 0) // 2, min_count)


def count_unigrams_and_bigrams(
    texts: DataFrame, bigram_filter: Broadcast, min_count: int
) -> DataFrame:
    """Count unigrams and bigrams per ``lang``, keeping those that reach ``min_count``.

    ``bigram_filter`` holds the result of :func:`build_bigram_filter` for ``texts``. Bigrams it
    rejects are never built as strings or shuffled.
    """

    def count_batch(words: _TokenizedTexts) -> Batches:
        yield words.count(np.arange(len(words.ids)), 1)
        positions, hashes = words.pairs()
        yield words.count(positions[bigram_filter.value.passing(hashes)], 2)
        totals = np.bincount(words.language_ids, minlength=len(words.languages))
        constant_columns = {
            "phrase": [EMPTY_PHRASE] * len(totals),
            "leftward": [False] * len(totals),
        }
        yield pa.record_batch(
            {"lang": words.languages, **constant_columns, "occurrences": totals}
        )

    return _aggregate_counts(texts, count_batch, min_count).drop("leftward")


def count_extensions(
    texts: DataFrame,
    prefix_filter: Broadcast,
    frequent_filter: Broadcast,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Count one-word extensions of the phrases in ``prefix_filter``, up to ``max_words`` long.

    Both filters come from :func:`build_phrase_filter`. A candidate is pruned if its suffix (all but
    the first word) is neither in ``frequent_filter`` nor counted in this pass. Pruning depends only
    on the phrase, so every count is complete. Phrases that reach ``min_count`` are returned.

    Prefixes have at least two words. Rows flagged ``leftward`` extend the prefix to the left
    instead. They are only emitted for slices in which the prefix always follows the same word, so
    their count equals the prefix's count if and only if it never occurs without that word.
    """

    def count_batch(words: _TokenizedTexts) -> Batches:
        is_counted = np.zeros(len(words.ids), bool)
        ngram_hashes = islice(words.hashes(max_words - 1), 1, None)
        for length, (hashes, is_valid) in enumerate(ngram_hashes, 2):
            positions = prefix_filter.value.passing(hashes)
            positions = positions[is_valid[positions]]
            yield words.count_sole_openers(positions, length)
            positions = positions[~np.append(words.opens, True)[positions + length]]
            is_candidate = is_counted[positions + 1]
            is_candidate[frequent_filter.value.passing(hashes[positions + 1])] = True
            is_counted[:] = False
            is_counted[positions[is_candidate]] = True
            yield words.count(positions[is_candidate], length + 1)

    return _aggregate_counts(texts, count_batch, min_count)


def build_phrase_filter(phrases: DataFrame) -> BloomFilter:
    """Build a (``lang``, ``phrase``) Bloom filter for counting passes from a materialized table."""

    def hash_phrases(batches: Batches) -> Batches:
        for words in _tokenize_batches(batches):
            starts = np.flatnonzero(words.opens)
            lengths = np.diff(starts, append=len(words.ids))
            for length, (hashes, _) in enumerate(
                words.hashes(lengths.max(initial=0)), 1
            ):
                yield pa.record_batch(
                    {"hash": hashes[starts[lengths == length]].view(np.int64)}
                )

    texts = phrases.select("lang", F.col("phrase").alias("text"))
    return BloomFilter.of(
        map_batches(texts, hash_phrases, "hash long"), "hash", phrases.count()
    )


def _tokenize_batches(batches: Batches) -> Iterator[_TokenizedTexts]:
    for batch in batches:
        yield from (
            _TokenizedTexts.of(batch[row_slice])
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
        )


def _aggregate_counts(
    texts: DataFrame, count_fn: Callable[[_TokenizedTexts], Batches], min_count: int
) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for words in _tokenize_batches(batches):
            yield from filter(len, count_fn(words))

    return sum_counts(texts, count_partition, min_count)
