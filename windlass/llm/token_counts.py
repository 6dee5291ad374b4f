"""Byte-pair encoding (BPE) token counting using a heap and a linked list.

Each word starts as a sequence of bytes. The lowest-ranked adjacent pair is merged until no merges
remain, and the token count is the byte count minus the merge count. Token ids are not collected,
and an n-byte word costs O(n log n), so even a megabyte without spaces is counted in seconds.
"""

from __future__ import annotations

import functools
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from windlass.llm.arrays import lengths_to_offsets
from windlass.llm.frames import map_texts
from windlass.llm.vocabulary import (
    STABLE_CHARACTERS,
    WORD_PATTERN,
    Vocabulary,
    byte_alphabet,
    broadcast_tokenizer,
)

# Each worker clears its cache of chunk counts once it exceeds this many entries (about 100 MB).
_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_LENGTH = 32
_TOMBSTONE = -1


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Return the token count of the full text, matching the ``tokenizers`` library.

    Null and empty texts count as 0. A special token in the text counts as one token, and no special
    tokens are added. The result is a regular column expression: it preserves all rows (including
    duplicates) and other columns, yields no rows for empty input, and requires no shuffle.
    """
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    return map_texts(
        text,
        lambda texts: pa.array(_get_token_counter(tokenizer.value).count(texts)),
        "long",
    )


class TokenCounter:
    """Counts tokens per text within a single task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self._vocabulary = vocabulary
        self._symbol_of_byte = [ids[character] for character in byte_alphabet()]
        self._byte_of = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }
        self._merged = [ids[left + right] for left, right in vocabulary.merges]
        # The merge rank of a symbol pair is ranks[left][right].
        self._ranks: list[dict[int, int]] = [{} for _ in range(vocabulary.size + 1)]
        for rank, (left, right) in enumerate(vocabulary.merges):
            self._ranks[ids[left]][ids[right]] = rank
        self._split = regex.compile(WORD_PATTERN).findall
        self._is_settled = regex.compile(f"[{STABLE_CHARACTERS}]*").fullmatch
        self._remembered: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunks in self._vocabulary.chunks(texts):
            if len(self._remembered) > _MAX_CACHED_CHUNKS:
                self._remembered.clear()
            get_cached, distinct = (
                self._remembered.get,
                chunks.distinct.view(pa.binary()).to_pylist(),
            )
            chunk_counts = np.array(
                [get_cached(chunk) or self._count_chunk(chunk) for chunk in distinct],
                int,
            )
            counts[chunks.rows] = np.diff(
                lengths_to_offsets(chunk_counts[chunks.indices])[chunks.bounds]
            )
        return counts

    def count_word(self, word: bytes) -> int:
        """Return the number of tokens in a word after applying all BPE merges."""
        ranks = self._ranks
        merged_ids = self._merged
        n_bytes = len(word)
        # A trailing sentinel that never merges terminates both ends of the linked list.
        symbols = [*map(self._symbol_of_byte.__getitem__, word), _TOMBSTONE]
        next_pos = list(range(1, n_bytes + 1))
        prev_pos = list(range(-1, n_bytes))
        # Heap keys are rank * n_bytes + position, so ties go to the leftmost pair.
        heap = [
            rank * n_bytes + pos
            for pos in range(n_bytes - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = divmod(heappop(heap), n_bytes)
            right = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right]) != rank:
                continue
            n_merges += 1
            symbols[pos] = symbol = merged_ids[rank]
            symbols[right] = _TOMBSTONE
            next_pos[pos] = right = next_pos[right]
            prev_pos[right], left = pos, prev_pos[pos]
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, rank * n_bytes + left)
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, rank * n_bytes + pos)
        return n_bytes - n_merges

    def _count_chunk(self, chunk: bytes) -> int:
        segments = self._vocabulary.added_pattern.split(chunk.decode())
        count = len(segments) - 1
        for segment in segments:
            for word in self._words(segment):
                count += self._remembered.get(word) or self.count_word(word)
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self._remembered[chunk] = count
        return count

    def _words(self, segment: str) -> list[bytes]:
        if self._is_settled(segment):
            return [word.encode() for word in self._split(segment)]
        words = self._vocabulary.library.pre_tokenizer.pre_tokenize_str(segment)
        return [bytes(map(self._byte_of.__getitem__, word)) for word, _ in words]


@functools.lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(Vocabulary(definition))
