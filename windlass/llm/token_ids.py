"""Encode texts to the same token ids as the ``tokenizers`` library, but faster.

Each distinct chunk in a batch is encoded once. Typical chunks take a fast path through ``tiktoken``
with the same vocabulary, which is several times faster; the rest fall back to ``tokenizers``.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from windlass.llm.arrays import lengths_to_offsets, cut_bytes, flatten_bytes
from windlass.llm.vocabulary import (
    STABLE_CHARACTERS,
    WORD_PATTERN,
    Vocabulary,
    byte_alphabet,
)

# Delimits chunks that are encoded in a single call. Never occurs in a fast-path chunk.
_SEPARATOR = "\x01"
_MAX_FAST_PATH_LENGTH = 200


class Encoder:
    """Encodes texts within a task as little-endian ids of the narrowest ``dtype`` that fits."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self.dtype = np.dtype("<u2" if vocabulary.size <= 2**16 else "<u4")
        self._separator_id = vocabulary.size
        self._quick = _build_tiktoken_encoding(vocabulary, self._separator_id)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each non-null text as a blob of its token ids followed by ``end_id``."""
        end_blob = pa.array([np.array(end_id, self.dtype).tobytes()])
        blobs = []
        for chunks in self._vocabulary.chunks(texts):
            lookup = pa.concat_arrays([self._encode_chunks(chunks.distinct), end_blob])
            indices = np.insert(chunks.indices, chunks.bounds[1:], len(lookup) - 1)
            data, offsets = flatten_bytes(lookup.take(indices))
            blobs.append(
                cut_bytes(data, offsets[chunks.bounds + np.arange(len(chunks.bounds))])
            )
        return blobs[0] if len(blobs) == 1 else pa.concat_arrays(blobs)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(chunks, f"[^{STABLE_CHARACTERS}]")
        needs_fallback = pc.or_(
            needs_fallback, pc.greater(pc.binary_length(chunks), _MAX_FAST_PATH_LENGTH)
        )
        for token in self._vocabulary.added:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(chunks, token))
        slow_mask = needs_fallback.to_numpy(zero_copy_only=False) | (
            self._quick is None
        )
        blobs = [
            self._encode_quickly(chunks.filter(~slow_mask)),
            self._encode_all(chunks.filter(slow_mask)),
        ]
        indices = (
            np.where(
                slow_mask, len(blobs[0]) + np.cumsum(slow_mask), np.cumsum(~slow_mask)
            )
            - 1
        )
        return pa.concat_arrays(blobs).take(indices)

    def _encode_quickly(self, chunks: pa.Array) -> pa.Array:
        if not len(chunks):
            return pa.array([], pa.binary())
        data, _ = flatten_bytes(pc.binary_join_element_wise(chunks, "", _SEPARATOR))
        ids = self._quick.encode_to_numpy(
            data.tobytes().decode(), allowed_special="all"
        )
        is_separator = ids == self._separator_id
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(chunks))
        return self._blobs(ids[~is_separator], np.concatenate([[0], end_offsets]))

    def _encode_all(self, chunks: pa.Array) -> pa.Array:
        ids_per_chunk = [
            self._vocabulary.library.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks.to_pylist()
        ]
        ids = np.array([token for tokens in ids_per_chunk for token in tokens])
        return self._blobs(
            ids, lengths_to_offsets([len(tokens) for tokens in ids_per_chunk])
        )

    def _blobs(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return cut_bytes(ids.astype(self.dtype), offsets * self.dtype.itemsize)


@functools.lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer file's contents, cached per worker."""
    return Encoder(Vocabulary(definition))


def _build_tiktoken_encoding(
    vocabulary: Vocabulary, separator_id: int
) -> tiktoken.Encoding | None:
    """Build a ``tiktoken`` encoding, or return None if the token ids are not in merge order.

    The order matters because ``tiktoken`` uses token ids as merge ranks.
    """
    merged_tokens = [left + right for left, right in vocabulary.merges]
    ids = [vocabulary.ids[token] for token in merged_tokens]
    if ids != sorted(set(ids)):
        return None
    char_to_byte = {character: byte for byte, character in enumerate(byte_alphabet())}
    ranks = {
        bytes(map(char_to_byte.get, token)): vocabulary.ids[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return tiktoken.Encoding(
        "chunks",
        pat_str=WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: separator_id},
    )
