"""Byte-level BPE vocabularies, and splitting text into chunks that tokenize independently.

Words repeat in natural text, so a task tokenizes each distinct chunk in a batch once and reuses the
result. Chunks end only at the tokenizer's own word boundaries, so the tokens are unaffected.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from windlass.llm.arrays import cut_bytes, flatten_bytes, slice_by_bytes

# Pre-tokenization regex that byte-level tokenizers use to split text into words before BPE merges.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Greek, Cyrillic, common punctuation, kana, Han and Hangul. These ranges are old enough that
# all regex engines classify them the same way, regardless of Unicode version.
STABLE_CHARACTERS = "\t-\r -ͯΑ-ΡΣ-ӿ‐-‧、。" "ぁ-ゔァ-ヾ一-龥가-힣"

_SLICE_BYTES = 2**24
# The leading bytes of all UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Chunks:
    """Texts encoded as ``indices`` into ``distinct`` chunks; text ``i`` starts at ``bounds[i]``."""

    rows: slice
    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _require_plain_byte_level(config)
        self._definition = definition
        self.ids: dict[str, int] = config["model"]["vocab"]
        self.merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *[token.encode()[0] for token in self.added]]
        ] = False

    @property
    def size(self) -> int:
        return max([*self.ids.values(), *self.added.values()]) + 1

    @functools.cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def chunks(self, texts: pa.Array) -> Iterator[Chunks]:
        """Split batches of non-null texts at whitespace before a word or after printable ASCII."""
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            content, bounds = flatten_bytes(texts[rows])
            is_boundary = np.zeros(len(content) + 1, bool)
            is_boundary[bounds] = True
            candidates = np.flatnonzero(content[1:-1] <= ord(" ")) + 1
            before = content[candidates - 1]
            current = content[candidates]
            after = content[candidates + 1]
            starts_word = (
                (current == ord(" "))
                & self._opens_word[after]
                & ~is_boundary[candidates + 1]
            )
            ends_word = (
                ((current == ord(" ")) | (current == ord("\n")))
                & (before > 32)
                & (before < 127)
            )
            is_boundary[candidates[starts_word | ends_word]] = True
            chunk_offsets = np.flatnonzero(is_boundary)
            encoded = cut_bytes(content, chunk_offsets).dictionary_encode()
            distinct = encoded.dictionary.view(pa.string())
            indices = encoded.indices.to_numpy()
            yield Chunks(
                rows, distinct, indices, np.searchsorted(chunk_offsets, bounds)
            )


def byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible, otherwise one from U+0100 upward."""
    fallback_code_points = iter(range(256, 512))
    visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible)
    ]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a tokenizer file and broadcast it, so executors do not need a local copy."""
    definition = Path(path).read_text(encoding="utf-8")
    _require_plain_byte_level(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    pre_tokenizer_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or regex.search(r"\s", content)
        for token in config["added_tokens"]
        for content in [token["content"]]
    )
    model_supported = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    if config["normalizer"] or not (
        pre_tokenizer_supported and added_tokens_supported and model_supported
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that do not normalize are supported"
        )
