"""Tokenizer loading and batch encoding, with a cache that avoids re-tokenizing repeated words."""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwright.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    slice_by_size,
    concat_ranges,
)
from tillwright.llm.tasks import byte_lengths
from tillwright.sources.files import SharedPath

_MOST_FILE_BYTES = 2**26
_BYTES_AT_ONCE = 2**22
_NEW_BYTES_AT_ONCE = 2**16

# Config of a tokenizer that lowercases, drops whitespace, and splits between letters, digits and other symbols.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer JSON file, so executors don't need access to the file."""
    file = SharedPath(spark, path)
    if file.size() > _MOST_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file.")
    return spark.sparkContext.broadcast(file.read_text())


def get_max_token_id(definition: str) -> int:
    return max(Tokenizer.from_str(definition).get_vocab().values())


class PieceCache:
    """Cache that maps text pieces to lists of numeric values, with vectorized lookup.

    ``compute`` takes the cache misses and returns their flattened values and the value count per piece. When the
    cache is full it evicts its newer half, since frequent pieces tend to be seen first.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], tuple[np.ndarray, list[int]]],
        capacity_bytes: int = 2**23,
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._pieces = pa.array([], pa.binary())
        self._bounds = lengths_to_offsets([])
        self._numbers = compute([])[0]

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, computing any misses. Indices are valid until the next call."""
        if self._pieces.total_values_length > self._capacity_bytes:
            cutoff = np.searchsorted(
                np.cumsum(byte_lengths(self._pieces)), self._capacity_bytes // 2
            )
            self._pieces, self._bounds = (
                self._pieces[:cutoff],
                self._bounds[: cutoff + 1],
            )
        num_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        misses = encoded.dictionary[num_cached:]
        computed = [
            self._compute(misses[batch].to_pylist())
            for batch in slice_by_size(byte_lengths(misses), _NEW_BYTES_AT_ONCE)
        ]
        counts = np.fromiter(
            chain.from_iterable(counts for _, counts in computed), np.int64
        )
        self._numbers = np.concatenate(
            [self._numbers[: self._bounds[-1]], *(values for values, _ in computed)]
        )
        self._pieces, self._bounds = encoded.dictionary, np.append(
            self._bounds, self._bounds[-1] + np.cumsum(counts)
        )
        return encoded.indices[num_cached:].to_numpy()

    def numbers(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values of the entries at ``indices`` and the value count per entry."""
        starts = self._bounds.take(indices)
        counts = self._bounds[1:].take(indices) - starts
        return self._numbers.take(concat_ranges(starts, counts)), counts


class Encoder:
    """Caching encoder that matches the ``tokenizers`` library, without added special tokens, truncation or padding.

    If the tokenizer has known safe split points, texts are split there and each distinct piece is tokenized once.
    Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_cut = _build_safe_split_table(json.loads(definition)).ravel()
        self._cache = PieceCache(self._encode_new)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text's ids."""
        content, offsets = flatten_bytes(texts)
        ids = [np.empty(0, np.uint32)]
        id_offsets = np.zeros_like(offsets)
        consumed = 0
        id_count = 0
        for start in range(0, len(content), _BYTES_AT_ONCE):
            chunk = content[start : start + _BYTES_AT_ONCE + 1]
            in_chunk = (start < offsets) & (offsets <= start + _BYTES_AT_ONCE)
            split_mask = np.append(
                self._is_cut[chunk[:-1].astype(np.uint16) << 8 | chunk[1:]], False
            )
            split_mask[offsets[in_chunk] - start - 1] = True
            splits = np.append(consumed, start + 1 + np.flatnonzero(split_mask))
            chunk_ids, counts = self._cache.numbers(
                self._cache.look_up(
                    to_binary_array(content[consumed:], splits - consumed)
                )
            )
            id_offsets[in_chunk] = (
                id_count
                + lengths_to_offsets(counts)[np.searchsorted(splits, offsets[in_chunk])]
            )
            ids.append(chunk_ids)
            consumed = splits[-1]
            id_count = id_count + len(chunk_ids)
        return np.concatenate(ids), id_offsets

    def _encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, list[int]]:
        encoded = self._tokenizer.encode_batch_fast(
            [piece.decode() for piece in pieces], add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encoded]
        return np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-worker encoder, so its cache is reused across tasks."""
    # Each task gets one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that a text can be split between without changing its token ids."""
    safe = np.zeros((256, 256), bool)
    splits = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (definition["normalizer"] or {}).get(
        "normalizers"
    ) == _WORDWISE_NORMALIZERS and splits[:1] == [_WORDWISE_SPLIT]:
        letters = list(string.ascii_letters.encode())
        whitespace = list(string.whitespace.encode())
        safe[np.ix_(letters, list((string.punctuation + string.digits).encode()))] = (
            True
        )
        safe[:, whitespace] = True
        for token in definition["added_tokens"]:
            for content in (
                token["content"],
                token["content"].upper(),
                token["content"].lower(),
            ):
                for pair in pairwise(content.encode()):
                    safe[pair] = False
        safe &= not any(token["single_word"] for token in definition["added_tokens"])
    return safe
