"""Tokenize texts into arrays of word hashes. A word is a lowercased run of letters, digits and combining marks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgauge.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in ``texts``, in order, and the word count of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_ASCII_SEPARATOR, " "
    )
    data, offsets = flatten_bytes(normalized)
    in_word = _IS_WORD_BYTE[data]
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return hash_spans(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of a byte array, computed in 8-byte chunks."""
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    chunks = sliding_uint64_view(data)[np.repeat(starts, chunk_counts) + 8 * chunk_idx]
    chunks[chunk_offsets[1:] - 1] <<= (8 * (-lengths % 8)).astype(np.uint64)
    sums = np.add.reduceat(
        mix64(chunks + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA), chunk_offsets[:-1]
    )
    return sums + lengths.astype(np.uint64)


def extend(ngrams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word. The resulting hash is sensitive to word order."""
    return mix64(ngrams * GOLDEN_GAMMA + words)
