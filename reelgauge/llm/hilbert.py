"""Hilbert curve indexing (Skilling, 2004) and locality-preserving sort keys for tokenised documents."""

from __future__ import annotations

import numpy as np

from reelgauge.llm.arrays import mix64

# Size of the count vector that token ids are feature-hashed into.
NUM_HASHED_FEATURES = 1024


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords``. Each coordinate has ``bits`` bits, at most 63 in total per row."""
    axes = [column.astype(np.int64) for column in coords.T]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    gray_code = np.zeros(len(coords), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            gray_code = (gray_code << 1) | ((axis >> bit) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code


def hilbert_sort_keys(documents: list[np.ndarray], dimensions: int) -> np.ndarray:
    """Return a sort key for each non-empty array of token ids, such that documents with nearby keys use similar tokens.

    Each document is represented by the L2-normalised square roots of its hashed token counts. Projections onto fixed
    random sign vectors are then approximately standard normal, and the logistic function spreads them over the grid.
    The square roots are rounded to integers, so the sums are exact and keys do not depend on how documents are batched.
    """
    feature_ids = (
        mix64(np.arange(max(int(ids.max()) for ids in documents) + 1))
        % NUM_HASHED_FEATURES
    ).astype(np.intp)
    counts = np.array(
        [
            np.bincount(feature_ids[ids], minlength=NUM_HASHED_FEATURES)
            for ids in documents
        ]
    )
    vectors = np.rint(np.sqrt(256.0 * counts))
    signs = np.where(
        mix64(mix64(np.arange(NUM_HASHED_FEATURES * dimensions))) % 2, 1.0, -1.0
    ).reshape(-1, dimensions)
    projected = vectors @ signs / np.linalg.norm(vectors, axis=1, keepdims=True)
    bits = min(16, 63 // dimensions)
    return hilbert_index(
        ((2**bits - 1) / (1 + np.exp(-1.7 * projected))).astype(np.int64), bits
    )
