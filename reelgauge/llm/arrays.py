"""NumPy and Arrow helpers for executor-side processing: hashing, run detection and byte buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer, in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_boundary[1:-1])
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into values of ``lengths`` items each."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position of a byte array as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``columns`` total about ``target_bytes`` in each. A single row is never split."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        # Count each row as at least 256 bytes, which also bounds the memory used by per-row allocations.
        for start, length in zip(
            *find_runs(
                lengths_to_offsets(np.maximum(row_sizes, 256))[:-1] // target_bytes
            ),
            strict=True,
        ):
            yield batch.slice(start, length)
