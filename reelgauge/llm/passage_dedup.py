"""Distributed exact substring deduplication with suffix arrays (after Lee et al., 2022).

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix array, and all but the
first occurrence are removed. A corpus-wide suffix array would not fit on one machine, so suffixes are partitioned by
content:

1. Each window has an *anchor* (minimizer), its substring with the smallest hash. Equal windows have equal anchors.
   Consecutive windows usually share an anchor and are grouped into a *segment* not much longer than one window.
2. Anchors are counted across the corpus. A segment with a unique anchor has no duplicates and is not shuffled.
3. Hot anchors would skew tasks, so each of their windows becomes a segment with itself as anchor, and is recounted.
4. The remaining segments are partitioned by anchor. Identical segments are deduplicated before and after the shuffle,
   keeping the earliest, so even a very large duplicate group enters a suffix array at most once.
5. Each task builds suffix arrays over about a megabyte of segments at a time and emits the duplicate windows.

Hashes only select and partition candidates. Removal requires a byte-for-byte match, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    concat_ranges,
    find_runs,
)
from reelgauge.llm.corpus import select_document_texts
from reelgauge.llm.counting import (
    BLOCK_BYTES,
    DocumentBlocks,
    CountLookup,
    with_unit_weights,
)
from reelgauge.llm.suffix_array import suffix_array

# A run of consecutive windows in a document, beginning at byte offset ``start``.
_WINDOW_SCHEMA = "doc_id long, start long, windows long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"

# Number of bytes hashed, or segments extracted, per chunk.
_CHUNK_SIZE = 2**15


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    block_bytes: int = BLOCK_BYTES,
    array_bytes: int = 2**20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then byte offset. They may overlap but never cross document boundaries.
    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, the ``kept`` bytes, and those bytes
    decoded as ``text``, with partially removed characters replaced by U+FFFD.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a null id are dropped
    and duplicate ids are counted once. Other columns are ignored, and empty input gives an empty result.
    ``block_bytes`` and ``array_bytes`` control per-task memory use and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError(f"a passage must have at least one byte, got {min_bytes}")
    search = _PassageSearch(min_bytes, array_bytes)
    blocks = DocumentBlocks.of(select_document_texts(docs), block_bytes)
    duplicates = (
        blocks.counting(search.anchor_keys, 8)
        .counting(search.crowded_window_keys, 1)
        .map(search.candidates, f"{_WINDOW_SCHEMA}, anchor long, bytes binary")
        .repartition(blocks.partitions, "anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(search.repeated_windows, _WINDOW_SCHEMA)
    )
    result = blocks.map_with(duplicates, search.cut, _RESULT_SCHEMA)
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The combined ranges may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring. Each doubling step has its own multiplier so that byte order matters."""
    multipliers = iter(mix64(np.arange(64)) | np.uint64(1))
    return _sliding_reduce(
        data.astype(np.uint64),
        width,
        lambda left, right: left * next(multipliers) + right,
    )


def _extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate short spans of ``data``, which must extend at least ``max(lengths)`` bytes from every start."""
    width = lengths.max(initial=1)
    return sliding_window_view(data, width)[starts][np.arange(width) < lengths[:, None]]


def _is_repeat_occurrence(segments: pa.Array) -> np.ndarray:
    """Flag values that duplicate an earlier one. Relies on dictionary codes being assigned in order of appearance."""
    codes = pc.dictionary_encode(segments).indices.fill_null(-1).to_numpy()
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps. Segments are stored as three arrays: anchors, positions in the block, and window counts."""

    window: int
    array_bytes: int

    def anchor_keys(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return with_unit_weights(self._segments(*self._bytes_of(block))[0])

    def crowded_window_keys(
        self, block: pa.Table, anchor_totals: CountLookup
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = self._bytes_of(block)
        anchors, positions, windows = self._segments(data, offsets)
        is_hot = self._is_crowded(anchor_totals(anchors)[:, 0])
        return with_unit_weights(
            self._window_hashes(data, positions[is_hot], windows[is_hot])
        )

    def candidates(
        self, block: pa.Table, anchor_totals: CountLookup, window_totals: CountLookup
    ) -> pa.Table:
        """Return the block's candidate duplicate segments. Duplicates found within the block have null ``bytes``."""
        data, offsets = self._bytes_of(block)
        anchors, positions, windows = self._segments(data, offsets)
        counts = anchor_totals(anchors)[:, 0]
        is_hot = self._is_crowded(counts)
        hashes = self._window_hashes(data, positions[is_hot], windows[is_hot])
        segment_mask = (counts > 1) & ~is_hot
        window_mask = window_totals(hashes)[:, 0] > 1
        anchors = np.concatenate([anchors[segment_mask], hashes[window_mask]])
        positions = np.concatenate(
            [
                positions[segment_mask],
                concat_ranges(positions[is_hot], windows[is_hot])[window_mask],
            ]
        )
        windows = np.concatenate(
            [windows[segment_mask], np.ones(window_mask.sum(), np.int64)]
        )

        ids, tables = block["doc_id"].to_numpy(), []
        for chunk in (
            slice(start, start + _CHUNK_SIZE)
            for start in range(0, len(anchors) + 1, _CHUNK_SIZE)
        ):
            lengths = windows[chunk] + self.window - 1
            segments = binary_array(
                _extract_spans(data, positions[chunk], lengths), lengths
            )
            is_duplicate = _is_repeat_occurrence(segments)
            table = _segments_to_table(
                ids, offsets, positions[chunk], windows[chunk], anchors[chunk], segments
            )
            starts, stops = _merge_spans(
                offsets, positions[chunk][is_duplicate], windows[chunk][is_duplicate]
            )
            nulls = pa.nulls(len(starts), pa.binary())
            tables += [
                table.filter(~is_duplicate),
                _segments_to_table(
                    ids, offsets, starts, stops - starts, mix64(starts), nulls
                ),
            ]
        return pa.concat_tables(tables)

    def repeated_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the windows that also occur earlier, given segments sorted by anchor and position."""
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            is_duplicate = _is_repeat_occurrence(batch["bytes"])
            yield batch.select(["doc_id", "start", "windows"]).filter(is_duplicate)
            segments = pa.concat_batches([*pending, batch.filter(~is_duplicate)])
            # Singleton anchor groups need no comparison. Keep the last group, which may continue in the next batch.
            _, sizes = find_runs(segments["anchor"].to_numpy())
            segments = segments.filter(
                np.repeat((sizes > 1) | (sizes.cumsum() == len(segments)), sizes)
            )
            anchor_starts, _ = find_runs(segments["anchor"].to_numpy())
            splits = anchor_starts[
                find_runs(
                    flatten_bytes(segments["bytes"])[1][anchor_starts]
                    // self.array_bytes
                )[0]
            ]
            for start, stop in zip(splits[:-1], splits[1:], strict=True):
                yield self._compare(segments[start:stop])
            pending = [segments[splits[-1] :]] if len(splits) else []
        yield from map(self._compare, pending)

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(block["text"])
        doc_idx = np.searchsorted(
            block["doc_id"].to_numpy(), duplicates["doc_id"].to_numpy()
        )
        starts = offsets[doc_idx] + duplicates["start"].to_numpy()
        starts, stops = _merge_spans(
            offsets, starts, duplicates["windows"].to_numpy() + self.window - 1
        )
        doc_idx = np.searchsorted(offsets, starts, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], stops - offsets[doc_idx]], ["start", "stop"]
        )

        run_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        removed_counts = np.bincount(doc_idx, stops - starts, len(block)).astype(
            np.int64
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_array(spans, np.bincount(doc_idx, minlength=len(block))),
                "kept": binary_array(kept_bytes, np.diff(offsets) - removed_counts),
            }
        )

    def _bytes_of(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(block["text"])
        return np.concatenate([data, np.zeros(2 * self.window, np.uint8)]), offsets

    def _is_crowded(self, anchor_counts: np.ndarray) -> np.ndarray:
        """Flag hot anchors, whose segments could fill more than about half of one suffix array."""
        return anchor_counts * 3 * self.window > self.array_bytes

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchor_bytes = -(-2 * self.window // 5)
        chunks = []
        for chunk_start in range(0, offsets[-1] + 1, _CHUNK_SIZE):
            hashes = _substring_hashes(
                data[chunk_start : chunk_start + _CHUNK_SIZE + self.window - 1],
                anchor_bytes,
            )
            # Pack the index into the low bits so the minimum also gives its position, with ties going to the leftmost.
            index_bits = np.uint64(len(hashes).bit_length())
            packed = hashes >> index_bits << index_bits | np.arange(
                len(hashes), dtype=np.uint64
            )
            minima = _sliding_reduce(packed, self.window - anchor_bytes + 1, np.minimum)
            run_starts, _ = find_runs(minima)
            anchor_positions = (
                minima[run_starts] & np.uint64(2 ** int(index_bits) - 1)
            ).astype(np.int64)
            chunks.append(
                (
                    mix64(hashes[anchor_positions]),
                    chunk_start + anchor_positions,
                    chunk_start + run_starts,
                )
            )

        anchors, anchor_positions, starts = map(
            np.concatenate, zip(*chunks, strict=True)
        )
        distinct_idx, _ = find_runs(anchor_positions)
        anchors = anchors[distinct_idx]
        anchor_positions = anchor_positions[distinct_idx]
        starts = starts[distinct_idx]
        doc_idx = np.searchsorted(offsets[:-1], anchor_positions, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], offsets[-1]), offsets[doc_idx + 1] - self.window + 1
        )
        starts = np.maximum(starts, offsets[doc_idx])
        is_nonempty = starts < stops
        return anchors[is_nonempty], starts[is_nonempty], (stops - starts)[is_nonempty]

    def _window_hashes(
        self, data: np.ndarray, positions: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        hashes = [np.zeros(0, np.uint64)]
        for chunk in (
            slice(start, start + _CHUNK_SIZE // 64)
            for start in range(0, len(windows), _CHUNK_SIZE // 64)
        ):
            lengths = windows[chunk] + self.window - 1
            all_hashes = _substring_hashes(
                _extract_spans(data, positions[chunk], lengths), self.window
            )
            hashes.append(
                mix64(
                    all_hashes[
                        concat_ranges(lengths.cumsum() - lengths, windows[chunk])
                    ]
                )
            )
        return np.concatenate(hashes)

    def _compare(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        """Build a suffix array over ``segments`` and return the duplicate windows, excluding first occurrences."""
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        text, offsets = flatten_bytes(segments["bytes"])
        is_window = np.zeros(len(text), bool)
        is_window[concat_ranges(offsets[:-1], segments["windows"].to_numpy())] = True
        suffixes = suffix_array(text)
        suffixes = suffixes[is_window[suffixes]]

        windows = np.ndarray(
            len(text) - self.window + 1, f"S{self.window}", text, strides=(1,)
        )
        is_run_start = np.ones(len(suffixes), bool)
        for start in range(0, len(suffixes), _CHUNK_SIZE):
            sorted_windows = windows[suffixes[start : start + _CHUNK_SIZE + 1]]
            is_run_start[start + 1 : start + _CHUNK_SIZE + 1] = (
                sorted_windows[1:] != sorted_windows[:-1]
            )
        is_window[np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))] = False

        duplicates = np.flatnonzero(is_window)
        segment_idx = np.searchsorted(offsets, duplicates, side="right") - 1
        run_starts, counts = find_runs(
            duplicates - np.arange(len(duplicates)), segment_idx
        )
        segment_idx = segment_idx[run_starts]
        starts = (
            segments["start"].to_numpy()[segment_idx]
            + duplicates[run_starts]
            - offsets[segment_idx]
        )
        return pa.record_batch(
            {
                "doc_id": segments["doc_id"].take(segment_idx),
                "start": starts,
                "windows": counts,
            }
        )


def _merge_spans(
    offsets: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document and return their sorted starts and stops."""
    starts, stops = np.sort(starts), np.sort(starts + lengths)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (starts[1:] > stops[:-1]) | np.isin(starts[1:], offsets)
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def _segments_to_table(
    ids: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    windows: np.ndarray,
    anchors: np.ndarray,
    data: pa.Array,
) -> pa.Table:
    """Build a table of segments, converting block positions to document ids and document-relative offsets."""
    doc_idx = np.searchsorted(offsets, positions, side="right") - 1
    columns = {
        "doc_id": ids[doc_idx],
        "start": positions - offsets[doc_idx],
        "windows": windows,
    }
    return pa.table(columns | {"anchor": anchors.view(np.int64), "bytes": data})
