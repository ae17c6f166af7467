"""Distributed corpus-wide counts of hashed keys, returned to the documents that contain the keys.

There are too many words, n-grams and substrings to broadcast, and exploding them to one row each would take many times
the size of the text. Instead, documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates
its keys and sends one request row, holding a packed key array, to each shard of the key space. The shard sums the
counts from all blocks and responds to each block with the totals, in request order.

With a very large number of blocks, each request would hold only a key or two, and the shard of a frequent word would
receive a request from every block. Requests are therefore tree-aggregated through as many levels of relays as needed to
bound the fan-out. A relay merges the requests from a group of blocks to a range of shards, forwards the merged
requests, and routes the totals back. Relays do not affect the counts.

Every step is a deterministic function of the input rows, so Spark can recompute any lost partition. The text is
shuffled once, and all passes reuse that shuffle output.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.arrays import (
    binary_array,
    sliding_uint64_view,
    flatten_bytes,
    find_runs,
)
from reelgauge.sizing import shuffle_partitions

BLOCK_BYTES = 3 * 2**20

# Enforced even if the session's shuffle partition count is far too low for the corpus.
_MAX_BLOCKS_PER_TASK = 256

# Maximum rows that a block, relay or shard sends or receives. About 100 GB needs no relays, and 3 PB needs one level.
MAX_FAN_OUT = 2**15

# The high bits of a key select its shard, and only this many low bytes are sent to it. A shard holds under a million
# keys, so fewer than one key in a million collides with another at any corpus size.
_KEY_BYTES = 5

# Most counts fit in one byte. Larger counts are replaced by this sentinel and stored in full in a separate column.
_ESCAPE = 255

_REQUEST_SCHEMA = "block long, shard long, keys binary, small binary, large binary"
_RESPONSE_SCHEMA = "block long, shard long, small binary, large binary"

# Must be called with exactly the keys that the block requested. Returns one row per key: the corpus-wide total of each
# weight, followed by a flag that is 1 if this is the first block containing the key and 0 otherwise.
CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows with a unique ``doc_id`` and a ``text``, split into ``count`` blocks, plus each counting pass's responses."""

    rows: DataFrame
    count: int
    partitions: int
    max_partners: int = MAX_FAN_OUT
    replies: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        [(total_bytes,)] = docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
        ).collect()
        min_blocks = (total_bytes or 1) / block_bytes
        n_blocks = math.ceil(
            max(
                min_blocks,
                min(8 * min_blocks, docs.sparkSession.sparkContext.defaultParallelism),
            )
        )
        partitions = max(shuffle_partitions(docs), n_blocks // _MAX_BLOCKS_PER_TASK)
        return cls(
            docs.withColumn("block", _block_id(n_blocks)).repartition(
                partitions, "block"
            ),
            n_blocks,
            partitions,
        )

    def counting(
        self,
        key_func: Callable[..., tuple[np.ndarray, np.ndarray]],
        blocks_per_shard: int = 1,
    ) -> DocumentBlocks:
        """Add a pass that counts keys across all blocks.

        ``key_func`` takes a block and one :data:`CountLookup` per previous pass. It returns uniformly hashed 64-bit keys,
        which may repeat, and a row of weights per key. A block should have under a million distinct keys; if it has far
        fewer, ``blocks_per_shard`` can be raised accordingly.
        """
        stage = _ShuffleStage.first(
            self.count, math.ceil(self.count / blocks_per_shard), self.max_partners
        )

        def build_requests(block: pa.Table, *lookups: CountLookup) -> pa.Table:
            return stage.requests(block["block"][0].as_py(), *key_func(block, *lookups))

        replies = stage.replies(
            self.map(build_requests, _REQUEST_SCHEMA), self.partitions
        )
        return replace(
            self,
            replies=(
                *self.replies,
                replies.withColumn("turn", F.lit(len(self.replies))),
            ),
        )

    def map(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block, sorted by ``doc_id``, and one :data:`CountLookup` per counting pass."""
        if not self.replies:
            return self.rows.groupBy("block").applyInArrow(
                lambda block: func(block.sort_by("doc_id")), schema
            )
        pass_ids = range(len(self.replies))

        def apply_with_lookups(block: pa.Table, replies: pa.Table) -> pa.Table:
            responses = [
                replies.filter(pc.equal(replies["turn"], pass_id)).sort_by("shard")
                for pass_id in pass_ids
            ]
            return func(
                block, *[partial(_lookup_totals, response) for response in responses]
            )

        return self._cogroup(
            reduce(DataFrame.union, self.replies), apply_with_lookups, schema
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, sorted by ``doc_id``, and the rows of ``other_df`` for that block's documents."""
        return self._cogroup(
            other_df.withColumn("block", _block_id(self.count)), func, schema
        )

    def _cogroup(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: func(block.sort_by("doc_id"), rows), schema
        )


def with_unit_weights(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each key with a single weight of one, for plain occurrence counts."""
    return keys, np.ones((len(keys), 1), np.uint8)


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))


@dataclass(frozen=True)
class _ShuffleStage:
    """One level of the aggregation tree, in which each destination covers ``span`` of the ``shards``.

    Each relay merges ``partners`` senders and splits its shard range as many ways, so it is the same size as a shard.
    """

    shards: int
    partners: int
    span: int

    @classmethod
    def first(cls, n_blocks: int, n_shards: int, max_fan_out: int) -> _ShuffleStage:
        n_stages = max(math.ceil(math.log2(n_blocks) / math.log2(max_fan_out)), 1)
        fan_out = min(math.ceil(n_blocks ** (1 / n_stages)), max_fan_out)
        return cls(n_shards, fan_out, fan_out ** (n_stages - 1))

    @property
    def following(self) -> _ShuffleStage:
        return replace(self, span=self.span // self.partners)

    def requests(
        self, sender_id: int, keys: np.ndarray, weights: np.ndarray
    ) -> pa.Table:
        """Build one row per destination with its sorted distinct keys and summed weights. Relays need untruncated keys."""
        order = np.argsort(keys)
        run_starts, _ = find_runs(keys := keys[order])
        keys = keys[run_starts]
        counts = np.add.reduceat(
            weights.take(order, axis=0), run_starts, dtype=np.int64
        )
        dest_ids = (
            (keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).astype(np.int64) // self.span
        starts, lengths = find_runs(dest_ids)
        key_width = _KEY_BYTES if self.span == 1 else 8
        low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_width]
        routing_columns = {
            "block": np.full(len(starts), sender_id),
            "shard": dest_ids[starts],
        }
        key_column = {"keys": binary_array(low_bytes.ravel(), lengths * key_width)}
        return pa.table(routing_columns | key_column | _pack_counts(counts, lengths))

    def replies(self, requests: DataFrame, partitions: int) -> DataFrame:
        """Return one row of corpus-wide totals for each row produced by :meth:`requests`."""
        if self.span == 1:
            return (
                requests.repartition(partitions, "shard")
                .groupBy("shard")
                .applyInArrow(_aggregate_requests, _RESPONSE_SCHEMA)
            )
        keyed_requests = requests.withColumn(
            "senders", F.expr(f"block DIV {self.partners}")
        )
        relays = keyed_requests.repartition(partitions, "senders", "shard").groupBy(
            "senders", "shard"
        )
        responses = self.following.replies(
            relays.applyInArrow(lambda rows: self._pass_on(rows), _REQUEST_SCHEMA),
            partitions,
        )
        relay_responses = responses.withColumn(
            "shards", F.expr(f"shard DIV {self.partners}")
        ).groupBy("block", "shards")
        return relays.cogroup(relay_responses).applyInArrow(
            _route_responses, _RESPONSE_SCHEMA
        )

    def _pass_on(self, requests: pa.Table) -> pa.Table:
        keys = flatten_bytes(requests["keys"])[0].view("<u8")
        return self.following.requests(
            requests["senders"][0].as_py(),
            keys,
            _unpack_counts(requests).reshape(len(keys), -1),
        )


def _route_responses(requests: pa.Table, replies: pa.Table) -> pa.Table:
    """Route a relay's responses to its senders. Only the first sender of a key inherits its first-occurrence flag."""
    requests = requests.sort_by("block")
    key_bytes, offsets = flatten_bytes(requests["keys"])
    unique_keys, first_indices, inverse = np.unique(
        key_bytes.view("<u8"), return_index=True, return_inverse=True
    )
    totals = (
        _unpack_counts(replies.sort_by("shard"))
        .reshape(len(unique_keys), -1)
        .take(inverse, axis=0)
    )
    totals[:, -1] &= first_indices[inverse] == np.arange(len(inverse))
    routing_columns = {name: requests[name] for name in ("block", "shard")}
    return pa.table(routing_columns | _pack_counts(totals, np.diff(offsets) // 8))


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    requests = requests.sort_by("block")
    low_bytes, offsets = flatten_bytes(requests["keys"])
    keys = sliding_uint64_view(low_bytes)[::_KEY_BYTES] << np.uint64(
        64 - 8 * _KEY_BYTES
    )
    counts = _unpack_counts(requests).reshape(len(keys), -1)

    order = np.argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    totals = np.zeros((len(keys), counts.shape[1] + 1), np.int64)
    totals[order, :-1] = np.repeat(
        np.add.reduceat(counts.take(order, axis=0), run_starts), run_lengths, axis=0
    )
    totals[np.minimum.reduceat(order, run_starts), -1] = 1
    routing_columns = {name: requests[name] for name in ("block", "shard")}
    return pa.table(
        routing_columns | _pack_counts(totals, np.diff(offsets) // _KEY_BYTES)
    )


def _lookup_totals(replies: pa.Table, keys: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros((0, 2), np.int64)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return _unpack_counts(replies).reshape(len(unique_keys), -1).take(inverse, axis=0)


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Encode ``counts`` as the ``small`` and ``large`` columns, one entry per consecutive slice of ``lengths`` rows."""
    values = counts.ravel()
    lengths = lengths * counts.shape[1]
    large_indices = np.flatnonzero(values >= _ESCAPE)
    large_lengths = np.diff(np.searchsorted(large_indices, lengths.cumsum()), prepend=0)
    return {
        "small": binary_array(np.minimum(values, _ESCAPE).astype(np.uint8), lengths),
        "large": binary_array(values[large_indices].astype("<i8"), large_lengths),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    values = flatten_bytes(rows["small"])[0].astype(np.int64)
    values[values == _ESCAPE] = flatten_bytes(rows["large"])[0].view("<i8")
    return values
