"""Pack documents into training sequences, ordered along a Hilbert space-filling curve.

Documents that are close on the curve use similar tokens, so each sequence contains related texts. Documents are
concatenated in that order and split at every multiple of the sequence length, so only the last sequence can be short.

Each text is tokenized once. The ordering and prefix sums are computed on a few metadata columns per document, and the
tokens are shuffled at most once, when they are joined to their positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.arrays import (
    binary_array,
    flatten_bytes,
    concat_ranges,
    split_batches_by_size,
)
from reelgauge.llm.corpus import readable_text
from reelgauge.llm.hilbert import hilbert_sort_keys
from reelgauge.llm.tokens import Encoder, Vocabulary, read_vocabulary
from reelgauge.operators.joins import broadcast_if_small
from reelgauge.operators.ordering import with_running_aggregates
from reelgauge.sizing import spread
from reelgauge.workspace import checkpoint, materialize

PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_BATCH_BYTES = 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    separator_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize documents, append ``separator_id`` to each, and split them into pieces at sequence boundaries.

    Each output row is one piece: ``doc_id``, ``copy``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers.
    ``tokenizer_path`` is a local ``tokenizers`` file whose contents are serialized with the tasks.

    All rows are packed, including those with a null id. Rows with the same id, such as those from source mixing, are
    numbered by ``copy``. Rows are sorted by copy number before curve key to keep duplicates apart, with ties broken by
    id. Null or empty text produces only the separator, and a long text can span many sequences. Other columns are
    ignored, and empty input returns an empty result.
    """
    if (
        sequence_length < 1
        or not 1 <= dimensions <= 16
        or not 0 <= separator_id < 2**32
    ):
        raise ValueError(
            "need a positive sequence length, 1 to 16 dimensions and an unsigned 32-bit separator"
        )
    vocabulary = read_vocabulary(tokenizer_path)
    storage_dtype = "<u2" if max(vocabulary.largest_id, separator_id) < 2**16 else "<u4"
    tokenize = partial(
        _tokenize, vocabulary, np.array([separator_id], storage_dtype), dimensions
    )
    texts = spread(
        docs.select(F.col("doc_id").cast("long"), readable_text().alias("text"))
    )
    tokenized = materialize(
        texts.mapInArrow(
            tokenize, "doc_id long, curve_key long, doc_tokens long, ids binary"
        ).withColumns(
            {"checksum": F.xxhash64("ids"), "serial": F.monotonically_increasing_id()}
        ),
        "tokens",
    )

    with_copy_index = _with_prefix_sum(
        tokenized.drop("ids"), "copy", "1", by=["doc_id"], order=["checksum", "serial"]
    )
    with_positions = _with_prefix_sum(
        with_copy_index,
        "position",
        "doc_tokens",
        by=[],
        order=["copy", "curve_key", "doc_id"],
    )
    positions = broadcast_if_small(
        checkpoint(with_positions.select("serial", "copy", "position"))
    )
    documents = tokenized.join(positions, "serial").select(
        "doc_id", "copy", "doc_tokens", "position", "ids"
    )
    return documents.mapInArrow(
        partial(_split_into_pieces, sequence_length, storage_dtype), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, padding_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``doc_ids``, ``offsets``, ``length`` and padded token ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * sequence_length, F.lit(padding_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    array_columns = [
        F.col(f"pieces.{name}").alias(f"{name}s") for name in ("doc_id", "offset")
    ]
    return sequences.select(
        "sequence_id", *array_columns, "length", padded_ids.alias("ids")
    )


def _with_prefix_sum(
    df: DataFrame,
    output_column: str,
    value_expr: str,
    *,
    by: list[str],
    order: list[str],
) -> DataFrame:
    """Add ``output_column``, the exclusive prefix sum of ``value_expr`` per group. ``order`` must not have ties.

    Range partitioning splits even a single huge group evenly. Partition bounds are sampled, so the partitioned data is
    checkpointed before use to keep them stable.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("part", F.spark_partition_id())
    )
    running_sums = with_running_aggregates(
        partitioned,
        {output_column: F.expr(value_expr)},
        by=by,
        order=[F.asc(column) for column in order],
        block=F.col("part"),
    )
    return running_sums.select(
        *df.columns, (F.col(output_column) - F.expr(value_expr)).alias(output_column)
    )


def _tokenize(
    vocabulary: Vocabulary,
    separator: np.ndarray,
    dimensions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches_by_size(batches, _BATCH_BYTES, "text"):
        encoder = encoder or Encoder(vocabulary)
        token_ids = [
            np.append(encoder.encode(text).astype(separator.dtype), separator)
            for text in batch["text"].to_pylist()
        ]
        lengths = np.array([len(ids) for ids in token_ids])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_sort_keys(token_ids, dimensions),
                "doc_tokens": lengths,
                "ids": binary_array(np.concatenate(token_ids), lengths),
            }
        )


def _split_into_pieces(
    sequence_length: int, storage_dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES, "ids"):
        doc_starts = batch["position"].to_numpy()
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        piece_counts = (
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "copy": batch["copy"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": lengths,
                "doc_tokens": batch["doc_tokens"].take(doc_indices),
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "ids": binary_array(
                    flatten_bytes(batch["ids"])[0].view(storage_dtype).astype("<u4"),
                    lengths,
                ),
            }
        )
