"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), using only built-in functions.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer id (the ``name``
column). Pairs of adjacent ids are then sorted and assigned ids in the same way, level by level, until each document has
a single id. Ids come from comparing contents, never from a hash, so two documents get the same final id if and only if
their texts are equal.

The text is shuffled once. Each subsequent level shuffles only integers, half as many as the previous level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.llm.corpus import select_document_texts, filter_documents
from reelgauge.operators.joins import (
    broadcast_if_small,
    find_skewed_keys,
    skew_aware_join,
)
from reelgauge.sizing import size_of, spread
from reelgauge.workspace import checkpoint, materialize

WHITESPACE = " \t\n\x0b\x0c\r"

# Metadata columns of a chunk: its document's id and length in characters and in blocks, and the chunk's index within
# that document.
_CHUNK_COLUMNS = ("doc_id", "n_chars", "n_blocks", "place")


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace and return the UTF-8 bytes used for comparison."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text).cast(
        "binary"
    )


def exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. Each group keeps the document with the most characters,
    breaking ties by smallest id. Null, empty and blank texts form one group. Long texts only add levels, one per
    doubling in length. Rows with a null id are dropped and ids are deduplicated. Other columns are ignored, and empty
    input returns an empty result.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    keep_id = F.min(F.struct(-F.col("n_chars"), "doc_id")).doc_id
    groups = content_ids.groupBy("level", "name").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = checkpoint(groups.filter("group_size > 1"))
    return (
        skew_aware_join(
            content_ids,
            duplicate_groups,
            ["level", "name"],
            load="group_size",
            spread_by="doc_id",
            how="left",
        )
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
        )
        .withColumn("kept", F.col("doc_id") == F.col("keep_id"))
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return the documents that :func:`exact_duplicates` keeps, with all their columns."""
    return filter_documents(docs, exact_duplicates(docs, block_bytes))


def assign_content_ids(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return each document's ``n_chars`` and a content id ``(level, name)`` shared by its exact duplicates and no others.

    Ids are derived from sort positions in this run, so they are not comparable across runs.
    """
    if block_bytes < 1:
        raise ValueError(f"a block must hold at least one byte, got {block_bytes}")
    levels = [
        _assign_chunk_ids(
            _split_into_blocks(spread(select_document_texts(docs)), block_bytes)
        )
    ]
    [(max_blocks,)] = levels[0].agg(F.max("n_blocks")).collect()
    for level in range(((max_blocks or 1) - 1).bit_length()):
        levels.append(
            _assign_chunk_ids(
                _pair_adjacent_chunks(levels[-1].filter(F.col("n_blocks") > 2**level))
            )
        )
    final_ids = [
        chunk_ids.filter(F.col("n_blocks") <= 2**level).select(
            "doc_id", "n_chars", F.lit(level).alias("level"), "name"
        )
        for level, chunk_ids in enumerate(levels)
    ]
    return reduce(DataFrame.union, final_ids)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into the first level's fixed-size chunks. An empty text produces one empty block."""
    n_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(1), n_blocks * block_bytes, F.lit(block_bytes))
    blocks = F.transform(starts, lambda start: F.substring("bytes", start, block_bytes))
    return (
        texts.select(
            "doc_id",
            F.length("text").alias("n_chars"),
            remove_whitespace(F.col("text")).alias("bytes"),
        )
        .select("doc_id", "n_chars", n_blocks.alias("n_blocks"), blocks.alias("blocks"))
        .select(
            "doc_id",
            "n_chars",
            "n_blocks",
            F.posexplode_outer("blocks").alias("place", "content"),
        )
    )


def _pair_adjacent_chunks(chunk_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's chunks and checkpoint them. An unpaired trailing id is padded with null."""
    pair_columns = [
        F.max(F.when(F.col("place") % 2 == side, F.col("name"))).alias(f"half_{side}")
        for side in (0, 1)
    ]
    by_pair = chunk_ids.groupBy(
        "doc_id", "n_chars", "n_blocks", F.shiftright("place", 1).alias("place")
    )
    return checkpoint(by_pair.agg(F.struct(*pair_columns).alias("content")))


def _assign_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Replace each ``content`` with an id, ``name``: the sorted position of the first chunk with the same content.

    The hash is used only for partitioning. Skewed contents are salted across several tasks, each of which assigns its
    own id and keeps one representative; sorting those few representatives then maps their ids to one canonical id.
    """
    hashed_df = chunks.withColumn("route", F.xxhash64("content"))
    skewed_keys = find_skewed_keys(hashed_df, ["route"])
    group_keys = ["route", "salt", "content"]
    representative = F.when(
        F.col("salt").isNotNull() & (F.col("name") == F.col("position")),
        F.col("content"),
    )
    chunk_ids = materialize(
        hashed_df.join(F.broadcast(skewed_keys), "route", "left")
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "place"), F.col("_salts")))
        .repartition("route", "salt")
        .sortWithinPartitions(*group_keys)
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("name", F.min("position").over(Window.partitionBy(*group_keys)))
        .select(*_CHUNK_COLUMNS, "name", representative.alias("specimen")),
        "names",
    )
    if size_of(skewed_keys) == 0:
        return chunk_ids.drop("specimen")

    canonical_id = F.min("name").over(Window.partitionBy("specimen")).alias("united")
    id_mapping = broadcast_if_small(
        checkpoint(
            chunk_ids.filter(F.col("specimen").isNotNull()).select("name", canonical_id)
        )
    )
    return chunk_ids.join(id_mapping, "name", "left").select(
        *_CHUNK_COLUMNS, F.coalesce("united", "name").alias("name")
    )
