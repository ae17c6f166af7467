"""Detect near-duplicate documents by the weighted Jaccard similarity of their bags (multisets) of word shingles.

Documents with identical bags are collapsed to one representative. The rest are bucketed by locality-sensitive hashing
(LSH): documents whose BagMinHash signatures match in a band share a bucket. Matching documents are linked, and a class
is a connected component of those links. Buckets are neither capped nor expanded into all pairs:

1. Prune documents that share too few shingles with the other candidates to reach the threshold.
2. Compare each bucket member with the bucket's most central member. This merges a group of near duplicates of any
   size with a few comparisons per member.
3. Prune again, this time removing documents with too few shingles that occur outside their current class. This
   separates groups that share only boilerplate, without comparing their members.
4. In buckets that still contain several classes, compare the members outside the largest class with the other classes,
   in tiles. Pairs within a class are skipped because they cannot change the result.

A pair is joined to its texts only if it passes a prefilter on sizes, parities and signatures, and is linked only after
its exact multiset overlap is verified, so there are no false positives. With the defaults, the false negative
probability is three in a million for a pair at the threshold, and below one in a hundred million at similarity 0.85.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_batches_by_size,
)
from reelgauge.llm.bag_minhash import bag_minhash
from reelgauge.llm.corpus import (
    select_document_texts,
    filter_documents,
    readable_text,
    min_id_components,
)
from reelgauge.llm.counting import DocumentBlocks, CountLookup, with_unit_weights
from reelgauge.llm.words import extend, hash_words
from reelgauge.operators.components import connected_components
from reelgauge.operators.joins import (
    MIN_SPLIT_ROWS,
    broadcast_if_small,
    skew_aware_join,
    might_contain,
)
from reelgauge.sizing import fits_broadcast, shuffle_partitions, size_of, spread
from reelgauge.workspace import checkpoint, materialize

_SIGNATURE_SCHEMA = "doc_id long, bag binary, buckets array<long>, sketch array<long>"
_SHINGLE_STATS_SCHEMA = "doc_id long, text string, centrality long, size long, shared long, parities array<long>"

_BATCH_BYTES = 2**20

# Bits of each signature component kept in the sketch, enough to estimate similarity.
_SKETCH_BITS = 4

# Number of 64-bit words in a document's parity bitmap. Each bit is the parity of the shared shingles that hash to it.
_PARITY_WORDS = 16

# Approximate number of members per tile when a large bucket is split.
_TILE_ROWS = 256

# Keeps each task's top-k bucket sketch under 200 kB, regardless of the number of shuffle partitions.
_MAX_CROWDED_BUCKETS = 4_096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria for linking documents, and the LSH layout: ``bands`` bands of ``band_length`` components."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_length) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and all counts at least 1, got {self}"
            )

    @property
    def components(self) -> int:
        return self.bands * self.band_length


class _Candidates(NamedTuple):
    """Documents that may have a near duplicate.

    ``members`` has one row per document and ``bucket``. Its ``centrality`` is the total size of the document's buckets.
    """

    members: DataFrame
    profiles: DataFrame
    texts: DataFrame


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``, the smallest id in its connected component, and flag that id as ``kept``.

    Words are lowercased runs of letters and digits, and shingles are counted with multiplicity. A text shorter than
    one shingle is treated as a single shingle. A text with no words matches only identical texts, and null text is
    treated as empty. Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored,
    and empty input returns an empty result.
    """
    texts = select_document_texts(docs, readable_text)
    processor = _ShingleProcessor(similarity)
    signatures = materialize(
        spread(texts).mapInArrow(processor.sign, _SIGNATURE_SCHEMA), "signed"
    )
    duplicate_bags = (
        signatures.groupBy("bag")
        .agg(F.min("doc_id").alias("b"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    exact_duplicates = skew_aware_join(
        signatures.select("doc_id", "bag"),
        checkpoint(duplicate_bags),
        ["bag"],
        load="copies",
        spread_by="doc_id",
    )
    exact_duplicates = checkpoint(
        exact_duplicates.filter("doc_id != b").select("doc_id", "b")
    )

    candidates = _find_candidates(
        _shared_bucket_entries(signatures, exact_duplicates),
        texts,
        signatures,
        processor,
    )
    links = _verified(
        _pairs_with_centres(candidates, similarity), candidates.texts, processor
    )

    initial_classes = connected_components(links).selectExpr(
        "node AS doc_id", "component AS class"
    )
    entries = checkpoint(
        candidates.members.select("doc_id", "bucket").join(
            initial_classes, "doc_id", "left"
        )
    )
    candidates = _find_candidates(
        _filter_multi_class_buckets(entries), candidates.texts, signatures, processor
    )
    links = links.union(
        _verified(
            _pairs_across_classes(candidates, similarity), candidates.texts, processor
        )
    )

    classes = min_id_components(links.union(exact_duplicates))
    return (
        signatures.join(
            broadcast_if_small(classes), F.col("doc_id") == F.col("node"), "left"
        )
        .select("doc_id", F.coalesce("smallest", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicates` class, with all its columns."""
    return filter_documents(docs, near_duplicates(docs, similarity))


def _effective_class_id() -> Column:
    """Return ``class``, falling back to ``doc_id`` because a null class denotes a singleton."""
    return F.coalesce("class", "doc_id")


def _shared_bucket_entries(
    signatures: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return one row per document and non-singleton bucket, excluding ``exact_duplicates``.

    The result has a null ``class`` and is checkpointed.
    """
    deduplicated = signatures.select("doc_id", "buckets").join(
        broadcast_if_small(exact_duplicates), "doc_id", "anti"
    )
    if not fits_broadcast(exact_duplicates):
        # Materialize so that each pass over the entries does not repeat the join's shuffle.
        deduplicated = materialize(deduplicated, "distinct")
    entries = _with_bucket_sizes(
        deduplicated.select("doc_id", F.explode("buckets").alias("bucket"))
    )
    return checkpoint(
        entries.filter("members > 1").withColumn("class", F.lit(None).cast("long"))
    )


def _with_bucket_sizes(entries: DataFrame) -> DataFrame:
    """Add a ``members`` column with the size of each entry's ``bucket``.

    Nearly all buckets are singletons, so aggregating and joining back would shuffle the entries twice, whereas a window
    shuffles them once. Only the few skewed buckets that are too large for one task are aggregated and joined.
    """
    bucket_size = F.count("*").over(Window.partitionBy("bucket"))
    if not (skewed_buckets := _crowded_buckets(entries)):
        return entries.withColumn("members", bucket_size)
    is_skewed = F.col("bucket").isin(skewed_buckets)
    sizes = checkpoint(
        entries.filter(is_skewed).groupBy("bucket").agg(F.count("*").alias("members"))
    )
    skewed_entries = skew_aware_join(
        entries.filter(is_skewed), sizes, ["bucket"], load="members", spread_by="doc_id"
    )
    return (
        entries.filter(~is_skewed)
        .withColumn("members", bucket_size)
        .unionByName(skewed_entries)
    )


def _crowded_buckets(entries: DataFrame) -> list[int]:
    """Return the skewed buckets: those with more entries than roughly an average shuffle partition.

    The estimate affects only the execution plan, not the computed bucket sizes.
    """
    k = min(shuffle_partitions(entries), _MAX_CROWDED_BUCKETS)
    [(top_buckets, total)] = entries.selectExpr(
        f"approx_top_k(bucket, {k}, {3 * k})", "count(*)"
    ).collect()
    return [
        bucket
        for bucket, count in top_buckets
        if count > max(total / k, MIN_SPLIT_ROWS)
    ]


def _filter_multi_class_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket contains multiple classes, add the bucket size as ``members``, and checkpoint."""
    is_mixed = (F.min(_effective_class_id()) < F.max(_effective_class_id())).alias(
        "is_mixed"
    )
    sizes = checkpoint(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"), is_mixed)
        .filter("members > 1")
    )
    return checkpoint(
        skew_aware_join(
            entries, sizes, ["bucket"], load="members", spread_by="doc_id"
        ).filter("is_mixed")
    )


def _find_candidates(
    entries: DataFrame,
    texts: DataFrame,
    signatures: DataFrame,
    processor: _ShingleProcessor,
) -> _Candidates:
    """Return the documents in ``entries`` that may match a document outside their class.

    ``entries`` should be checkpointed, with columns ``doc_id``, ``class``, ``bucket`` and ``members`` (the bucket size).
    """
    candidate_docs = checkpoint(
        entries.groupBy("doc_id", "class").agg(F.sum("members").alias("centrality"))
    )

    may_be_candidate = might_contain(candidate_docs, ["doc_id"])
    with_texts = texts.filter(may_be_candidate).join(candidate_docs, "doc_id")
    shingle_stats = (
        DocumentBlocks.of(materialize(with_texts, "candidates"))
        .counting(processor.shingle_keys)
        .map(processor.measure, _SHINGLE_STATS_SCHEMA)
    )
    linkable = materialize(
        shingle_stats.filter(
            F.col("shared") / F.col("size") >= processor.similarity.threshold
        ),
        "linkable",
    )
    members = entries.join(linkable, "doc_id").select(
        "bucket", "doc_id", _effective_class_id().alias("class"), "centrality"
    )
    profiles = linkable.join(signatures.filter(may_be_candidate), "doc_id").select(
        "doc_id", _similarity_profile(processor.similarity)
    )
    return _Candidates(
        checkpoint(members), checkpoint(profiles), linkable.select("doc_id", "text")
    )


def _similarity_profile(similarity: SimilarityConfig) -> Column:
    """Build the struct compared by :func:`_passes_prefilter`, with one field per 64-bit parity and sketch word.

    The JVM does not JIT-compile methods over 8,000 bytes, and with array lookups or nullable fields the generated join
    code would exceed that limit. The words are never null; ``coalesce`` only marks them as non-nullable for Spark.
    """
    lengths = {
        "parities": _PARITY_WORDS,
        "sketch": math.ceil(similarity.components / 64) * _SKETCH_BITS,
    }
    positions = [(name, i) for name, length in lengths.items() for i in range(length)]
    fields = [
        F.coalesce(F.col(name)[i], F.lit(0)).alias(f"{name}_{i}")
        for name, i in positions
    ]
    return F.struct("size", "shared", *fields).alias("profile")


def _passes_prefilter(similarity: SimilarityConfig) -> Column:
    """Return a predicate for whether the ``profile`` and ``other`` columns could reach the similarity threshold.

    The overlap is bounded by each document's shared shingle count, and each differing parity bit implies a shared
    shingle that occurs in only one of the two. By Hoeffding's inequality, the probability that a true match differs in
    more signature components than allowed here is below one in a billion.
    """

    def hamming_distance_sql(field: str, num_words: int, num_planes: int) -> str:
        xor_terms = [
            f"(profile.{field}_{i} ^ other.{field}_{i})"
            for i in range(num_words * num_planes)
        ]
        return " + ".join(
            f"bit_count({' | '.join(xor_terms[word::num_words])})"
            for word in range(num_words)
        )

    def meets_threshold(overlap: str) -> Column:
        return (
            F.expr(f"{overlap} / (profile.size + other.size - {overlap})")
            >= similarity.threshold
        )

    max_distance = similarity.components * (1 - similarity.threshold) + math.sqrt(
        similarity.components * math.log(1e9) / 2
    )
    return (
        meets_threshold("least(profile.shared, other.shared)")
        & (
            F.expr(
                hamming_distance_sql(
                    "sketch", math.ceil(similarity.components / 64), _SKETCH_BITS
                )
            )
            <= max_distance
        )
        & meets_threshold(
            f"((profile.shared + other.shared - ({hamming_distance_sql('parities', _PARITY_WORDS, 1)})) DIV 2)"
        )
    )


def _pairs_with_centres(
    candidates: _Candidates, similarity: SimilarityConfig
) -> DataFrame:
    members, profiles, _ = candidates
    centre_id = F.max(F.struct("centrality", "doc_id")).doc_id
    centres = members.groupBy("bucket").agg(
        centre_id.alias("other_id"), F.count("*").alias("members")
    )
    with_centres = skew_aware_join(
        members, checkpoint(centres), ["bucket"], load="members", spread_by="doc_id"
    )
    pairs = checkpoint(
        with_centres.filter("doc_id != other_id")
        .select("doc_id", "other_id")
        .distinct()
    )
    with_centre_profiles = skew_aware_join(
        pairs, profiles.toDF("other_id", "other"), ["other_id"], spread_by="doc_id"
    )
    return with_centre_profiles.join(profiles, "doc_id").filter(
        _passes_prefilter(similarity)
    )


def _pairs_across_classes(
    candidates: _Candidates, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that share a bucket, belong to different classes and pass the prefilter."""
    members, profiles, _ = candidates
    bucket_stats = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "class")).alias("largest"),
            F.sum("count").alias("members"),
        )
    )
    with_stats = skew_aware_join(
        members,
        checkpoint(bucket_stats),
        ["bucket"],
        load="members",
        spread_by="doc_id",
    )
    multi_class_members = with_stats.filter("members > largest.count").join(
        profiles, "doc_id"
    )

    # Tile each bucket as a grid: hash members outside the largest class to rows, and all members to columns.
    grid_rows = F.ceil(F.expr("members - largest.count") / _TILE_ROWS)
    grid_columns = F.ceil(F.col("members") / _TILE_ROWS)
    left = multi_class_members.filter("class != largest.class").select(
        "bucket",
        F.pmod(F.xxhash64("doc_id"), grid_rows).alias("row"),
        F.explode(F.sequence(F.lit(0), grid_columns - 1)).alias("column"),
        "doc_id",
        "profile",
        "class",
    )
    right = multi_class_members.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), grid_rows - 1)).alias("row"),
        F.pmod(F.xxhash64("doc_id"), grid_columns).alias("column"),
        F.col("doc_id").alias("other_id"),
        F.col("profile").alias("other"),
        F.nullif("class", "largest.class").alias("other_class"),
    )
    join_keys = ["bucket", "row", "column"]
    num_partitions = shuffle_partitions(members)
    needs_comparison = F.col("other_class").isNull() | (
        F.col("class") < F.col("other_class")
    )
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.filter(needs_comparison & _passes_prefilter(similarity))


def _verified(
    pairs: DataFrame, texts: DataFrame, processor: _ShingleProcessor
) -> DataFrame:
    """Verify ``(doc_id, other_id)`` pairs by exact similarity and return the matches as checkpointed ``(a, b)`` links."""
    id_columns = ["doc_id", "other_id"]
    pairs = checkpoint(
        pairs.select(
            F.least(*id_columns).alias("a"), F.greatest(*id_columns).alias("b")
        ).distinct()
    )
    if size_of(pairs) == 0:
        return pairs
    # Explode each pair into its two documents, join their texts and regroup. Documents in very many pairs are salted.
    exploded = pairs.withColumns(
        {"pair": F.xxhash64("a", "b"), "doc_id": F.explode(F.array("a", "b"))}
    )
    text_aggs = [
        F.max(F.when(F.col("doc_id") == F.col(side), F.col("text"))).alias(
            f"text_{side}"
        )
        for side in "ab"
    ]
    with_texts = skew_aware_join(
        exploded, texts, ["doc_id"], spread_by="pair"
    ).repartition(shuffle_partitions(pairs), "a", "b")
    return checkpoint(
        with_texts.groupBy("a", "b")
        .agg(*text_aggs)
        .mapInArrow(processor.verify, "a long, b long")
    )


@dataclass(frozen=True)
class _ShingleProcessor:
    """Arrow batch operations that shingle document text to compute signatures, statistics and exact similarity."""

    similarity: SimilarityConfig

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's 128-bit ``bag`` digest, LSH ``buckets`` and ``sketch`` (stored as bit planes)."""
        bands = self.similarity.bands
        components = self.similarity.components
        for batch in split_batches_by_size(batches, _BATCH_BYTES, "text"):
            shingles, offsets, doc_indices = self._shingles(batch["text"])
            run_starts, weights = find_runs(shingles, doc_indices)
            signatures = bag_minhash(
                shingles[run_starts], weights, doc_indices[run_starts], components
            )
            buckets = reduce(
                extend,
                np.split(signatures, self.similarity.band_length, axis=1),
                mix64(np.arange(bands)),
            )
            low_bytes = np.pad(
                signatures.astype(np.uint8), ((0, 0), (0, -components % 64))
            )
            sketches = np.hstack(
                [
                    np.packbits(low_bytes & (1 << bit), axis=1)
                    for bit in range(_SKETCH_BITS)
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bag": [
                        _digest(shingles[start:stop].tobytes(), 16)
                        for start, stop in pairwise(offsets)
                    ],
                    "buckets": list_array(
                        buckets.view(np.int64).ravel(), np.full(len(batch), bands)
                    ),
                    "sketch": list_array(
                        sketches.view("<i8").ravel(),
                        np.full(len(batch), sketches.shape[1] // 8),
                    ),
                }
            )

    def shingle_keys(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return with_unit_weights(self._overall_and_in_class(block)[0])

    def measure(self, block: pa.Table, shingle_totals: CountLookup) -> pa.Table:
        """Add each bag's ``size``, its number of shingles ``shared`` with another class, and their ``parities``."""
        keys, offsets, has_class = self._overall_and_in_class(block)
        shingles = keys[: offsets[-1]]
        totals = shingle_totals(keys)[:, 0]
        in_class_counts = np.ones(offsets[-1], np.int64)
        in_class_counts[has_class] = totals[offsets[-1] :]
        is_shared = totals[: offsets[-1]] > in_class_counts
        doc_indices = np.repeat(np.arange(len(block)), np.diff(offsets))[is_shared]
        word, bit = np.divmod(
            (shingles[is_shared] % np.uint64(64 * _PARITY_WORDS)).astype(np.int64), 64
        )
        parities = np.zeros(len(block) * _PARITY_WORDS, np.int64)
        np.bitwise_xor.at(parities, doc_indices * _PARITY_WORDS + word, 1 << bit)
        return (
            block.drop_columns(["block", "class"])
            .append_column("size", [np.diff(offsets)])
            .append_column("shared", [np.bincount(doc_indices, minlength=len(block))])
            .append_column(
                "parities", list_array(parities, np.full(len(block), _PARITY_WORDS))
            )
        )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES, "text_a", "text_b"):
            texts = pc.dictionary_encode(
                pa.concat_arrays([batch["text_a"], batch["text_b"]])
            )
            shingles, offsets = self._numbered_shingles(texts.dictionary)
            bags, pairs = np.split(
                shingles, offsets[1:-1]
            ), texts.indices.to_numpy().reshape(2, -1)
            overlaps = np.array(
                [
                    len(np.intersect1d(bags[a], bags[b], assume_unique=True))
                    for a, b in pairs.T
                ]
            )
            unions = np.diff(offsets)[pairs].sum(axis=0) - overlaps
            yield batch.select(["a", "b"]).filter(
                overlaps / unions >= self.similarity.threshold
            )

    def _overall_and_in_class(
        self, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return global then per-class shingle keys in one array, document offsets, and a per-shingle has-class mask."""
        shingles, offsets = self._numbered_shingles(block["text"])
        has_class = np.repeat(block["class"].is_valid().to_numpy(), np.diff(offsets))
        class_hashes = np.repeat(
            mix64(block["class"].fill_null(0).to_numpy()), np.diff(offsets)
        )
        return (
            np.concatenate(
                [shingles, extend(class_hashes[has_class], shingles[has_class])]
            ),
            offsets,
            has_class,
        )

    def _shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle hashes sorted within each document, document offsets, and each shingle's document index."""
        width = self.similarity.shingle_words
        word_hashes, word_counts = hash_words(texts)
        # Zero-pad short texts to one full shingle. For a text with no words, hash its raw bytes as a single word.
        padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
        for doc_index in np.flatnonzero(word_counts == 0):
            padded[padded_offsets[doc_index]] = int.from_bytes(
                _digest(texts[doc_index].as_buffer(), 8)
            )

        window_hashes = reduce(
            extend,
            [padded[shift : len(padded) - width + 1 + shift] for shift in range(width)],
        )
        shingle_counts = np.diff(padded_offsets) - width + 1
        shingles = window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets):
            shingles[start:stop].sort()
        return (
            shingles,
            offsets,
            np.repeat(np.arange(len(shingle_counts)), shingle_counts),
        )

    def _numbered_shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Give each occurrence of a shingle a distinct hash, so that set intersection equals multiset intersection."""
        shingles, offsets, doc_indices = self._shingles(texts)
        return (
            shingles
            + concat_ranges(0, find_runs(shingles, doc_indices)[1]).astype(np.uint64)
            * GOLDEN_GAMMA,
            offsets,
        )


def _digest(content: bytes | pa.Buffer, size: int) -> bytes:
    return hashlib.blake2b(content, digest_size=size).digest()
