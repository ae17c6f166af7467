"""Near-duplicate embedding detection by tiled matrix multiplication of int8 codes, with no false negatives.

A unit vector ``u`` is quantised to a scale times an int8 vector and stored with the norm ``r`` of the residual. By the
Cauchy-Schwarz inequality, the dot product of two such approximations differs from the cosine similarity by at most
``r + r' + r r'``. Pairs whose upper bound is below the threshold are pruned using only the codes; the remaining
candidates are verified in double precision.

The vectors of each label are hash-partitioned into tiles of bounded size, and a task compares two tiles at a time. Only
the codes are replicated to every tile pair; a full vector is shuffled only to tile pairs where it has a candidate
match. A tile pair returns one row per matched vector, never the edge list. The search is exhaustive, so its cost is
quadratic in the number of distinct vectors per label: on a large table, use cluster ids as labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.arrays import binary_array, flatten_bytes
from reelgauge.llm.corpus import deduplicate_by_id, min_id_components
from reelgauge.operators.components import union_edges
from reelgauge.operators.joins import skew_aware_join
from reelgauge.sizing import shuffle_partitions
from reelgauge.workspace import checkpoint, materialize

_TILE_PAIR_KEYS = ("family", "low", "high")
_QUANTISED_SCHEMA = "vec_id long, family long, tiles long, tile long, copies long, embedding array<double>"
_CANDIDATE_SCHEMA = "low long, high long, vec_id long"

# Maximum number of elements in a tile or in any intermediate matrix.
_MAX_MATRIX_CELLS = 2**20

# Larger tiles reduce code replication, but a label with enough rows gets at least this many tiles for parallelism.
_USUAL_TILES, _LEAST_TILE_ROWS = 8, 512

# Well above the rounding error of evaluating the bound in single precision.
_ROUNDING_MARGIN = 1e-5


def embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 16_384
) -> DataFrame:
    """Match vectors with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns, per ``vec_id``: ``n_links`` (its number of matches), ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that id is its own). A vector has no matches if its label is null, or if it is null,
    empty, all zeros or contains a null or non-finite value. Vectors of different dimensions never match. Identical
    vectors match each other and are deduplicated before the search. Rows with a null id are dropped and ids are
    deduplicated. Other columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1 or tile_rows < 1:
        raise ValueError(
            "the threshold must be a cosine, and a tile must hold at least one vector"
        )
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>")
    )
    vectors = deduplicate_by_id(typed_df, "vec_id", "embedding")
    valid_df = vectors.filter(
        F.col("label").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    )
    distinct_df = checkpoint(
        valid_df.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    matches = checkpoint(
        _search_tile_pairs(
            materialize(_tile_and_quantise(distinct_df, tile_rows), "codes"), threshold
        )
    )
    duplicate_nodes = checkpoint(
        distinct_df.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .filter("copies > 1 OR links > 0")
        .join(
            min_id_components(matches.selectExpr("node AS a", "root AS b")),
            "node",
            "left",
        )
    )
    matched_df = skew_aware_join(
        valid_df,
        duplicate_nodes,
        ["label", "embedding"],
        load="copies",
        spread_by="vec_id",
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS links",
        "coalesce(smallest, node) AS smallest",
    )
    return (
        vectors.select("vec_id")
        .join(matched_df, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise and quantise each row, returning the int8 codes, their scales and the residual norms."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _tile_and_quantise(distinct_df: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each ``family`` (same label and dimension) into ``tiles`` of similar size and add the int8 codes."""
    with_width = distinct_df.withColumn("width", F.size("embedding"))
    group_sizes = with_width.groupBy("label", "width").agg(
        F.min("node").alias("family"), F.count("*").alias("members")
    )
    rows_per_tile = F.least(
        F.lit(tile_rows), F.ceil(_MAX_MATRIX_CELLS / F.col("width"))
    )
    min_tiles = F.least(F.lit(_USUAL_TILES), F.col("members") / _LEAST_TILE_ROWS)
    return (
        skew_aware_join(
            with_width,
            checkpoint(group_sizes),
            ["label", "width"],
            load="members",
            spread_by="node",
        )
        .withColumn(
            "tiles", F.ceil(F.greatest(F.col("members") / rows_per_tile, min_tiles))
        )
        .selectExpr(
            "node AS vec_id",
            "family",
            "tiles",
            "pmod(xxhash64(node), tiles) AS tile",
            "copies",
            "embedding",
        )
        .mapInArrow(
            _quantise_batches,
            f"{_QUANTISED_SCHEMA}, code binary, scale double, error double",
        )
    )


def _search_tile_pairs(quantised_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile pair and matched ``node``, with its local match count ``links`` and component ``root``."""

    def group_by_tile_pair(df: DataFrame):
        # This stage is compute-heavy for its data size, so set the partition count to prevent size-based coalescing.
        return df.repartition(shuffle_partitions(df), *_TILE_PAIR_KEYS).groupBy(
            *_TILE_PAIR_KEYS
        )

    codes = (
        quantised_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select(*_TILE_PAIR_KEYS, "tile", "vec_id", "code", "scale", "error")
    )
    candidates = group_by_tile_pair(codes).applyInArrow(
        lambda tiles: _filter_candidates(threshold, tiles), _CANDIDATE_SCHEMA
    )
    candidate_vectors = group_by_tile_pair(candidates.join(quantised_df, "vec_id"))
    return candidate_vectors.applyInArrow(
        lambda tiles: _verify_candidates(threshold, tiles),
        "node long, links long, root long",
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each exactly by a power of two so that squaring cannot overflow."""
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            dim_batch, chunk_size = batch.filter(dims == dim), -(
                -_MAX_MATRIX_CELLS // dim
            )
            for chunk in (
                dim_batch.slice(start, chunk_size)
                for start in range(0, len(dim_batch), chunk_size)
            ):
                codes, scales, errors = quantise(_to_scaled_matrix(chunk["embedding"]))
                new_columns = [
                    binary_array(codes.ravel(), np.full(len(chunk), dim)),
                    scales,
                    errors,
                ]
                yield pa.record_batch(
                    [*chunk.columns, *new_columns],
                    [*chunk.column_names, "code", "scale", "error"],
                )


def _candidate_pairs(
    tiles: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the distinct pairs in a tile pair whose similarity upper bound reaches the threshold."""
    codes = flatten_bytes(tiles["code"])[0].view(np.int8).reshape(len(tiles), -1)
    # BLAS routines need floats; use a float type that represents these integer dot products exactly.
    codes = codes.astype(np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64)
    scales, errors = (
        tiles[name].to_numpy().astype(np.float32) for name in ("scale", "error")
    )
    low_rows, high_rows = (
        np.flatnonzero(tiles["tile"].to_numpy() == tiles[side][0].as_py())
        for side in ("low", "high")
    )
    is_same_tile = tiles["low"][0] == tiles["high"][0]
    high_codes = codes[high_rows].T

    chunk_size = -(-_MAX_MATRIX_CELLS // max(len(high_rows), 1))
    for chunk in (
        low_rows[start : start + chunk_size]
        for start in range(0, len(low_rows), chunk_size)
    ):
        estimates = (codes[chunk] @ high_codes) * np.outer(
            scales[chunk], scales[high_rows]
        )
        upper_bounds = (
            estimates + np.outer(1 + errors[chunk], 1 + errors[high_rows]) - 1
        )
        chunk_indices, high_indices = np.nonzero(
            upper_bounds >= threshold - _ROUNDING_MARGIN
        )
        a = chunk[chunk_indices]
        b = high_rows[high_indices]
        yield (a[a < b], b[a < b]) if is_same_tile else (a, b)


def _filter_candidates(threshold: float, tiles: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(tiles), bool)
    for a, b in _candidate_pairs(tiles, threshold):
        is_candidate[a] = is_candidate[b] = True
    return tiles.select(["low", "high", "vec_id"]).filter(is_candidate)


def _verify_candidates(threshold: float, tiles: pa.Table) -> pa.Table:
    vectors = _to_scaled_matrix(tiles["embedding"])
    ids = tiles["vec_id"].to_numpy()
    copies = tiles["copies"].to_numpy()
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    match_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for pairs in _candidate_pairs(tiles, threshold):
        for a, b in np.array_split(
            np.array(pairs),
            1 + len(pairs[0]) * vectors.shape[1] // _MAX_MATRIX_CELLS,
            axis=1,
        ):
            is_match = (
                np.einsum("ij,ij->i", vectors[a], vectors[b])
                / np.sqrt(sq_norms[a] * sq_norms[b])
                >= threshold
            )
            a, b = a[is_match], b[is_match]
            np.add.at(match_counts, a, copies[b])
            np.add.at(match_counts, b, copies[a])
            union_edges(roots, a, b)
    return pa.table({"node": ids, "links": match_counts, "root": ids[roots]}).filter(
        match_counts > 0
    )
