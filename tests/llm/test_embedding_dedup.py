from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelgauge.llm.embedding_dedup import embedding_duplicates, quantise
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpora import connected_components, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(rows, threshold):
    def normalize(vector):
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    normalized = [
        (row["vec_id"], row["label"], normalize(row["embedding"]))
        for row in rows
        if row["label"] is not None
    ]
    edges = [
        (a, b)
        for (a, label, u), (b, other_label, v) in combinations(
            [entry for entry in normalized if entry[2] is not None], 2
        )
        if label == other_label and len(u) == len(v) and u @ v >= threshold
    ]
    degrees = Counter(np.ravel(edges))
    components = connected_components([row["vec_id"] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    )


def test_quantization_error_bound_holds_for_all_pairs():
    vectors = np.random.default_rng(0).standard_cauchy((400, 16))
    codes, scales, errors = quantise(vectors)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dequantized = codes * scales[:, None]
    assert codes.dtype == np.int8 and errors.max() < 0.02
    assert (
        np.abs(normalized @ normalized.T - dequantized @ dequantized.T)
        <= np.outer(1 + errors, 1 + errors) - 1
    ).all()


@pytest.mark.parametrize(
    ("session", "tile_rows"), [("spark", 2_048), ("large_spark", 25)]
)
def test_degrees_and_components_match_brute_force(request, session, tile_rows):
    rng = np.random.default_rng(1)
    threshold_angle = math.acos(0.93)
    plane = np.linalg.qr(rng.normal(size=(8, 2)))[0].T
    # Adjacent vectors on this arc fall just above or below the threshold, by far less than the quantization error.
    arc = [
        [math.cos(theta), math.sin(theta)] @ plane
        for theta in np.cumsum(threshold_angle + rng.choice([-1e-9, 1e-9], 14))
    ]
    cluster = list(rng.normal(size=8) + 0.25 * rng.normal(size=(70, 8)))
    labeled = [
        (0, vector.tolist())
        for vector in [*cluster, *[cluster[0]] * 60, *rng.normal(size=(40, 8))]
    ]
    labeled += [(1, vector.tolist()) for vector in [*arc, cluster[0]]] + [
        (None, [1.0, 2.0])
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    labeled += [
        (2, vector)
        for vector in [
            *invalid_vectors * 2,
            [1e300, 1e300],
            [1e-300, 1e-300],
            [1.0, 1.0, 0.0],
        ]
    ]
    ids = rng.permutation(len(labeled)).tolist()
    rows = [
        {"vec_id": vec_id, "label": label, "embedding": v}
        for vec_id, (label, v) in zip(ids, labeled, strict=True)
    ]

    vectors_df = frame(
        request.getfixturevalue(session),
        [*rows, rows[0], rows[1] | {"vec_id": None}],
        SCHEMA,
    )
    result = embedding_duplicates(
        with_clashing_columns(vectors_df), tile_rows=tile_rows
    )
    assert collect_sorted_rows(result) == brute_force_duplicates(rows, 0.93)
