from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

from reelgauge.operators.components import connected_components
from reelgauge.operators.identity import creator_identity_groups
from tests.builders import frame, collect_sorted_rows, stored


def test_connected_components_handles_long_chains_stars_and_cycles(either_spark):
    rng = random.Random(9)
    nodes = [-(2**63), 2**63 - 1, *rng.sample(range(-1_000, 1_000), 298)]
    chain = nodes[:120]
    star = nodes[120:280]
    ring = sorted(nodes[280:298])
    pair = nodes[298:]
    edges = [
        *pairwise(chain),
        *[(node, star[0]) for node in star],
        *pairwise([*ring, ring[0]]),
    ]
    edges += [pair, pair[::-1], (5_000, 5_000)]
    edges_df = frame(
        either_spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    members = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(members.values()) == sorted(map(sorted, (chain, star, ring, pair)))
    assert all(component in group for component, group in members.items())


def test_only_non_empty_names_link_accounts(spark):
    linked_rows = [(3, "x", 1), (2, "x", 10), (2, "y", None), (9, "y", 100)]
    rows = [*linked_rows, (None, "y", 5), (4, "", None), (9, "", -1), (5, "X", 7)]
    videos = stored(
        spark,
        [
            {"owner_mid": mid, "owner_name": name, "view_count": views}
            for mid, name, views in rows
        ],
    )
    assert collect_sorted_rows(creator_identity_groups(videos)) == [
        (2, 2, 3, 2, 110),
        (3, 2, 3, 2, 110),
        (4, 4, 1, 0, None),
        (5, 5, 1, 1, 7),
        (9, 2, 3, 2, 110),
    ]
