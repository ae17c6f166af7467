"""BagMinHash signatures (Ertl, 2018): two bags match in a component with probability equal to their weighted Jaccard.

Weights are discretised to integers, which is exact for counts. Every element has one unit-rate Poisson process per
weight level, seeded only by the element, and a bag uses the levels up to that element's weight in the bag. Each point
is assigned to a random component, and the signature keeps the earliest point per component.

Levels are not simulated individually. A single process covers all of them and is split recursively, but only where its
next point is early enough to affect the signature and its levels are in use. The cost is therefore roughly logarithmic
in the weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelgauge.llm.arrays import GOLDEN_GAMMA, mix64

# The maximum supported weight is half of this value.
NUM_LEVELS = 2**32


class _PoissonProcesses(NamedTuple):
    """Poisson processes spanning the same number of levels, each with its bag, used levels, next point and RNG state."""

    bag: np.ndarray
    weight: np.ndarray
    point: np.ndarray
    state: np.ndarray


def bag_minhash(
    elements: np.ndarray,
    weights: np.ndarray,
    bag_ids: np.ndarray,
    signature_length: int,
) -> np.ndarray:
    """Compute a signature of ``signature_length`` 64-bit components for each bag, one row per bag.

    ``bag_ids`` gives the bag of each of the 64-bit ``elements``; the ids must be contiguous and start at 0. Elements
    must be unique within a bag and have a positive weight.
    """
    total_weights = np.bincount(bag_ids, weights)
    min_points = np.full((len(total_weights), signature_length), np.inf)
    # A bag's points arrive at a rate equal to its total weight, so most bags fill every component by this cutoff and
    # later points cannot change the signature. The few bags with an empty component are retried with twice the cutoff.
    cutoffs = signature_length * (math.log(signature_length) + 3) / total_weights
    while len(bag_ids):
        states = mix64(elements)
        root_processes = _PoissonProcesses(
            bag_ids, weights, _exponential(states) / NUM_LEVELS, states
        )
        for point_bag_ids, points in _generate_points(root_processes, cutoffs):
            components = (
                _uniform(points.view(np.uint64) * GOLDEN_GAMMA) * signature_length
            ).astype(np.intp)
            np.minimum.at(
                min_points.ravel(),
                point_bag_ids * signature_length + components,
                points,
            )
        needs_retry = np.isinf(min_points).any(axis=1)[bag_ids]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        bag_ids = bag_ids[needs_retry]
        cutoffs = 2 * cutoffs
    return mix64(min_points.view(np.uint64))


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def _exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(_uniform(bits))


def _generate_points(
    remaining: _PoissonProcesses, cutoffs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bag ids and arrival times of all points up to the cutoff on the levels in use.

    Most weights are small, so the levels are first split at powers of two, and each resulting range is then bisected.
    """
    level_offset = 0
    while len((remaining := _prune_processes(remaining, cutoffs)).bag):
        num_levels = max(level_offset, 1)
        current, remaining = _split_processes(
            remaining, num_levels, NUM_LEVELS - level_offset - num_levels
        )
        level_offset += num_levels
        while num_levels := num_levels // 2:
            halves = _split_processes(
                _prune_processes(current, cutoffs), num_levels, num_levels
            )
            current = _PoissonProcesses(*map(np.concatenate, zip(*halves, strict=True)))
        yield from _generate_level_points(_prune_processes(current, cutoffs), cutoffs)


def _prune_processes(
    processes: _PoissonProcesses, cutoffs: np.ndarray
) -> _PoissonProcesses:
    active_indices = (processes.point <= cutoffs[processes.bag]).nonzero()[0]
    return (
        processes
        if len(active_indices) == len(processes.bag)
        else _PoissonProcesses(*(column[active_indices] for column in processes))
    )


def _split_processes(
    processes: _PoissonProcesses, lower_levels: int, upper_levels: int
) -> tuple[_PoissonProcesses, _PoissonProcesses]:
    """Split each process into a child for the lower levels and, if they are in use, a child for the upper levels.

    One child inherits the next point. Poisson processes are memoryless, so the other restarts from that point.
    """
    in_lower = (
        _uniform(mix64(processes.state + np.uint64(1))) * (lower_levels + upper_levels)
        < lower_levels
    )

    def build_children(
        side: int, num_levels: int, indices: np.ndarray | slice
    ) -> _PoissonProcesses:
        bag_ids, weights, points, states = (column[indices] for column in processes)
        states = mix64(states + np.uint64(2 + side))
        delays = _exponential(states) / num_levels * (in_lower[indices] == side)
        return _PoissonProcesses(
            bag_ids, weights - side * lower_levels, points + delays, states
        )

    return build_children(0, lower_levels, slice(None)), build_children(
        1, upper_levels, (processes.weight > lower_levels).nonzero()[0]
    )


def _generate_level_points(
    processes: _PoissonProcesses, cutoffs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the points of single-level processes up to the cutoff.

    Small bags need many points per level, so points are drawn in batches of increasing size.
    """
    bag_ids, _, last_points, states = processes
    num_drawn = 0
    while len(bag_ids):
        yield bag_ids, last_points
        steps = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 4, dtype=np.uint64
        )
        gaps = _exponential(mix64(states + steps[:, None]))
        points = last_points + (gaps.cumsum(axis=0) if len(steps) > 1 else gaps)
        within_cutoff = points <= cutoffs[bag_ids]
        step_indices, process_indices = within_cutoff[:-1].nonzero()
        yield bag_ids[process_indices], points[step_indices, process_indices]
        active_indices = within_cutoff[-1].nonzero()[0]
        bag_ids = bag_ids[active_indices]
        last_points = points[-1][active_indices]
        states = states[active_indices]
        num_drawn = num_drawn + len(steps)
