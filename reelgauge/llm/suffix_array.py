"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

Suffixes are initially grouped by their first byte. Phase 1 processes the groups in descending order. Each member's
prefix is appended to that of its previous smaller suffix, which moves to a new, higher group for the extended prefix.
Afterwards, each group holds the suffixes that share a longest Lyndon prefix, and the groups are in their final order.
Phase 2 processes the groups in ascending order and sorts each by the already ranked suffixes that follow that prefix.

Both phases process independent groups in batches so that the work can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

from reelgauge.llm.arrays import find_runs


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    groups = _LyndonGroups(text)
    groups.refine()
    return groups.emit()[1:]


class _LyndonGroups:
    """Suffixes in ``order``, partitioned into groups. A group's id is its first slot; slot 0 holds the empty suffix."""

    def __init__(self, text: np.ndarray) -> None:
        self.size = len(text) + 1
        self.index = np.arange(self.size)
        symbols = np.append(text.astype(np.int16), np.int16(-1))
        self.order = np.argsort(symbols, kind="stable")
        starts, lengths = find_runs(symbols[self.order])
        self.slot, self.group, self.group_end, self.follower, self.repeats = np.zeros(
            (5, self.size), np.intp
        )
        self.slot[self.order] = self.index
        self.group[self.order] = starts.repeat(lengths)
        self.group_end[starts] = starts + lengths

    def refine(self) -> None:
        """Run phase 1, recording how often each suffix's prefix ``repeats`` and the next suffix (``follower``)."""
        # Unprocessed suffixes form a circular doubly linked list in text order. For a suffix in the highest group, the
        # nearest predecessor outside that group is its previous smaller suffix.
        left = np.roll(self.index, 1)
        right = np.roll(self.index, -1)
        top, batch_size = self.size, 1
        while top > 1:
            members = np.sort(
                self.order[self.group[self.order[max(top - batch_size, 1)]] : top]
            )
            groups = self.group[members]
            predecessors = left[members]
            conflicts = (
                (predecessors[1:] == members[:-1]) & (groups[1:] != groups[:-1])
            ).nonzero()[0]
            if len(conflicts):
                independent = (
                    groups > np.minimum(groups[conflicts], groups[conflicts + 1]).max()
                ).nonzero()[0]
                members = members[independent]
                groups = groups[independent]
                predecessors = predecessors[independent]
            top = top - len(members)
            batch_size = (batch_size + 3 * len(members)) // 2

            # Adjacent members of the same group form a chain, which is appended to its parent in one step.
            is_boundary = np.ones(len(members) + 1, bool)
            np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
            boundaries = is_boundary.nonzero()[0]
            heads = boundaries[:-1]
            tails = boundaries[1:] - 1
            lengths = boundaries[1:] - boundaries[:-1]
            parents = predecessors[heads]
            successors = right[members[tails]]
            right[parents], left[successors] = successors, parents
            self.follower[members] = successors.repeat(lengths)
            self.repeats[members] = tails.repeat(lengths) - self.index[: len(members)]
            self._promote(parents, groups[heads] + (tails - heads))

    def _promote(self, parents: np.ndarray, extension_ranks: np.ndarray) -> None:
        """Move ``parents`` to the end of their groups and split them into new groups ordered by ``extension_ranks``."""
        keys = self.group[parents] * self.size + extension_ranks
        sort_order = keys.argsort()
        parents = parents[sort_order]
        keys = keys[sort_order]
        groups = self.group[parents]
        starts, lengths = find_runs(groups)
        old_groups = groups[starts]
        self.group_end[old_groups] = new_ends = self.group_end[old_groups] - lengths
        targets = self.index[: len(parents)] + (new_ends - starts).repeat(lengths)

        sources = self.slot[parents]
        self.order[sources] = -1
        displaced = self.order[targets]
        displaced = displaced[displaced >= 0]
        free_slots = sources[sources < new_ends.repeat(lengths)]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[parents] = parents, targets

        starts, lengths = find_runs(keys)
        new_groups = targets[starts]
        self.group[parents] = new_groups.repeat(lengths)
        self.group_end[new_groups] = new_groups + lengths

    def emit(self) -> np.ndarray:
        """Run phase 2 and return the sorted suffixes. Those in singleton groups are already in their final slots."""
        rank = self.group
        is_tied = self.group_end[rank] - rank > 1
        slots = is_tied[self.order].nonzero()[0]
        members = self.order[slots]
        groups = rank[members]
        successors = self.follower[members]
        base_keys = (groups + self.repeats[members]) * self.size
        max_dependency = np.maximum.accumulate(
            np.where(is_tied[successors], rank[successors], 0)
        )

        start = 0
        while start < len(slots):
            stop = max_dependency.searchsorted(groups[start])
            stop -= slots[stop] - groups[stop] if stop < len(slots) else 0
            batch = slice(start, stop)
            sorted_members = members[batch][
                (base_keys[batch] + rank[successors[batch]]).argsort()
            ]
            self.order[slots[batch]], rank[sorted_members] = (
                sorted_members,
                slots[batch],
            )
            start = stop
        return self.order
