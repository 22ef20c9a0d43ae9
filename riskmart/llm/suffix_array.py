"""Suffix sorting by Lyndon-prefix groups (Baier, "Linear-time suffix sorting", 2016).

The first phase groups suffixes by their longest Lyndon prefix, and the second sorts each group.
Neither needs recursion or alphabet renaming. Both are sequential within a text, so they are
vectorized across many short texts: every array operation advances all texts by one step.

A group is a range of slots in the suffix array, and its ID is the index of its first slot.
"""

from __future__ import annotations

import numpy as np

from riskmart.llm.arrays import lengths_to_offsets, concat_ranges, runs


class _SuffixGroups:
    """Suffix groups for all texts. Moved members leave stale entries, which are skipped on read."""

    def __init__(self, initial_keys: np.ndarray) -> None:
        size = len(initial_keys)
        self.of, self._end, self._listed_at, self._listed = np.empty(
            (4, size), np.int32
        )
        self.ending_at = np.empty(size + 1, np.int32)
        # Each position has one initial entry and causes at most one move when it is processed.
        self._lists = np.empty(2 * size, np.int32)
        self._used = 0
        sorted_keys = np.sort(initial_keys << 32 | np.arange(size))
        self._create(
            sorted_keys & 0xFFFFFFFF, np.arange(size), *runs(sorted_keys >> 32)
        )

    def _create(
        self,
        members: np.ndarray,
        slots: np.ndarray,
        run_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        group_ids = slots[run_starts]
        self.of[members] = group_ids.repeat(sizes)
        self._end[group_ids] = ends = group_ids + sizes
        self.ending_at[ends] = group_ids
        self._listed_at[group_ids], self._listed[group_ids] = (
            self._used + run_starts,
            sizes,
        )
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the positions in the given groups in ascending order."""
        counts = self._listed[group_ids]
        entries = self._lists[concat_ranges(self._listed_at[group_ids], counts)].astype(
            np.intp
        )
        return entries[self.of[entries] == group_ids.repeat(counts)]

    def promote(self, positions: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move positions to new groups at the end of their old ones, ordered by ``run_lengths``."""
        old_ids = self.of[positions].astype(np.intp)
        order = (old_ids << 32 | run_lengths).argsort(kind="stable")
        positions = positions[order]
        run_lengths = run_lengths[order]
        old_ids = old_ids[order]
        run_starts, moved_counts = runs(old_ids)
        split_ids = old_ids[run_starts]
        self._end[split_ids] = ends = self._end[split_ids] - moved_counts
        is_nonempty = ends > split_ids
        self.ending_at[ends[is_nonempty]] = split_ids[is_nonempty]
        self._create(
            positions, concat_ranges(ends, moved_counts), *runs(old_ids, run_lengths)
        )


def _build_lyndon_groups(
    initial_keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's final group and the position of its previous smaller suffix.

    Groups are processed in descending order. Unprocessed positions form a linked list, so the
    previous-smaller pointer of a run of members is the list entry before the run. That position's
    prefix is extended by the whole run, so it sorts after the rest of its group.
    """
    groups = _SuffixGroups(initial_keys)
    prev_pos = np.arange(-1, len(initial_keys) - 1, dtype=np.int32)
    next_pos = prev_pos + 2
    text_starts, current = offsets[:-1], offsets[1:]
    while True:
        current = groups.ending_at[current].astype(np.intp)
        is_active = current > text_starts
        text_starts = text_starts[is_active]
        current = current[is_active]
        if not len(current):
            return groups.of, prev_pos
        members = groups.members(current)
        predecessors = prev_pos[members].astype(np.intp)
        (run_bounds,) = np.concatenate(
            [[True], predecessors[1:] != members[:-1], [True]]
        ).nonzero()
        parents = predecessors[run_bounds[:-1]]
        run_lengths = run_bounds[1:] - run_bounds[:-1]
        next_pos[parents] = successors = next_pos[members[run_bounds[1:] - 1]]
        prev_pos[successors] = parents
        prev_pos[members] = parents.repeat(run_lengths)
        groups.promote(parents, run_lengths)


def _induce_suffix_order(
    group_ids: np.ndarray, prev_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Fill the suffix array in ascending order by induced sorting.

    Members of a group share a Lyndon prefix, so the suffixes following it determine their order.
    Positions whose prefix ends just before a suffix are found via the previous-smaller pointers.
    """
    order = np.zeros(len(group_ids) + 1, np.int32)
    next_free = np.arange(len(group_ids), dtype=np.int32)
    is_pending = np.ones(len(group_ids), bool)
    slot = offsets[:-1].copy()
    last_slot = offsets[1:] - 1
    order[slot], is_pending[last_slot] = last_slot, False
    position = last_slot - 1
    while len(slot):
        for _ in range((last_slot - slot).min() + 1):
            induced = position[is_pending[position]]
            target_groups = group_ids[induced].astype(np.intp)
            free_slots = next_free[target_groups]
            order[free_slots], next_free[target_groups], is_pending[induced] = (
                induced,
                free_slots + 1,
                False,
            )
            parent = prev_smaller[position]
            is_parent_pending = is_pending[parent]
            slot += ~is_parent_pending
            position = np.where(is_parent_pending, parent, order[slot] - 1).astype(
                np.intp
            )
        is_active = slot <= last_slot
        slot = slot[is_active]
        last_slot = last_slot[is_active]
        position = position[is_active]
    return order[:-1]


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array for each concatenated byte string, as indices into ``data``."""
    symbols = np.insert(data.astype(np.int16) + 1, np.cumsum(lengths), 0)
    text_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths + 1)
    offsets = lengths_to_offsets(lengths + 1)
    group_ids, prev_smaller = _build_lyndon_groups(
        text_ids.astype(np.int64) << 9 | symbols, offsets
    )
    # End-of-text sentinels are never processed, so give them a null pointer (-1).
    prev_smaller[offsets[1:] - 1] = -1
    return np.delete(
        _induce_suffix_order(group_ids, prev_smaller, offsets) - text_ids, offsets[:-1]
    )
