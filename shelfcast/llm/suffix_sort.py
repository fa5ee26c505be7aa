"""Build suffix arrays by Lyndon grouping, based on Baier's "Linear-time suffix sorting" (CPM 2016).

Suffixes are initially grouped by their first byte. Groups are processed in descending order, and by
the time a group is processed, its members share their longest Lyndon prefix. Each member's previous
smaller suffix appends that prefix to its own and moves to a new group just above its old one. A
second pass, in ascending order, sorts each group by the ranks of the suffixes that follow its
prefix. The algorithm needs no substring renaming or recursion.

Groups within a text must be processed sequentially, but texts are independent. The sort is
therefore vectorized across many short texts: each step processes the next group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import segment_ids, concat_ranges, run_offsets

# A sort key packs three positions or counts into 64 bits.
BITS = 21
MASK = (1 << BITS) - 1
MAX_BYTES = 1 << (BITS - 1)


class _GroupStep(NamedTuple):
    """One group of suffixes per text. Each suffix has the form ``prefix * repeats + rest``."""

    members: np.ndarray
    repeats: np.ndarray
    rests: np.ndarray
    slots: np.ndarray


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``data``."""
    n_texts = len(offsets) - 1
    if len(data) > MAX_BYTES or n_texts >= MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes can be sorted at once")
    # Prepend a sentinel smaller than any byte to each text. It also terminates the previous text.
    bounds = offsets + np.arange(n_texts + 1)
    text_ids = segment_ids(bounds)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[:-1], 0)

    rank = np.zeros(len(symbols) + 1, np.int32)
    for step in reversed(list(_descending_groups(symbols, text_ids, bounds))):
        # Since rest < prefix + rest, suffixes with fewer repeats of the prefix sort first.
        sort_key = (text_ids[step.members] << BITS | step.repeats) << BITS | rank[
            step.rests
        ]
        rank[step.members[sort_key.argsort()]] = step.slots

    sorted_suffixes = np.empty(len(symbols), np.int64)
    sorted_suffixes[rank[:-1]] = np.arange(len(symbols)) - text_ids - 1
    return sorted_suffixes[symbols > 0]


def _descending_groups(
    symbols: np.ndarray, text_ids: np.ndarray, bounds: np.ndarray
) -> Iterator[_GroupStep]:
    groups = _SuffixGroups(symbols, text_ids)
    # Unprocessed suffixes form a doubly linked list. They are all in lower groups, so a member's
    # left neighbour outside its own group is its previous smaller suffix.
    left = np.arange(-1, len(symbols), dtype=np.int32)
    right = np.arange(1, len(symbols) + 1, dtype=np.int32)

    start_slots = bounds[:-1] + 1
    end_slots = bounds[1:]
    while (is_active := end_slots > start_slots).any():
        start_slots = start_slots[is_active]
        members, slots, end_slots = groups.take_below(end_slots[is_active])

        # Members that are adjacent in the list share their previous and next smaller suffixes.
        successors = right[members]
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(successors[:-1], members[1:], out=is_boundary[1:-1])
        runs = is_boundary.nonzero()[0]
        lengths = runs[1:] - runs[:-1]
        previous_smaller = left[members[runs[:-1]]]
        next_smaller = successors[runs[1:] - 1]
        right[previous_smaller], left[next_smaller] = next_smaller, previous_smaller

        groups.promote(previous_smaller, lengths)
        repeats = (runs[1:].repeat(lengths) - np.arange(len(members))).astype(np.int32)
        yield _GroupStep(
            members, repeats, next_smaller.repeat(lengths), slots.astype(np.int32)
        )


class _SuffixGroups:
    """Groups of suffixes. Each occupies a range of suffix array slots; its id is the first slot.

    A group's member list is written once, in text order, when the group is created. Moves use lazy
    deletion to run in constant time: stale entries are skipped when the group is read.
    """

    def __init__(self, symbols: np.ndarray, text_ids: np.ndarray) -> None:
        n = len(symbols)
        self.group_of, self.size, self.ending_at, self.list_start, self.list_length = (
            np.zeros((5, n + 1), np.int32)
        )
        self.lists = np.empty(2 * n, np.int32)
        self.n_listed = 0
        sorted_keys = np.sort((text_ids << BITS | symbols) << BITS | np.arange(n))
        offsets = run_offsets(sorted_keys >> BITS)
        self._add(offsets[:-1], sorted_keys & MASK, offsets)

    def take_below(
        self, end_slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the members, slots and ids of the groups ending at ``end_slots`` (exclusive)."""
        group_ids = self.ending_at[end_slots]
        lengths = self.list_length[group_ids]
        candidates = self.lists[concat_ranges(self.list_start[group_ids], lengths)]
        members = candidates[self.group_of[candidates] == group_ids.repeat(lengths)]
        return members, concat_ranges(group_ids, end_slots - group_ids), group_ids

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups in their old groups' last slots, by ascending ``repeats``."""
        sort_key = (
            self.group_of[suffixes].astype(np.int64) << BITS | repeats
        ) << BITS | suffixes
        sort_key.sort()
        group_ids = sort_key >> 2 * BITS
        old_offsets = run_offsets(group_ids)
        new_offsets = run_offsets(sort_key >> BITS)
        old_ids = group_ids[old_offsets[:-1]]
        n_moved = old_offsets[1:] - old_offsets[:-1]
        self.size[old_ids] = n_remaining = self.size[old_ids] - n_moved
        # An empty group has no end slot, so write its entry to the unused slot 0.
        self.ending_at[(old_ids + n_remaining) * (n_remaining > 0)] = old_ids
        shifts = (old_ids + n_remaining - old_offsets[:-1]).repeat(n_moved)
        self._add(
            shifts[new_offsets[:-1]] + new_offsets[:-1], sort_key & MASK, new_offsets
        )

    def _add(
        self, group_ids: np.ndarray, members: np.ndarray, offsets: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.group_of[members] = group_ids.repeat(sizes)
        self.size[group_ids] = self.list_length[group_ids] = sizes
        self.ending_at[group_ids + sizes] = group_ids
        self.list_start[group_ids] = self.n_listed + offsets[:-1]
        self.lists[self.n_listed : self.n_listed + len(members)] = members
        self.n_listed += len(members)
