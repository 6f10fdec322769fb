"""Suffix array construction for shards held in memory by Spark tasks."""

from __future__ import annotations

import numpy as np

from seatwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
)


def sort_by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of non-negative integers by prefix doubling.

    The first pass sorts on as many symbols as can be packed into one integer. Later passes sort only the
    suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max(1, min(63 // symbol_bits, n))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: n - offset] |= symbols[offset:] + 1

    suffixes = np.arange(n)
    slots = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    while len(slots):
        order = np.argsort(keys)
        tied = suffixes[slots][order]
        suffixes[slots] = tied
        run_offsets = find_run_offsets(keys[order])
        run_lengths = np.diff(run_offsets)
        rank[tied] = np.repeat(slots[run_offsets[:-1]] + 1, run_lengths)
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] * (n + 1) + rank[np.minimum(tied + prefix_length, n)]
        prefix_length *= 2
    return suffixes


def sort_by_grouping(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of the byte strings ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``.

    Uses Baier's algorithm (GSACA, 2016), which needs neither recursion nor renaming. The first phase groups
    suffixes by their longest Lyndon prefix; the second sorts within each group. Both phases are sequential
    within a string, so all strings are processed in lockstep, with a few vectorized operations per step.
    """
    segment_offsets = offsets + np.arange(len(offsets))
    segment_ids = offsets_to_segment_ids(segment_offsets)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    group_ids, prefix_end = _group_by_lyndon_prefix(
        segment_ids * 257 + symbols, segment_offsets
    )
    suffixes = _emit_groups(group_ids, prefix_end, segment_offsets)
    return np.delete(suffixes - segment_ids, segment_offsets[:-1])


def _group_by_lyndon_prefix(
    symbols: np.ndarray, segment_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's group id (the group's first slot) and the end of its Lyndon prefix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. Processed
    positions are removed from a doubly linked list, so a position's predecessor is its previous smaller suffix.
    That suffix's prefix is extended by the processed prefix, and it moves to a new group just above its old one.
    Its stale entry in the old member list is skipped. Each segment ends with a minimal sentinel, which is not processed.
    """
    n = len(symbols)
    order = stable_argsort(symbols)
    run_offsets = find_run_offsets(symbols[order])
    members = np.concatenate([order, order])
    n_members = n
    group_ids, group_size, list_start, list_length, group_by_end = np.zeros(
        (5, n + 1), np.int64
    )
    group_ids[order] = np.repeat(run_offsets[:-1], np.diff(run_offsets))
    group_size[run_offsets[:-1]] = list_length[run_offsets[:-1]] = np.diff(run_offsets)
    list_start[run_offsets[:-1]] = group_by_end[run_offsets[1:]] = run_offsets[:-1]
    prev_link = np.arange(-1, n)
    next_link = np.arange(1, n + 2)
    prev_link[segment_offsets[:-1]] = n

    cursor = segment_offsets[1:]
    min_slot = segment_offsets[:-1] + 1
    while (active := cursor > min_slot).any():
        cursor = group_by_end[cursor[active]]
        min_slot = min_slot[active]
        lengths = list_length[cursor]
        current = members[concat_ranges(list_start[cursor], lengths)]
        current = current[group_ids[current] == np.repeat(cursor, lengths)]

        # Members that are adjacent in the linked list share the same previous smaller suffix.
        predecessors = prev_link[current]
        chain_offsets = np.flatnonzero(
            np.concatenate([[True], predecessors[1:] != current[:-1], [True]])
        )
        prev_smaller = predecessors[chain_offsets[:-1]]
        successors = next_link[current[chain_offsets[1:] - 1]]
        next_link[prev_smaller], prev_link[successors] = successors, prev_smaller
        has_prev_smaller = prev_smaller != n
        prev_smaller = prev_smaller[has_prev_smaller]
        repeats = np.diff(chain_offsets)[has_prev_smaller]

        # Among suffixes split from the same group, those with more repeats of the appended prefix get a higher group.
        keys = group_ids[prev_smaller] << 32 | repeats
        order = np.argsort(keys, kind="stable")
        prev_smaller = prev_smaller[order]
        keys = keys[order]
        old_offsets = find_run_offsets(keys >> 32)
        new_offsets = find_run_offsets(keys)
        old_groups = keys[old_offsets[:-1]] >> 32
        n_moved = np.diff(old_offsets)
        new_sizes = np.diff(new_offsets)
        group_size[old_groups] = n_remaining = group_size[old_groups] - n_moved
        group_by_end[(old_groups + n_remaining)[n_remaining > 0]] = old_groups[
            n_remaining > 0
        ]
        new_groups = (
            np.repeat(old_groups + n_remaining - old_offsets[:-1], n_moved)[
                new_offsets[:-1]
            ]
            + new_offsets[:-1]
        )
        group_ids[prev_smaller] = np.repeat(new_groups, new_sizes)
        group_size[new_groups] = list_length[new_groups] = new_sizes
        list_start[new_groups], group_by_end[new_groups + new_sizes] = (
            n_members + new_offsets[:-1],
            new_groups,
        )
        members[n_members : n_members + len(prev_smaller)] = prev_smaller
        n_members += len(prev_smaller)
    next_link[segment_offsets[1:] - 1] = n
    return group_ids[:n], next_link[:n]


def _emit_groups(
    group_ids: np.ndarray, prefix_end: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Induce each group's order from the suffixes following its shared prefix, which are smaller and so placed first."""
    n = len(group_ids)
    dependents = stable_argsort(prefix_end)
    dependent_groups = group_ids[dependents]
    dependent_counts = np.bincount(prefix_end, minlength=n + 1)
    dependent_offsets = lengths_to_offsets(dependent_counts)
    suffixes = np.empty(n, np.int64)
    next_free = np.arange(n)
    slot = segment_offsets[:-1]
    last_slot = segment_offsets[1:] - 1
    suffixes[slot] = last_slot
    while (active := slot < last_slot).any():
        slot, last_slot = slot[active], last_slot[active]
        current = suffixes[slot]
        induced = concat_ranges(dependent_offsets[current], dependent_counts[current])
        groups = dependent_groups[induced]
        target_slots = next_free[groups]
        suffixes[target_slots], next_free[groups] = (
            dependents[induced],
            target_slots + 1,
        )
        slot = slot + 1
    return suffixes
