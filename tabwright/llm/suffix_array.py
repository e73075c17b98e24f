"""Per-shard suffix array, sorted only to the depth needed to distinguish fixed-width windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabwright.llm.buffers import sliding_uint64, run_start_mask

_INITIAL_PREFIX_BYTES = 5
_LANE = 16


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array over the ``width``-byte windows of ``data``.

    ``order`` lists the positions sorted by window. ``group`` maps each position to the first position in ``order``
    with an identical window.
    """

    data: np.ndarray
    width: int
    order: np.ndarray
    group: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, width: int) -> SuffixArray:
        """Build the suffix array, zero-padding windows that run past the end of ``data``."""
        order, candidate_slots = sort_suffixes(data, width)
        duplicate_slots = candidate_slots[
            common_prefix_lengths(data, order, candidate_slots, width) == width
        ]
        group_starts = (
            np.maximum.accumulate(
                duplicate_slots * (np.diff(duplicate_slots, prepend=-1) > 1)
            )
            - 1
        )
        group = np.arange(len(data), dtype=np.int32)
        group[order[duplicate_slots]] = order[group_starts]
        return cls(data, width, order, group)

    def find(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Binary search for the windows at ``positions`` in another buffer. Return each one's group, or -1 if absent."""
        if not len(self.order):
            return np.full(len(positions), -1)
        windows = _sliding_windows(self.data, self.width)
        queries = _sliding_windows(data, self.width)[positions]
        # Sort the queries by prefix for memory locality between consecutive searches.
        by_prefix = np.argsort(
            sliding_uint64(data, dtype=">u8")[positions].astype(np.uint64)
        )
        nearest = np.empty(len(positions), np.int64)
        nearest[by_prefix] = self.order.take(
            windows.searchsorted(queries[by_prefix], sorter=self.order), mode="clip"
        )
        return np.where(windows[nearest] == queries, self.group[nearest], -1)


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffix positions by their first ``depth`` bytes using prefix doubling (Larsson and Sadakane 2007).

    A suffix's rank is the first slot of its group. Each pass sorts only the groups that are still tied, by the
    rank of the suffix that follows their known common prefix. Also returns the slots that the last pass still had
    to sort; all others differ from both neighbours before ``depth``.
    """
    n, bits = len(data), len(data).bit_length()
    order = np.empty(n, np.int64)
    rank = np.zeros(n + depth, np.uint32)
    slots = suffixes = np.arange(n)
    keys = sliding_uint64(data, dtype=">u8") >> 8 * (8 - _INITIAL_PREFIX_BYTES)
    key_bits = 8 * _INITIAL_PREFIX_BYTES
    sorted_depth = _INITIAL_PREFIX_BYTES
    while len(slots):
        keys, suffixes = _sort_by_key(keys, key_bits, suffixes, bits)
        order[slots] = suffixes
        if sorted_depth >= depth:
            break
        is_group_start = run_start_mask(keys)
        ranks = slots * is_group_start
        np.maximum.accumulate(ranks, out=ranks)
        ranks += 1
        rank[suffixes] = ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks.take(tied).view(np.uint64)
        keys <<= bits
        keys |= rank[step:].take(suffixes)
        key_bits = 2 * bits
        sorted_depth = sorted_depth + step
    return order, slots


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, slots: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix at ``slots`` and its predecessor in ``order``.

    Lengths are in bytes and capped at ``depth``. Uses the algorithm of Kasai et al. (2001): in text order, advancing
    k bytes reduces the LCP by at most k, so the comparison resumes from that bound. The scan is vectorized across
    lanes that advance in lockstep, eight bytes at a time.
    """
    in_text_order = np.argsort(order[slots])
    positions = order[slots[in_text_order]]
    predecessors = order[slots[in_text_order] - 1]
    words = sliding_uint64(data, depth)
    lcp = np.zeros(len(slots), np.int64)
    match_ends = np.zeros(-(-len(slots) // _LANE), np.int64)
    for step in range(min(_LANE, len(slots))):
        current = positions[step::_LANE]
        previous = predecessors[step::_LANE]
        has_previous = current != order[0]
        lane_lcp = np.maximum(match_ends[: len(current)] - current, 0) * has_previous
        lanes = np.flatnonzero(has_previous)
        while len(lanes):
            offsets = lane_lcp[lanes]
            matched_bytes = _common_prefix_bytes(
                words[current[lanes] + offsets], words[previous[lanes] + offsets]
            )
            lane_lcp[lanes] = offsets = offsets + matched_bytes
            lanes = lanes[(matched_bytes == 8) & (offsets < depth)]
        lcp[in_text_order[step::_LANE]] = lane_lcp
        # Suffixes that match to the full depth are in arbitrary order, so their LCP gives no bound for the next step.
        match_ends = current + lane_lcp * (lane_lcp < depth)
    return np.minimum(lcp, depth)


def _sort_by_key(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Modifies ``keys`` in place when a key and a value can be packed into 64 bits."""
    if key_bits + value_bits > 64:
        by_key = np.argsort(keys)
        return keys[by_key], values[by_key]
    keys <<= value_bits
    keys |= values.view(np.uint64)
    keys.sort()
    values = (keys & ((1 << value_bits) - 1)).view(np.int64)
    keys >>= value_bits
    return keys, values


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left ^ right
    return np.bitwise_count((difference - 1) & ~difference) >> 3


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    return np.ndarray(
        len(data),
        f"S{width}",
        np.concatenate([data, np.zeros(width, np.uint8)]),
        strides=(1,),
    )
