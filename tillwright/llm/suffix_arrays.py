"""Per-shard suffix arrays and longest common prefix (LCP) arrays, and merging of sorted runs across shards.

Suffix sorting uses the prefix doubling of Larsson and Sadakane, "Faster suffix sorting" (2007). LCP construction
follows Kasai et al., "Linear-time longest-common-prefix computation in suffix arrays" (2001). Both stop at a given
depth, which is sufficient for finding fixed-length duplicates.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np

from tillwright.llm.arrays import is_in_duplicate_run, is_run_start

# Pack two ranks and a position into one 64-bit sort key, because sorting plain integers is far faster than an argsort.
_BITS = 21
MAX_SHARD_BYTES = 2**_BITS - 1
_LANE_LENGTH = 64


def read_uint64_words(text: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position, including the end, as a zero-padded little-endian integer."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,)).copy()


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text`` sorted by their first ``depth`` bytes, breaking ties by position.

    Suffixes with the same prefix form a group, ranked by its first slot in the array. Each pass doubles the prefix
    length by sorting each group on the rank of the following bytes. Singleton groups are skipped in later passes.
    """
    if len(text) > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    prefix_length = min(4, depth)
    slots = np.arange(len(text))
    prefixes = (
        read_uint64_words(text)[:-1].byteswap() >> np.uint64(64 - 8 * prefix_length)
    ).view(np.int64)
    keys = (
        prefixes << 3 | np.minimum(len(text) - slots, prefix_length)
    ) << _BITS | slots
    suffix_array = np.empty(len(text), np.int64)
    ranks = np.zeros(len(text) + depth, np.int32)
    while True:
        keys.sort()
        suffix_array[slots] = suffixes = keys & MAX_SHARD_BYTES
        if prefix_length == depth or not len(slots):
            return suffix_array
        is_group_start = is_run_start(keys >> _BITS)
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(slots * is_group_start) + 1
        )
        unsorted = np.flatnonzero(is_in_duplicate_run(is_group_start))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        step = min(prefix_length, depth - prefix_length)
        keys = (
            group_ranks[unsorted] << _BITS | ranks[step:][suffixes]
        ) << _BITS | suffixes
        prefix_length += step


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, capped at ``depth`` bytes.

    In text order, the LCP drops by at most one from each suffix to the next, so comparison resumes from that lower
    bound. The text is split into lanes that are processed together with vectorized operations.
    """
    size, words = len(text), read_uint64_words(text)
    predecessors = np.full(size, size)
    lcp = np.empty(size, np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    for step in range(min(_LANE_LENGTH, size)):
        positions = np.arange(step, size, _LANE_LENGTH)
        pred_positions = predecessors[positions]
        lengths = np.zeros(len(positions), np.int64)
        if step:
            # Suffixes tied at full depth aren't fully sorted, so the bound holds only for the same pair shifted by one.
            can_reuse_lcp = (lcp[positions - 1] < depth) | (
                pred_positions == predecessors[positions - 1] + 1
            )
            lengths = np.maximum(lcp[positions - 1] - 1, 0) * can_reuse_lcp
        max_lengths = np.minimum(size - np.maximum(positions, pred_positions), depth)
        active_lanes = np.flatnonzero(lengths < max_lengths)
        while len(active_lanes):
            matched_bytes = lengths[active_lanes]
            diff_bits = (
                words[positions[active_lanes] + matched_bytes]
                ^ words[pred_positions[active_lanes] + matched_bytes]
            )
            lengths[active_lanes] = matched_bytes = matched_bytes + (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            active_lanes = active_lanes[
                (diff_bits == 0) & (matched_bytes < max_lengths[active_lanes])
            ]
        lcp[positions] = np.minimum(lengths, max_lengths)
    return lcp[suffix_array]


def merge_runs(
    strings: np.ndarray, runs: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs pairwise by binary search. Each run holds the indices of distinct ``strings`` in ascending order.

    Returns the merged run, with one index per distinct string, and a mask of strings that also occur in another run.
    """
    is_duplicate = np.zeros(len(strings), bool)
    pending_runs = deque(runs)
    while len(pending_runs) > 1:
        short_run, long_run = sorted(
            [pending_runs.popleft(), pending_runs.popleft()], key=len
        )
        search_keys = strings[short_run]
        insertion_points = np.searchsorted(strings[long_run], search_keys)
        candidates = long_run[np.minimum(insertion_points, len(long_run) - 1)]
        is_match = strings[candidates] == search_keys
        is_duplicate[short_run[is_match]] = is_duplicate[candidates[is_match]] = True
        pending_runs.append(
            np.insert(long_run, insertion_points[~is_match], short_run[~is_match])
        )
    return pending_runs[0], is_duplicate
