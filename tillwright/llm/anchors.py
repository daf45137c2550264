"""Anchors (minimizers): keys that are always equal for identical text windows and usually equal for adjacent ones.

A window's anchor is the minimum hash of the shorter n-grams it contains, as in Schleimer et al., "Winnowing" (2003).
An *anchor run* is a sequence of consecutive windows with the same anchor.
"""

import numpy as np
import pyarrow as pa

from tillwright.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    flatten_bytes,
    is_run_start,
    slice_by_size,
    concat_ranges,
    hash_uint64,
)
from tillwright.llm.suffix_arrays import read_uint64_words

# Number of windows hashed per section, sized to fit in the CPU cache. Anchor runs never cross section boundaries.
SECTION_SIZE = 2**15
ANCHOR_RUN_FIELDS = "first int, windows int, anchor long, weight int"


def hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a non-negative 62-bit hash of each n-gram of ``ngram_size`` bytes."""
    width = min(8, ngram_size)
    hashes = read_uint64_words(data)[: len(data) - width + 1] & np.uint64(
        256**width - 1
    )
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = hash_uint64(hashes[:-step]) + hashes[step:]
        width = width + step
    return (hash_uint64(hashes) >> np.uint64(2)).view(np.int64)


def find_anchor_runs(texts: pa.Array, window: int) -> pa.ListArray:
    """Return each text's anchor runs as (first window offset, window count, anchor, weight) structs.

    The weight is 2 if the anchor recurs within the run, meaning the run may contain internal repeats, and 1 otherwise.
    """
    data, offsets = flatten_bytes(texts)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    section_counts = -(-window_counts // SECTION_SIZE)
    text_ids = np.repeat(np.arange(len(texts)), section_counts)
    section_offsets = (
        concat_ranges(np.zeros_like(section_counts), section_counts) * SECTION_SIZE
    )
    starts = offsets[text_ids] + section_offsets
    sizes = (
        np.minimum(window_counts[text_ids] - section_offsets, SECTION_SIZE) + window - 1
    )
    run_batches = [np.empty((5, 0), np.int64)]
    for batch in slice_by_size(sizes, SECTION_SIZE):
        batch_data = np.concatenate(
            [
                data[start : start + size]
                for start, size in zip(starts[batch], sizes[batch])
            ]
        )
        section_ids, run_starts, *other_fields = _find_section_anchor_runs(
            batch_data, lengths_to_offsets(sizes[batch]), window
        )
        run_batches.append(
            np.stack(
                [
                    text_ids[batch][section_ids],
                    section_offsets[batch][section_ids] + run_starts,
                    *other_fields,
                ]
            )
        )
    run_text_ids, *fields = np.concatenate(run_batches, axis=1)
    runs = pa.StructArray.from_arrays(fields, ["first", "windows", "anchor", "weight"])
    return to_list_array(runs, np.searchsorted(run_text_ids, np.arange(len(texts) + 1)))


def _find_section_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> list[np.ndarray]:
    ngram_size = 1 << (max(window // 2, 1).bit_length() - 1)
    anchors = ngram_hashes = hash_ngrams(data, ngram_size)
    span = 1
    ngrams_per_window = window - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        anchors, span = np.minimum(anchors[:-step], anchors[step:]), span + step
    section_starts = offsets[:-1]
    section_ends = offsets[1:] - window + 1
    is_boundary = np.append(is_run_start(anchors), True)
    is_boundary[section_starts] = is_boundary[section_ends] = True
    run_offsets = np.flatnonzero(is_boundary)
    run_starts = run_offsets[:-1]
    run_ends = run_offsets[1:]
    section_ids = np.searchsorted(section_starts, run_starts, "right") - 1
    # If a window starts with its anchor n-gram and the next window has the same anchor, the anchor occurs twice.
    anchor_positions = np.flatnonzero(ngram_hashes[: len(anchors)] == anchors)
    has_repeat = np.searchsorted(anchor_positions, run_ends - 1) > np.searchsorted(
        anchor_positions, run_starts
    )
    in_section = run_starts < section_ends[section_ids]
    return [
        column[in_section]
        for column in (
            section_ids,
            run_starts - section_starts[section_ids],
            run_ends - run_starts,
            anchors[run_starts],
            1 + has_repeat,
        )
    ]
