"""Exact substring deduplication with sharded suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one document. Searching every shard for every other shard's windows
would take quadratic time, so shards are partitioned by content and only windows they may share are merged:

1. Assign each window an anchor (see ``anchors``). A window whose anchor is unique in the corpus can't be a duplicate.
   Combine the rest into *passages* and partition them by minimum anchor, so that duplicates tend to be co-located.
2. Build a suffix array and a longest common prefix (LCP) array per shard. Adjacent suffixes that share a full window
   are duplicates.
3. For anchors that also occur outside the shard, emit the distinct windows in suffix order. Merge the sorted runs
   from different shards by binary search to find the remaining duplicates.

Hashes are only used for partitioning: bytes are compared before anything is removed. A hot anchor is spread over many
shards in step 1 and over many merges in step 3, and each shard emits a window once however many copies it holds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm import arrays
from tillwright.llm.anchors import (
    SECTION_SIZE,
    ANCHOR_RUN_FIELDS,
    hash_ngrams,
    find_anchor_runs,
)
from tillwright.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tillwright.llm.tasks import (
    Columns,
    byte_lengths,
    document_key,
    map_batches,
    rebatch,
    temp_column_name,
    text_bytes,
    with_computed_columns,
)
from tillwright.operators.skew import join_summary

_DOCUMENT_KEY_FIELD = "document struct<doc_id long, text_hash long>"
_ANCHOR_RUN_ARRAY_FIELD = f"stretches array<struct<{ANCHOR_RUN_FIELDS}, total long>>"
_PASSAGES_SCHEMA = f"{_DOCUMENT_KEY_FIELD}, start int, text binary, {_ANCHOR_RUN_ARRAY_FIELD}, home long, copies long"
_SPANS_SCHEMA = f"{_DOCUMENT_KEY_FIELD}, start int, stop int"
# A shard emits confirmed duplicate spans, plus candidate spans with text and ``ranks`` for the cross-shard merge.
# ``ranks`` encodes each window as twice its rank in the shard, plus 1 if it is a known duplicate, or -1 if not emitted.
_SHARD_RESULTS_SCHEMA = (
    f"{_SPANS_SCHEMA}, route long, shard long, text binary, ranks array<int>"
)

_MERGE_BYTES = 2**17


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 2**19,
    stretches_per_merge: int = 512,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in ``docs``.

    Adds ``removed``, the maximal removed spans as (start, stop) offsets into the UTF-8 bytes of the text, and ``kept``,
    the remaining bytes. ``kept`` is binary because a span can end inside a character. All occurrences are removed,
    including those that overlap or lie in the same document, and matches never cross document boundaries.
    ``shard_bytes`` and ``stretches_per_merge`` only affect partitioning, not the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are kept intact. Each row is a separate
    document regardless of its id, so duplicate rows match each other. Long texts are split across shards.
    """
    if not (0 < min_bytes <= SECTION_SIZE and 0 < shard_bytes <= MAX_SHARD_BYTES):
        raise ValueError(
            f"min_bytes must be from 1 to {SECTION_SIZE}, and shard_bytes from 1 to {MAX_SHARD_BYTES}."
        )
    key_col = temp_column_name()
    keyed_docs = docs.drop("removed", "kept").withColumn(key_col, document_key())
    passages = _find_candidate_passages(
        keyed_docs.select("doc_id", "text", F.col(key_col).alias("document")), min_bytes
    )
    shard_results = map_batches(
        _partition_passages(passages, shard_bytes),
        partial(
            _search_shards,
            window=min_bytes,
            shard_bytes=shard_bytes,
            stretches_per_merge=stretches_per_merge,
        ),
        _SHARD_RESULTS_SCHEMA,
    )
    partitioned = shard_results.repartition(
        F.coalesce("route", F.xxhash64("document"))
    ).sortWithinPartitions("route", "shard")
    spans = map_batches(
        partitioned, partial(_merge_shards, window=min_bytes), _SPANS_SCHEMA
    )
    spans_by_doc = spans.groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("removed")
    )
    docs_with_spans = _join_document_summary(
        keyed_docs, key_col, spans_by_doc, "left"
    ).drop(key_col)
    schema_ddl = "removed array<struct<start int, stop int>>, kept binary"
    return with_computed_columns(
        docs_with_spans, _remove_spans, schema_ddl, text_bytes(), F.col("removed")
    )


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the passages whose anchors occur more than once, with the ``total`` weight of each anchor."""
    anchor_runs = with_computed_columns(
        docs,
        lambda texts: [find_anchor_runs(texts, window)],
        f"found array<struct<{ANCHOR_RUN_FIELDS}>>",
        text_bytes(),
    ).select("document", F.inline_outer("found"))
    anchor_runs = anchor_runs.filter("anchor IS NOT NULL")
    anchor_totals = (
        anchor_runs.groupBy("anchor")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 1")
    )
    candidates = (
        join_summary(anchor_runs, anchor_totals, ["anchor"], "inner")
        .groupBy("document")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("first", "windows", "anchor", "weight", "total"))
            ).alias("stretches")
        )
    )
    # A sort-merge join makes duplicate rows adjacent.
    with_text = _join_document_summary(
        docs, "document", candidates.hint("merge"), "inner"
    )
    return map_batches(
        with_text,
        lambda batches: (_extract_passages(batch, window) for batch in batches),
        _PASSAGES_SCHEMA,
    )


def _join_document_summary(
    docs: DataFrame, key_col: str, summary: DataFrame, how: str
) -> DataFrame:
    """Join ``docs`` to a summary aggregated by ``document``.

    Comparing the join key field by field keeps skewed keys splittable, as in ``join_summary``. It also gives both
    calls identical partitioning, so the texts are shuffled only once.
    """
    summary_key_col = temp_column_name()
    left_key = F.col(key_col)
    right_key = F.col(summary_key_col)
    join_condition = left_key.doc_id.eqNullSafe(right_key.doc_id) & (
        left_key.text_hash == right_key.text_hash
    )
    return docs.join(
        summary.withColumnRenamed("document", summary_key_col), join_condition, how
    ).drop(summary_key_col)


def _extract_passages(docs: pa.RecordBatch, window: int) -> Columns:
    # Two copies of a row are enough to detect duplication, so drop any others.
    keys = docs["document"].to_pylist()
    docs = docs.filter(
        pa.array([i < 2 or key != keys[i - 2] for i, key in enumerate(keys)])
    )
    anchor_runs = docs["stretches"].flatten()
    doc_indices = pc.list_parent_indices(docs["stretches"]).to_numpy()
    run_starts, window_counts, anchors, _, totals = (
        field.to_numpy() for field in anchor_runs.flatten()
    )
    skipped_windows = run_starts - arrays.lengths_to_offsets(window_counts)[:-1]
    offsets = arrays.find_run_offsets(
        doc_indices, skipped_windows, run_starts // SECTION_SIZE
    )
    first_runs = offsets[:-1]
    last_runs = offsets[1:] - 1
    starts = run_starts[first_runs]
    stops = run_starts[last_runs] + window_counts[last_runs] + window - 1
    texts = docs["text"].cast(pa.binary()).to_pylist()
    min_anchor_indices = np.lexsort((anchors, np.repeat(first_runs, np.diff(offsets))))[
        first_runs
    ]
    return [
        docs["document"].take(doc_indices[first_runs]),
        starts,
        [
            texts[i][start:stop]
            for i, start, stop in zip(doc_indices[first_runs], starts, stops)
        ],
        arrays.to_list_array(anchor_runs, offsets),
        anchors[min_anchor_indices],
        totals[min_anchor_indices],
    ]


def _partition_passages(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Partition passages by salted minimum anchor, in a total order so that a retried task builds the same shards."""
    num_shards = F.ceil(F.col("copies") * F.octet_length("text") / shard_bytes)
    salted = passages.withColumn(
        "salt", F.pmod(F.xxhash64("document", "start"), num_shards)
    )
    return salted.repartition("home", "salt").sortWithinPartitions(
        "home", "salt", "document", "start"
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    window: int,
    shard_bytes: int,
    stretches_per_merge: int,
) -> Iterator[Columns]:
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, passages in enumerate(
        rebatch(batches, _text_sizes, shard_bytes), first_shard_id
    ):
        shard = _Shard(passages, window)
        yield shard.settled_spans()
        yield shard.runs_to_merge(shard_id, stretches_per_merge)


class _Shard:
    """Concatenated passages with their windows indexed in suffix order."""

    def __init__(self, passages: pa.RecordBatch, window: int):
        self.passages, self.window = passages, window
        self.text, self.bounds = arrays.flatten_bytes(passages["text"])
        anchor_runs = passages["stretches"].flatten()
        _, window_counts, self.anchor, self.weight, self.total = (
            field.to_numpy() for field in anchor_runs.flatten()
        )
        self.stretch_at = np.full(len(self.text), -1, np.int32)
        window_starts = arrays.concat_ranges(
            self.bounds[:-1], np.diff(self.bounds) - window + 1
        )
        self.stretch_at[window_starts] = np.repeat(
            np.arange(len(anchor_runs)), window_counts
        )

        suffix_array = build_suffix_array(self.text, window)
        group_ids = np.cumsum(build_lcp_array(self.text, suffix_array, window) < window)
        within_passage = self.stretch_at[suffix_array] >= 0
        self.order = suffix_array[within_passage]
        self.is_first = arrays.is_run_start(group_ids[within_passage])
        self.repeats = arrays.is_in_duplicate_run(self.is_first)

    def settled_spans(self) -> Columns:
        """Return the spans of windows that occur more than once within the shard."""
        documents, starts, stops = _windows_to_spans(
            self.passages, self.bounds, self.order[self.repeats], self.window
        )
        return [documents, starts, stops, *[pa.nulls(len(starts))] * 4]

    def runs_to_merge(self, shard_id: int, stretches_per_merge: int) -> Columns:
        """Return the distinct windows whose anchors also occur in other shards. Equal windows share a ``route`` key."""
        _, anchor_ids = np.unique(self.anchor, return_inverse=True)
        is_shared = np.bincount(anchor_ids, self.weight)[anchor_ids] < self.total
        is_emitted = self.is_first & is_shared[self.stretch_at[self.order]]
        positions = self.order[is_emitted]
        encoded_ranks = 2 * np.arange(is_emitted.sum()) + self.repeats[is_emitted]
        run_indices = self.stretch_at[positions]
        merge_counts = -(-self.total[run_indices] // stretches_per_merge)
        merge_keys = (
            self.anchor[run_indices]
            + hash_ngrams(self.text, self.window)[positions] % merge_counts
        )

        sort_order = np.lexsort((positions, merge_keys))
        positions = positions[sort_order]
        encoded_ranks = encoded_ranks[sort_order]
        merge_keys = merge_keys[sort_order]
        row_offsets = arrays.find_run_offsets(merge_keys, run_indices[sort_order])
        first_positions = positions[row_offsets[:-1]]
        window_counts = positions[row_offsets[1:] - 1] - first_positions + 1
        rank_offsets = arrays.lengths_to_offsets(window_counts)
        ranks = np.full(rank_offsets[-1], -1, np.int32)
        ranks[
            positions
            + np.repeat(rank_offsets[:-1] - first_positions, np.diff(row_offsets))
        ] = encoded_ranks
        sizes = window_counts + self.window - 1
        documents, starts = _to_document_offsets(
            self.passages, self.bounds, first_positions
        )
        content = self.text.tobytes()
        texts = [
            content[start : start + size]
            for start, size in zip(first_positions.tolist(), sizes.tolist())
        ]
        shard_ids = np.full(len(starts), shard_id)
        return [
            documents,
            starts,
            starts + sizes,
            merge_keys[row_offsets[:-1]],
            shard_ids,
            texts,
            arrays.to_list_array(ranks, rank_offsets),
        ]


def _merge_shards(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Pass confirmed spans through and add the spans of windows emitted by multiple shards.

    A ``route`` key can continue into the next batch, so the rows holding its distinct windows are carried over.
    """
    carryover = []
    for shard_results in rebatch(batches, _text_sizes, _MERGE_BYTES):
        is_confirmed = shard_results["ranks"].is_null()
        yield shard_results.filter(is_confirmed).columns[:3]
        candidates = pa.concat_batches(
            [*carryover, shard_results.filter(pc.invert(is_confirmed))]
        )
        if len(candidates):
            spans, pending_rows = _merge(candidates, window)
            carryover = [pending_rows]
            yield spans


def _merge(rows: pa.RecordBatch, window: int) -> tuple[Columns, pa.RecordBatch]:
    text, offsets = arrays.flatten_bytes(rows["text"])
    all_ranks = rows["ranks"].flatten().to_numpy()
    is_emitted = all_ranks >= 0
    positions = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)[
        is_emitted
    ]
    row_indices = pc.list_parent_indices(rows["ranks"]).to_numpy()[is_emitted]
    encoded_ranks = all_ranks[is_emitted]
    shard_ids = rows["shard"].to_numpy()[row_indices]
    strings = sliding_window_view(text, window)[positions].view(f"S{window}").ravel()
    sort_order = np.lexsort((encoded_ranks, shard_ids))
    distinct_indices, is_duplicate = merge_runs(
        strings,
        np.split(sort_order, arrays.find_run_offsets(shard_ids[sort_order])[1:-1]),
    )
    merge_keys = rows["route"].to_numpy()
    representative_rows = np.unique(row_indices[distinct_indices])
    spans = _windows_to_spans(
        rows, offsets, positions[is_duplicate & (encoded_ranks % 2 == 0)], window
    )
    return spans, rows.take(
        representative_rows[merge_keys[representative_rows] == merge_keys[-1]]
    )


def _windows_to_spans(
    rows: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray, window: int
) -> Columns:
    """Return the document spans covered by the windows at ``positions`` in the concatenated texts of ``rows``."""
    positions = np.sort(positions)
    run_offsets = arrays.find_run_offsets(
        positions - np.arange(len(positions)),
        np.searchsorted(offsets, positions, "right"),
    )
    documents, starts = _to_document_offsets(rows, offsets, positions[run_offsets[:-1]])
    return [documents, starts, starts + np.diff(run_offsets) + window - 1]


def _to_document_offsets(
    rows: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    return (
        rows["document"].take(row_indices),
        rows["start"].to_numpy()[row_indices] + positions - offsets[row_indices],
    )


def _text_sizes(rows: pa.RecordBatch) -> np.ndarray:
    return np.maximum(byte_lengths(rows["text"]), 1)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    removed_spans, remaining_texts = [], []
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        merged_spans = []
        for span in doc_spans or ():
            if merged_spans and span["start"] <= merged_spans[-1]["stop"]:
                merged_spans[-1]["stop"] = max(merged_spans[-1]["stop"], span["stop"])
            else:
                merged_spans.append(span)
        boundaries = [
            0,
            *(
                offset
                for merged_span in merged_spans
                for offset in merged_span.values()
            ),
            len(text),
        ]
        removed_spans.append(merged_spans)
        remaining_texts.append(
            b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return [removed_spans, remaining_texts]
