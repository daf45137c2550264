import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows
from tests.support import settings as spark_settings
from tillwright.llm import queries
from tillwright.llm.anchors import find_anchor_runs
from tillwright.llm.repeats import remove_repeats
from tillwright.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array

SHORT_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=40).map(
    bytes
)
REPETITIVE_BYTES = st.lists(
    st.tuples(SHORT_BYTES, st.integers(1, 9)), min_size=1, max_size=5
).map(lambda parts: b"".join(part * times for part, times in parts))


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each document by counting every sliding window."""
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        covered = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                covered[pos : pos + window] = b"\1" * window
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        kept_bytes = bytes(
            byte for byte, is_covered in zip(text, covered) if not is_covered
        )
        results.append((row[0], [(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return sort_rows(results)


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    content = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(content, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos : pos + depth]
    )
    lcp = [
        len(os.path.commonprefix([text[a : a + depth], text[b : b + depth]]))
        for a, b in pairwise(suffix_array)
    ]
    assert build_lcp_array(content, suffix_array, depth).tolist() == [0, *lcp]


@settings(deadline=None)
@given(
    st.lists(
        st.sets(
            st.sampled_from([b"\0\0", b"\0a", b"a\0", b"aa", b"\xff\0"]), min_size=1
        ),
        min_size=1,
    )
)
def test_merge_flags_only_strings_duplicated_across_runs(runs):
    strings = [string for run in runs for string in sorted(run)]
    run_indices = np.split(
        np.arange(len(strings)), np.cumsum([len(run) for run in runs])[:-1]
    )
    merged, is_duplicate = merge_runs(np.array(strings, "S2"), run_indices)
    assert [strings[index] for index in merged] == sorted(set(strings))
    assert is_duplicate.tolist() == [strings.count(string) > 1 for string in strings]


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4), st.integers(1, 30))
def test_each_window_has_one_anchor_with_weight_above_one_if_repeated(texts, window):
    anchors_by_window, weights = {}, Counter()
    for text, runs in zip(texts, find_anchor_runs(pa.array(texts), window).to_pylist()):
        starts = [
            (pos, run["anchor"])
            for run in runs
            for pos in range(run["first"], run["first"] + run["windows"])
        ]
        assert [pos for pos, _ in starts] == list(range(len(text) - window + 1))
        weights.update(
            anchor for run in runs for anchor in [run["anchor"]] * run["weight"]
        )
        for pos, anchor in starts:
            anchors_by_window.setdefault(text[pos : pos + window], []).append(anchor)
    assert all(
        len(set(anchors)) == 1 and (len(anchors) == 1 or weights[anchors[0]] > 1)
        for anchors in anchors_by_window.values()
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes", "per_merge"),
    [(24, 2**19, 512), (24, 1, 512), (9, 300, 2), (1, 90, 1)],
)
def test_results_are_independent_of_shard_and_merge_sizes(
    spark, window, shard_bytes, per_merge
):
    # With one passage per shard, nearly every duplicate must be detected in the merge step.
    rng = random.Random(window)
    passages = [generate_text(rng, 12) for _ in range(4)]
    rows = [
        (
            n,
            " ".join(
                rng.choice([*passages, generate_text(rng, 5)])[rng.randrange(9) :]
                for _ in range(4)
            ),
        )
        for n in range(40)
    ]
    result_df = remove_repeats(documents(spark, rows), window, shard_bytes, per_merge)
    assert collect_sorted_rows(
        result_df, "doc_id", "removed", "kept"
    ) == brute_force_remove_repeats(rows, window)


def test_passage_shared_by_all_documents_is_merged_across_batches(spark):
    # The passage is below the minimum match length, so it is only removed where the surrounding bytes also match.
    rng = random.Random(1)
    passage = generate_text(rng, 60).encode("ascii", "ignore").decode()[:190]
    rows = [
        (n, f"{rng.getrandbits(60):060b}{passage}{rng.getrandbits(60):060b}")
        for n in range(900)
    ]
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df = remove_repeats(
            documents(spark, rows), shard_bytes=20_000, stretches_per_merge=10**6
        )
        assert collect_sorted_rows(
            result_df, "doc_id", "removed", "kept"
        ) == brute_force_remove_repeats(rows, 200)


def test_min_length_is_exact_and_matches_do_not_cross_document_boundaries(spark):
    rows = list(
        enumerate(
            ["<abcde>", "[abcde]", "(vwxy)", "{vwxy}", "123", "45", "12345", "z" * 6], 1
        )
    )
    result_df = remove_repeats(documents(spark, rows), min_bytes=5).filter(
        "size(removed) > 0"
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (1, b"<>"),
        (2, b"[]"),
        (8, b""),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = make_edge_case_rows()
    rows.append((8, rows[-1][1][10_000:70_000]))
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["removed", "kept", "document", "start"], F.lit("mine"))
    )
    actual = collect_sorted_rows(
        remove_repeats(docs, shard_bytes=50_000),
        "doc_id",
        "removed",
        "kept",
        "document",
    )
    assert actual == [(*row, "mine") for row in brute_force_remove_repeats(rows, 200)]


def test_query_matches_brute_force_and_shuffles_texts_once(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = [
        tuple(row.values())
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            len(kept_bytes) + (num_removed := sum(b - a for a, b in runs)),
            num_removed,
            len(runs),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, runs, kept_bytes in brute_force_remove_repeats(rows, 200)
    ]
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.repeated_passages(spark, str(data_dir))
        assert collect_sorted_rows(result_df) == expected
        assert "ReusedExchange" in get_executed_plan(result_df)
