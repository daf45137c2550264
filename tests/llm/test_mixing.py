import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import sort_rows, collect_sorted_rows
from tillwright.llm import mixing
from tillwright.llm.mixing import SamplingPlan, compute_capped_targets, mix_sources
from tillwright.llm.permutations import permute
from tillwright.llm.queries import tiered_weights


def reference_capped_targets(sizes: list[int], weights: list[int]) -> list[Fraction]:
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[n] for n in capped)
        uncapped_weight = sum(w for n, w in enumerate(weights) if n not in capped)
        targets = [
            3 * sizes[n] if n in capped else Fraction(remaining * w, uncapped_weight)
            for n, w in enumerate(weights)
        ]
        over_cap = {n for n, target in enumerate(targets) if target > 3 * sizes[n]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return documents skewed towards one source, in which each word encodes its document id and position."""
    rng = random.Random(4)
    sources = rng.choices(["a", "b", "c", "d", None], [1, 20, 4, 4, 4], k=120)
    return [
        (n, " ".join(f"{n}/{pos}" for pos in range(rng.randint(0, 60))), None, s)
        for n, s in enumerate(sources)
    ]


@given(st.lists(st.sampled_from([0, 1, 10, 77, 1000, 10**15]), max_size=9))
def test_capped_targets_match_iterative_redistribution(sizes):
    weights = tiered_weights(sizes)
    assert compute_capped_targets(
        sizes, weights, Fraction(sum(sizes)), 3
    ) == reference_capped_targets(sizes, weights)


@settings(deadline=None)
@given(st.integers(1, 600), st.integers(0, 2**62))
def test_each_key_produces_a_distinct_permutation(size, key):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, k)).tolist()
        for k in (key, key + 1)
    )
    assert sorted(first) == list(range(size))
    assert size < 20 or first not in (second, sorted(first))


def test_shards_are_full_and_source_counts_have_multinomial_variance():
    total_quota = dict(
        first_shard=0, sources=[0, 1], firsts=[0, 0], counts=[30_000, 10_000]
    )
    counts = np.array(
        [
            quota["counts"]
            for quota in SamplingPlan(None, None, 1, 200, seed=0).divide(total_quota, 1)
        ]
    )
    assert (
        set(counts.sum(axis=1)) == {200}
        and counts.sum(axis=0).tolist() == total_quota["counts"]
    )
    assert counts[:, 0].var() == pytest.approx(200 * 0.75 * 0.25, rel=0.3)


def test_usage_documents_and_blocks_are_consistent(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "_FAN_OUT", 8)
    mixture = mix_sources(
        documents(spark, rows), tiered_weights, block_words=16, shard_blocks=10
    )
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()

    word_counts = Counter(
        word for block in blocks for text in block.texts for word in text.split()
    )
    assert word_counts == Counter(
        word for row in mixture.documents().collect() for word in row.text.split()
    )
    assert Counter(
        int(word.split("/")[0]) for word in word_counts.elements()
    ) == Counter({r.doc_id: r.taken for r in usage})
    for source in {row.source for row in usage}:
        source_usage = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_usage) == round(source_usage[0].target)
        repeat_counts = [
            word_counts[word]
            for row in source_usage
            for word in rows[row.doc_id][1].split()
        ]
        assert max(repeat_counts) - min(repeat_counts) <= 1 and max(repeat_counts) <= 3

    positions = sorted((block.shard, block.position) for block in blocks)
    assert positions == [divmod(n, 10) for n in range(len(blocks))]
    lengths = [sum(len(text.split()) for text in block.texts) for block in blocks]
    assert max(lengths) == 16 and sum(length < 16 for length in lengths) <= 3 * 5


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, rows):
    def collect_usage(input_rows, num_partitions, seed):
        docs = documents(spark, input_rows, num_partitions)
        return collect_sorted_rows(
            mix_sources(docs, tiered_weights, block_words=16, seed=seed).usage()
        )

    assert (
        collect_usage(rows, 1, seed=0)
        == collect_usage(rows[::-1], 4, seed=0)
        != collect_usage(rows, 1, seed=1)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    colliding_columns = dict.fromkeys(
        ["size", "start", "document", "copies"], F.lit("mine")
    )
    docs = documents(spark, make_edge_case_rows()).withColumns(colliding_columns)
    doc_sizes = [
        (n, len((text or "").encode().split()), source)
        for n, text, _, source in make_edge_case_rows()
    ]
    totals = {
        name: sum(size for _, size, source in doc_sizes if source == name)
        for name in ["", "a", "b", "é", None]
    }
    targets = dict(
        zip(
            totals,
            map(
                float, reference_capped_targets(list(totals.values()), [5, 2, 1, 5, 2])
            ),
        )
    )

    mixture = mix_sources(docs, tiered_weights)
    usage = collect_sorted_rows(mixture.usage())
    sampled_words = defaultdict(int)
    assert sort_rows(row[:4] for row in usage) == sort_rows(
        (n, size, totals[s], targets[s]) for n, size, s in doc_sizes
    )
    assert all(row[4] <= 3 * row[1] for row in usage)
    assert mixture.documents().columns == docs.columns
    for source, text in collect_sorted_rows(mixture.documents(), "source", "text"):
        sampled_words[source] += len(text.encode().split())
    assert sampled_words == {
        source: round(target) for source, target in targets.items() if target
    }
