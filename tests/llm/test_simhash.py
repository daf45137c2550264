import random
import re
import string
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import sort_rows, collect_sorted_rows
from tillwright.llm import queries
from tillwright.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_components(fingerprints, max_distance: int = 3) -> dict[int, frozenset]:
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    components = brute_force_components(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in doc_fingerprints
                    if other in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(3, 2048), (3, 3), (2, 10), (0, 2048)]
)
def test_connected_components_match_brute_force(spark, distance, cell_size):
    # Random walks that flip up to five bits per step: across all 64 bits, within one half, or within one or two bytes.
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    for bits in [range(64)] * 8 + [
        range(32),
        range(32, 64),
        range(56, 64),
        range(24, 40),
    ]:
        fingerprint = rng.choice([0, rng.getrandbits(64)])
        for _ in range(25):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            )
    signed_df = spark.createDataFrame(
        [(fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints],
        "simhash long",
    ).coalesce(2)
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_fingerprints(signed_df, distance, cell_size).collect()
    ]
    assert reference_components(fingerprints, edges) == brute_force_components(
        fingerprints, distance
    )


def test_edge_count_is_proportional_to_dense_cluster_size(spark):
    cluster_df = spark.range(2**12).selectExpr("id AS simhash")
    edges = collect_sorted_rows(link_fingerprints(cluster_df).distinct())
    assert len(edges) < 20 * 2**12 and {
        node for edge in edges for node in edge
    } == set(range(2**12))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(random.Random(9), 900)
    rows = [
        *make_edge_case_rows(100_000),
        (20, text),
        (21, text.replace("ol", "OL").replace(" ", "\x0b ")),
        (19, text + " end"),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["simhash", "root", "document"], F.lit("mine"))
    )
    expected = expected_groups(rows)
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in collect_sorted_rows(
                find_near_duplicate_groups(docs_df)
            )
        )
        == expected
    )
    assert {group_id for doc_id, _, group_id in expected if doc_id in (19, 20, 21)} == {
        19
    }

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        5,
        6,
        7,
        19,
        2**63 - 1,
    ]


def test_simhash_groups_query_matches_brute_force(spark, data_root):
    corpus_dir = data_root / "sf0.001"
    rows = [
        tuple(row.values())
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert (
        collect_sorted_rows(queries.simhash_groups(spark, str(corpus_dir))) == expected
    )
