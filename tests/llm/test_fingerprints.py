import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import sort_rows, collect_sorted_rows
from tillwright.llm.fingerprints import (
    BASES,
    PRIMES,
    PrefixHashes,
    with_common_extensions,
    fingerprint,
)

TEXTS = st.text("ab\0😀", max_size=25)


def reference_fingerprint(text: str) -> str:
    components = [len(text)]
    for base, prime in zip(BASES, PRIMES):
        hash_value = 0
        for character in reversed(text):
            hash_value = (hash_value * base + ord(character) + 1) % prime
        components.append(hash_value)
    return "".join(f"{component:08x}" for component in components)


def common_prefix_length(left: str, right: str) -> int:
    return len(os.path.commonprefix([left, right]))


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_forward_and_backward_extensions_match_character_comparison(first, second):
    hashes = PrefixHashes([first, second])
    joined = first + second
    left, right = np.indices((len(joined) + 1,) * 2).reshape(2, -1)
    forwards = hashes.extensions(left, right, len(joined) - np.maximum(left, right))
    backwards = hashes.extensions(left, right, np.minimum(left, right), backwards=True)
    assert forwards.tolist() == [
        common_prefix_length(joined[a:], joined[b:]) for a, b in zip(left, right)
    ]
    assert backwards.tolist() == [
        common_prefix_length(joined[:a][::-1], joined[:b][::-1])
        for a, b in zip(left, right)
    ]


def test_thue_morse_strings_do_not_collide():
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(8192))
    assert not PrefixHashes([thue_morse]).spans_equal(
        np.array([0]), np.array([4096]), np.array([4096])
    )[0]


def test_fingerprints_of_edge_case_rows_depend_only_on_text(spark):
    result_df = fingerprint(
        documents(spark, make_edge_case_rows()).withColumn("fingerprint", F.lit(0))
    )
    assert collect_sorted_rows(result_df, "doc_id", "fingerprint") == sort_rows(
        (n, reference_fingerprint(text or "")) for n, text, *_ in make_edge_case_rows()
    )


def test_similarity_is_based_on_common_prefix_and_suffix(spark):
    long_text = generate_text(random.Random(1), 30_000)[:100_000]
    pairs = [
        ("abcdef", "abXdef"),
        ("aaa", "aaaa"),
        ("ab", "cd"),
        (None, ""),
        ("a", None),
        (long_text, long_text[:-2] + "##"),
    ]
    docs = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n long, text string, new string"
    )
    actual = collect_sorted_rows(
        fingerprint(docs, ["new"]), "n", "new_prefix", "new_suffix", "new_likeness"
    )
    assert [row[1:] for row in actual] == [
        (2, 3, 5 / 6),
        (3, 0, 3 / 4),
        (0, 0, 0.0),
        (0, 0, 1.0),
        (0, 0, 0.0),
        (99_998, 0, 0.99998),
    ]


def test_common_extensions_handle_arbitrary_offsets(spark):
    offsets = [(1, 0), (3, 0), (0, 0), (6, 0), (99, 0), (-1, 0), (None, 0), None]
    rows = [
        (0, "banana", "anas", offsets),
        (1, "a", "a", None),
        (2, None, "a", [(0, 0)]),
        (3, "😀é", "é", [(1, 0)]),
    ]
    docs = spark.createDataFrame(
        rows, "n long, text string, other string, starts array<struct<a int, b long>>"
    )
    actual = collect_sorted_rows(
        with_common_extensions(docs.coalesce(1)), "n", "extensions"
    )
    assert actual == [(0, [3, 3, 0, 0, 0, 0, 0, 0]), (1, []), (2, [0]), (3, [1])]
