"""All accounts in these tests are synthetic."""

import random
from datetime import date
from itertools import combinations

import pytest

from tests.support import collect_sorted_rows
from tillwright.operators import components, identity, similarity
from tillwright.schemas import CUSTOMERS, LONG, TEXT, declare_table
from tillwright.sources.tables import create_dataframe

TEXTS = declare_table("texts", [], block=LONG, text=TEXT)
LINKS = declare_table("links", [], one=LONG, other=LONG)


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def make_account(customer_id, first_name, last_name, email=None, zip_code=1):
    return (customer_id, first_name, last_name, email, None, date(1990, 1, 2), zip_code)


@pytest.mark.parametrize(("edits", "bucket_limit"), [(2, 1000), (2, 2), (1, 1)])
def test_finds_all_similar_pairs_regardless_of_bucket_splits(
    spark, edits, bucket_limit
):
    rng = random.Random(6)
    texts = sorted(
        {
            (rng.randrange(2), "".join(rng.choices("aab𠮷", k=rng.randrange(10))))
            for _ in range(400)
        }
    )
    distances = {
        (b, *sorted([x, y])): distance(x, y)
        for (b, x), (c, y) in combinations(texts, 2)
        if b == c
    }
    actual = similarity.find_similar_text_pairs(
        create_dataframe(spark, TEXTS, texts), edits, bucket_limit
    ).collect()
    assert sorted(((b, *sorted([x, y])), n) for b, x, y, n in actual) == sorted(
        (pair, n) for pair, n in distances.items() if n <= edits
    )


def test_long_texts_with_common_prefix_and_suffix_need_one_bucket_split(
    spark, monkeypatch
):
    split_calls = []
    original_split = similarity._split_buckets
    monkeypatch.setattr(
        similarity,
        "_split_buckets",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    infixes = sorted({f"{n:06d}" for n in random.Random(9).sample(range(10**6), 300)})
    texts_df = create_dataframe(
        spark, TEXTS, [(1, "x" * 400 + infix + "y" * 200) for infix in infixes]
    )
    pairs_df = similarity.find_similar_text_pairs(texts_df, 2).selectExpr(
        "btrim(text, 'xy')", "btrim(other, 'xy')"
    )
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in combinations(infixes, 2) if distance(*pair) <= 2
    ]
    assert len(split_calls) == 1


def test_similar_customers_include_exact_duplicates_and_fuzzy_name_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(identity, "_ACCOUNTS_PER_SHARD", 3)
    matching = [make_account(n, " ANN" if n % 3 else "Anna", "Ray ") for n in range(20)]
    non_matching = [
        make_account(30, "Ann", "Ray", zip_code=2),
        make_account(31, "Ann", None),
        make_account(32, "Beth", "Ray"),
    ]
    pairs_df = identity.find_similar_customers(
        create_dataframe(spark, CUSTOMERS, matching + non_matching)
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b, int((a % 3 == 0) != (b % 3 == 0))) for a, b in combinations(range(20), 2)
    ]


def test_duplicate_groups_are_transitive_and_ignore_blanks_and_full_name_collisions(
    spark,
):
    accounts = [
        make_account(5, "Ann", "Ray", "a@example.com"),
        make_account(3, "Bo", "Lee", " A@EXAMPLE.COM "),
        make_account(9, " bo", "LEE", "b@example.com"),
        make_account(1, "Cy", "", " "),
        make_account(2, "Cy", "", " "),
        make_account(6, "Di Ann", "Poe"),
        make_account(7, "Di", "Ann Poe"),
    ]
    groups = collect_sorted_rows(
        identity.find_duplicate_groups(create_dataframe(spark, CUSTOMERS, accounts))
    )
    assert groups == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 3),
        (5, 3, 3),
        (6, 6, 1),
        (7, 7, 1),
        (9, 3, 3),
    ]


def test_connected_components_converge_in_few_iterations_on_long_chains(
    spark, monkeypatch
):
    iterations = []
    original_small_star = components._small_star
    monkeypatch.setattr(
        components,
        "_small_star",
        lambda edges: iterations.append(1) or original_small_star(edges),
    )
    shuffled_nodes = random.Random(7).sample(range(300), 300)
    chain_edges = [(n, n + 1) for n in range(1000, 1300)]
    star_edges = [(2500, n) for n in range(2000, 2100)]
    all_edges = [*zip(shuffled_nodes, shuffled_nodes[1:]), *chain_edges, *star_edges]
    nodes = {node for edge in all_edges for node in edge}
    expected = sorted((node, node // 1000 * 1000) for node in nodes if node % 1000)
    assert (
        collect_sorted_rows(
            components.find_connected_components(
                create_dataframe(spark, LINKS, all_edges)
            )
        )
        == expected
    )
    assert len(iterations) <= 12
