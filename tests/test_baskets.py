import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import collect_sorted_rows
from tillwright.operators.baskets import find_frequent_itemsets, find_frequent_pairs
from tillwright.schemas import LINES
from tillwright.sources.tables import create_dataframe


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = random.Random(4)
    return [
        sorted(rng.sample(range(-3, 16), rng.choice([1, 2, 3, 3, 4, 6, 11])))
        for _ in range(40)
    ]


def make_lines_df(spark, baskets):
    return create_dataframe(
        spark,
        LINES,
        [
            (order_id, product_id)
            for order_id, basket in enumerate(baskets)
            for product_id in basket
        ],
    )


@pytest.mark.parametrize(("needed", "tile"), [(3, 256), (3, 3), (1, 4), (5, 1)])
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, baskets, needed, tile
):
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    pairs_df = find_frequent_pairs(make_lines_df(spark, baskets), needed, tile)
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= needed
    )
    assert (
        expected
        and collect_sorted_rows(pairs_df, "product_a", "product_b", "pair_count")
        == expected
    )


def test_full_catalog_orders_are_counted_without_enumerating_all_pairs(spark):
    catalog_df = spark.range(60_000)
    lines_df = catalog_df.selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS order_id", "id AS product_id"
    )
    pairs_df = find_frequent_pairs(lines_df)
    gaps_df = pairs_df.selectExpr("product_b - product_a AS gap", "pair_count")
    assert collect_sorted_rows(gaps_df.groupBy("gap", "pair_count").count()) == [
        (1, 3, 30_000)
    ]


@pytest.mark.parametrize(
    ("least", "share", "needed", "tile"),
    [(3, Fraction(0), 3, 256), (2, Fraction(1, 11), 4, 3)],
)
def test_finds_frequent_itemsets_of_every_size(
    spark, baskets, least, share, needed, tile
):
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(len(basket))
        for itemset in combinations(basket, size + 1)
    )
    expected = sorted(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in counts.items()
        if count >= needed
    )
    assert max(size for _, size, _ in expected) >= 3
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(make_lines_df(spark, baskets), least, share, tile)
        )
        == expected
    )
