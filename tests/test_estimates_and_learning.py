"""Check approximate results against their error bounds and models against their accuracy on held-out data."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import connect_duckdb, collect_sorted_rows, write_tables
from tillwright import Warehouse
from tillwright.operators import recommendations, segments
from tillwright.plans.learning import load_segment_model
from tillwright.plans.outputs import (
    CUSTOMER_SEGMENTS,
    ORDER_NORMS,
    RECOMMENDATION_HITS,
    TASTE_RANKINGS,
)
from tillwright.queries import analysis, analysis_sql, learning
from tillwright.schemas import (
    LINES,
    LONG,
    ORDERS,
    PRODUCTS,
    REVIEW_LINES,
    SHOP_TABLES,
    declare_table,
)
from tillwright.sources.tables import create_dataframe

PURCHASES_TABLE = declare_table("bought", [], customer_id=LONG, product_id=LONG)
PURCHASES_SQL = """
    SELECT customer_id, product_id, is_last
    FROM (SELECT *, count(*) OVER w > 1 AND order_id = max(order_id) OVER w AS is_last
          FROM shop_orders WINDOW w AS (PARTITION BY customer_id))
    JOIN shop_lines USING (order_id) JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
"""


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=4)
    )


def test_approx_buyer_counts_are_within_tolerance(spark, folder):
    exact = (
        connect_duckdb(folder)
        .sql(analysis_sql.PRODUCT_SALES_SUMMARY_SQL)
        .select("product_id, order_count, buyer_count")
    )
    estimated = collect_sorted_rows(analysis.approx_buyers_per_product(spark, folder))
    for (*actual, estimate), (*expected, buyer_count) in zip(
        estimated, sorted(exact.fetchall()), strict=True
    ):
        assert actual == expected
        assert abs(estimate - buyer_count) <= 0.05 * buyer_count


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    values_by_state = dict(
        connect_duckdb(folder).sql(analysis_sql.ORDER_VALUES_BY_STATE_SQL).fetchall()
    )
    actual = analysis.approx_order_value_quantiles(spark, folder).collect()
    assert {row.state: row.order_count for row in actual} == {
        state: len(values) for state, values in values_by_state.items()
    }
    for state, count, *estimates in actual:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in values_by_state[state]
            assert (
                sum(value < estimate for value in values_by_state[state])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values_by_state[state])
                >= (quantile - 0.005) * count
            )


def test_approx_quantiles_preserve_decimal_precision(spark, tmp_path):
    large_amount = D("1234567890123456.78")
    tables = dict.fromkeys(SHOP_TABLES, []) | {
        ORDERS: [(1,)],
        LINES: [(1, 1, 1, large_amount)],
    }
    quantiles_df = analysis.approx_order_value_quantiles(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_sorted_rows(quantiles_df) == [
        (None, 1, large_amount, large_amount, large_amount)
    ]


def test_recommendations_are_new_complete_and_beat_popularity_baseline_on_holdout(
    spark, folder, tmp_path
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_last in (
        connect_duckdb(folder).sql(PURCHASES_SQL).fetchall()
    ):
        (holdout if is_last else train)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(
        learning.recommend_products(spark, folder, str(tmp_path))
    ):
        recommended[customer].append(recommendation)
    hits = Counter()
    for customer, purchased in train.items():
        eligible = [product for product in by_popularity if product not in purchased]
        ranks, products, scores = (
            map(list, zip(*recommended.pop(customer))) if eligible else ([], [], [])
        )
        assert ranks == list(range(1, min(10, len(eligible)) + 1))
        assert len(set(products) & set(eligible)) == len(products)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits["tastes"] += len(holdout[customer].intersection(products))
        hits["most_bought"] += len(holdout[customer].intersection(eligible[:10]))
    assert not recommended

    snapshot = Warehouse(spark, str(tmp_path)).current()
    assert (
        dict(collect_sorted_rows(snapshot.read(RECOMMENDATION_HITS), "method", "hits"))
        == hits
    )
    assert snapshot.has(TASTE_RANKINGS)
    # With too few customers to train on, the model falls back to the popularity baseline.
    assert hits["tastes"] >= (1.5 if len(train) > 1000 else 1) * hits["most_bought"]


def test_random_purchases_yield_only_the_global_cluster(spark):
    rng = random.Random(3)
    pairs = {
        (customer, int(60 * rng.random() ** 2))
        for customer in range(400)
        for _ in range(12)
    }
    model = recommendations.fit_taste_model(
        create_dataframe(spark, PURCHASES_TABLE, pairs)
    )
    assert collect_sorted_rows(model.members.groupBy("taste").count()) == [
        (recommendations.GLOBAL_CLUSTER_ID, 400)
    ]


def test_taste_model_finds_long_tail_clusters_and_counts_all_purchases(spark):
    # The 1,100 best sellers are bought at random. In the long tail, each of eight clusters has 100 products of its own.
    rng = random.Random(6)
    pairs = [
        (customer, product)
        for customer in range(1200)
        for product in rng.sample(range(1100), 30)
        + rng.sample(range(2000 + customer % 8, 2800, 8), 12)
    ]
    purchases_df = create_dataframe(spark, PURCHASES_TABLE, pairs)
    model = recommendations.fit_taste_model(purchases_df)
    recommended = collect_sorted_rows(
        recommendations.generate_recommendations(model, purchases_df, count=3),
        "customer_id",
        "product_id",
    )
    assert len(recommended) == 3 * 1200
    assert (
        sum(
            product >= 2000 and product % 8 == customer % 8
            for customer, product in recommended
        )
        >= 0.9 * 3600
    )
    total_score = (
        model.rankings.filter(f"taste = {recommendations.GLOBAL_CLUSTER_ID}")
        .selectExpr("sum(score)")
        .first()[0]
    )
    assert 1200 * total_score == pytest.approx(len(pairs))


def test_customer_who_bought_all_best_sellers_still_gets_recommendations(spark):
    purchased = {1: range(1, 10), 2: [1, 2, 3, 5, 6], 3: [1, 3]}
    purchases_df = create_dataframe(
        spark,
        PURCHASES_TABLE,
        [
            (customer, product)
            for customer in purchased
            for product in purchased[customer]
        ],
    )
    recommendations_df = recommendations.generate_recommendations(
        recommendations.fit_taste_model(purchases_df), purchases_df, count=3
    )
    assert collect_sorted_rows(
        recommendations_df, "customer_id", "place", "product_id"
    ) == [
        *[(2, 1, 4), (2, 2, 7), (2, 3, 8)],
        *[(3, 1, 2), (3, 2, 5), (3, 3, 6)],
    ]


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, folder, tmp_path
):
    segments_df = learning.customer_segments(spark, folder, str(tmp_path))
    actual = collect_sorted_rows(segments_df)
    spend_rows = (
        connect_duckdb(folder).sql(analysis_sql.CUSTOMER_SPEND_SUMMARY_SQL).fetchall()
    )
    assert [row[:4] for row in actual] == sorted(
        row[:4] for row in spend_rows if row[1]
    )

    features = np.log1p(np.array([row[1:4] for row in actual], dtype=float).clip(min=0))
    features, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), np.array([row[4] for row in actual])
    assert set(labels) == set(range(5))
    squared_distances = np.stack(
        [
            ((features - features[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ],
        axis=1,
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (features**2).sum()
    )

    model = load_segment_model(Warehouse(spark, str(tmp_path)).current())
    assert (
        collect_sorted_rows(
            segments.assign_segments(segments_df.drop("segment"), model)
        )
        == actual
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_distinct_feature_vectors_get_separate_segments_up_to_the_limit(
    spark, different
):
    spends = [D(-5)] * 500 + [D(10**9), D("0.01"), D("0.02"), D("0.03")][
        : different - 1
    ]
    customers_df = create_dataframe(
        spark, CUSTOMER_SEGMENTS, [(n, 1, 1, spend) for n, spend in enumerate(spends)]
    )
    assigned_df = segments.assign_segments(
        customers_df, segments.fit_segment_model(customers_df)
    )
    assert collect_sorted_rows(assigned_df.select("segment").distinct()) == [
        (n,) for n in range(different)
    ]


def test_flags_only_injected_anomalies_with_correct_reasons(spark, tmp_path):
    # Twenty groups of five products that are bought together. The first of each group sells in bulk (10-14 units).
    rng, price = random.Random(8), D("2.00")
    lines = [
        (
            order,
            5 * group + n,
            rng.choice([1, 1, 1, 2] if n else [10, 12, 14]),
            rng.choice([None, price, D("1.80")]),
        )
        for order, group in ((order, rng.randrange(20)) for order in range(4000))
        for n in rng.sample(range(5), rng.randint(1, 4))
    ]
    lines += [
        (-1, 1, 12, price),
        (-2, 1, -3, price),
        (-3, 1, 1, D("90.00")),
        (-4, 1, 1, None),
        (-4, 51, 1, None),
    ]
    lines += [(-5, product, 1, None) for product in range(1, 100, 5)]
    tables = {
        PRODUCTS: [(n, "app", price) for n in range(100)],
        ORDERS: [(n,) for n in range(-5, 4000)],
        LINES: lines,
    }

    flagged_df = learning.flag_unusual_orders(
        spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
    )
    expected = {-1: "quantity", -2: "quantity", -3: "price", -4: "mix", -5: "size,mix"}
    assert dict(collect_sorted_rows(flagged_df, "order_id", "reasons")) == expected
    assert (
        Warehouse(spark, str(tmp_path / "out"))
        .current()
        .read(ORDER_NORMS)
        .filter("fence > median")
        .count()
        == 4
    )

    tables[LINES] = [line for line in lines if line[0] >= 200]
    tables[REVIEW_LINES] = [line for line in lines if line[0] < 200]
    reviewed_df = learning.review_new_orders(
        spark, write_tables(tmp_path / "new", tables)
    )
    assert dict(collect_sorted_rows(reviewed_df, "order_id", "reasons")) == expected
