import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_sorted_rows,
)
from tillwright.llm import queries
from tillwright.llm.pivot_search import Block, quantize, search_block, top_k


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def brute_force_top_k(query_rows, candidates, k):
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates
            if n != query_id
        )
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("reach", "block_rows"), [(2, 8192), (2, 30), (40, 70), (128, 70), (10**9, 200)]
)
def test_top_k_matches_brute_force(spark, reach, block_rows):
    rng = random.Random(reach)
    rows = [
        (n, [rng.randint(-reach, reach) for _ in range(3)]) for n in range(-200, 200)
    ]
    result_df = top_k(
        vectors(spark, rows[::4]),
        vectors(spark, rows),
        k=5,
        pivots=8,
        block_rows=block_rows,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::4], rows, 5)


def test_prunes_most_candidates_on_low_dimensional_data():
    points = np.random.default_rng(0).integers(-1000, 1000, (4000, 3))
    ids = np.arange(len(points))
    pivot_distances = np.linalg.norm(points - points[:24, None], axis=2).astype(
        np.float32
    )
    candidates = Block(ids, ids, points, np.square(points).sum(axis=1), pivot_distances)
    query_block = Block(
        ids[-20:],
        ids[-20:],
        points[-20:],
        candidates.squares[-20:],
        pivot_distances[:, -20:],
    )
    for query_id, (top_ids, _, num_scored) in zip(
        ids[-20:], search_block(query_block, candidates, 10)
    ):
        assert (
            top_ids.tolist()
            == [
                n
                for n in np.argsort(-(points @ points[query_id]), kind="stable")
                if n != query_id
            ][:10]
        )
        assert num_scored < len(points) / 10


def test_top_k_from_earlier_blocks_prunes_later_blocks():
    points = np.random.default_rng(1).integers(-1000, 1000, (4001, 3))
    pivot_distances = np.linalg.norm(points - points[:24, None], axis=2).astype(
        np.float32
    )

    def make_block(ids: np.ndarray) -> Block:
        return Block(
            ids,
            ids,
            points[ids],
            np.square(points[ids]).sum(axis=1),
            pivot_distances[:, ids],
        )

    query = make_block(np.array([4000]))
    best = None
    warm_scored = 0
    cold_scored = 0
    for candidates in map(make_block, np.split(np.arange(4000), 20)):
        best = list(search_block(query, candidates, 10, best))
        warm_scored = warm_scored + best[0].scored
        cold_scored = cold_scored + next(search_block(query, candidates, 10)).scored
    assert (
        best[0].ids.tolist()
        == np.argsort(-(points[:4000] @ points[4000]), kind="stable")[:10].tolist()
    )
    assert warm_scored < cold_scored / 2


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, [0, 0]),
        (4, [1, 1, 9]),
        (4, [-1, 5]),
    ]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**62, 0])]
    vectors_df = vectors(spark, valid_rows + invalid_rows).withColumns(
        {"score": F.lit("mine"), "tag": F.lit("mine")}
    )
    result_df = top_k(vectors_df, vectors_df, pivot_sample=1, block_rows=2)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        valid_rows[:1] + valid_rows[2:], valid_rows, 20
    )
    assert top_k(vectors_df, vectors_df.filter("vec_id = 5")).count() == 0


def test_quantize_rounds_down_and_returns_null_for_nan_infinity_and_overflow(spark):
    row = (
        spark.range(1)
        .select(quantize(F.lit([0.999, -0.001, math.nan, -math.inf, 1e30]), 64))
        .first()
    )
    assert row[0] == [63, -1, None, None, None]


def test_query_matches_reference_sql_without_cross_join(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.top_inner_products(spark, str(data_dir))
    assert_same_rows(
        result_df.toArrow(),
        connect_duckdb(data_dir).sql(queries.TOP_INNER_PRODUCTS_SQL).to_arrow_table(),
    )
    assert not any(
        join in get_executed_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )
