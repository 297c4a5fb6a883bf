"""Pivot search returns the exact top-k and prunes most candidates when vectors are clustered."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from duebook.llm.pivot_search import (
    PivotTable,
    select_farthest_pivots,
    pivot_distances,
    quantize,
    search,
    top_inner_products,
)
from tests.support import values

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = (
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in candidates
            if n != query_id
        )
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def build_pivot_table(vectors):
    distances = pivot_distances(vectors, select_farthest_pivots(vectors, 32))
    return PivotTable(np.arange(len(vectors)), vectors, distances)


def test_tiled_search_matches_brute_force_top_k(spark, as_if_large):
    rng = np.random.default_rng(1)
    random_vectors = rng.integers(-3, 4, (300, 5)) * rng.integers(0, 4, (300, 1))
    rows = list(
        enumerate(
            [*random_vectors.tolist(), *[[2, 2, 2, 2, 2]] * 150, [], [7], [10**9, 1]]
        )
    )
    invalid_rows = [
        (None, [9] * 5),
        (900, None),
        (901, [9, None]),
        (300, [3] * 5),
        rows[0],
    ]
    vectors_df = spark.createDataFrame(rows + invalid_rows, SCHEMA).selectExpr(
        "*", "1 AS tile"
    )
    queries_df = vectors_df.filter("vec_id % 2 = 0").selectExpr("*", "2 AS score")
    result_df = top_inner_products(queries_df, vectors_df, 7, pivots=4, block_rows=100)
    assert values(result_df, "*") == brute_force_top_k(rows[::2], rows, 7)


@pytest.mark.parametrize("asked, offered", [(0, 0), (0, 3), (3, 0), (1, 1), (3, 3)])
def test_returns_all_candidates_when_fewer_than_k(spark, asked, offered):
    rows = [(1, [1]), (2, [-2]), (3, [0])]
    queries_df, candidates_df = (
        spark.createDataFrame(rows[:n], SCHEMA) for n in (asked, offered)
    )
    result_df = top_inner_products(queries_df, candidates_df, 10)
    assert values(result_df, "*") == brute_force_top_k(rows[:asked], rows[:offered], 10)


def test_prunes_most_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.choice([-1000, 1000], (40, 32))
    table = build_pivot_table(
        centroids.repeat(100, axis=0) + rng.integers(-30, 30, (4000, 32))
    )
    for query_id in range(0, 4000, 97):
        vector = table.vectors[query_id]
        distances = table.distances[:, query_id]
        _, scores, num_scored = search(table, query_id, vector, distances, 10)
        exact_scores = np.delete(table.vectors, query_id, 0) @ table.vectors[query_id]
        assert (
            scores.tolist() == sorted(exact_scores, reverse=True)[:10]
            and num_scored < 400
        )


def test_int64_score_overflow_raises():
    table = build_pivot_table(np.array([[2**32], [2**32]]))
    with pytest.raises(OverflowError):
        search(table, 0, table.vectors[0], table.distances[:, 0], 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001, 0.0009],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "n int, e array<float>"
    ).sort("n")
    actual = [row[0] for row in df.select(quantize(col("e"), 1024)).collect()]
    assert actual == [[512, -1, 0], [], None, None, None, None]
