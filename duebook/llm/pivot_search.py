"""Exact top-k inner product search that prunes candidates using precomputed pivot distances.

By the triangle inequality, the distance between two vectors is at least the difference of their
distances to any pivot. Since 2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2, the largest difference
gives an upper bound on the score. Each query scores candidates in descending order of that bound
and stops once it falls below the k-th best score (Mico, Oncina and Vidal, 1994). Pruning skips
most clustered vectors but few uniform high-dimensional ones. The result is exact either way.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, floor, forall, transform, when

from duebook.llm.batches import to_list_array, to_single_batch
from duebook.llm.corpus import bounded_sample, repartition_by_bucket, steps
from duebook.storage.scratch import materialize

_PIVOT_SAMPLE_SIZE = 2048

# Upper bounds are computed in floating point, so they are padded by this fraction of the squared
# norms involved, which far exceeds any rounding error.
_TOLERANCE = 1e-9


class PivotTable(NamedTuple):
    """Vectors and their ``distances``, shaped (pivot, vector). The first pivot is the origin."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_valid = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        is_valid, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ranks start
    at 1, a query never matches its own id, and ties go to the smaller id. Rows with a null id,
    vector or component are dropped. Rows are deduplicated by id, keeping the vector that sorts
    first, and shorter vectors are zero-padded. An empty input returns no rows. The search fails if
    the norms are large enough that a score could overflow 64 bits.

    Pivots are selected from a sample of 2,048 candidates, and every row is indexed. A task holds
    about ``block_rows`` queries and as many candidates in memory at a time.
    """
    with steps(candidates.sparkSession) as store:
        query_df, candidate_df = store(_select_valid_vectors(queries)), store(
            _select_valid_vectors(candidates)
        )
        (query_count, query_dim), (candidate_count, dim) = (
            df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
            for df in (query_df, candidate_df)
        )
        dim = max(dim, query_dim, 1)
        sample = bounded_sample(candidate_df, _PIVOT_SAMPLE_SIZE, "vec_id").toArrow()[
            "vector"
        ]
        pivot_vectors = select_farthest_pivots(
            _to_matrix(sample.combine_chunks(), dim), pivots
        )

        @arrow_udf("array<double>")
        def compute_distances(vectors: pa.Array) -> pa.Array:
            distances = pivot_distances(_to_matrix(vectors, dim), pivot_vectors)
            return to_list_array(
                distances.T.ravel(), np.arange(len(vectors) + 1) * len(pivot_vectors)
            )

        indexed_dfs = (
            df.withColumn("distances", compute_distances("vector"))
            for df in (query_df, candidate_df)
        )
        query_df, candidate_df = map(materialize, indexed_dfs)

    def to_pivot_table(rows: pa.Table) -> PivotTable:
        ids, vectors, distances = to_single_batch(rows.drop_columns("tile")).columns
        by_pivot = np.ascontiguousarray(_to_matrix(distances, len(pivot_vectors)).T)
        return PivotTable(ids.to_numpy(), _to_matrix(vectors, dim), by_pivot)

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        query_table = to_pivot_table(query_rows)
        candidate_table = to_pivot_table(candidate_rows)
        results = [np.empty((3, 0), np.int64)]
        for query_id, vector, distances in zip(
            query_table.ids, query_table.vectors, query_table.distances.T
        ):
            ids, scores, _ = search(candidate_table, query_id, vector, distances, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    grid_rows, grid_cols = (
        max(1, math.ceil(count / block_rows))
        for count in (query_count, candidate_count)
    )
    row_start = f"pmod(hash(vec_id), {grid_rows}) * {grid_cols}"
    col_start = f"pmod(hash(vec_id), {grid_cols})"
    query_tiles = expr(f"explode(sequence({row_start}, {row_start} + {grid_cols - 1}))")
    candidate_tiles = expr(
        f"explode(sequence({col_start}, {grid_rows * grid_cols - 1}, {grid_cols}))"
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return (
        repartition_by_bucket(query_df.withColumn("tile", query_tiles), "tile")
        .groupBy("tile")
        .cogroup(
            repartition_by_bucket(
                candidate_df.withColumn("tile", candidate_tiles), "tile"
            ).groupBy("tile")
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
        .selectExpr("query_id", f"{rank} AS rank", "vec_id", "score")
        .filter(col("rank") <= k)
    )


def search(
    table: PivotTable, query_id: int, vector: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return one query's top ``k`` ids and scores in ``table``, and the number of rows scored."""
    query_norm = distances[0]
    candidate_norms = table.distances[0]
    if query_norm * candidate_norms.max(initial=0) * (1 + _TOLERANCE) >= 2.0**63:
        raise OverflowError(f"the scores of query {query_id} may not fit 64 bits")
    min_distances = np.abs(table.distances - distances[:, None]).max(0)
    squared_norm_sums = query_norm**2 + candidate_norms**2
    upper_bounds = (squared_norm_sums - min_distances**2) / 2 + _TOLERANCE * (
        squared_norm_sums + distances.max() ** 2
    )
    order = np.argsort(-upper_bounds)
    order = order[table.ids[order] != query_id]

    ids = scores = np.empty(0, np.int64)
    n_scored = 0
    while n_scored < len(order) and (
        len(ids) < k or upper_bounds[order[n_scored]] >= scores[-1]
    ):
        batch = order[n_scored : 2 * n_scored + 4 * k]
        n_scored += len(batch)
        batch_scores = table.vectors[batch] @ vector
        eligible = batch_scores >= scores[-1] if len(ids) == k else slice(None)
        ids = np.append(ids, table.ids[batch[eligible]])
        scores = np.append(scores, batch_scores[eligible])
        top_k = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[top_k], scores[top_k]
    return ids, scores, n_scored


def select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-first traversal, starting at the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample - pivots[0], axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(float))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, shaped (pivot, vector)."""
    return np.array([np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots])


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    values = rows.flatten().to_numpy()
    matrix = np.zeros((len(rows), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(rows).to_numpy()[:, None]] = values
    return matrix
