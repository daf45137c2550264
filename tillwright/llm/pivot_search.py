"""Exact top-k inner product search with pivot-based pruning.

For any pivot p, ``|d(q, p) - d(x, p)|`` is at most the distance d(q, x), and the maximum over many pivots is a good
lower bound (Micó, Oncina and Vidal's LAESA, 1994). Since ``2 q·x = |q|² + |x|² - d(q, x)²``, this gives an upper
bound on the score. Candidates are scored in descending order of that bound until it falls below the k-th best score.

Queries and candidates are packed once into blocks with their pivot distances. Each block pair is one unit of work, so
nothing that grows with the input is broadcast or held by one task. A task keeps a running top-k per query across
candidate blocks, so the pruning threshold keeps rising and the task emits only k rows per query.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.tasks import Columns, map_batches, rebatch
from tillwright.sources.scratch import materialize

_BLOCKS_SCHEMA = (
    "ids binary, tags binary, vectors binary, distances binary, component_bytes int"
)
_MATCHES_SCHEMA = "query_id long, tag long, vec_id long, score long"

# A conservative bound on the relative error of a distance stored in single precision.
_ROUNDING_TOLERANCE = 1e-6


def quantize(vector: Column, scale: float) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision, or null if it is NaN or overflows a long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    pivots: int = 32,
    pivot_sample: int = 2048,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. Ties go to the smaller id, and candidates with
    the query's own id are excluded. Pivots are selected from ``pivot_sample`` candidates; like ``block_rows``, they
    affect only performance, not the result.

    Rows are dropped if their id, their vector or a component is null, or if the squared norm overflows a long.
    Shorter vectors are zero-padded. Duplicate candidates are kept, while queries are deduplicated; different query
    vectors that share an id are ranked separately. Returns no rows if there are no candidates.
    """
    if min(k, pivots, pivot_sample, block_rows) < 1:
        raise ValueError("k, pivots, pivot_sample and block_rows must be positive.")
    queries, candidates = _filter_valid_vectors(
        queries
    ).distinct(), _filter_valid_vectors(candidates)
    sample = (
        candidates.orderBy(F.xxhash64("vec_id", "tag"))
        .limit(pivot_sample)
        .toArrow()["vector"]
    )
    pack = partial(
        _build_blocks,
        pivots=_select_pivots(_to_matrix(sample.combine_chunks()), pivots),
        block_rows=block_rows,
    )
    query_blocks, candidate_blocks = (
        materialize(map_batches(df, pack, _BLOCKS_SCHEMA))
        for df in (queries, candidates)
    )
    matches = map_batches(
        _join_block_pairs(query_blocks, candidate_blocks),
        partial(_search_pairs, k=k),
        _MATCHES_SCHEMA,
    )
    rank_window = Window.partitionBy("query_id", "tag").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**63)
    ).withColumn("tag", F.xxhash64("vector"))


def _to_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, block_rows: int
) -> Iterator[Columns]:
    for rows in rebatch(batches, lambda batch: np.ones(len(batch), int), block_rows):
        vectors = _to_matrix(rows["vector"], pivots.shape[1])
        padded_pivots = np.pad(
            pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])]
        )
        distances = np.array(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded_pivots],
            np.float32,
        )
        downcast_vectors = vectors.astype(
            np.min_scalar_type(-int(np.abs(vectors).max()) - 1)
        )
        arrays = (
            rows["vec_id"].to_numpy(),
            rows["tag"].to_numpy(),
            downcast_vectors,
            distances,
        )
        yield [*([array.tobytes()] for array in arrays), [downcast_vectors.itemsize]]


def _join_block_pairs(
    query_blocks: DataFrame, candidate_blocks: DataFrame
) -> DataFrame:
    """Cross join query blocks (grid rows) with candidate blocks (grid columns), producing each pair exactly once."""
    grid_shape = {
        "grid_row": max(query_blocks.count(), 1),
        "grid_column": max(candidate_blocks.count(), 1),
    }

    def replicate_blocks(
        blocks: DataFrame, alias: str, axis: str, other_axis: str
    ) -> DataFrame:
        df = blocks.select(
            F.struct("*").alias(alias),
            F.pmod(F.xxhash64("ids"), F.lit(grid_shape[axis])).alias(axis),
        )
        return df.withColumn(
            other_axis,
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.lit(grid_shape[other_axis] - 1))
            ),
        )

    queries = replicate_blocks(query_blocks, "queries", "grid_row", "grid_column")
    candidates = replicate_blocks(
        candidate_blocks, "candidates", "grid_column", "grid_row"
    )
    return queries.join(candidates.hint("merge"), list(grid_shape)).select(
        "grid_row", "queries", "candidates"
    )


@dataclass(frozen=True)
class Block:
    """A block of vectors with their squared norms and pivot distance table (one row per pivot)."""

    ids: np.ndarray
    tags: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def unpack(
        cls,
        ids: bytes,
        tags: bytes,
        vectors: bytes,
        distances: bytes,
        component_bytes: int,
    ) -> "Block":
        num_rows = len(ids) // 8
        matrix = np.frombuffer(vectors, f"i{component_bytes}").reshape(num_rows, -1)
        squared_norms = np.square(matrix, dtype=float).sum(axis=1)
        pivot_distances = np.frombuffer(distances, np.float32).reshape(-1, num_rows)
        return cls(
            np.frombuffer(ids, np.int64),
            np.frombuffer(tags, np.int64),
            matrix,
            squared_norms,
            pivot_distances,
        )


class TopKResult(NamedTuple):
    """The running top-k for one query. ``scored`` is the number of candidates evaluated in the latest block."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)
    scored: int = 0


def _search_pairs(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Search block pairs, emitting each query's top-k at the end of its grid row.

    The sort-merge join orders the pairs by grid row. Any other order is still correct but produces more rows to rank.
    """
    pairs = (pair for batch in batches for pair in zip(*batch.columns))
    for _, grid_row in groupby(pairs, lambda pair: pair[0].as_py()):
        results_by_block: dict[tuple[bytes, bytes], list[TopKResult]] = {}
        for _, query_struct, candidate_struct in grid_row:
            queries = Block.unpack(**query_struct.as_py())
            candidates = Block.unpack(**candidate_struct.as_py())
            block_key = queries.ids.tobytes(), queries.tags.tobytes()
            results_by_block[block_key] = list(
                search_block(queries, candidates, k, results_by_block.get(block_key))
            )
        for block_key, results in results_by_block.items():
            ids, scores, _ = zip(*results)
            query_keys = (
                np.frombuffer(column, np.int64).repeat([*map(len, ids)])
                for column in block_key
            )
            yield [*query_keys, np.concatenate(ids), np.concatenate(scores)]


def search_block(
    queries: Block,
    candidates: Block,
    k: int,
    previous: Sequence[TopKResult] | None = None,
) -> Iterator[TopKResult]:
    """Yield each query's top-k over ``candidates``, merged with its results from ``previous`` blocks."""
    # Single precision is exact as long as no partial sum can exceed 2**24.
    dtype = (
        np.float32
        if max(queries.squares.max(), candidates.squares.max()) < 2**24
        else np.int64
    )
    width = min(queries.vectors.shape[1], candidates.vectors.shape[1])
    vectors = candidates.vectors[:, :width].astype(dtype)
    diffs = np.empty_like(candidates.distances)
    tolerance = _ROUNDING_TOLERANCE * float(
        max(queries.distances.max(), candidates.distances.max())
    )
    for row, query in enumerate(queries.vectors[:, :width].astype(dtype)):
        np.subtract(candidates.distances, queries.distances[:, row, None], out=diffs)
        min_distance = np.maximum(
            np.abs(diffs, out=diffs).max(axis=0).astype(float) - tolerance, 0
        )
        upper_bounds = (
            (queries.squares[row] + candidates.squares) * (1 + _ROUNDING_TOLERANCE)
            - min_distance**2
        ) / 2
        ids, scores, _ = previous[row] if previous else TopKResult()
        num_scored = 0
        threshold = scores[-1] if len(scores) == k else -np.inf
        order = np.flatnonzero(
            (upper_bounds >= threshold) & (candidates.ids != queries.ids[row])
        )
        order = order[np.argsort(-upper_bounds[order])]
        while num_scored < len(order) and upper_bounds[order[num_scored]] >= threshold:
            batch = order[num_scored : 2 * num_scored + 2 * k]
            batch = batch[upper_bounds[batch] >= threshold]
            new_scores = (vectors.take(batch, axis=0) @ query).astype(np.int64)
            mask = new_scores >= threshold
            ids = np.concatenate([ids, candidates.ids[batch[mask]]])
            scores = np.concatenate([scores, new_scores[mask]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_scored = num_scored + len(batch)
            threshold = scores[-1] if len(scores) == k else threshold
        yield TopKResult(ids, scores, num_scored)
