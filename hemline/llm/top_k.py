"""Exact top-k inner product search using columnar branch-and-bound.

Vectors are stored dimension-major, and scores are accumulated one block of dimensions at a time. The remaining
dimensions contribute at most the product of the two vectors' residual norms, so candidates that can no longer
reach a query's k-th best score are pruned and the rest compacted (de Vries et al.,
"Efficient k-NN Search on Vertically Decomposed Data", SIGMOD 2002).

Queries and candidates are both partitioned into blocks of bounded size, and each pair of blocks is one cogroup.
Nothing is broadcast.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.arrays import flatten_lists, segment_ids, concat_ranges
from hemline.operators.ranking import get_top_n_per_key
from hemline.operators.spreading import spread
from hemline.scratch import materialise_to_parquet

# An inner product is exact in a double or a long when the product of the two norms is below the respective limit.
MAX_EXACT_DOUBLE = 2.0**52
MAX_EXACT_LONG = 9.2e18
MAX_SCORE = 2**63 - 1

# Bounds are computed in floating point and inflated by this factor, so rounding never prunes a true top-k result.
SAFETY_FACTOR = 1 + 1e-9

# These only affect performance. Scoring goes sparse once the fraction of active pairs is at most ``SPARSE_THRESHOLD``.
DIMENSION_BLOCKS = 8
SPARSE_THRESHOLD = 0.05
QUERIES_PER_BATCH = 64
CANDIDATES_PER_BATCH = 2048
VALUES_PER_BLOCK = 1 << 20


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component to the long nearest ``floor(scale * x)``. Null or non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class Vertical:
    """Dimension-major vectors sorted by id. ``values[b, d, v]`` is dimension ``d`` of block ``b`` of vector ``v``.

    ``lengths[v]`` is an upper bound on the vector's norm; ``remaining[b, v]`` bounds its residual norm after block ``b``.
    """

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    remaining: np.ndarray

    def __getitem__(self, index: slice) -> "Vertical":
        return Vertical(
            self.ids[index],
            self.values[..., index],
            self.lengths[index],
            self.remaining[:, index],
        )


def _to_dimension_major(table: pa.Table, num_dims: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((num_dims, len(lengths)), np.int64)
    values[concat_ranges(np.zeros_like(lengths), lengths), segment_ids(lengths)] = (
        flatten_lists(vectors)
    )
    return values


def _to_vertical_layout(tables: list[pa.Table], num_dims: int) -> list[Vertical]:
    """Convert both sides to the same layout, with the largest-magnitude dimensions first so bounds tighten early."""
    padded_dims = DIMENSION_BLOCKS * max(1, math.ceil(num_dims / DIMENSION_BLOCKS))
    tables = [table.sort_by("id") for table in tables]
    matrices = [_to_dimension_major(table, padded_dims) for table in tables]
    squares = [np.square(values, dtype=np.float64) for values in matrices]
    dim_order = np.argsort(-squares[0].sum(axis=1) * squares[1].sum(axis=1)).reshape(
        DIMENSION_BLOCKS, -1
    )
    score_bound = math.prod(math.sqrt(squared.sum(axis=0).max()) for squared in squares)
    exact_dtype = np.float64 if score_bound < MAX_EXACT_DOUBLE else np.int64
    layouts = []
    for table, values, squared in zip(tables, matrices, squares):
        suffix_sums = np.cumsum(squared[dim_order].sum(axis=1)[::-1], axis=0)[::-1]
        norms = np.sqrt(np.vstack([suffix_sums, np.zeros(len(table))])) * SAFETY_FACTOR
        layouts.append(
            Vertical(
                table["id"].to_numpy(),
                values[dim_order].astype(exact_dtype),
                norms[0],
                norms[1:],
            )
        )
    return layouts


def scores_above(
    queries: Vertical, candidates: Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of every pair that scores above its query's threshold."""
    if queries.values.dtype == np.int64:
        # Longs are rounded when compared with a floating-point bound, so relax the thresholds slightly.
        thresholds = thresholds - 8 * np.spacing(MAX_EXACT_LONG)
    if queries.lengths.max() * candidates.lengths.max() >= MAX_EXACT_LONG:
        # Fall back to Python's arbitrary-precision integers to avoid overflow.
        queries, candidates = (
            replace(side, values=side.values.astype(object))
            for side in (queries, candidates)
        )
    scores = np.zeros((len(queries.ids), len(candidates.ids)), queries.values.dtype)
    blocks = iter(range(DIMENSION_BLOCKS))
    for block in blocks:
        scores += queries.values[block].T @ candidates.values[block]
        active = (
            scores + np.outer(queries.remaining[block], candidates.remaining[block])
            > thresholds[:, None]
        )
        if np.count_nonzero(active) <= SPARSE_THRESHOLD * active.size:
            break
    (query_idx, cand_idx), scores = np.nonzero(active), scores[active]
    for block in blocks:
        scores += np.einsum(
            "dp,dp->p",
            queries.values[block][:, query_idx],
            candidates.values[block][:, cand_idx],
        )
        active = (
            scores
            + queries.remaining[block, query_idx]
            * candidates.remaining[block, cand_idx]
            > thresholds[query_idx]
        )
        query_idx = query_idx[active]
        cand_idx = cand_idx[active]
        scores = scores[active]
    return query_idx, cand_idx, np.clip(scores, -MAX_SCORE, MAX_SCORE).astype(np.int64)


def _select_top_k(
    queries: Vertical, candidates: Vertical, k: int, skip_own: bool
) -> pa.Table:
    """Select the top ``k`` candidates per query. The scan is in id order, so later ties with the k-th are dropped."""
    query_idx = ids = scores = np.zeros(0, np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches, since nothing can be pruned until every query has a threshold.
        batch = candidates[
            start : start + min(max(3 * start, 4 * k), CANDIDATES_PER_BATCH)
        ]
        start += len(batch.ids)
        new_query_idx, cand_idx, new_scores = scores_above(queries, batch, thresholds)
        eligible = (
            batch.ids[cand_idx] != queries.ids[new_query_idx]
            if skip_own
            else slice(None)
        )
        query_idx = np.append(query_idx, new_query_idx[eligible])
        scores = np.append(scores, new_scores[eligible])
        ids = np.append(ids, batch.ids[cand_idx[eligible]])
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == k - 1]
        top_idx = order[ranks < k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        query_idx = query_idx[top_idx]
        ids = ids[top_idx]
        scores = scores[top_idx]
    return pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    df = df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialise_to_parquet(df.groupBy("id").agg(F.max("vector").alias("vector")))


def _replicate_to_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
):
    """Hash each row into one block on its own side and replicate it to every block on the other side."""
    df = df.withColumn(block_col, F.pmod(F.hash("id"), F.lit(num_blocks)))
    df = df.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )
    return spread(df, "query_block", "candidate_block").groupBy(
        "query_block", "candidate_block"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and ``skip_own`` excludes
    self-matches by id. A query returns all candidates if there are fewer than ``k``, and no rows if there
    are none. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Rows with a null id, vector or component are dropped. Scores that overflow a long are clamped to
    +/- ``MAX_SCORE``. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    num_dims = max(length or 1 for _, length in shapes)
    query_blocks, candidate_blocks = (
        max(1, math.ceil(num_rows * num_dims / values_per_block))
        for num_rows, _ in shapes
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(candidate_blocks, math.ceil(2 * parallelism / query_blocks))

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        query_vectors, candidate_vectors = _to_vertical_layout(
            [query_table, candidate_table], num_dims
        )
        batches = (
            query_vectors[start : start + QUERIES_PER_BATCH]
            for start in range(0, len(query_table), QUERIES_PER_BATCH)
        )
        return pa.concat_tables(
            _select_top_k(batch, candidate_vectors, k, skip_own) for batch in batches
        )

    block_pairs = _replicate_to_blocks(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    ).cogroup(
        _replicate_to_blocks(
            candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
        )
    )
    local_top_k = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    ranked = get_top_n_per_key(
        local_top_k, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")
