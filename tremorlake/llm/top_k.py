"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are indexed in one sorted list per dimension. A query scans each list in descending order
(ascending if its own component is negative) and computes the full score of each candidate it sees.
The components at the current scan depth give an upper bound on the score of any unseen candidate,
so the query stops once its k-th best score exceeds that threshold.

Candidates and queries are hash-partitioned into blocks of bounded size. Each task searches one
candidate block for one query block, and Spark merges the per-block results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tremorlake.llm.tasks import arrow_schema
from tremorlake.operators.keyed import last_per_key

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 128
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embedding: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if any is null or non-finite."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    upper_bound = int(np.abs(queries).sum(axis=1).max()) * int(
        np.abs(vectors).max(initial=0)
    )
    if upper_bound < 2**53:
        # Matrix multiplication is much faster in float64, and is exact in this range.
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    return queries @ vectors.T


def _select_top_k(
    scores: np.ndarray, candidate_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k scores and candidate IDs for each row, breaking ties by smaller ID."""
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = np.nonzero(scores >= kth_scores)
    scores = scores[rows, columns]
    candidate_ids = candidate_ids[rows, columns]
    order = np.lexsort((candidate_ids, ~scores, rows))
    top_indices = order[
        np.searchsorted(rows, np.arange(len(kth_scores)))[:, None] + np.arange(k)
    ]
    return scores[top_indices], candidate_ids[top_indices]


class SortedListIndex:
    """Candidate block index with one sorted list per dimension. `lookups` counts computed scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.lookups = 0
        self.rising = np.argsort(vectors, axis=0)
        self.falling = self.rising[::-1]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query IDs, candidate IDs and scores of each query's top k, excluding self-matches.

        Queries scan in lockstep at doubling depths, so each round is scored with one matrix product.
        """
        scores = np.full((len(queries), k), _NO_SCORE)
        top_ids = np.zeros_like(scores)
        unseen = np.ones(len(self.ids), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            active_queries = queries[active]
            next_depth = min(2 * depth + 1, len(self.ids))
            candidates = np.union1d(
                self.falling[depth:next_depth, (active_queries >= 0).any(axis=0)],
                self.rising[depth:next_depth, (active_queries < 0).any(axis=0)],
            )
            candidates = candidates[unseen[candidates]]
            depth = next_depth
            unseen[candidates] = False
            products = _inner_products(active_queries, self.vectors[candidates])
            products[query_ids[active, None] == self.ids[candidates]] = _NO_SCORE
            self.lookups += products.size
            scores[active], top_ids[active] = _select_top_k(
                np.hstack([scores[active], products]),
                np.hstack(
                    [
                        top_ids[active],
                        np.broadcast_to(self.ids[candidates], products.shape),
                    ]
                ),
                k,
            )
            # Keep scanning on equality: an unseen candidate with a smaller ID could win the tie.
            active = active[
                scores[active, -1] <= self._thresholds(active_queries, depth - 1)
            ]
        rows, ranks = np.nonzero(scores != _NO_SCORE)
        return query_ids[rows], top_ids[rows, ranks], scores[rows, ranks]

    def _thresholds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        dimensions = np.arange(queries.shape[1])
        high, low = (
            self.vectors[order[depth], dimensions]
            for order in (self.falling, self.rising)
        )
        terms = (queries * np.where(queries >= 0, high, low)).astype(np.float64)
        # Unlike a score, this sum may overflow int64. The margin covers floating-point rounding error.
        return terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    return last_per_key(valid_vectors, ["vec_id"], ["vector"])


def _assign_block_pairs(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
):
    """Hash-partition vectors into blocks and replicate them for each block of the other input."""
    return (
        _get_valid_vectors(df)
        .withColumn(block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int"))
        .withColumn(other_col, explode(sequence(lit(0), lit(n_other_blocks - 1))))
        .groupBy("query_block", "candidate_block")
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 8_192,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return each query's top k candidates by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own ID. Ranks start at 1, ties are broken by smaller ID, and a query has fewer than k
    results only if there are too few candidates. Block sizes are in rows and do not affect the result.

    Rows with a null ID, vector or component are dropped, as are vectors with an L2 norm of 2 ** 31
    or more, whose scores could overflow int64. Vectors with fewer dimensions are zero-padded. Rows
    are deduplicated by ID, keeping the greatest vector.
    """
    n_query_blocks = math.ceil(queries.count() / query_block) or 1
    n_candidate_blocks = math.ceil(candidates.count() / candidate_block) or 1
    schema = arrow_schema(_RESULT_SCHEMA)

    def search_block(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not query_rows.num_rows or not candidate_rows.num_rows:
            return schema.empty_table()
        max_lengths = (
            pc.max(pc.list_value_length(rows["vector"]))
            for rows in (query_rows, candidate_rows)
        )
        dim = max(1, *(length.as_py() for length in max_lengths))
        index = SortedListIndex(
            candidate_rows["vec_id"].to_numpy(),
            _to_matrix(candidate_rows["vector"], dim),
        )
        ids = query_rows["vec_id"].to_numpy()
        vectors = _to_matrix(query_rows["vector"], dim)
        batches = (
            slice(i, i + _QUERY_BATCH_SIZE)
            for i in range(0, len(ids), _QUERY_BATCH_SIZE)
        )
        results = (
            list(index.search(ids[batch], vectors[batch], k)) for batch in batches
        )
        return pa.concat_tables(pa.table(result, schema=schema) for result in results)

    left = _assign_block_pairs(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    right = _assign_block_pairs(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        left.cogroup(right)
        .applyInArrow(search_block, _RESULT_SCHEMA)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
