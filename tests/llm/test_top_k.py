"""Test the threshold algorithm against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    read_table_rows,
    with_conflicting_columns,
)
from tests.samples import append_input_rows
from tremorlake.llm.queries import nearest_embeddings
from tremorlake.llm.tables import EMBEDDINGS
from tremorlake.llm.top_k import SortedListIndex, top_k_search
from tremorlake.operators.small_tables import create_local_df


def brute_force_top_k(vectors: dict, k: int):
    for query_id, query_vector in vectors.items():
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def table(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (2, 2), (3, 50), (16, 2**28)]
)
def test_single_query_search_matches_brute_force_with_ties(dimensions, spread):
    matrix = np.random.default_rng(1).integers(-spread, spread, (150, dimensions))
    ids = np.arange(150)[::-1].copy()
    index = SortedListIndex(ids, matrix)
    actual = [
        row for n in range(150) for row in zip(*index.search(ids[[n]], matrix[[n]], 5))
    ]
    expected = brute_force_top_k(dict(zip(ids.tolist(), matrix.tolist())), 5)
    assert actual == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_threshold_prunes_most_lookups_for_correlated_dimensions():
    rng = np.random.default_rng(2)
    matrix = rng.integers(0, 10_000, (5000, 1)) + rng.integers(0, 50, (5000, 8))
    index = SortedListIndex(np.arange(5000), matrix)
    index.search(np.arange(10), matrix[:10], 5)
    assert index.lookups < 0.05 * 10 * 5000


def test_blocked_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {
        n: [1, 2, 3] if n % 3 == 0 else rng.integers(-4, 5, 3).tolist()
        for n in range(90)
    }
    vectors_df = table(spark, vectors.items())
    result_df = top_k_search(
        vectors_df, vectors_df, 7, query_block=40, candidate_block=10
    )
    assert_rows(result_df, brute_force_top_k(vectors, 7))


def test_handles_edge_case_vectors_and_empty_tables(spark):
    valid_vectors = {1: [1, 2], 2: [5], 3: [], 4: [-1, 0, 9], 5: [2**30, 0]}
    invalid_rows = [
        (6, None),
        (7, [1, None]),
        (None, [1, 1]),
        (8, [2**31]),
        (1, [0, 7]),
        (2, [5]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid_vectors.items(), *invalid_rows]), "score", "query_block"
    )
    assert_rows(
        top_k_search(vectors_df, vectors_df, 20), brute_force_top_k(valid_vectors, 20)
    )
    assert top_k_search(vectors_df, table(spark, []), 3).isEmpty()
    assert top_k_search(table(spark, []), vectors_df, 3).isEmpty()


def test_nearest_embeddings_matches_sql(spark, corpus_dir, data_dir):
    edge_case_vectors = [
        None,
        *([value] + [0.5] * 63 for value in (None, math.nan, -math.inf, -0.001)),
    ]
    edge_case_rows = [
        {"vec_id": -20 * n, "embedding": vector}
        for n, vector in enumerate(edge_case_vectors, 1)
    ]
    append_input_rows(
        data_dir, EMBEDDINGS, read_table_rows(EMBEDDINGS, corpus_dir) + edge_case_rows
    )
    assert_query_matches_sql(spark, nearest_embeddings, EMBEDDINGS, data_dir)
