import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from evenkeel.llm.exact_search import MAX_SCORE, top_k_inner_products
from tests.compare import assert_same_rows
from tests.llm.corpus import create_df, with_clashing_columns


def brute_force_top_k(rows, k):
    def is_valid(vector):
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    def score(left, right):
        dot_product = sum(
            math.floor(256 * a) * math.floor(256 * b) for a, b in zip(left, right)
        )
        return max(-MAX_SCORE, min(dot_product, MAX_SCORE))

    valid_rows = [
        (n, vector) for n, vector in rows if n is not None and is_valid(vector)
    ]
    for query_id, query in valid_rows:
        if query_id % 10 == 0:
            ranked = sorted(
                (-score(query, vector), n) for n, vector in valid_rows if n != query_id
            )
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1):
                yield query_id, rank, vec_id, -negated_score


def search(spark, rows, k, **options):
    vectors_df = with_clashing_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    return top_k_inner_products(vectors_df, col("vec_id") % 10 == 0, k, **options)


def test_tiled_multi_pass_search_matches_brute_force_on_skewed_data(spark):
    vectors = np.random.default_rng(0).normal(0, 0.2, (300, 6))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-50))
    actual = search(
        spark, rows, 5, queries_per_tile=8, candidates_per_tile=20, bits_per_pass=4
    )
    assert_same_rows(actual, brute_force_top_k(rows, 5))


def test_edge_case_vectors_match_brute_force(spark):
    rows = [
        *[(0, [0.5, -0.25])] * 2,
        *[(1, [0.5, 0.001])] * 2,
        *zip((10, 20, 30, 40), (None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0])),
        *zip((50, 60, 61, None), ([], [-0.001], [1.0, 1.0, 9.0], [9.0, 9.0])),
        *zip(
            (70, 71, 72), ([4e6 + 0.004, 0.004], [3e6 + 0.004, 0.012], [-1e300, 1e299])
        ),
    ]
    assert_same_rows(
        search(spark, rows, 20, bits_per_pass=16), brute_force_top_k(rows, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 5).isEmpty()
