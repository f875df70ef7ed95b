"""Tests that branch-and-bound top-k search matches brute-force pairwise scoring."""

import numpy as np
import pytest

from hemline.llm.top_k import quantise, top_inner_products
from tests.compare import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"
RNG = np.random.default_rng(1)
CASES = {
    "spread": RNG.integers(-30, 30, (3000, 20)).tolist(),
    "decaying": (RNG.normal(size=(3000, 16)) * 1000 / np.arange(1, 17) ** 2)
    .astype(int)
    .tolist(),
    "ties": RNG.integers(-1, 2, (3000, 3)).tolist(),
    "ragged": [RNG.integers(-9, 9, i % 12).tolist() for i in range(300)],
    "beyond doubles": (10**9 + RNG.integers(0, 3, (300, 4))).tolist(),
    "beyond longs": (
        RNG.integers(-3, 4, (300, 9)) << RNG.integers(0, 33, (300, 9))
    ).tolist(),
    "few giants": [
        [2**62, (-1) ** i * 2**62, i] if i % 97 < 2 else [i % 3, 1, 1]
        for i in range(300)
    ],
    "few": [[1], [-1], [2]],
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("values_per_block", [200, 10**6])
@pytest.mark.parametrize("case", CASES)
def test_top_k_matches_brute_force(spark, case, values_per_block):
    rows = list(enumerate(CASES[case]))
    queries, expected = rows[::97], []
    for query_id, query in queries:
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        scores = [
            (max(1 - 2**63, min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        ]
        top_matches = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:5]
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    input_dfs = spark.createDataFrame(queries, VECTORS_SCHEMA), spark.createDataFrame(
        rows, VECTORS_SCHEMA
    )
    assert_same_rows(
        top_inner_products(*input_dfs, 5, values_per_block=values_per_block), expected
    )


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (1, [2]),
        (1, [2]),
        (1, [1]),
        (2, [3]),
        (None, [9]),
        (3, None),
        (4, [None]),
        (5, [1, None]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "'x' AS id", "'x' AS score"
    )
    result_df = top_inner_products(vectors_df, vectors_df, 9, skip_own=False)
    assert_same_rows(
        result_df, [(1, 1, 2, 6), (1, 2, 1, 4), (2, 1, 2, 9), (2, 2, 1, 6)]
    )


def test_quantise_clamps_components_to_int64_range(spark):
    df = spark.createDataFrame(
        [([3e38, -3e38, -0.001, float("inf")],)], "embedding array<float>"
    )
    assert df.select(quantise(df.embedding, 64)).first()[0] == [
        2**63 - 1,
        -(2**63),
        -1,
        None,
    ]
