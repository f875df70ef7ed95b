"""Tests for robust estimation and the quality filter built on it. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hemline.llm.quality import judge_quality
from hemline.llm.robust import Estimator, fit_robust_estimates
from tests.llm.corpus import prose


def test_estimates_tolerate_one_third_outliers_regardless_of_block_size(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    vectors = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 4000),
            rng.normal([6, -6], 0.5, (2000, 2)),
        ]
    )
    df = spark.createDataFrame(
        pa.table({"vector": vectors.tolist(), "salt": range(len(vectors))})
    )
    df = df.withColumns({"group": F.lit("g"), "pool": F.lit("p")})
    single_block, multi_block = (
        fit_robust_estimates(df, Estimator([0.05, 0.05]), size).first()
        for size in (10_000, 500)
    )
    assert np.allclose(
        single_block.centre + single_block.whitener,
        multi_block.centre + multi_block.whitener,
    )
    whitening_matrix = np.reshape(multi_block.whitener, (2, 2))
    scatter = np.linalg.inv(whitening_matrix.T @ whitening_matrix)
    assert np.allclose(multi_block.centre, 0, atol=0.15) and np.allclose(
        scatter / scatter[0, 0], covariance, atol=0.1
    )


def test_quality_is_evaluated_per_source(docs):
    def make_table_row(seed):
        return prose(seed).replace(" ", " | ")

    good_docs = (
        [prose(seed, 50 + 20 * seed) for seed in range(40)]
        + [prose(0, 30_000)]
        + [prose(41)] * 60
    )
    good_docs += [
        {"text": make_table_row(seed), "source": "tables"} for seed in range(30)
    ]
    good_docs += [
        {"text": prose(42), "source": None},
        {"text": prose(43, lang="cc"), "lang": None},
    ]
    bad_docs = [
        make_table_row(50),
        prose(51).upper(),
        prose(52).replace(" ", "### "),
        prose(53, 49),
        "a b c " * 30,
    ]
    bad_docs += [{"text": make_table_row(54), "source": "lone"}]
    rows = (
        judge_quality(docs(good_docs + bad_docs), block_size=16)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True] * len(good_docs) + [False] * len(
        bad_docs
    )


def test_repeated_word_ratio_fails_only_above_one_half(docs):
    repeated_words = [f"r{i}" for i in range(15)] * 2
    unique_words = [f"w{i}" for i in range(30)]
    result_df = judge_quality(
        docs(
            [
                " ".join(repeated_words + unique_words),
                " ".join(repeated_words + unique_words[1:]),
            ]
        )
    )
    assert [row.base_failed for row in result_df.orderBy("doc_id").collect()] == [
        False,
        True,
    ]
