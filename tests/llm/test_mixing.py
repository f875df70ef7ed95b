"""Tests that dependent rounding meets source targets, is unbiased and is deterministic for a given seed."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemline.llm import mixing
from hemline.llm.mixing import mix_sources, plan_mix
from tests.compare import assert_same_rows

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def corpus(docs):
    """Build a skewed corpus: one large source with mixed text lengths, plus small null and unlisted sources."""
    hot_rows = [
        {"text": "w " * (1, 5, 40)[i % 3], "source": "hot"} for i in range(6000)
    ]
    return docs(
        [
            *hot_rows,
            *[{"text": "w " * 10, "source": None}] * 20,
            {"text": "w w", "source": "unlisted"},
        ]
    )


def test_multilevel_rounding_meets_target_without_size_bias(corpus, table):
    plan = plan_mix(
        corpus,
        table(WEIGHTS_SCHEMA, [("hot", 1), (None, 1)]),
        budget_share=0.3,
        fan_in=16,
    ).toPandas()
    hot_plan = plan[plan.source == "hot"]
    assert (
        plan[plan.source.isna()].copies.eq(2).all()
        and plan[plan.source == "unlisted"].copies.eq(0).all()
    )
    assert hot_plan.target.iloc[0] == pytest.approx(0.3 * plan["size"].sum() - 400)
    assert abs(hot_plan.taken.sum() - hot_plan.target.iloc[0]) <= 20
    assert np.allclose(
        hot_plan.groupby("size").copies.mean(),
        hot_plan.target.iloc[0] / hot_plan["size"].sum(),
        atol=0.035,
    )


def test_sampling_depends_on_seed_but_not_partitioning(corpus, table, configure):
    weights_df = table(WEIGHTS_SCHEMA, [("hot", 1)])
    planned_rows = (
        plan_mix(corpus, weights_df)
        .where("copies > 0")
        .select("doc_id", "copies")
        .collect()
    )
    reseeded_rows = (
        plan_mix(corpus, weights_df, seed=1)
        .where("copies > 0")
        .select("doc_id", "copies")
        .collect()
    )
    assert set(reseeded_rows) != set(planned_rows)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(
        mix_sources(corpus.repartition(5), weights_df).groupBy("doc_id").count(),
        planned_rows,
    )


def test_duplicate_rows_and_ids_do_not_skew_tree_nodes_or_partitions(spark, table):
    text_expr = "if(id < 20000, 'same row', concat('row ', id)) AS text"
    docs_df = spark.range(24_000).selectExpr(
        "7L AS doc_id", text_expr, "'hot' AS source"
    )
    with patch.object(
        mixing, "_round_fractions", wraps=mixing._round_fractions
    ) as rounding_spy:
        mixed_df = mix_sources(docs_df, table(WEIGHTS_SCHEMA, [("hot", 1)]))
    leaves_df = rounding_spy.call_args.args[0]
    assert (
        leaves_df.groupBy("node").count().agg(F.max("count")).first()[0]
        < 1.2 * mixing.FAN_IN
    )
    partition_sizes = [
        row["count"]
        for row in mixed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 36_000 and max(partition_sizes) < 18_000
