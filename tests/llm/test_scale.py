"""Tests for cluster execution: no cross joins or single-partition bottlenecks, and safe task retries."""

import re
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from hemline.llm import queries, stages
from tests.compare import assert_same_rows
from tests.llm.corpus import prose

QUERY_TAG = "hemline.tests.corpus_query"
SHUFFLING_QUERIES = [
    queries.simhash_groups,
    queries.source_mix,
    queries.quality_verdicts,
    queries.nearest_embeddings,
]
EXPECTED_TEXT_SHUFFLES = {
    stages.keep_sound_texts: 0,
    stages.keep_one_per_group: 1,
    stages.mix_to_weights: 1,
}


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of every Parquet write, keyed by query name."""
    plans = defaultdict(str)
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans[writer._spark.conf.get(QUERY_TAG, None)] += (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        return original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", SHUFFLING_QUERIES)
def test_plans_avoid_cross_joins_forced_broadcasts_and_single_partition_bottlenecks(
    spark, corpus_folders, written_plans, query
):
    session = spark.newSession()
    session.conf.set(QUERY_TAG, query.__name__)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = query(session, corpus_folders["sample"])
    plans = (
        written_plans[query.__name__]
        + result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|BatchEvalPython", plans
    )
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plans)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("stage", EXPECTED_TEXT_SHUFFLES)
def test_stage_avoids_unnecessary_text_shuffles(spark, corpus_folders, stage):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        -1 if EXPECTED_TEXT_SHUFFLES[stage] else "1m",
    )
    result_df = stage(
        session, queries.read_corpus_table(session, corpus_folders["sample"]), ""
    )
    plan = session._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum(
            bool(re.search(r"\b(text|first|row)#", columns))
            for columns in shuffle_inputs
        )
        == EXPECTED_TEXT_SHUFFLES[stage]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("stage", EXPECTED_TEXT_SHUFFLES)
def test_task_retries_do_not_change_results(spark, docs, stage):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    docs_df = docs(
        {"text": prose(seed % 50, 30 + seed % 50), "source": "abc"[seed % 3]}
        for seed in range(90)
    )
    flaky_df = docs_df.repartition(3).mapInArrow(fail_once, docs_df.schema)
    assert_same_rows(stage(spark, flaky_df, ""), stage(spark, docs_df, ""))
