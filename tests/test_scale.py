"""Tests for cluster-scale behaviour: physical plans, scan pruning, data skew and task retries."""

import re
from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemline.functions.days import ONE_DAY
from hemline.jobs.archive import archive_sources
from hemline.operators.components import group_by_shared_links
from hemline.operators.joins import skew_safe_join
from hemline.operators.near_match import find_single_edit_pairs
from hemline.operators.numbering import (
    explode_sequence,
    add_row_numbers,
    add_group_row_numbers,
)
from hemline.operators.ranking import get_top_n_per_key
from hemline.plans.cards.splits import (
    build_merge_requests,
    get_split_model_cards,
    unpack_merge_requests,
)
from hemline.plans.stock.snapshots import store_stock, warehouse_stock
from hemline.scratch import SCRATCH_DIR_SETTING, new_scratch_path
from hemline.session import with_settings
from hemline.sinks.tables import SnapshotTable
from hemline.sources.tables import read_table
from hemline.streaming.stock import aggregate_latest_day_totals
from tests.catalogue import QUERIES
from tests.compare import assert_same_rows
from tests.made_up import DAY, MIDNIGHT, write_tables

# Simulate large inputs by disabling automatic broadcast joins and lowering AQE size thresholds to kilobytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
ROW_COUNT = 600_000
QUERY_TAG = "hemline.tests.query"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def compute_max_partition_share(df):
    """Return the fraction of rows in the largest output partition. All columns are hashed to prevent column pruning."""
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(size for _, size, _ in partition_stats) / sum(
        size for _, size, _ in partition_stats
    )


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    configure(CLUSTER_LIKE_CONF)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(0, ROW_COUNT, numPartitions=16).withColumns(
        {"key": key, "load": F.xxhash64("id")}
    )


@pytest.fixture(scope="module")
def earlier_plans(spark):
    """Capture the physical plans of intermediate writes, checkpoints and streaming queries, keyed by query tag."""
    plans = defaultdict(list)

    def spy_on(cls, method_name, get_session_and_plan):
        original_method = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            session, plan = get_session_and_plan(self)
            plans[session.conf().get(QUERY_TAG, None)].append(plan)
            return original_method(self, *args, **kwargs)

        return patch.object(cls, method_name, record_plan)

    def get_df_session_and_plan(df):
        return df._jdf.sparkSession(), get_physical_plan(df)

    with (
        spy_on(
            DataFrameWriter,
            "parquet",
            lambda writer: get_df_session_and_plan(writer._df),
        ),
        spy_on(type(spark.range(1)), "checkpoint", get_df_session_and_plan),
        spy_on(
            StreamingQuery,
            "stop",
            lambda query: (
                query._jsq.sparkSession(),
                query._jsq.explainInternal(False),
            ),
        ),
    ):
        yield plans


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    stock_tables = {
        "store_balances": [("A", "1", 1, MIDNIGHT - ONE_DAY)],
        "warehouse_remaining": [{"remaining_at": MIDNIGHT}],
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), **stock_tables)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", QUERIES)
def test_physical_plans_avoid_non_scalable_operators(
    spark, tiny_dir, earlier_plans, name
):
    session = spark.newSession()
    session.conf.set(QUERY_TAG, name)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    result_df = QUERIES[name](session, tiny_dir)
    plans = "\n".join([*earlier_plans[name], get_physical_plan(result_df)])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|EvalPython|InPandas", plans
    )
    assert ("MapInArrow" in plans) == ("workbook" in name or name == "daily_sync_run")
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plans)
    assert all(
        "partial_" in node for node in single_partition_inputs
    ), "only partial aggregates may meet in one task"


def test_stock_snapshots_prune_scans_and_minimise_shuffles(spark, sample_dir):
    store_plan = get_physical_plan(
        store_stock(read_table(spark, sample_dir, "store_balances"), DAY)
    )
    assert (
        "GreaterThanOrEqual(end_period" in store_plan
        and store_plan.count("Exchange") == 1
    )
    warehouse_df = warehouse_stock(
        read_table(spark, sample_dir, "warehouse_remaining"), DAY
    )
    assert "Exchange" not in get_physical_plan(warehouse_df)
    assert (
        "ReadSchema: struct<remaining_at:timestamp_ntz,total:string>"
        in get_physical_plan(warehouse_df.select("total"))
    )


def test_stock_ledger_reuses_one_shuffle_for_as_of_join_and_lag(
    spark, tiny_dir, configure
):
    configure(CLUSTER_LIKE_CONF)
    plan = get_physical_plan(QUERIES["store_stock_ledger"](spark, tiny_dir))
    assert not re.search(
        r"Join .*\bday#", plan
    ), "readings must not be shuffled for a join"
    plan_between_windows = plan[plan.index("lag(") : plan.index("last(_entry")]
    assert not re.search("Exchange|Sort", plan_between_windows)


@pytest.mark.parametrize(("days", "shuffled"), [(2, False), (30, False), (31, True)])
def test_archive_shuffles_only_when_a_task_spans_many_date_partitions(
    run_over, configure, earlier_plans, days, shuffled
):
    configure({QUERY_TAG: f"archive of {days} days"})
    dated_rows = [
        (code, "1", 1, MIDNIGHT - days_ago * ONE_DAY)
        for code in ("A", "A", None)
        for days_ago in range(days)
    ]
    rows = [*dated_rows, *[(None, None, None, None)] * 2]
    run = run_over(store_balances=rows)
    counts = archive_sources(run)
    assert counts == {
        "rows": len(rows),
        "store_balances": len(rows),
        "price_list": 0,
        "warehouse_remaining": 0,
    }
    (plan,) = (
        plan
        for plan in earlier_plans[f"archive of {days} days"]
        if "end_period" in plan
    )
    assert ("Exchange" in plan) == shuffled
    archived_df = run.archive("store_balances").read()
    assert len(archived_df.inputFiles()) == days + 1
    assert_same_rows(archived_df, [(*row, row[-1] and row[-1].date()) for row in rows])


def test_with_settings_applies_overrides_without_mutating_parent_session(
    spark, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.files.maxRecordsPerFile": "6"}
    )
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.files.maxRecordsPerFile": "7"}
    assert with_settings(spark, overrides).conf.getAll == original_conf | overrides
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_safe_join_splits_hot_key_unlike_plain_join(skewed, how):
    counts_df = skewed.groupBy("key").count()
    assert compute_max_partition_share(skewed.join(counts_df, "key", how)) > 1 / 3
    assert (
        compute_max_partition_share(skew_safe_join(skewed, counts_df, ["key"], how))
        < 0.05
    )


def test_row_numbering_distributes_hot_key_across_partitions(skewed):
    assert (
        compute_max_partition_share(
            add_group_row_numbers(skewed, "key", "id", "number", slice_bits=12)
        )
        < 0.08
    )
    assert (
        compute_max_partition_share(add_row_numbers(skewed, [F.col("key")], "number"))
        < 0.08
    )


def test_explode_sequence_generates_full_range_in_balanced_partitions(table, configure):
    configure(CLUSTER_LIKE_CONF)
    sequence_df = explode_sequence(
        table("last bigint", [(1,), (1024,), (ROW_COUNT + 1,)]),
        "last",
        "number",
        slice_bits=10,
    )
    assert compute_max_partition_share(sequence_df) < 0.08
    stats_df = sequence_df.groupBy("last").agg(
        F.min("number"), F.max("number"), F.count("*"), F.count_distinct("number")
    )
    assert_same_rows(
        stats_df, [(last, 1, last, last, last) for last in (1, 1024, ROW_COUNT + 1)]
    )


def test_top_n_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        get_top_n_per_key(skewed, ["key"], [F.desc("id")], 5)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def make_twice_daily_balances(spark, row_count, code_col):
    """Generate one-unit balances with ``code_col`` as SKU and store. Every 60 consecutive rows cover the last 30 days twice."""
    date_col = F.date_sub(F.lit(DAY), (F.col("id") % 30).cast("int"))
    columns = {
        "mdc": code_col,
        "store_number": code_col,
        "balance_date": date_col,
        "eop_u": F.lit(1),
        "row_count": F.lit(1),
    }
    return spark.range(0, row_count, numPartitions=2).withColumns(columns).drop("id")


@pytest.mark.parametrize("count", [ROW_COUNT // 2, ROW_COUNT * 2])
def test_stock_aggregation_partition_size_stays_bounded_as_input_grows(spark, count):
    stock_df = aggregate_latest_day_totals(
        make_twice_daily_balances(spark, count, F.expr("string(id div 60)"))
    )
    assert (
        "Aggregate" not in get_physical_plan(stock_df).rpartition("Exchange")[2]
    ), "a scan must not hold all its pairs and days"
    assert compute_max_partition_share(stock_df) * count < 120_000
    assert_same_rows(
        stock_df, [(str(code), str(code), DAY, 2, 2) for code in range(count // 60)]
    )


def test_hot_sku_store_key_is_partially_aggregated_before_shuffle(spark):
    code_col = F.when(F.col("id") < ROW_COUNT // 2, F.expr("string(id div 60)"))
    stock_df = aggregate_latest_day_totals(
        make_twice_daily_balances(spark, ROW_COUNT, code_col)
    )
    assert re.search(r"Exchange.*\n.*partial_sum", get_physical_plan(stock_df))
    non_skewed_rows = [
        (str(code), str(code), DAY, 2, 2) for code in range(ROW_COUNT // 120)
    ]
    assert_same_rows(
        stock_df,
        [(None, None, DAY, ROW_COUNT // 60, ROW_COUNT // 60), *non_skewed_rows],
    )


def test_merge_requests_for_large_product_model_respect_batch_size(skewed):
    cards_df = skewed.select(
        F.col("key").cast("string").alias("model_code"),
        F.col("id").alias("nm_id"),
        F.col("id").alias("imt_id"),
    )
    requests_df = unpack_merge_requests(
        build_merge_requests(get_split_model_cards(cards_df), 100)
    ).where("model_code = '0'")
    requested_ids = [
        nm_id
        for row in requests_df.orderBy("request_no").collect()
        for nm_id in row.nm_ids
    ]
    assert requested_ids == [
        nm_id for nm_id in range(ROW_COUNT) if nm_id % 3 == 0 or nm_id % 5000 == 0
    ]
    assert requests_df.where("card_count <> 100").count() == 1


def test_connected_components_converge_on_long_chain(spark):
    chain_df = spark.range(10_000).select(
        "id", F.explode(F.array("id", F.col("id") + 1)).alias("link")
    )
    assert_same_rows(
        group_by_shared_links(chain_df, "id", "link").groupBy("component").count(),
        [(0, 10_000)],
    )


def test_sku_suggestions_tolerate_oversized_values_and_match_long_codes(
    spark, run_over
):
    long_code = "A" * 500
    cards = [{"vendor_code": code} for code in (long_code + "B", "Z" * 2_000_000)]
    data_dir = run_over(cards=cards, price_base=[{"mdc": long_code}]).data_dir
    assert_same_rows(
        QUERIES["card_sku_suggestions"](spark, data_dir),
        [(long_code + "B", long_code, 1)],
    )


def test_sku_suggestions_avoid_broadcast_even_for_small_inputs(spark, run_over):
    cards = [
        {"vendor_code": code}
        for code in ("AB1-01X", "ab1-01x ", "AB1-03X", "AB1-03X", "ZZ9-09Z", None)
    ]
    data_dir = run_over(
        cards=cards, price_base=[{"mdc": "AB1-01X"}, {"mdc": "AB1-02X"}]
    ).data_dir
    suggestions_df = QUERIES["card_sku_suggestions"](spark, data_dir)
    assert "Broadcast" not in get_physical_plan(suggestions_df)
    assert_same_rows(
        suggestions_df,
        [
            ("ab1-01x ", "AB1-01X", 0),
            ("AB1-03X", "AB1-01X", 1),
            ("AB1-03X", "AB1-02X", 1),
        ],
    )


def test_find_single_edit_pairs_avoids_broadcast(table):
    pairs_df = find_single_edit_pairs(
        table("typed string", [("ab",)]),
        table("known string", [("abc",)]),
        "typed",
        "known",
    )
    assert "Broadcast" not in get_physical_plan(pairs_df)
    assert_same_rows(pairs_df, [("ab", "abc")])


def test_task_retries_do_not_change_rows_or_counts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(0, 50_000, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    assert (
        snapshot_table.replace(df) == snapshot_table.read().distinct().count() == 50_000
    )
    assert (
        add_row_numbers(df, [F.col("id")], "number").where("number = id + 1").count()
        == 50_000
    )


def test_scratch_path_requires_shared_directory_on_cluster():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_SETTING):
        new_scratch_path(Mock(conf={}, sparkContext=spark_context))
    configured_session = Mock(
        conf={SCRATCH_DIR_SETTING: "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert new_scratch_path(configured_session).startswith("hdfs:///shared/hemline-")
