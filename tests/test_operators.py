"""Tests for the generic operators against hand-computed results and brute-force implementations."""

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemline.operators.batching import (
    batch_by_key,
    batch_by_position,
    build_one_batch_per_run,
)
from hemline.operators.checks import (
    MissingColumnsError,
    align_to_schema,
    find_duplicate_keys,
    require_columns,
    validate_rows,
)
from hemline.operators.components import group_by_shared_links
from hemline.operators.joins import as_of_join, skew_safe_join
from hemline.operators.merge import update_matched, upsert, upsert_columns
from hemline.operators.near_match import find_single_edit_pairs
from hemline.operators.numbering import (
    add_running_totals,
    add_row_numbers,
    add_group_row_numbers,
)
from hemline.operators.ranking import get_latest_per_key, get_top_n_per_key
from hemline.operators.subtotals import compute_subtotals
from tests.compare import assert_same_rows

ITEMS_SCHEMA = "request_ref string, item_key bigint, item string"


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def target(table):
    return table(
        "key string, price bigint, note string",
        [("a", 1, "keep"), ("b", 2, "keep"), ("c", 3, None)],
    )


@pytest.fixture
def changes(table):
    return table(
        "price int, key string", [(10, "a"), (10, "a"), (None, "b"), (40, "A")]
    )


def test_require_columns_reports_all_missing_columns(target):
    with pytest.raises(MissingColumnsError, match="discount, mdc$"):
        require_columns(target, ["mdc", "price", "discount"])


def test_align_to_schema_matches_columns_by_name(table):
    df = table("extra int, b int, a string", [(1, 2, "x")])
    aligned_df = align_to_schema(df, StructType.fromDDL("a string, b bigint, c date"))
    assert aligned_df.dtypes == [("a", "string"), ("b", "bigint"), ("c", "date")]
    assert_same_rows(aligned_df, [("x", 2, None)])


def test_find_duplicate_keys_counts_total_and_distinct_rows(table):
    df = table(
        "key string, value int",
        [("a", None), ("a", None), ("b", 1), ("b", None), ("b", 1), ("c", 1)],
    )
    assert_same_rows(find_duplicate_keys(df, ["key"]), [("a", 2, 1), ("b", 3, 2)])


def test_validate_rows_preserves_all_rows_and_reports_first_rejection_reason(target):
    result = validate_rows(
        target, {"cheap": F.col("price") < 2, "noted": F.col("note") == "keep"}, "key"
    )
    assert_same_rows(result.accepted, [("c",)])
    assert_same_rows(
        result.refused, [("a", 1, "keep", "cheap"), ("b", 2, "keep", "noted")]
    )


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (upsert, [("a", 10, None), ("b", None, None), ("c", 3, None), ("A", 40, None)]),
        (
            upsert_columns,
            [("a", 10, "keep"), ("b", None, "keep"), ("c", 3, None), ("A", 40, None)],
        ),
        (update_matched, [("a", 10, "keep"), ("b", None, "keep"), ("c", 3, None)]),
    ],
)
def test_merge_applies_changes_idempotently(target, changes, merge, expected):
    merged_df = merge(target, changes, ["key"])
    assert merged_df.dtypes == target.dtypes
    assert_same_rows(merged_df, expected)
    assert_same_rows(merge(merged_df, changes, ["key"]), expected)


@pytest.mark.parametrize("merge", [upsert, upsert_columns, update_matched])
def test_merge_requires_ordering_for_conflicting_changes(table, target, merge):
    conflicting_df = table(
        "key string, price int, arrival int", [("a", 20, 1), ("a", 10, 2)]
    )
    with pytest.raises(SparkRuntimeException, match="Differing rows share the key"):
        merge(target, conflicting_df, ["key"]).collect()
    assert (
        merge(target, conflicting_df, ["key"], ["arrival"])
        .filter("key = 'a'")
        .first()
        .price
        == 10
    )


def test_update_matched_updates_duplicate_keys_and_skips_null_keys(table):
    target_df = table("key string, views int", [("a", 1), ("a", 2), (None, 3)])
    updated_df = update_matched(
        target_df, table("key string, views int", [("a", 9), (None, 9)]), ["key"]
    )
    assert_same_rows(updated_df, [("a", 9), ("a", 9), (None, 3)])


def test_update_matched_can_ignore_stale_changes(table):
    schema = "key string, views int, arrival int"
    target_df = table(schema, [("a", 1, 5), ("b", 1, 5), ("c", 1, None)])
    updated_df = update_matched(
        target_df,
        table(schema, [("a", 2, 4), ("b", 2, 6), ("c", 2, 0)]),
        ["key"],
        ["arrival"],
        True,
    )
    assert_same_rows(updated_df, [("a", 1, 5), ("b", 2, 6), ("c", 2, 0)])


def test_latest_and_top_n_rows_per_key(table):
    df = table(
        "key string, at int, value int",
        [("a", 1, 7), ("a", 2, None), ("a", None, 8), (None, None, 9)],
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["at"]), [("a", 2, None), (None, None, 9)]
    )
    top_df = get_top_n_per_key(df, ["key"], [F.desc("value")], 2)
    assert_same_rows(top_df, [("a", None, 8, 1), ("a", 1, 7, 2), (None, None, 9, 1)])


def test_skew_safe_join_matches_null_keys_only_when_enabled(table):
    df = table("key string", [("",), (None,)])
    lookup_df = table("key string, name string", [(None, "nobody")])
    assert_same_rows(skew_safe_join(df, lookup_df, ["key"]), [("", None), (None, None)])
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["key"], nulls_match=True),
        [("", None), (None, "nobody")],
    )


def test_as_of_join_returns_latest_record_including_null_values(table):
    df = table(
        "key string, day int",
        [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 9), (None, 9)],
    )
    history_df = table(
        "key string, since int, cost int",
        [("a", 1, 10), ("a", 3, None), ("a", None, 5), (None, 1, 5)],
    )
    matched = [("a", 1, 1, 10), ("a", 2, 1, 10), ("a", 3, 3, None)]
    unmatched = [("a", 0, None, None), ("b", 9, None, None), (None, 9, None, None)]
    assert_same_rows(
        as_of_join(df, history_df, ["key"], "day", "since"), matched + unmatched
    )


def test_subtotals_distinguish_null_keys_from_rollup_rows(table):
    df = table(
        "a string, b string, n int", [("x", None, 1), ("x", "y", 2), (None, None, None)]
    )
    detail_rows = [(2, "x", None, 1), (2, "x", "y", 2), (2, None, None, 0)]
    rollup_rows = [(1, "x", None, 3), (1, None, None, 0), (0, None, None, 3)]
    assert_same_rows(
        compute_subtotals(df, ["a", "b"], {"n": F.col("n")}), detail_rows + rollup_rows
    )


def test_group_row_numbers_are_consecutive_across_buckets(table, many_partitions):
    positions = {
        "a": sorted(random.Random(1).sample(range(-500, 500), 300)) + [2**62],
        "b": [7],
    }
    df = table(
        "file string, at bigint",
        [(file, pos) for file in positions for pos in reversed(positions[file])],
    )
    expected = [
        (file, pos, row_number)
        for file in positions
        for row_number, pos in enumerate(positions[file], 1)
    ]
    assert_same_rows(
        add_group_row_numbers(df, "file", "at", "number", slice_bits=3), expected
    )


def test_row_numbering_distributes_ties_across_partitions(spark, many_partitions):
    df = spark.range(0, 9000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("value")
    )
    numbered_df = add_row_numbers(df, [F.desc_nulls_last("value")], "number")
    values = [*range(8997, -1, -3), *[None] * 6000]
    assert_same_rows(numbered_df, zip(values, itertools.count(1)))
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3000
    )


def test_running_totals_are_exact_across_partitions(table, many_partitions):
    amounts = sorted(
        Decimal(cents) / 100 for cents in random.Random(2).sample(range(10**17), 500)
    )
    df = table("amount decimal(18,2)", [(amount,) for amount in reversed(amounts)])
    expected = zip(
        amounts,
        itertools.count(1),
        itertools.accumulate(amounts),
        itertools.repeat(sum(amounts)),
    )
    assert_same_rows(
        add_running_totals(df, [F.col("amount")], "number", "amount"), expected
    )


@pytest.mark.parametrize("batch", [batch_by_position, batch_by_key])
@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (999, [999]), (1000, [999, 1]), (2000, [999, 999, 2])]
)
def test_batching_preserves_all_items_in_order(
    table, many_partitions, batch, count, sizes
):
    items_df = table(
        ITEMS_SCHEMA,
        [("run", index * 97, str(index)) for index in reversed(range(count))],
    )
    batches = batch(items_df, 999).orderBy("request_no").collect()
    assert [(row.request_no, row.item_count) for row in batches] == list(
        enumerate(sizes, 1)
    )
    assert [item for row in batches for item in row["items"]] == [
        str(index) for index in range(count)
    ]


def test_batch_size_must_be_positive(table):
    with pytest.raises(ValueError, match="at least one item"):
        batch_by_position(table(ITEMS_SCHEMA, []), 0)


def test_run_without_items_produces_empty_batch(table):
    batches_df = build_one_batch_per_run(
        table(ITEMS_SCHEMA, [("a", 9, "y"), ("a", 2, "x")]),
        table("request_ref string", [("a",), ("b",)]),
    )
    assert_same_rows(
        batches_df, [("a", 1, 2, 2, 9, ["x", "y"]), ("b", 1, 0, None, None, [])]
    )


def find_connected_components(memberships):
    components = []
    for link in {link for _, link in memberships}:
        linked_nodes = {node for node, node_link in memberships if node_link == link}
        overlapping = [other for other in components if other & linked_nodes]
        components = [other for other in components if other not in overlapping] + [
            linked_nodes.union(*overlapping)
        ]
    return [
        (node, min(component))
        for component in components
        if len(component) > 1
        for node in component
    ]


def test_connected_components_handle_long_chains_hubs_and_cycles(table):
    rng = random.Random(3)
    ordered_nodes = list(range(300))
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    chains = [
        (node, chain[i])
        for chain in (ordered_nodes, shuffled_nodes)
        for i in range(299)
        for node in chain[i : i + 2]
    ]
    hub = [(node, 2000) for node in range(2000, 2500)]
    random_graph = [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(420)
    ]
    memberships = chains + hub + random_graph
    df = table("node int, link int", memberships + [(None, 0), (0, None), (1000, None)])
    assert_same_rows(
        group_by_shared_links(df, "node", "link"),
        find_connected_components(memberships),
    )


def test_single_edit_pairs_match_brute_force(table):
    alphabet = "aя😀"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    candidate_pairs = {
        (text, text[:pos] + inserted + text[pos + num_deleted :])
        for text in texts
        for pos in range(len(text) + 1)
        for num_deleted in (0, 1)
        for inserted in ("", *alphabet)
    }
    expected = [
        (text, other)
        for text, other in candidate_pairs
        if other != text and other in texts
    ]
    left_df, right_df = (
        table(f"{side} string", [(text,) for text in [*texts, "a", None]])
        for side in ("left", "right")
    )
    assert_same_rows(
        find_single_edit_pairs(left_df, right_df, "left", "right"), expected
    )
