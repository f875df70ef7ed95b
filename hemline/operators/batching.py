"""Split ordered items into batches of bounded size.

An item is a row with a ``request_ref`` (the run it belongs to), an integer ``item_key`` (its sort key within
that run) and its JSON payload in ``item``. A batch is a row with ``request_ref``, ``request_no``,
``item_count``, ``first_key``, ``last_key`` and the array ``items`` in key order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.operators.numbering import add_row_numbers, add_group_row_numbers


def batch_no(item_no: Column, size: int) -> Column:
    """Return the 1-based batch number for a 1-based item number."""
    if size < 1:
        raise ValueError(f"A batch holds at least one item, not {size}")
    return F.call_function("div", item_no - 1, F.lit(size)) + 1


def _aggregate_batches(items: DataFrame, request_no: Column) -> DataFrame:
    sorted_items = F.sort_array(
        F.collect_list(F.when(F.col("item").isNotNull(), F.struct("item_key", "item")))
    )
    return items.groupBy("request_ref", request_no.alias("request_no")).agg(
        F.count("item").alias("item_count"),
        F.min("item_key").alias("first_key"),
        F.max("item_key").alias("last_key"),
        sorted_items["item"].alias("items"),
    )


def batch_by_position(items: DataFrame, size: int) -> DataFrame:
    """Split each run into batches of ``size``, where keys are row positions, such as worksheet row numbers."""
    return _aggregate_batches(
        add_group_row_numbers(items, "request_ref", "item_key", "_item_no"),
        batch_no(F.col("_item_no"), size),
    )


def batch_by_key(items: DataFrame, size: int) -> DataFrame:
    """Split a single run into batches of ``size``, where keys are arbitrary unique integers, such as IDs."""
    return _aggregate_batches(
        add_row_numbers(items, [F.col("item_key")], "_item_no"),
        batch_no(F.col("_item_no"), size),
    )


def build_one_batch_per_run(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one batch for each ``request_ref`` in ``runs``, including runs with no items.

    Only use this for runs of bounded length, such as one worksheet, which has at most 1,048,576 rows.
    """
    return _aggregate_batches(
        items.unionByName(runs, allowMissingColumns=True), F.lit(1).cast("long")
    )
