"""Distributed row numbering that avoids processing a whole table or file in a single task.

Rows are split into ordered buckets or range partitions. Each is numbered independently, then offset by
the total row count of those before it.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from hemline.operators.spreading import spread
from hemline.scratch import truncate_lineage

# At most 2 ** 16 rows of a group are sorted together in one bucket.
BUCKET_BITS = 16


def add_group_row_numbers(
    df: DataFrame,
    group_col: str,
    position_col: str,
    output_col: str,
    slice_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, ordered by an integer ``position_col`` that may have gaps.

    Both columns must be non-null, and positions must be unique within a group. Each bucket is a fixed range
    of positions, so large groups span many tasks and numbering is deterministic across task retries.
    """
    bucketed_df = df.withColumn("_slice", F.shiftright(position_col, slice_bits))
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_slice"))
    offsets_df = (
        bucketed_df.groupBy(group_col, "_slice")
        .count()
        .withColumn("_offset", running_count - F.col("count"))
        .drop("count")
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(position_col)
    )
    return (
        bucketed_df.withColumn("_in_slice", bucket_row_number)
        .join(offsets_df, [group_col, "_slice"])
        .select(*df.columns, (F.col("_offset") + F.col("_in_slice")).alias(output_col))
    )


def _range_partition_and_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort into range partitions, adding the partition ID as ``_slice`` and a per-partition counter as ``_id``.

    Ties are broken by source partition, so a large set of equal rows can span several partitions.
    Range bounds are resampled on every run, so the result is checkpointed before it is counted.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order, "_origin"
    )
    return truncate_lineage(
        sorted_df.select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )


def _collect_partition_stats(
    partitioned_df: DataFrame, *extra_aggs: Column
) -> list[Row]:
    """Collect one row of statistics per partition, in order. The partition count bounds the result size."""
    by_partition = partitioned_df.groupBy(F.col("_slice").alias("slice"))
    return sorted(
        by_partition.agg(
            F.count("*").alias("size"), F.min("_id").alias("first_id"), *extra_aggs
        ).collect()
    )


def _lookup_by_partition(values: Mapping[int, object], data_type: DataType) -> Column:
    """Look up the value for a row's partition. Uses one string literal, as there may be thousands of values."""
    serialised = ",".join(
        str(values.get(index, 0)) for index in range(max(values, default=0) + 1)
    )
    return F.split(F.lit(serialised), ",").cast(ArrayType(data_type))[F.col("_slice")]


def _row_number(partition_stats: Sequence[Row]) -> Column:
    starts = accumulate((stats.size for stats in partition_stats), initial=1)
    offsets = {
        stats.slice: start - stats.first_id
        for stats, start in zip(partition_stats, starts)
    }
    return F.col("_id") + _lookup_by_partition(offsets, LongType())


def add_row_numbers(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers sorted by ``order``. Tied rows get successive numbers."""
    partitioned_df = _range_partition_and_sort(df, order)
    return partitioned_df.select(
        *df.columns,
        _row_number(_collect_partition_stats(partitioned_df)).alias(output_col),
    )


def add_running_totals(
    df: DataFrame, order: Sequence[Column], row_number_col: str, value_col: str
) -> DataFrame:
    """Number rows like ``add_row_numbers``, and add ``running_total`` and ``grand_total`` of a non-null column."""
    partitioned_df = _range_partition_and_sort(df, order)
    partition_stats = _collect_partition_stats(
        partitioned_df, F.sum(value_col).alias("total")
    )
    prefix_sums = list(
        accumulate((stats.total for stats in partition_stats), initial=0)
    )
    total_type = partitioned_df.select(F.sum(value_col)).schema[0].dataType
    offset = _lookup_by_partition(
        {stats.slice: total for stats, total in zip(partition_stats, prefix_sums)},
        total_type,
    )
    partition_window = (
        Window.partitionBy("_slice")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.select(
        *df.columns,
        _row_number(partition_stats).alias(row_number_col),
        (offset + F.sum(value_col).over(partition_window)).alias("running_total"),
        F.lit(prefix_sums[-1]).cast(total_type).alias("grand_total"),
    )


def explode_sequence(
    df: DataFrame, stop_col: str, output_col: str, slice_bits: int = BUCKET_BITS
) -> DataFrame:
    """Explode each row into the numbers 1 to ``stop_col``, which must be positive. Long sequences span many tasks."""
    bucket_size = 2**slice_bits
    buckets_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), stop_col, F.lit(bucket_size)))
    )
    numbers = F.sequence(
        "_first", F.least(stop_col, F.col("_first") + (bucket_size - 1))
    )
    return spread(buckets_df, *buckets_df.columns).select(
        *df.columns, F.explode(numbers).alias(output_col)
    )
