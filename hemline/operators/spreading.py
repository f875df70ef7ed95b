"""Repartitioning helpers for data that is small in bytes but expensive to process."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.columns import isin_null_safe

# Target about ROWS_PER_TASK rows per task. Shuffling into more than CHEAP_TASKS partitions makes each map task
# buffer its rows, so at that threshold the partition size grows instead, up to MAX_ROWS_PER_TASK.
ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
CHEAP_TASKS = 200

# Rows are counted in this many hash buckets to detect skew without collecting every key.
KEY_BUCKETS = 4096


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into a fixed number of partitions, which adaptive query execution will not coalesce.

    Uses one partition per core, or the configured number of shuffle partitions if that is higher.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_func``, which must aggregate each key independently, over partitions of bounded size.

    Spark sizes partitions by compressed bytes, so one task may hold tens of millions of small groups. This
    function eagerly counts the rows and repartitions by key based on that count. Hot keys are not
    repartitioned, so they are still partially aggregated before the shuffle.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if total_rows <= ROWS_PER_TASK:
        return agg_func(df)
    num_partitions = max(
        min(ceil(total_rows / ROWS_PER_TASK), max(CHEAP_TASKS, num_cores)),
        ceil(total_rows / MAX_ROWS_PER_TASK),
    )
    skew_threshold = max(ROWS_PER_TASK, total_rows / num_partitions)
    is_skewed = isin_null_safe(
        bucket,
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > skew_threshold
        ],
    )
    return agg_func(
        df.filter(~is_skewed).repartition(num_partitions, *keys)
    ).unionByName(agg_func(df.filter(is_skewed)))
