"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle. A regular join to an aggregate on the same keys reuses the aggregate's partitioning and
    loses that optimisation. Null-safe equality hashes on different expressions, so each side gets its own
    shuffle. Spark still broadcasts ``lookup_df`` when its statistics show that it is small.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to its key's latest ``history_df`` record with ``valid_from_col`` on or before ``date_col``.

    Unions both sides and forward-fills the latest record per key, which avoids a range join.
    Reduce both inputs to one row per key and day first, so the date range bounds each window partition.
    """
    value_cols = [name for name in history_df.columns if name not in keys]
    entries_df = history_df.dropna(subset=[*keys, valid_from_col]).select(
        *keys,
        F.col(valid_from_col).alias(date_col),
        F.struct(*value_cols).alias("_entry"),
    )
    is_left_row = F.col("_entry").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.unionByName(entries_df, allowMissingColumns=True)
        .withColumn("_latest", F.last("_entry", ignorenulls=True).over(fill_window))
        .filter(is_left_row)
        .select(*df.columns, "_latest.*")
    )
