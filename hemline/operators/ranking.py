"""Deduplication and top-N selection per key. Map-side reduction keeps the shuffle small for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _values(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest."""
    latest_df = df.groupBy(*keys).agg(
        F.max_by(_values(df, keys), F.struct(*order)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one row per key, keeping the latest by ``order`` if given.

    Exact duplicates count as one row. Without ``order``, conflicting rows for a key fail the query.
    """
    if order:
        return get_latest_per_key(df, keys, order)
    values = _values(df, keys)
    error_message = F.concat(
        F.lit("Differing rows share the key "), F.to_json(F.struct(*keys))
    )
    unique_row = F.when(F.min(values) == F.max(values), F.min(values)).otherwise(
        F.raise_error(error_message)
    )
    return (
        df.groupBy(*keys)
        .agg(unique_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based ``rank_no``.

    Spark plans the rank filter as a window group limit on both sides of the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)
