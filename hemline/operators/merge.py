"""Merge operations as pure functions: each returns the updated target without writing it.

Keys match exactly, and null keys never match. If ``changes`` has conflicting rows for a key, the latest
by the ``order`` columns is used; with no such columns the query fails. Pass ``order=None`` to skip the
aggregation when ``changes`` is already deduplicated by key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.operators.checks import align_to_schema
from hemline.operators.joins import skew_safe_join
from hemline.operators.ranking import deduplicate_by_key

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
OrderColumns = Sequence[str] | None


def _get_common_columns(target: DataFrame, changes: DataFrame) -> list[str]:
    """Return the target columns also in ``changes``, ignoring case because a database may change it."""
    source_cols = {name.lower() for name in changes.columns}
    return [name for name in target.columns if name.lower() in source_cols]


def _prepare_source_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order: OrderColumns
) -> DataFrame:
    """Return each changed key with its row, aligned to the target schema, in the struct ``_new``."""
    deduplicated_df = (
        changes if order is None else deduplicate_by_key(changes, keys, order)
    )
    return align_to_schema(deduplicated_df, target.schema).select(
        *keys, F.struct("*").alias("_new")
    )


def _build_update_columns(
    target: DataFrame, update_cols: Sequence[str], should_update: Column
) -> list[Column]:
    columns = {name: F.col(name) for name in target.columns}
    columns |= {
        name: F.when(should_update, F.col("_new")[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return [column.alias(name) for name, column in columns.items()]


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order: OrderColumns = ()
) -> DataFrame:
    """Replace matched rows and insert unmatched rows. Columns missing from ``changes`` become null.

    Columns prefixed with an underscore hold target metadata and are preserved.
    """
    joined_df = target.join(
        _prepare_source_rows(target, changes, keys, order), list(keys), "full"
    )
    update_cols = [name for name in target.columns if not name.startswith("_")]
    return joined_df.select(
        *_build_update_columns(target, update_cols, F.col("_new").isNotNull())
    )


def upsert_columns(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order: OrderColumns = ()
) -> DataFrame:
    """Overwrite the supplied columns of matched rows, even with nulls, and insert unmatched rows."""
    joined_df = target.join(
        _prepare_source_rows(target, changes, keys, order), list(keys), "full"
    )
    return joined_df.select(
        *_build_update_columns(
            target, _get_common_columns(target, changes), F.col("_new").isNotNull()
        )
    )


def update_matched(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: OrderColumns = (),
    only_later: bool = False,
) -> DataFrame:
    """Overwrite the supplied columns of matched rows, even with nulls, without inserting new rows.

    Unlike in an upsert, the target may have duplicate keys. With ``only_later``, the target must also store
    the ``order`` columns, and a row is updated only if the change is strictly newer by those columns.
    """
    should_update = F.col("_new").isNotNull()
    if only_later:
        should_update &= F.struct(
            *(F.col("_new")[name].alias(name) for name in order)
        ) > F.struct(*order)
    joined_df = skew_safe_join(
        target, _prepare_source_rows(target, changes, keys, order), keys
    )
    return joined_df.select(
        *_build_update_columns(
            target, _get_common_columns(target, changes), should_update
        )
    )
