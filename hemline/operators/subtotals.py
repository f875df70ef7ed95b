"""Subtotals at every level of a hierarchy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.columns import zero_if_null


def compute_subtotals(
    df: DataFrame, levels: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum ``measures`` for every prefix of ``levels``, with the number of grouped levels in ``group_depth``.

    Unlike a plain ``rollup``, this expands pre-aggregated totals rather than every input row, and
    returns a grand total of zeros for an empty input.
    """
    leaf_totals_df = df.groupBy(*levels).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    sum_exprs = [zero_if_null(F.sum(name)).alias(name) for name in measures]
    grouping_sets = [list(levels[:depth]) for depth in range(1, len(levels) + 1)]
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("group_depth")
    subtotals_df = leaf_totals_df.groupingSets(grouping_sets, *levels).agg(
        depth, *sum_exprs
    )
    grand_total_df = leaf_totals_df.agg(F.lit(0).alias("group_depth"), *sum_exprs)
    return subtotals_df.unionByName(grand_total_df, allowMissingColumns=True).select(
        "group_depth", *levels, *measures
    )
