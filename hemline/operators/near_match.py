"""Exact similarity join at edit distance 1, using blocking keys to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.operators.joins import skew_safe_join
from hemline.operators.spreading import spread


def _blocking_keys(text: Column, width: int) -> Column:
    """Return a hash of (offset, prefix, suffix) for every deletion of ``width`` adjacent characters."""
    offsets = F.when(
        F.length(text) >= width, F.sequence(F.lit(0), F.length(text) - width)
    )
    return F.transform(
        offsets,
        lambda offset: F.xxhash64(
            offset, F.left(text, offset), F.substr(text, offset + 1 + width)
        ),
    )


def _explode_blocking_keys(
    df: DataFrame, text_col: str, other_df: DataFrame, other_col: str
) -> DataFrame:
    text = F.col(text_col)
    # Key generation is quadratic in string length, so skip strings too long to match the other side.
    within_max_length = (
        F.length(text) <= other_df.select(F.max(F.length(other_col))).scalar() + 1
    )
    keys = F.flatten(
        F.array_compact(F.array(_blocking_keys(text, 0), _blocking_keys(text, 1)))
    )
    return spread(df.filter(within_max_length).select(text_col).distinct()).select(
        text_col, F.explode(keys).alias("_gap")
    )


def find_single_edit_pairs(
    left_df: DataFrame, right_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Find all distinct string pairs that differ by exactly one insertion, deletion or substitution.

    Such strings share a prefix and suffix around a gap of at most one character in each. Every string gets
    a blocking key per gap, so the join finds strings within one edit, at any position. A key is shared by
    at most one string per character of the alphabet, regardless of table size.
    """
    left_keys_df = _explode_blocking_keys(left_df, left_col, right_df, right_col)
    right_keys_df = _explode_blocking_keys(right_df, right_col, left_df, left_col)
    # Force a sort-merge join: Spark estimates the exploded keys at about the input size and would broadcast them.
    candidates_df = skew_safe_join(
        right_keys_df, left_keys_df.hint("merge"), ["_gap"], "inner"
    )
    return (
        candidates_df.filter(F.levenshtein(left_col, right_col, 1) == 1)
        .select(left_col, right_col)
        .distinct()
    )
