"""Window aggregates over preceding or following rows, without sorting all of a key's rows in one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.days import hour_start

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
FOLLOWING_ROWS = (1, Window.unboundedFollowing)


def add_window_extrema(
    df: DataFrame,
    key_col: str,
    time_col: str,
    frame: tuple[int, int],
    agg_func: Callable[[Column], Column],
    **values: Column
) -> DataFrame:
    """Add the minimum or maximum of each of ``values`` over a key's ``PRECEDING_ROWS`` or ``FOLLOWING_ROWS``.

    ``agg_func`` is ``F.min`` or ``F.max``. Key and time must be non-null and together identify a row.
    Each hour is sorted separately and combined with one aggregate row for each other hour, so a window
    partition for a hot key holds either one hour of rows or one row per hour.
    """
    combine_func = F.least if agg_func is F.min else F.greatest
    bucketed_df = df.withColumn("_hour", hour_start(time_col))
    cross_hour_window = Window.partitionBy(key_col).orderBy("_hour").rowsBetween(*frame)
    intra_hour_window = (
        Window.partitionBy(key_col, "_hour").orderBy(time_col).rowsBetween(*frame)
    )
    hourly_df = bucketed_df.groupBy(key_col, "_hour").agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    cross_hour_df = hourly_df.select(
        key_col,
        "_hour",
        *(agg_func(name).over(cross_hour_window).alias(name) for name in values)
    )
    extrema = {
        name: combine_func(agg_func(value).over(intra_hour_window), F.col(name))
        for name, value in values.items()
    }
    return (
        bucketed_df.join(cross_hour_df, [key_col, "_hour"])
        .withColumns(extrema)
        .drop("_hour")
    )
