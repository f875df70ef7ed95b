"""Weekly ledger of store stock at retail value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.columns import is_true, zero_if_null
from hemline.functions.days import week_start
from hemline.functions.numbers import MONEY_TOTAL_TYPE
from hemline.operators.joins import as_of_join, skew_safe_join
from hemline.plans.prices.history import get_daily_list_prices, build_price_periods
from hemline.plans.stock.snapshots import (
    SKU_STORE_KEYS,
    aggregate_daily_units,
    normalise_sku_codes,
)
from hemline.sources.tables import read_tables


def _get_store_price_history(daily_units: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each ``list_price`` and its start date (``since``) in effect during a SKU-store pair's date range."""
    min_date = F.lit(date.min.isoformat()).cast("date")
    effective_from = F.when(F.col("previous_price").isNull(), min_date).otherwise(
        F.col("valid_from")
    )
    prices = periods.select(
        "mdc", effective_from.alias("since"), "valid_to", "list_price"
    )
    date_ranges = daily_units.groupBy(*SKU_STORE_KEYS).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    overlaps_range = (F.col("since") <= F.col("last_day")) & ~is_true(
        F.col("valid_to") <= F.col("first_day")
    )
    return (
        skew_safe_join(date_ranges, prices, ["mdc"], "inner")
        .filter(overlaps_range)
        .select(*SKU_STORE_KEYS, "since", "list_price")
    )


def join_balances_with_prices(balances: DataFrame, price_list: DataFrame) -> DataFrame:
    """Return daily units with the ``price`` in effect. A SKU's first price is backfilled; unpriced SKUs get 0.

    The as-of join is partitioned by SKU and store and ordered by day, like the ledger's window, so both
    share a single shuffle and sort of the daily units.
    """
    daily_units = aggregate_daily_units(normalise_sku_codes(balances))
    prices = _get_store_price_history(
        daily_units, build_price_periods(get_daily_list_prices(price_list))
    )
    priced_units = as_of_join(daily_units, prices, SKU_STORE_KEYS, "day", "since")
    return priced_units.select(
        *daily_units.columns, zero_if_null("list_price").alias("price")
    )


def build_weekly_ledger(priced_units: DataFrame) -> DataFrame:
    """Compute the opening, first-seen, inflow, outflow, repricing and closing values per store and week."""
    window = Window.partitionBy(*SKU_STORE_KEYS).orderBy("day")
    units = F.col("units").cast("decimal(19,0)")
    price = F.col("price")
    with_previous = priced_units.withColumns(
        {"held": F.lag(units).over(window), "old_price": F.lag(price).over(window)}
    )
    previous_units = F.col("held")
    movements = {
        "first_seen_value": F.when(previous_units.isNull(), units * price),
        "inflow_value": F.when(
            units > previous_units, (units - previous_units) * price
        ),
        "outflow_value": F.when(
            units < previous_units, (previous_units - units) * price
        ),
        "repriced_value": previous_units * (price - F.col("old_price")),
    }
    weekly_totals = with_previous.groupBy(
        "store_number", week_start("day").alias("week_start")
    ).agg(
        *(
            zero_if_null(F.sum(value)).cast(MONEY_TOTAL_TYPE).alias(name)
            for name, value in movements.items()
        )
    )
    net_change = (
        F.col("first_seen_value")
        + F.col("inflow_value")
        - F.col("outflow_value")
        + F.col("repriced_value")
    )
    closing = F.sum(net_change).over(
        Window.partitionBy("store_number").orderBy("week_start")
    )
    opening = (closing - net_change).alias("opening_value")
    return weekly_totals.select(
        "store_number",
        "week_start",
        opening,
        *movements,
        closing.alias("closing_value")
    )


def store_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly changes in each store's retail stock value into inflows, outflows and price changes."""
    return build_weekly_ledger(
        join_balances_with_prices(
            *read_tables(spark, data_dir, "store_balances", "price_list")
        )
    )
