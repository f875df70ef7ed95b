"""Warehouse and store stock snapshots, and the daily unit aggregates used by the stock reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code
from hemline.functions.days import calendar_day, on_or_after, is_previous_day
from hemline.functions.numbers import parse_quantity

QUANTITY_COLUMNS = ("quantity_in_pack", "total")

# The (SKU, store) composite key: maps column names in the source balances to their downstream names.
SKU_STORE_RENAMES = {"mdk": "mdc", "warehouse_number": "store_number"}
SKU_STORE_KEYS = tuple(SKU_STORE_RENAMES.values())


def add_stock_date(df: DataFrame, business_day: date) -> DataFrame:
    """Prepend a ``stock_date`` column set to ``business_day``."""
    return df.select(F.lit(business_day).alias("stock_date"), "*")


def parse_warehouse_rows(warehouse_df: DataFrame) -> DataFrame:
    """Parse both quantity columns as numbers and rename ``mdk`` to ``mdc`` without normalising it."""
    parsed_df = warehouse_df.withColumns(
        {name: parse_quantity(name) for name in QUANTITY_COLUMNS}
    )
    return parsed_df.withColumnRenamed("mdk", "mdc")


def warehouse_stock(warehouse_df: DataFrame, business_day: date) -> DataFrame:
    """Build the warehouse snapshot from rows dated ``business_day`` or later. Requires no shuffle."""
    current_df = warehouse_df.filter(on_or_after("remaining_at", business_day))
    return add_stock_date(
        parse_warehouse_rows(current_df).drop("remaining_at"), business_day
    )


def store_stock(balances_df: DataFrame, business_day: date) -> DataFrame:
    """Build the store snapshot: the previous day's units per SKU and store, or null if unknown."""
    eop_df = balances_df.filter(
        is_previous_day("end_period", business_day)
    ).withColumnsRenamed(SKU_STORE_RENAMES)
    return add_stock_date(
        eop_df.groupBy(*SKU_STORE_KEYS).agg(F.sum("initial_status").alias("eop_u")),
        business_day,
    )


def build_daily_store_snapshots(balances_df: DataFrame) -> DataFrame:
    """Build the store snapshot for every business day covered by the balances, in a single pass."""
    dated_df = balances_df.filter(F.col("end_period").isNotNull()).withColumnsRenamed(
        SKU_STORE_RENAMES
    )
    stock_date = F.date_add(calendar_day("end_period"), 1).alias("stock_date")
    return dated_df.groupBy(stock_date, *SKU_STORE_KEYS).agg(
        F.sum("initial_status").alias("eop_u")
    )


def get_complete_balances(balances_df: DataFrame) -> DataFrame:
    """Drop balance rows containing nulls and return ``mdc``, ``store_number``, ``day`` and ``units``."""
    for name in ("mdk", "warehouse_number", "initial_status", "end_period"):
        balances_df = balances_df.filter(F.col(name).isNotNull())
    return balances_df.withColumnsRenamed(SKU_STORE_RENAMES).select(
        *SKU_STORE_KEYS,
        calendar_day("end_period").alias("day"),
        F.col("initial_status").alias("units")
    )


def aggregate_daily_units(balances_df: DataFrame) -> DataFrame:
    """Sum units per SKU, store and day. This limits skew: even a hot SKU has at most one row per store and day."""
    return (
        get_complete_balances(balances_df)
        .groupBy(*SKU_STORE_KEYS, "day")
        .agg(F.sum("units").alias("units"))
    )


def normalise_sku_codes(df: DataFrame) -> DataFrame:
    """Normalise ``mdk`` to the price base format so it can be used as a join key."""
    return df.withColumn("mdk", normalise_code("mdk"))
