"""Stock position across the warehouse and stores, and store replenishment allocation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code, model_code
from hemline.functions.columns import is_true, zero_if_null
from hemline.functions.days import ONE_DAY, before
from hemline.operators.joins import skew_safe_join
from hemline.plans.stock.snapshots import (
    SKU_STORE_KEYS,
    aggregate_daily_units,
    store_stock,
    warehouse_stock,
    normalise_sku_codes,
)
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table, read_tables


def warehouse_units(warehouse_df: DataFrame, business_day: date) -> DataFrame:
    """Sum current warehouse units per SKU, treating unparseable quantities as 0."""
    snapshot_df = warehouse_stock(
        normalise_sku_codes(warehouse_df.filter(F.col("mdk").isNotNull())), business_day
    )
    return snapshot_df.groupBy("mdc").agg(
        zero_if_null(F.sum("total")).alias("warehouse_units")
    )


def compute_stock_position(
    warehouse_df: DataFrame, balances_df: DataFrame, business_day: date
) -> DataFrame:
    """Compute warehouse, store and total units per SKU, and the number of stores that have it in stock."""
    snapshot_df = store_stock(
        normalise_sku_codes(balances_df.filter(F.col("mdk").isNotNull())), business_day
    )
    store_totals_df = snapshot_df.groupBy("mdc").agg(
        F.sum("eop_u").alias("store_units"),
        F.count_if(F.col("store_number").isNotNull() & (F.col("eop_u") > 0)).alias(
            "stores_in_stock"
        ),
    )
    joined_df = (
        warehouse_units(warehouse_df, business_day)
        .join(store_totals_df, "mdc", "full")
        .fillna(0)
    )
    total = F.col("warehouse_units") + F.col("store_units")
    return joined_df.select(
        "mdc",
        "warehouse_units",
        "store_units",
        total.alias("total_units"),
        "stores_in_stock",
    )


def find_unlisted_stock(
    position_df: DataFrame, cards_df: DataFrame, price_base_df: DataFrame
) -> DataFrame:
    """Return in-stock SKUs with no product card, with their price and whether their model has a card."""
    listed_skus_df = cards_df.select(
        normalise_code("vendor_code").alias("mdc")
    ).distinct()
    listed_models_df = listed_skus_df.select(
        model_code("mdc").alias("model"), F.lit(True).alias("listed")
    ).distinct()
    in_stock_df = position_df.filter(
        (F.col("warehouse_units") > 0) | (F.col("store_units") > 0)
    )
    unlisted_df = in_stock_df.join(listed_skus_df, "mdc", "left_anti").join(
        price_base_df, "mdc", "left"
    )
    return skew_safe_join(
        unlisted_df.withColumn("model", model_code("mdc")), listed_models_df, ["model"]
    ).select(
        "mdc",
        "warehouse_units",
        "store_units",
        is_true("listed").alias("model_listed"),
        "price_retail",
    )


def allocate_refills(
    warehouse_df: DataFrame, balances_df: DataFrame, business_day: date
) -> DataFrame:
    """Allocate each SKU's warehouse units to out-of-stock stores, highest demand first.

    A store's demand is its historical peak stock. Each SKU's window partition has at most one row per store.
    """
    daily_units_df = aggregate_daily_units(
        normalise_sku_codes(balances_df.filter(before("end_period", business_day)))
    )
    is_last = F.col("day") == business_day - ONE_DAY
    demand_df = daily_units_df.groupBy(*SKU_STORE_KEYS).agg(
        F.max(F.when(is_last, F.col("units"))).alias("left"),
        F.max(F.when(~is_last, F.col("units"))).alias("wanted"),
    )
    sold_out_df = demand_df.filter((F.col("left") <= 0) & (F.col("wanted") > 0))
    priority_window = Window.partitionBy("mdc").orderBy(
        F.desc("wanted"), "store_number"
    )
    preceding_demand = zero_if_null(
        F.sum("wanted").over(priority_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    supply = F.floor(F.greatest("warehouse_units", F.lit(0)))
    allocated = F.least("wanted", F.greatest(supply - preceding_demand, F.lit(0)))
    joined_df = sold_out_df.join(
        warehouse_units(warehouse_df, business_day), "mdc", "left"
    )
    return joined_df.select(*SKU_STORE_KEYS, "wanted", allocated.alias("allocated"))


def network_stock_position(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Report the stock position per SKU across the warehouse and all stores."""
    sources = read_tables(
        spark,
        data_dir,
        "warehouse_remaining",
        "store_balances",
        since=business_day - ONE_DAY,
    )
    return compute_stock_position(*sources, business_day)


def stocked_without_card(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Report in-stock SKUs that have no marketplace product card."""
    position_df = network_stock_position(spark, data_dir, business_day)
    return find_unlisted_stock(
        position_df, *read_tables(spark, data_dir, "cards", "price_base")
    )


def store_refill_allocation(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Propose replenishment for out-of-stock stores, capped at the available warehouse stock."""
    warehouse_df = read_table(
        spark, data_dir, "warehouse_remaining", since=business_day
    )
    return allocate_refills(
        warehouse_df, read_table(spark, data_dir, "store_balances"), business_day
    )
