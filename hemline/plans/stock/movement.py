"""Daily store stock movement: stockouts, depletion and idle stock."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code
from hemline.functions.columns import is_true, zero_if_null, safe_divide
from hemline.functions.days import ONE_DAY, before, in_days_before
from hemline.functions.numbers import MONEY_TOTAL_TYPE
from hemline.operators.joins import skew_safe_join
from hemline.operators.ranking import get_top_n_per_key
from hemline.plans.stock.snapshots import SKU_STORE_KEYS, aggregate_daily_units
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table

IDLE_DAYS = 14


def _adjacent_units(offset: int) -> Column:
    """Return a SKU-store pair's units on the next (1) or previous (-1) calendar day, or null if that day is missing."""
    window = Window.partitionBy(*SKU_STORE_KEYS).orderBy("day")
    is_adjacent = F.lead("day", offset).over(window) == F.date_add("day", offset)
    return F.when(is_adjacent, F.lead("units", offset).over(window))


def add_daily_depletion(daily_units: DataFrame) -> DataFrame:
    """Add ``fall``, the day-over-day decrease in units: 0 for an increase, null if unknown."""
    decrease = _adjacent_units(-1) - F.col("units")
    return daily_units.withColumn("fall", decrease).withColumn(
        "fall", F.when(F.col("fall") < 0, 0).otherwise(F.col("fall"))
    )


def find_stockouts(balances: DataFrame) -> DataFrame:
    """Return each period of consecutive out-of-stock days and whether the SKU was restocked the next day."""
    daily_units = aggregate_daily_units(balances).withColumn(
        "back_next_day", is_true(_adjacent_units(1) > 0)
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    island_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy(*SKU_STORE_KEYS).orderBy("day"))
    )
    stockout_days = daily_units.filter(F.col("units") <= 0).withColumn(
        "spell", island_key
    )
    stockouts = stockout_days.groupBy(*SKU_STORE_KEYS, "spell").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("day_count"),
        F.bool_or("back_next_day").alias("refilled"),
    )
    return stockouts.drop("spell")


def estimate_days_of_cover(balances: DataFrame, business_day: date) -> DataFrame:
    """Estimate how many days the stock on hand will last at its historical average daily depletion."""
    daily_units = add_daily_depletion(
        aggregate_daily_units(balances.filter(before("end_period", business_day)))
    )
    sku_store_stats = daily_units.groupBy(*SKU_STORE_KEYS).agg(
        F.max(F.when(F.col("day") == business_day - ONE_DAY, F.col("units"))).alias(
            "units"
        ),
        F.count("fall").alias("step_count"),
        zero_if_null(F.sum("fall")).alias("outflow"),
    )
    days_of_cover = safe_divide(
        F.col("units").cast("double") * F.col("step_count"), "outflow"
    )
    return sku_store_stats.filter(F.col("units") > 0).withColumn(
        "days_of_cover", days_of_cover
    )


def rank_idle_stock(
    balances: DataFrame,
    price_base: DataFrame,
    business_day: date,
    idle_days: int = IDLE_DAYS,
    top_n: int = 5,
) -> DataFrame:
    """Return each store's ``top_n`` SKUs by total cost among those whose units have not changed for ``idle_days``."""
    daily_units = aggregate_daily_units(
        balances.filter(in_days_before("end_period", business_day, idle_days))
    )
    spans_period = (F.min("day") == business_day - timedelta(idle_days)) & (
        F.max("day") == business_day - ONE_DAY
    )
    constant_units = F.when(
        spans_period & (F.min("units") == F.max("units")), F.min("units")
    )
    idle_stock = (
        daily_units.groupBy(*SKU_STORE_KEYS)
        .agg(constant_units.alias("units"))
        .filter(F.col("units") > 0)
    )
    costs = price_base.filter(F.col("unit_cost") > 0).select(
        F.col("mdc").alias("code"), "unit_cost"
    )
    with_costs = skew_safe_join(
        idle_stock.withColumn("code", normalise_code("mdc")), costs, ["code"], "inner"
    ).withColumn(
        "tied_cost", (F.col("units") * F.col("unit_cost")).cast(MONEY_TOTAL_TYPE)
    )
    ranked = get_top_n_per_key(
        with_costs, ["store_number"], [F.desc("tied_cost"), F.asc("mdc")], top_n
    )
    return ranked.select("store_number", "rank_no", "mdc", "units", "tied_cost")


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stockout periods and their durations per store and SKU."""
    return find_stockouts(read_table(spark, data_dir, "store_balances"))


def store_days_of_cover(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Estimate days of cover per store and SKU using only stock balances."""
    return estimate_days_of_cover(
        read_table(spark, data_dir, "store_balances"), business_day
    )


def idle_store_stock(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Report each store's top five SKUs by total cost among those with no stock movement for two weeks."""
    balances = read_table(
        spark, data_dir, "store_balances", since=business_day - timedelta(IDLE_DAYS)
    )
    return rank_idle_stock(
        balances, read_table(spark, data_dir, "price_base"), business_day
    )
