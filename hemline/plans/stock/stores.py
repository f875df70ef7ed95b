"""Store-level reports: stock valuation, assortment size and feed data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.columns import is_true
from hemline.functions.days import (
    ONE_DAY,
    before,
    calendar_day,
    is_previous_day,
    week_start,
)
from hemline.functions.numbers import MONEY_TOTAL_TYPE
from hemline.operators.joins import skew_safe_join
from hemline.operators.subtotals import compute_subtotals
from hemline.plans.stock.snapshots import (
    SKU_STORE_RENAMES,
    get_complete_balances,
    aggregate_daily_units,
    normalise_sku_codes,
)
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
ASSORTMENT_SKETCH_BITS = 15


def compute_stock_value(
    balances_df: DataFrame, price_base_df: DataFrame, business_day: date
) -> DataFrame:
    """Value the previous day's stock at retail price and at cost, counting unpriced and uncosted units separately."""
    eop_df = aggregate_daily_units(
        normalise_sku_codes(
            balances_df.filter(is_previous_day("end_period", business_day))
        )
    )
    units = F.col("units")
    price = F.col("price_retail")
    cost = F.col("unit_cost")
    measures = {
        "units": units,
        "retail_value": F.when(price > 0, units * price),
        "unpriced_units": F.when(~is_true(price > 0), units),
        "cost_value": F.when(cost > 0, units * cost).cast(MONEY_TOTAL_TYPE),
        "uncosted_units": F.when(~is_true(cost > 0), units),
    }
    priced_df = skew_safe_join(eop_df.filter(units > 0), price_base_df, ["mdc"])
    return compute_subtotals(priced_df, ["store_number", "department_name"], measures)


def find_feed_gaps(balances_df: DataFrame, business_day: date) -> DataFrame:
    """Find days with 'missing' or 'doubled' balances, starting from each store's first reported day.

    Duplicate rows are expected, so a day is flagged as doubled only if every row occurs an even number of times.
    """
    filtered_df = balances_df.filter(
        F.col("warehouse_number").isNotNull() & before("end_period", business_day)
    )
    row_counts_df = filtered_df.groupBy(
        "mdk", "warehouse_number", "initial_status", "end_period"
    ).count()
    store_days_df = (
        row_counts_df.withColumnsRenamed(SKU_STORE_RENAMES)
        .groupBy("store_number", calendar_day("end_period").alias("day"))
        .agg(
            F.sum("count").alias("rows"),
            F.bool_and(F.col("count") % 2 == 0).alias("doubled"),
        )
    )
    next_day = F.coalesce(
        F.lead("day").over(Window.partitionBy("store_number").orderBy("day")),
        F.lit(business_day),
    )
    calendar_df = store_days_df.withColumn("next_day", next_day).withColumn(
        "balance_date",
        F.explode(F.sequence(F.unix_date("day"), F.unix_date("next_day") - 1)),
    )
    is_missing = F.col("balance_date") > F.unix_date("day")
    return calendar_df.filter(is_missing | F.col("doubled")).select(
        "store_number",
        F.date_from_unix_date("balance_date").alias("balance_date"),
        F.when(is_missing, "missing").otherwise("doubled").alias("fault"),
        F.when(is_missing, 0).otherwise(F.col("rows")).alias("row_count"),
    )


def estimate_assortment(balances_df: DataFrame) -> DataFrame:
    """Estimate distinct in-stock SKUs per week and store using HyperLogLog sketches.

    The chain-wide row has a null ``store_number`` and is computed from the union of the store sketches.
    """
    in_stock_df = get_complete_balances(balances_df).filter(F.col("units") > 0)
    # Hash the SKU code because HLL sketches ignore empty strings.
    sketch_df = in_stock_df.groupBy(
        week_start("day").alias("week_start"), "store_number"
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("mdc"), ASSORTMENT_SKETCH_BITS).alias("codes"),
    )
    return sketch_df.groupingSets(
        [["week_start", "store_number"], ["week_start"]], "week_start", "store_number"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("sku_estimate"),
    )


def stock_valuation(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Report stock value per store and department, with subtotals."""
    balances_df = read_table(
        spark, data_dir, "store_balances", since=business_day - ONE_DAY
    )
    return compute_stock_value(
        balances_df, read_table(spark, data_dir, "price_base"), business_day
    )


def store_feed_gaps(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Report the days on which a store's snapshot is incorrect due to missing or duplicated balances."""
    return find_feed_gaps(read_table(spark, data_dir, "store_balances"), business_day)


def approx_store_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate weekly count of distinct in-stock SKUs, per store and chain-wide."""
    return estimate_assortment(read_table(spark, data_dir, "store_balances"))
