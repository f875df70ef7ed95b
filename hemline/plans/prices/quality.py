"""Data quality reports on what the price load silently ignores: unparseable amounts and filtered-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import first_matching_label, is_true
from hemline.functions.days import before
from hemline.functions.numbers import parse_money
from hemline.functions.pricing import extract_zone_brand
from hemline.plans.prices.rules import DEFAULT_RULES, PriceRules
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table, read_tables


def parse_money_texts(price_list: DataFrame, cost_files: DataFrame) -> DataFrame:
    """Return each distinct price and cost string with its parsed amount and row count."""
    prices = price_list.select(
        F.lit("price").alias("origin"), F.col("price").alias("raw_text")
    )
    costs = cost_files.select(
        F.lit("cost").alias("origin"), F.col("cost_rub").alias("raw_text")
    )
    raw_values = prices.unionByName(costs).filter(F.col("raw_text").isNotNull())
    return raw_values.groupBy("origin", "raw_text").agg(
        parse_money("raw_text").alias("amount"), F.count("*").alias("row_count")
    )


def count_row_outcomes(
    price_list: DataFrame, business_day: date, rules: PriceRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows and SKUs per brand and outcome: the first check that a row fails, or 'priced' if it passes all."""
    rejection_rules = {
        "no_date": F.col("prices_on_date").isNull(),
        "past": before("prices_on_date", business_day),
        "other_zone": ~is_true(rules.in_zone()),
        "no_sku": F.col("mdk").isNull(),
        "excluded": ~rules.not_excluded(),
        "bad_zone": extract_zone_brand("price_zone").isNull(),
        "other_brand": ~is_true(rules.own_brand()),
        "zero_filled": parse_money("price").isNull(),
    }
    return price_list.groupBy(
        "brand", first_matching_label(rejection_rules, "priced").alias("outcome")
    ).agg(F.count("*").alias("row_count"), F.count_distinct("mdk").alias("sku_count"))


def money_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which money strings can be parsed and how many rows contain each."""
    return parse_money_texts(*read_tables(spark, data_dir, "price_list", "cost_files"))


def price_row_outcomes(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Summarise the outcomes of all price list rows, to explain why a brand's prices are missing."""
    return count_row_outcomes(read_table(spark, data_dir, "price_list"), business_day)
