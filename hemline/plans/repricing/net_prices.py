"""Net customer prices after discounts and sale prices are applied."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code
from hemline.functions.columns import safe_divide
from hemline.functions.numbers import MONEY, finite_or_null, parse_number
from hemline.operators.joins import skew_safe_join
from hemline.operators.ranking import get_latest_per_key
from hemline.settings import MAX_DISCOUNT
from hemline.sources.schemas import SHEET_ORDER
from hemline.sources.tables import read_tables


def _price_after_discount() -> Column:
    """Apply an integer percentage discount. The result is exact for any price in the bigint range."""
    return (
        F.col("price").cast("decimal(19,0)")
        * (100 - F.col("discount").try_cast("decimal(3,0)"))
        / 100
    )


def _filter_valid_discounts(sheet: DataFrame, max_discount: int) -> DataFrame:
    return sheet.filter(
        (F.col("price") > 0) & F.col("discount").between(0, max_discount)
    )


def find_discounts_below_cost(
    discount_sheet: DataFrame, price_base: DataFrame
) -> DataFrame:
    """Return discount rows whose net price is below the SKU's stored cost, with the loss per unit."""
    offers = _filter_valid_discounts(discount_sheet, 100).withColumns(
        {"mdc": normalise_code("mdc"), "net": _price_after_discount()}
    )
    costs = price_base.filter(F.col("unit_cost") > 0).select("mdc", "unit_cost")
    below_cost = skew_safe_join(offers, costs, ["mdc"], "inner").filter(
        F.col("net") < F.col("unit_cost")
    )
    return below_cost.select(
        *SHEET_ORDER,
        "mdc",
        "nm_id",
        F.col("net").cast(MONEY).alias("net_price"),
        "unit_cost",
        (F.col("unit_cost") - F.col("net")).cast(MONEY).alias("loss_per_unit"),
    )


def _get_latest_net_prices(sheet: DataFrame, net_price: Column) -> DataFrame:
    offers = sheet.filter(F.col("mdc").isNotNull()).select(
        *SHEET_ORDER, normalise_code("mdc").alias("mdc"), net_price
    )
    return get_latest_per_key(offers, ["mdc"], SHEET_ORDER).drop(*SHEET_ORDER)


def compare_channel_prices(
    discount_sheet: DataFrame, sale_sheet: DataFrame, price_base: DataFrame
) -> DataFrame:
    """Return each SKU's latest valid net price on each marketplace alongside its shop price."""
    discounts = _get_latest_net_prices(
        _filter_valid_discounts(discount_sheet, MAX_DISCOUNT),
        _price_after_discount().cast("double").alias("discount_net"),
    )
    sale_price = parse_number("sale_price")
    sale_net = (
        F.when(sale_price > 0, sale_price).otherwise(F.col("price")).alias("sale_net")
    )
    sales = _get_latest_net_prices(
        sale_sheet.filter(finite_or_null("price") > 0), sale_net
    )
    net_prices = discounts.join(sales, "mdc", "full").withColumn(
        "net_ratio", safe_divide("discount_net", "sale_net")
    )
    return net_prices.join(price_base.select("mdc", "price_retail"), "mdc", "left")


def discounts_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounts that would sell products at a loss."""
    return find_discounts_below_cost(
        *read_tables(spark, data_dir, "discount_sheet", "price_base")
    )


def marketplace_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's price across all three sales channels to show where one undercuts another."""
    return compare_channel_prices(
        *read_tables(spark, data_dir, "discount_sheet", "sale_sheet", "price_base")
    )
