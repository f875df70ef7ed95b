"""Margins computed from prices and costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import safe_divide
from hemline.functions.days import calendar_day
from hemline.functions.numbers import MONEY
from hemline.operators.joins import as_of_join
from hemline.operators.subtotals import compute_subtotals
from hemline.plans.prices.costs import get_lot_costs
from hemline.plans.prices.history import get_daily_list_prices
from hemline.sources.tables import read_table, read_tables


def compute_margin_history(price_list: DataFrame, cost_files: DataFrame) -> DataFrame:
    """Compute each SKU's daily margin from its list price and the maximum cost in its latest upload as of that day."""
    costs = (
        get_lot_costs(cost_files)
        .groupBy("mdc", calendar_day("date_up").alias("cost_date"))
        .agg(F.max(F.struct("date_up", "unit_cost"))["unit_cost"].alias("unit_cost"))
    )
    with_costs = as_of_join(
        get_daily_list_prices(price_list), costs, ["mdc"], "list_date", "cost_date"
    )
    margin = (F.col("list_price") - F.col("unit_cost")).cast(MONEY)
    return with_costs.select(
        "mdc",
        "list_date",
        "list_price",
        "unit_cost",
        "cost_date",
        margin.alias("margin"),
    )


def compute_category_margins(price_base: DataFrame) -> DataFrame:
    """Compute SKU counts and margin by brand, department and class.

    The margin covers only SKUs with a positive price and cost.
    """
    price = F.col("price_retail").cast("decimal(20,0)")
    cost = F.col("unit_cost")
    has_price_and_cost = (price > 0) & (cost > 0)
    measures = {
        "sku_count": F.lit(1),
        "costed_count": has_price_and_cost.cast("int"),
        "below_cost_count": (has_price_and_cost & (price < cost)).cast("int"),
        "clearance_count": (F.col("price_type") == "Clearance").cast("int"),
        "margins": F.when(has_price_and_cost, price - cost),
        "prices": F.when(has_price_and_cost, price),
    }
    totals = compute_subtotals(
        price_base, ["brand_name", "department_name", "mainclass_name"], measures
    )
    return totals.withColumn("margin_share", safe_divide("margins", "prices")).drop(
        "margins", "prices"
    )


def margin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time margins for each list date; a later upload never changes an earlier day."""
    return compute_margin_history(
        *read_tables(spark, data_dir, "price_list", "cost_files")
    )


def category_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margins, below-cost SKUs and cost coverage of the stored price base by category, with subtotals."""
    return compute_category_margins(read_table(spark, data_dir, "price_base"))
