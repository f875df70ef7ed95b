"""Elasticity of marketplace orders with respect to list price.

Log orders are regressed on log price within each card (fixed effects), so that cards which are both
expensive and popular do not bias the slope upward.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import safe_divide
from hemline.operators.joins import as_of_join, skew_safe_join
from hemline.plans.cards.listing import get_sku_per_card
from hemline.plans.funnel.traffic import deduplicate_card_days
from hemline.plans.prices.history import price_history_periods
from hemline.sources.tables import read_tables


def join_daily_orders_with_prices(
    journey: DataFrame, cards: DataFrame, periods: DataFrame
) -> DataFrame:
    """Join each card-day with a known order count to its SKU's ``mdc`` and the ``list_price`` in effect that day."""
    daily_orders = deduplicate_card_days(
        journey.filter(F.col("order_count") >= 0)
    ).select("nm_id", "journey_date", "order_count")
    prices = periods.select("mdc", "valid_from", "list_price")
    card_periods = skew_safe_join(
        get_sku_per_card(cards).select("nm_id", "mdc"), prices, ["mdc"], "inner"
    )
    with_prices = as_of_join(
        daily_orders, card_periods, ["nm_id"], "journey_date", "valid_from"
    )
    return with_prices.filter(F.col("list_price").isNotNull())


def fit_elasticities(observations: DataFrame, price_base: DataFrame) -> DataFrame:
    """Fit the least-squares slope per department; null where no card was observed at more than one price."""
    x, y = F.log("list_price"), F.log1p("order_count")
    price_varies = F.min("list_price") < F.max("list_price")
    per_card = observations.groupBy("nm_id", "mdc").agg(
        F.count("*").alias("observations"),
        F.when(price_varies, F.regr_sxy(y, x)).alias("xy"),
        F.when(price_varies, F.regr_sxx(y, x)).alias("xx"),
    )
    return (
        skew_safe_join(per_card, price_base.select("mdc", "department_name"), ["mdc"])
        .groupBy("department_name")
        .agg(
            F.count("*").alias("card_count"),
            F.sum("observations").alias("observation_count"),
            safe_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per department, the percent change in orders associated with a 1% price increase.

    Every positive list price is included, so mistyped prices bias the slopes toward 0.
    """
    journey, cards, price_base = read_tables(
        spark, data_dir, "customer_journey", "cards", "price_base"
    )
    periods = price_history_periods(spark, data_dir)
    return fit_elasticities(
        join_daily_orders_with_prices(journey, cards, periods), price_base
    )
