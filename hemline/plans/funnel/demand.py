"""Marketplace demand analysed alongside bundles, stock and prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import zero_if_null, safe_divide
from hemline.functions.numbers import MONEY_TOTAL_TYPE
from hemline.operators.joins import skew_safe_join
from hemline.operators.numbering import add_row_numbers
from hemline.plans.cards.listing import get_sku_per_card, get_valid_cards
from hemline.plans.cards.splits import get_split_model_cards
from hemline.plans.funnel.traffic import (
    deduplicate_card_days,
    aggregate_recent_card_totals,
)
from hemline.plans.prices.history import get_daily_list_prices, build_price_periods
from hemline.plans.stock.position import network_stock_position
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_tables


def prioritise_merges(
    cards: DataFrame, journey: DataFrame, business_day: date
) -> DataFrame:
    """Rank split models in ``send_no`` by last week's revenue, then by views."""
    model_cards = get_split_model_cards(get_valid_cards(cards))
    model_cards = model_cards.select(
        "model_code", "target_imt", F.col("nm_id").cast("string")
    ).distinct()
    model_totals = (
        skew_safe_join(
            model_cards, aggregate_recent_card_totals(journey, business_day), ["nm_id"]
        )
        .groupBy("model_code", "target_imt")
        .agg(
            zero_if_null(F.sum("order_amount"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("order_amount"),
            zero_if_null(F.sum("view_count")).alias("view_count"),
        )
    )
    priority_order = [
        F.desc("order_amount"),
        F.desc("view_count"),
        F.asc_nulls_last("model_code"),
    ]
    return add_row_numbers(model_totals, priority_order, "send_no")


def find_unmet_demand(
    cards: DataFrame, journey: DataFrame, stock_position: DataFrame, business_day: date
) -> DataFrame:
    """Find cards opened last week whose SKU is out of stock in the warehouse, along with its store stock."""
    opened_cards = aggregate_recent_card_totals(journey, business_day).filter(
        F.col("open_count") > 0
    )
    with_stock = skew_safe_join(
        opened_cards.join(get_sku_per_card(cards), "nm_id"), stock_position, ["mdc"]
    ).fillna(0)
    return with_stock.filter(F.col("warehouse_units") <= 0).select(
        "nm_id", "mdc", "open_count", "order_count", "store_units", "stores_in_stock"
    )


def measure_price_cuts(
    price_list: DataFrame, cards: DataFrame, journey: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare orders per card and day in the ``window_days`` starting at each price cut with the same span before."""
    cuts = build_price_periods(get_daily_list_prices(price_list)).filter(
        F.col("list_price") < F.col("previous_price")
    )
    cuts = cuts.select(
        "mdc",
        F.col("valid_from").alias("cut_date"),
        F.col("previous_price").alias("old_price"),
        F.col("list_price").alias("new_price"),
    )
    daily_sku_orders = (
        deduplicate_card_days(journey.filter(F.col("order_count").isNotNull()))
        .join(get_sku_per_card(cards), "nm_id")
        .groupBy("mdc", "journey_date")
        .agg(F.count("*").alias("days"), F.sum("order_count").alias("orders"))
    )
    # Explode the few dates around each cut to turn a range join into an equi-join.
    window_orders = (
        cuts.withColumn(
            "offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))
        )
        .withColumn("journey_date", F.date_add("cut_date", "offset"))
        .join(daily_sku_orders, ["mdc", "journey_date"])
    )
    period_filters = {"before": F.col("offset") < 0, "after": F.col("offset") >= 0}
    agg_exprs = [
        F.sum(F.when(in_period, F.col(measure))).alias(f"{measure}_{period}")
        for measure in ("days", "orders")
        for period, in_period in period_filters.items()
    ]
    period_totals = (
        window_orders.groupBy(*cuts.columns)
        .agg(*agg_exprs)
        .dropna(subset=["days_before", "days_after"])
    )
    uplift = safe_divide(
        safe_divide("orders_after", "days_after"),
        safe_divide("orders_before", "days_before"),
    )
    return period_totals.withColumn("uplift", uplift)


def merge_priority(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the send order for merge requests: best sellers first, since the rate limit is one per second."""
    return prioritise_merges(
        *read_tables(spark, data_dir, "cards", "customer_journey"), business_day
    )


def viewed_without_stock(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Return online demand that only a stock transfer from the stores could meet."""
    cards, journey = read_tables(spark, data_dir, "cards", "customer_journey")
    return find_unmet_demand(
        cards,
        journey,
        network_stock_position(spark, data_dir, business_day),
        business_day,
    )


def price_cut_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's sales uplift in the week after a price cut relative to the week before."""
    return measure_price_cuts(
        *read_tables(spark, data_dir, "price_list", "cards", "customer_journey")
    )
