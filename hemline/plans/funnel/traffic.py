"""Funnel metrics by card, model and week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.columns import first_matching_label, zero_if_null, safe_divide
from hemline.functions.days import in_days_before, week_start
from hemline.functions.numbers import MONEY_TOTAL_TYPE
from hemline.operators.numbering import add_running_totals
from hemline.plans.cards.listing import get_sku_per_card
from hemline.plans.funnel.corrections import (
    CARD_DAY_KEYS,
    apply_view_corrections,
    validate_export_rows,
)
from hemline.sources.tables import read_table, read_tables

MEASURES = ("view_count", "open_count", "cart_count", "order_count", "order_amount")

# Cumulative revenue thresholds, in percent. A card gets the first class whose threshold exceeds
# the combined share of all higher-ranked cards.
REVENUE_CLASSES = {"A": 80, "B": 95}


def deduplicate_card_days(journey: DataFrame) -> DataFrame:
    """Deduplicate the funnel to one row per card and day, taking the maximum of each measure."""
    return journey.groupBy(*CARD_DAY_KEYS).agg(
        *(F.max(name).alias(name) for name in MEASURES)
    )


def build_corrected_card_days(journey: DataFrame, export: DataFrame) -> DataFrame:
    """Deduplicate the funnel, then correct its views. This order is safe because duplicates get the same correction."""
    return apply_view_corrections(
        deduplicate_card_days(journey), validate_export_rows(export).accepted
    )


def aggregate_recent_card_totals(
    journey: DataFrame, business_day: date, lookback_days: int = 7
) -> DataFrame:
    """Sum each card's measures over the ``lookback_days`` before ``business_day``."""
    recent = deduplicate_card_days(
        journey.filter(in_days_before("journey_date", business_day, lookback_days))
    )
    return recent.groupBy("nm_id").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in MEASURES)
    )


def aggregate_by_model_week(card_days: DataFrame, cards: DataFrame) -> DataFrame:
    """Sum daily card measures per model and week. Cards without a known SKU are grouped under a null model code."""
    agg_exprs = [zero_if_null(F.sum(name)).alias(name) for name in MEASURES]
    card_weeks = card_days.groupBy(
        "nm_id", week_start("journey_date").alias("week_start")
    ).agg(*agg_exprs)
    grouped = card_weeks.join(get_sku_per_card(cards), "nm_id", "left").groupBy(
        "model_code", "week_start"
    )
    return grouped.agg(F.count("*").alias("card_count"), *agg_exprs).withColumns(
        {
            "order_amount": F.col("order_amount").cast(MONEY_TOTAL_TYPE),
            "order_rate": safe_divide("order_count", "view_count"),
        }
    )


def find_view_spikes(
    card_days: DataFrame,
    lookback_days: int = 14,
    min_history_days: int = 7,
    factor: int = 5,
) -> DataFrame:
    """Find days on which a card's views exceed ``factor`` times its median over the preceding ``lookback_days``."""
    lookback_window = (
        Window.partitionBy("nm_id")
        .orderBy(F.unix_date("journey_date"))
        .rangeBetween(-lookback_days, -1)
    )
    viewed_days = card_days.filter(F.col("view_count") > 0)
    with_history = viewed_days.withColumn(
        "history", F.sort_array(F.collect_list("view_count").over(lookback_window))
    )
    size = F.size("history")
    middle_values = [
        F.get("history", F.shiftright(index, 1)).cast("double")
        for index in (size - 1, size)
    ]
    with_median = with_history.select(
        *CARD_DAY_KEYS,
        "view_count",
        (sum(middle_values) / 2).alias("usual_views"),
        size.cast("long").alias("history_days")
    )
    return with_median.filter(
        (F.col("history_days") >= min_history_days)
        & (F.col("view_count") > factor * F.col("usual_views"))
    )


def classify_by_revenue(journey: DataFrame) -> DataFrame:
    """Rank cards with positive revenue and add their cumulative revenue share and ABC class."""
    revenues = (
        deduplicate_card_days(journey)
        .groupBy("nm_id")
        .agg(F.sum("order_amount").cast(MONEY_TOTAL_TYPE).alias("revenue"))
    )
    positive_revenues = revenues.filter(F.col("revenue") > 0)
    ranked = add_running_totals(
        positive_revenues, [F.desc("revenue"), F.asc("nm_id")], "rank_no", "revenue"
    )
    preceding_revenue = F.col("running_total") - F.col("revenue")
    class_rules = {
        name: preceding_revenue * 100 < F.col("grand_total") * threshold
        for name, threshold in REVENUE_CLASSES.items()
    }
    return ranked.select(
        "nm_id",
        "revenue",
        "rank_no",
        safe_divide("running_total", "grand_total").alias("running_share"),
        first_matching_label(class_rules, "C").alias("revenue_class"),
    )


def model_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's weekly conversion from corrected views to orders."""
    journey, export, cards = read_tables(
        spark, data_dir, "customer_journey", "funnel_export", "cards"
    )
    return aggregate_by_model_week(build_corrected_card_days(journey, export), cards)


def funnel_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes in each card's corrected views, which usually indicate bot traffic."""
    return find_view_spikes(
        build_corrected_card_days(
            *read_tables(spark, data_dir, "customer_journey", "funnel_export")
        )
    )


def card_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis to identify the cards that generate most of the revenue."""
    return classify_by_revenue(read_table(spark, data_dir, "customer_journey"))
