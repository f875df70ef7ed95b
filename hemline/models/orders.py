"""Forecast daily orders per card as its exponentially weighted level times a weekday factor shared by all cards."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import safe_divide, deterministic_sum
from hemline.functions.days import ONE_WEEK, before
from hemline.plans.funnel.traffic import deduplicate_card_days
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table

# A day's weight halves every HALF_LIFE days. The floor keeps the level defined for cards with only old data.
HALF_LIFE = 7
MIN_WEIGHT = 1e-6

# Pseudo-count, in card-days, that shrinks each weekday's mean toward the overall mean.
WEEKDAY_PRIOR = 20


def _weekday_factors(history: DataFrame) -> Column:
    """Return an array of seven positive seasonality factors, Monday first, from the historical weekday totals."""
    weekday_stats = history.groupBy(F.weekday("journey_date")).agg(
        deterministic_sum("orders"), F.count("*")
    )
    totals = {
        weekday: (float(order_count), day_count)
        for weekday, order_count, day_count in weekday_stats.collect()
    }
    order_counts, day_counts = zip(
        *(totals.get(weekday, (0.0, 0)) for weekday in range(7))
    )
    if not any(order_counts):
        return F.lit([1.0] * 7)
    global_mean = sum(order_counts) / sum(day_counts)
    return F.lit(
        [
            (order_count / global_mean + WEEKDAY_PRIOR) / (day_count + WEEKDAY_PRIOR)
            for order_count, day_count in zip(order_counts, day_counts)
        ]
    )


def forecast_orders(journey: DataFrame, first_day: date, horizon: int = 7) -> DataFrame:
    """Forecast each card's orders for ``horizon`` days starting at ``first_day``, using only earlier data."""
    valid_journey = journey.filter(
        before("journey_date", first_day) & F.col("order_count").isNotNull()
    )
    history = deduplicate_card_days(valid_journey).select(
        "nm_id", "journey_date", F.greatest("order_count", F.lit(0)).alias("orders")
    )
    factors = _weekday_factors(history)
    age_days = F.datediff(F.lit(first_day), "journey_date")
    weight = F.greatest(F.pow(0.5, age_days / HALF_LIFE), F.lit(MIN_WEIGHT))
    level = safe_divide(
        deterministic_sum(weight * F.col("orders")),
        deterministic_sum(weight * factors[F.weekday("journey_date")]),
    )
    offsets = F.sequence(F.lit(0), F.lit(horizon - 1))
    forecast_grid = (
        history.groupBy("nm_id")
        .agg(level.alias("level"))
        .withColumn("offset", F.explode(offsets))
    )
    forecast_date = F.date_add(F.lit(first_day), "offset")
    return forecast_grid.select(
        "nm_id",
        forecast_date.alias("forecast_date"),
        (F.col("level") * factors[F.weekday(forecast_date)]).alias("forecast_orders"),
    )


def card_order_forecast(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_DAY - ONE_WEEK
) -> DataFrame:
    """Forecast a week of daily orders per card. Defaults to the last full week, which can be backtested."""
    return forecast_orders(read_table(spark, data_dir, "customer_journey"), first_day)
