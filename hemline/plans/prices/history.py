"""Price history. Prices are first reduced to one per SKU and day, so the number of days bounds each window's size."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code
from hemline.functions.columns import safe_divide
from hemline.functions.days import calendar_day
from hemline.functions.numbers import MONEY, parse_money
from hemline.plans.prices.rules import DEFAULT_RULES, PriceRules
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table

# The price quantiles to report, and a sketch size whose rank error is about 0.1%.
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_SKETCH_SIZE = 4096


def get_daily_list_prices(
    price_list: DataFrame, rules: PriceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the lowest positive shop price per SKU and listed day as ``mdc``, ``list_date`` and ``list_price``."""
    prices = price_list.filter(
        F.col("prices_on_date").isNotNull() & rules.is_shop_price()
    ).select(
        normalise_code("mdk").alias("mdc"),
        calendar_day("prices_on_date").alias("list_date"),
        parse_money("price").alias("amount"),
    )
    min_price = F.min(F.when(F.col("amount") > 0, F.col("amount")))
    return (
        prices.groupBy("mdc", "list_date")
        .agg(min_price.alias("list_price"))
        .dropna(subset="list_price")
    )


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Collapse consecutive listed days with the same price into validity periods, each with its ``previous_price``.

    ``valid_to`` is the first day of the next period, or null for the latest period.
    """
    sku_window = Window.partitionBy("mdc").orderBy("list_date")
    unbounded_window = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_days = prices.withColumns(
        {
            "previous_price": F.lag("list_price").over(sku_window),
            "day_no": F.row_number().over(sku_window),
            "day_count": F.count("*").over(unbounded_window),
        }
    )
    period_starts = numbered_days.filter(
        ~F.col("list_price").eqNullSafe(F.col("previous_price"))
    )
    next_day_no = F.coalesce(F.lead("day_no").over(sku_window), F.col("day_count") + 1)
    return period_starts.select(
        "mdc",
        F.col("list_date").alias("valid_from"),
        F.lead("list_date").over(sku_window).alias("valid_to"),
        "list_price",
        (next_day_no - F.col("day_no")).alias("listed_days"),
        "previous_price",
    )


def find_next_price_changes(prices: DataFrame, business_day: date) -> DataFrame:
    """Find the first price change after ``business_day`` for each SKU that has a price on that day."""
    sku_window = Window.partitionBy("mdc").orderBy("valid_from")
    periods = build_price_periods(prices).withColumn(
        "previous_from", F.lag("valid_from").over(sku_window)
    )
    return periods.filter(
        (F.col("previous_from") <= business_day) & (F.col("valid_from") > business_day)
    ).select(
        "mdc",
        F.col("previous_price").alias("current_price"),
        F.col("valid_from").alias("change_date"),
        F.col("list_price").alias("next_price"),
        safe_divide("list_price", "previous_price").alias("price_ratio"),
    )


def estimate_price_quantiles(
    price_list: DataFrame, rules: PriceRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate first-zone price quantiles per day, department and class using mergeable KLL sketches.

    The sketch stores integer kopecks rather than doubles, so each estimate is a price that was listed.
    """
    prices = price_list.filter(
        F.col("prices_on_date").isNotNull() & rules.in_zone()
    ).select(
        calendar_day("prices_on_date").alias("list_date"),
        "department",
        "class_name",
        (parse_money("price") * 100).cast("long").alias("kopecks"),
    )
    sketch = F.kll_sketch_agg_bigint("kopecks", QUANTILE_SKETCH_SIZE)
    quantile_exprs = [
        (
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(quantile)).cast(
                "decimal(20,0)"
            )
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, quantile in PRICE_QUANTILES.items()
    ]
    grouped = prices.filter(F.col("kopecks") > 0).groupBy(
        "list_date", "department", "class_name"
    )
    return grouped.agg(F.count("*").alias("row_count"), *quantile_exprs)


def price_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's price history as non-overlapping validity periods."""
    return build_price_periods(
        get_daily_list_prices(read_table(spark, data_dir, "price_list"))
    ).drop("previous_price")


def upcoming_price_changes(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Return scheduled price changes, so that marketplace updates can be prepared in advance."""
    return find_next_price_changes(
        get_daily_list_prices(read_table(spark, data_dir, "price_list")), business_day
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per department, class and list date."""
    return estimate_price_quantiles(read_table(spark, data_dir, "price_list"))
