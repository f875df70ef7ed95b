"""Markdown optimisation: choose a discount for every card with stock to sell it through at the best margin.

Each card has to clear its share of the warehouse stock and of the stores' projected unsold stock. Its order rate
and price elasticity give the projected sales at each discount by the end of the season. Cards with few orders
are smoothed toward the rate of their product model and department. Stock left at the end is written down.
Among the discounts that keep the price at or above cost, the plan picks the highest margin after that
write-down, breaking ties by the smallest discount. Cards without stock are excluded and keep their discount.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.codes import model_code
from hemline.functions.columns import zero_if_null, safe_divide, deterministic_sum
from hemline.functions.days import ONE_DAY, before
from hemline.functions.numbers import MONEY, parse_id, truncate_price
from hemline.models.costs import FALLBACK_RATIO, estimate_costs
from hemline.models.elasticity import join_daily_orders_with_prices
from hemline.operators.joins import skew_safe_join
from hemline.operators.numbering import add_row_numbers
from hemline.plans.cards.listing import get_card_sku_pairs
from hemline.plans.funnel.traffic import deduplicate_card_days
from hemline.plans.prices.history import get_daily_list_prices, build_price_periods
from hemline.plans.stock.movement import add_daily_depletion
from hemline.plans.stock.position import warehouse_units
from hemline.plans.stock.snapshots import (
    SKU_STORE_KEYS,
    aggregate_daily_units,
    normalise_sku_codes,
)
from hemline.scratch import truncate_lineage
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table, read_tables

# Half-life of the exponential decay applied to the full history of orders and store sales.
HALF_LIFE_DAYS = 14

# Pseudo-count, in card-days, that shrinks a card, model or department rate toward that of its parent group.
PRIOR_CARD_DAYS = 7

# A log price this far from its card's median gets half weight in the fit; a mistyped price gets almost none.
TYPICAL_PRICE_SPREAD = 0.7

# Mean and precision (inverse variance) of the elasticity prior.
PRIOR_ELASTICITY = -1.5
PRIOR_WEIGHT = 16

# Elasticities are fitted on cards with sales. A card without sales is treated as overpriced and is
# assumed to be more price-sensitive.
UNSOLD_ELASTICITY = -2.0


@dataclass(frozen=True)
class MarkdownPolicy:
    """Candidate discounts, days left in the season, and the salvage value of unsold stock as a share of cost."""

    discounts: tuple[int, ...] = tuple(range(5, 75, 5))
    season_days: int = 56
    salvage_share: float = 0.3


DEFAULT_POLICY = MarkdownPolicy()


def _recency_weight(date_col: str, business_day: date) -> Column:
    return F.pow(0.5, F.datediff(F.lit(business_day), date_col) / HALF_LIFE_DAYS)


def fit_poisson_elasticities(
    observations: DataFrame, price_base: DataFrame
) -> DataFrame:
    """Estimate each department's ``elasticity`` with one Newton step of a within-card Poisson regression.

    Regressing log(1 + orders) would understate the elasticity of low-volume cards. Days are down-weighted
    by their price's distance from the card's median, so that data entry errors cannot dominate the fit.
    """
    log_price = F.log("list_price")
    x = F.col("x")
    orders = F.col("order_count")
    centred = observations.withColumn(
        "x", log_price - F.median(log_price).over(Window.partitionBy("nm_id"))
    )

    def weighted_sum(value: Column | int) -> Column:
        return F.sum(value / (1 + F.pow(x / TYPICAL_PRICE_SPREAD, 6)))

    per_card = centred.groupBy("nm_id", "mdc").agg(
        (
            weighted_sum(x * orders)
            - weighted_sum(x) * weighted_sum(orders) / weighted_sum(1)
        ).alias("score"),
        (
            (weighted_sum(x * x) - weighted_sum(x) ** 2 / weighted_sum(1))
            * weighted_sum(orders)
            / weighted_sum(1)
        ).alias("weight"),
    )
    posterior_elasticity = (F.sum("score") + PRIOR_ELASTICITY * PRIOR_WEIGHT) / (
        F.sum("weight") + PRIOR_WEIGHT
    )
    by_department = skew_safe_join(
        per_card, price_base.select("mdc", "department_name"), ["mdc"]
    ).groupBy("department_name")
    return by_department.agg(F.round(posterior_elasticity, 3).alias("elasticity"))


def build_sku_pricing_inputs(
    periods: DataFrame, price_base: DataFrame, elasticities: DataFrame
) -> DataFrame:
    """Return each priced SKU's current ``price``, ``cost`` (estimated if missing) and ``elasticity``."""
    current_prices = periods.filter(F.col("valid_to").isNull())
    skus = current_prices.join(price_base, "mdc", "full").join(
        estimate_costs(price_base), "mdc", "left"
    )
    price = F.coalesce(F.nullifzero(truncate_price("list_price")), "price_retail")
    cost = F.coalesce(
        F.when(F.col("unit_cost") > 0, F.col("unit_cost")),
        "estimated_cost",
        price * FALLBACK_RATIO,
    )
    elasticity = F.coalesce("elasticity", F.lit(PRIOR_ELASTICITY))
    pricing_inputs = skew_safe_join(skus, elasticities, ["department_name"]).select(
        "mdc", price.alias("price"), cost.alias("cost"), elasticity.alias("elasticity")
    )
    return pricing_inputs.filter(F.col("price") > 0)


def estimate_clearance_stock(
    warehouse_remaining: DataFrame,
    balances: DataFrame,
    business_day: date,
    season_days: int,
) -> DataFrame:
    """Return warehouse units plus projected end-of-season store units for each SKU."""
    daily_stock = add_daily_depletion(
        aggregate_daily_units(
            normalise_sku_codes(balances.filter(before("end_period", business_day)))
        )
    )
    weight = F.when(F.col("fall").isNotNull(), _recency_weight("day", business_day))
    on_hand = F.max(F.when(F.col("day") == business_day - ONE_DAY, F.col("units")))
    unsold_units = (
        on_hand
        - zero_if_null(
            safe_divide(
                deterministic_sum(weight * F.col("fall")), deterministic_sum(weight)
            )
        )
        * season_days
    )
    store_stock = (
        daily_stock.groupBy(*SKU_STORE_KEYS)
        .agg(unsold_units.alias("units"))
        .drop("store_number")
    )
    all_stock = store_stock.union(warehouse_units(warehouse_remaining, business_day))
    return (
        all_stock.filter(F.col("units") > 0)
        .groupBy("mdc")
        .agg(F.sum(F.rint("units")).alias("sku_units"))
    )


def _aggregate_card_history(
    cards: DataFrame, journey: DataFrame, price_base: DataFrame, business_day: date
) -> DataFrame:
    """Return each card's SKU, model and department, with recency-weighted ``own_orders`` and ``days``.

    A card missing from the funnel data is treated as having zero orders on every day that the data covers.
    """
    valid_journey = journey.filter(
        before("journey_date", business_day) & (F.col("order_count") >= 0)
    )
    weight = _recency_weight("journey_date", business_day)
    total_weighted_days = (
        valid_journey.select("journey_date")
        .distinct()
        .agg(zero_if_null(deterministic_sum(weight)))
        .first()[0]
    )
    card_history = deduplicate_card_days(
        valid_journey.withColumn("nm_id", parse_id("nm_id"))
    ).groupBy("nm_id")
    card_history = card_history.agg(
        deterministic_sum(weight * F.col("order_count")).alias("own_orders"),
        deterministic_sum(weight).alias("days"),
    )
    listings = (
        get_card_sku_pairs(cards)
        .dropna()
        .groupBy("nm_id")
        .agg(F.min("mdc").alias("mdc"))
    )
    listings = skew_safe_join(
        listings.join(card_history, "nm_id", "left"),
        price_base.select("mdc", "department_name"),
        ["mdc"],
    )
    filled_columns = {
        "own_orders": zero_if_null("own_orders"),
        "days": F.coalesce("days", F.lit(total_weighted_days)),
    }
    return listings.withColumns({**filled_columns, "model": model_code("mdc")})


def estimate_card_demand(
    cards: DataFrame, journey: DataFrame, price_base: DataFrame, business_day: date
) -> DataFrame:
    """Return each card's ``mdc``, expected ``daily_orders``, weighted ``own_orders`` and ``share`` of its SKU's orders."""
    listings = truncate_lineage(
        _aggregate_card_history(cards, journey, price_base, business_day)
    )
    sum_exprs = F.sum("own_orders").alias("own_orders"), F.sum("days").alias("days")
    global_rate = (
        listings.agg(*sum_exprs)
        .select(zero_if_null(safe_divide("own_orders", "days")))
        .first()[0]
    )
    smoothed_rate = (F.col("own_orders") + PRIOR_CARD_DAYS * F.col("rate")) / (
        F.col("days") + PRIOR_CARD_DAYS
    )
    department_rates = (
        listings.groupBy("department_name")
        .agg(*sum_exprs)
        .withColumn("rate", F.lit(global_rate))
    )
    department_rates = department_rates.select(
        "department_name", smoothed_rate.alias("rate")
    )
    model_rates = listings.groupBy("department_name", "model").agg(*sum_exprs)
    model_rates = skew_safe_join(
        model_rates, department_rates, ["department_name"], nulls_match=True
    )
    model_rates = model_rates.select(
        "department_name", "model", smoothed_rate.alias("rate")
    )
    demand = skew_safe_join(
        listings, model_rates, ["department_name", "model"], nulls_match=True
    ).select(
        "nm_id",
        "mdc",
        smoothed_rate.alias("daily_orders"),
        F.col("own_orders").cast("double"),
    )
    sku_totals = demand.groupBy("mdc").agg(
        deterministic_sum("daily_orders").alias("sku_orders"),
        F.count("*").alias("sku_cards"),
    )
    share = F.coalesce(
        safe_divide("daily_orders", "sku_orders"), 1 / F.col("sku_cards")
    )
    return skew_safe_join(demand, sku_totals, ["mdc"], "inner").select(
        *demand.columns, share.alias("share")
    )


def _project_discount_outcome(discount: Column, policy: MarkdownPolicy) -> Column:
    """Return a discount's projected outcome as a struct whose field order makes better choices sort higher."""
    stock, cost = F.col("stock_units"), F.col("cost")
    price_ratio = (100 - discount) / 100
    units_sold = F.least(
        stock,
        F.col("daily_orders") * F.pow(price_ratio, "elasticity") * policy.season_days,
    )
    margin = units_sold * (F.col("price") * price_ratio - cost) - (
        stock - units_sold
    ) * cost * (1 - policy.salvage_share)
    return F.struct(
        ((discount == 0) | (F.col("price") * price_ratio >= cost)).alias("allowed"),
        F.round(margin, 2).alias("margin"),
        (100 - discount).alias("percent_kept"),
        F.round(units_sold, 2).alias("sold"),
    )


def choose_discounts(
    demand: DataFrame,
    pricing_inputs: DataFrame,
    stock: DataFrame,
    policy: MarkdownPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Choose the best discount for each priced card with stock, with expected units, margin and stock ``outlook``."""
    cards = skew_safe_join(demand, pricing_inputs.join(stock, "mdc"), ["mdc"], "inner")
    elasticity = (F.col("own_orders") * F.col("elasticity") + UNSOLD_ELASTICITY) / (
        F.col("own_orders") + 1
    )
    stock_units = F.round(F.col("sku_units") * F.col("share"), 2)
    cards = cards.withColumns({"stock_units": stock_units, "elasticity": elasticity})
    discounts = F.lit([0, *policy.discounts])
    best = F.col("best")
    return cards.withColumn(
        "best",
        F.array_max(
            F.transform(
                discounts, lambda discount: _project_discount_outcome(discount, policy)
            )
        ),
    ).select(
        "mdc",
        "nm_id",
        "price",
        (100 - best["percent_kept"]).cast("long").alias("discount"),
        F.col("cost").try_cast(MONEY).alias("assumed_cost"),
        "stock_units",
        best["sold"].alias("expected_units"),
        best["margin"].alias("expected_margin"),
        F.when(best["sold"] >= F.col("stock_units"), "sells_out")
        .otherwise("leaves_stock")
        .alias("outlook"),
    )


def to_discount_sheet(plan: DataFrame, source_file: str) -> DataFrame:
    """Add ``source_file`` and row numbers in card order, so the plan can be validated and queued like any sheet."""
    numbered = add_row_numbers(plan, [F.col("nm_id")], "row_no").withColumn(
        "row_no", F.col("row_no") - 1
    )
    return numbered.select(
        F.lit(source_file).alias("source_file"), "row_no", *plan.columns
    )


def markdown_plan(
    spark: SparkSession,
    data_dir: str,
    business_day: date = DEFAULT_DAY,
    policy: MarkdownPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a discount sheet that sells down each card's stock without discounting below cost."""
    price_list, price_base, cards = read_tables(
        spark, data_dir, "price_list", "price_base", "cards"
    )
    journey = read_table(spark, data_dir, "customer_journey").filter(
        before("journey_date", business_day)
    )
    warehouse_remaining = read_table(
        spark, data_dir, "warehouse_remaining", since=business_day
    )
    balances = read_table(spark, data_dir, "store_balances")
    periods = truncate_lineage(
        build_price_periods(
            get_daily_list_prices(price_list).filter(F.col("list_date") <= business_day)
        )
    )
    elasticities = fit_poisson_elasticities(
        join_daily_orders_with_prices(journey, cards, periods), price_base
    )
    plan = choose_discounts(
        estimate_card_demand(cards, journey, price_base, business_day),
        build_sku_pricing_inputs(periods, price_base, elasticities),
        estimate_clearance_stock(
            warehouse_remaining, balances, business_day, policy.season_days
        ),
        policy,
    )
    return to_discount_sheet(plan, f"discount/{business_day}/markdown_plan")
