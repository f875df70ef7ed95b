"""Overview report with one row per SKU, built from the published target tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code
from hemline.functions.columns import zero_if_null
from hemline.jobs.daily import run_jobs_concurrently
from hemline.jobs.funnel import correct_funnel_from_table
from hemline.jobs.prices import load_price_base
from hemline.jobs.run import Run
from hemline.jobs.stock import load_store_stock, load_warehouse_stock
from hemline.operators.joins import skew_safe_join
from hemline.plans.cards.listing import get_sku_per_card
from hemline.plans.funnel.traffic import deduplicate_card_days
from hemline.plans.repricing.net_prices import find_discounts_below_cost
from hemline.settings import DEFAULT_DAY

LOAD_JOBS = {
    "price_base_load": load_price_base,
    "warehouse_stock_load": load_warehouse_stock,
    "store_stock_load": load_store_stock,
    "funnel_views_update": correct_funnel_from_table,
}


def _sum_by_sku(df: DataFrame, **metrics: str) -> DataFrame:
    return df.groupBy(normalise_code("mdc").alias("mdc")).agg(
        *(F.sum(col).alias(name) for name, col in metrics.items())
    )


def build_sku_overview(run: Run) -> DataFrame:
    """Return each SKU's last published price, cost, stock, demand and below-cost discounts. Runs no load jobs."""
    price_base = run.target("price_base").read()
    card_days = deduplicate_card_days(run.target("customer_journey").read())
    demand = skew_safe_join(
        card_days, get_sku_per_card(run.source("cards")), ["nm_id"], "inner"
    )
    below_cost_discounts = find_discounts_below_cost(
        run.source("discount_sheet"), price_base
    )
    sku_aggregates = [
        _sum_by_sku(run.target("warehouse_stock").read(), warehouse_units="total"),
        _sum_by_sku(run.target("store_stock").read(), store_units="eop_u"),
        _sum_by_sku(demand, view_count="view_count", order_count="order_count"),
        below_cost_discounts.groupBy("mdc").agg(F.count("*").alias("below_cost_rows")),
    ]
    overview = price_base.select("mdc", "price_retail", "unit_cost")
    for df in sku_aggregates:
        overview = overview.join(df, "mdc", "left").withColumns(
            {name: zero_if_null(name) for name in df.columns[1:]}
        )
    return overview


def published_sku_overview(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY, **settings
) -> DataFrame:
    """Load the day's price, stock and funnel data, then build the SKU overview from the published tables."""
    run = Run.for_query(spark, data_dir, business_day, **settings)
    run_jobs_concurrently(run, LOAD_JOBS)
    return build_sku_overview(run)
