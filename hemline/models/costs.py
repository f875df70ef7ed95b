"""Impute missing SKU costs from the cost-to-price ratio of similar SKUs.

The log ratio is modelled as a sum of one effect per category. The effects are fitted by backfitting on
one row per combination of categories, so the size of the fit does not grow with the number of SKUs.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.codes import model_code
from hemline.functions.columns import (
    first_matching_label,
    is_true,
    zero_if_null,
    safe_divide,
    deterministic_sum,
)
from hemline.operators.joins import skew_safe_join
from hemline.sources.tables import read_table

CATEGORIES = ("mainclass_name", "price_type", "brand_name", "department_name")
BACKFIT_ITERATIONS = 2

# Pseudo-count of zero-residual SKUs that shrinks each effect toward 0.
EFFECT_PRIOR = 1

# Cost-to-price ratio used when no SKU has a cost.
FALLBACK_RATIO = 0.4

# Product models whose code ends in one of these are held out of the fit to measure its error.
HOLDOUT_SUFFIXES = ("0", "5")


def row_role() -> Column:
    """Label a SKU's cost as 'missing', 'held_out' or 'training'."""
    is_held_out = F.right(model_code("mdc"), F.lit(1)).isin(*HOLDOUT_SUFFIXES)
    return first_matching_label(
        {"missing": ~is_true(F.col("unit_cost") > 0), "held_out": is_held_out},
        "training",
    )


def _fit_log_ratios(skus: DataFrame) -> DataFrame:
    """Return the ``fitted`` log ratio for every combination of categories, including those without training rows."""
    log_ratio = F.when(
        F.col("row_role") == "training", F.log(safe_divide("unit_cost", "price_retail"))
    )
    groups = skus.groupBy(*CATEGORIES).agg(
        F.count(log_ratio).alias("n"),
        zero_if_null(deterministic_sum(log_ratio)).alias("total"),
    )
    global_mean = groups.select(safe_divide(F.sum("total"), F.sum("n"))).scalar()
    groups = groups.withColumn(
        "fitted", F.coalesce(global_mean, F.lit(math.log(FALLBACK_RATIO)))
    )
    residual = F.col("total") - F.col("n") * F.col("fitted")
    for category in CATEGORIES * BACKFIT_ITERATIONS:
        category_window = Window.partitionBy(category)
        effect = safe_divide(
            deterministic_sum(residual).over(category_window),
            F.sum("n").over(category_window) + EFFECT_PRIOR,
        )
        groups = groups.withColumn("fitted", F.col("fitted") + effect)
    return groups.select(*CATEGORIES, "fitted")


def estimate_costs(price_base: DataFrame) -> DataFrame:
    """Return an ``estimated_cost`` for each priced SKU whose cost is missing or held out."""
    skus = price_base.filter(F.col("price_retail") > 0).withColumn(
        "row_role", row_role()
    )
    target_skus = skus.filter(F.col("row_role") != "training")
    fitted = skew_safe_join(
        target_skus, _fit_log_ratios(skus), CATEGORIES, "inner", nulls_match=True
    )
    return fitted.select(
        "mdc",
        "row_role",
        (F.col("price_retail") * F.exp("fitted")).alias("estimated_cost"),
    )


def missing_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute costs recorded as 0 in the price base, so that margins can be calculated for every SKU."""
    return estimate_costs(read_table(spark, data_dir, "price_base"))
