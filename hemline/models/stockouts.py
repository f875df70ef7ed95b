"""Logistic regression model for the probability that a store runs out of a SKU within a week.

The model is trained on features as of the day before each earlier week, for which the outcome is known.
Weights are regularised towards a heuristic prior based on weeks of cover, so the same model works for
a history of any length.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.columns import zero_if_null
from hemline.functions.days import ONE_WEEK, before
from hemline.plans.stock.movement import add_daily_depletion
from hemline.plans.stock.snapshots import SKU_STORE_KEYS, aggregate_daily_units
from hemline.scratch import truncate_lineage
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table

HORIZON_DAYS = 7

# Gaussian prior on the weights: a heuristic mean per feature and a shared precision (inverse variance).
PRIOR_WEIGHTS = {
    "constant": 0.0,
    "log_weeks_of_cover": -2.0,
    "log_units": 0.0,
    "log_selling_share": 0.0,
    "out_share": 0.0,
    "share_of_peak": 0.0,
}
PRIOR_PRECISION = 1.0

# Further decimal places only reflect floating-point noise from the summation order.
WEIGHT_DECIMALS = 4


def _build_features(balances: DataFrame, first_day: date) -> DataFrame:
    """Build cumulative features for in-stock SKU-store pairs, weekly up to the day before ``first_day``."""
    daily_df = add_daily_depletion(
        aggregate_daily_units(balances.filter(before("end_period", first_day)))
    )
    window = Window.partitionBy(*SKU_STORE_KEYS).orderBy(F.unix_date("day"))
    history_window = window.rowsBetween(Window.unboundedPreceding, 0)
    horizon_window = window.rangeBetween(1, HORIZON_DAYS)
    units = F.col("units")
    smoothed_count = F.count("fall").over(history_window) + 2
    features_df = daily_df.select(
        *SKU_STORE_KEYS,
        units,
        (F.datediff(F.lit(first_day), "day") - 1).alias("age"),
        (
            (zero_if_null(F.sum("fall").over(history_window)) + 0.5) / smoothed_count
        ).alias("daily_outflow"),
        (
            (F.count_if(F.col("fall") > 0).over(history_window) + 0.5) / smoothed_count
        ).alias("selling_share"),
        F.avg((units <= 0).cast("int")).over(history_window).alias("out_share"),
        F.max(units).over(history_window).alias("peak"),
        F.max(units <= 0).over(horizon_window).cast("double").alias("ran_out"),
    )
    return features_df.filter(
        (units > 0) & (F.col("age") % HORIZON_DAYS == 0)
    ).withColumns(
        {
            "constant": F.lit(1.0),
            "log_weeks_of_cover": F.log(
                units / (F.col("daily_outflow") * HORIZON_DAYS)
            ),
            "log_units": F.log(units),
            "log_selling_share": F.log("selling_share"),
            "share_of_peak": units / F.col("peak"),
        }
    )


def _log_odds(weights: np.ndarray) -> Column:
    return sum(
        float(weight) * F.col(name) for name, weight in zip(PRIOR_WEIGHTS, weights)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _compute_loss_and_derivatives(
    training_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian at ``weights`` in a single pass."""
    log_odds, risk, label = map(F.col, ("log_odds", "risk", "ran_out"))
    features = list(map(F.col, PRIOR_WEIGHTS))
    terms = [
        F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - label * log_odds
    ]
    terms += [(risk - label) * feature for feature in features]
    terms += [risk * (1 - risk) * x_i * x_j for x_i in features for x_j in features]
    scored_df = training_df.withColumn("log_odds", _log_odds(weights)).withColumn(
        "risk", _sigmoid(log_odds)
    )
    sums = np.array(
        [total or 0.0 for total in scored_df.agg(*map(F.sum, terms)).first()]
    )
    return (
        sums[0],
        sums[1 : len(features) + 1],
        sums[len(features) + 1 :].reshape(len(features), -1),
    )


def _fit_weights(training_df: DataFrame) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights with Newton's method, halving any step that increases the loss."""
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior
    step = np.zeros_like(prior)
    best_loss = math.inf
    while True:
        loss, gradient, hessian = _compute_loss_and_derivatives(
            training_df, weights + step
        )
        deviation = weights + step - prior
        loss += PRIOR_PRECISION * (deviation @ deviation) / 2
        if loss <= best_loss:
            weights, best_loss = weights + step, loss
            hessian += PRIOR_PRECISION * np.eye(len(prior))
            step = -np.linalg.solve(hessian, gradient + PRIOR_PRECISION * deviation)
        else:
            step = step / 2
        if not np.abs(step).max() > 10**-WEIGHT_DECIMALS:
            return np.round(weights, WEIGHT_DECIMALS)


def score_stockout_risk(balances: DataFrame, first_day: date) -> DataFrame:
    """Predict the one-week stockout ``risk`` for SKU-store pairs in stock on the day before ``first_day``."""
    features_df = truncate_lineage(_build_features(balances, first_day))
    weights = _fit_weights(features_df.filter(F.col("ran_out").isNotNull()))
    return features_df.filter(F.col("age") == 0).select(
        *SKU_STORE_KEYS, "units", _sigmoid(_log_odds(weights)).alias("risk")
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_DAY - ONE_WEEK
) -> DataFrame:
    """Score stockout risk to prioritise replenishment. Defaults to the last full week, which can be backtested."""
    return score_stockout_risk(read_table(spark, data_dir, "store_balances"), first_day)
