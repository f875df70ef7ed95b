"""Tests for model accuracy on held-out data, absence of data leakage and reproducibility."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hemline.functions.sql import normalise_code_sql
from hemline.models.costs import estimate_costs, missing_cost_estimate, row_role
from hemline.models.elasticity import join_daily_orders_with_prices
from hemline.models.markdowns import (
    MarkdownPolicy,
    estimate_card_demand,
    choose_discounts,
    fit_poisson_elasticities,
    markdown_plan,
)
from hemline.models.orders import card_order_forecast, forecast_orders
from hemline.models.segments import segment_stores, build_store_profiles, store_segments
from hemline.models.stockouts import score_stockout_risk, stockout_risk
from hemline.plans.funnel.sql import CARD_DAYS
from hemline.plans.prices.history import get_daily_list_prices, build_price_periods
from hemline.plans.repricing.discounts import (
    build_requests_per_file,
    unpack_discount_requests,
)
from hemline.plans.repricing.faults import find_discount_violations
from hemline.plans.repricing.net_prices import find_discounts_below_cost
from hemline.plans.stock.sql import DAILY_UNITS
from hemline.sources.schemas import SCHEMAS
from hemline.sources.tables import read_table, read_tables
from tests.compare import assert_same_rows, fetch_rows, to_sorted_rows
from tests.made_up import DAY, MIDNIGHT, make_price_row

BALANCES_SCHEMA = SCHEMAS["store_balances"]
EVALUATION_WEEK = [date(2024, 1, 8) + timedelta(offset) for offset in range(7)]


def fetch_actual_orders(data_dir):
    daily_orders = fetch_rows(
        data_dir,
        f"SELECT nm_id, journey_date, order_count FROM ({CARD_DAYS}) WHERE order_count IS NOT NULL",
    )
    return {(nm_id, day): order_count for nm_id, day, order_count in daily_orders}


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_forecast_covers_seven_days_for_every_card_with_history(spark, folders, folder):
    data_dir = folders[folder]
    forecasts = card_order_forecast(spark, data_dir).collect()
    nm_ids = {
        nm_id
        for nm_id, day in fetch_actual_orders(data_dir)
        if day < EVALUATION_WEEK[0]
    }
    assert_same_rows(
        [row[:2] for row in forecasts],
        [(nm_id, day) for nm_id in nm_ids for day in EVALUATION_WEEK],
    )
    assert all(0 <= row.forecast_orders < math.inf for row in forecasts)


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "large"])
def test_forecast_beats_seasonal_naive_baseline(spark, folders, folder):
    data_dir = folders[folder]
    actuals = fetch_actual_orders(data_dir)
    forecasts = [
        row
        for row in card_order_forecast(spark, data_dir).collect()
        if row[:2] in actuals
    ]
    model_error = sum(
        abs(forecast - actuals[nm_id, day]) for nm_id, day, forecast in forecasts
    )
    baseline_error = sum(
        abs(actuals.get((nm_id, day - timedelta(7)), 0) - actuals[nm_id, day])
        for nm_id, day, _ in forecasts
    )
    assert len(forecasts) >= 1000 and model_error <= 0.95 * baseline_error


def test_forecast_is_independent_of_future_data_and_partitioning(spark, sample_dir):
    journey_df = read_table(spark, sample_dir, "customer_journey")
    history_df = journey_df.where(
        F.col("journey_date") < EVALUATION_WEEK[0]
    ).repartition(5)
    assert to_sorted_rows(
        forecast_orders(history_df, EVALUATION_WEEK[0])
    ) == to_sorted_rows(forecast_orders(journey_df, EVALUATION_WEEK[0]))


def fetch_priced_skus(data_dir):
    return fetch_rows(
        data_dir,
        """SELECT mdc, CASE WHEN coalesce(unit_cost, 0) <= 0 THEN 'missing'
                            WHEN split_part(mdc, '-', 1) SIMILAR TO '.*[05]' THEN 'held_out' ELSE 'training' END,
                  price_retail, unit_cost::DOUBLE
           FROM price_base WHERE price_retail > 0""",
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_cost_estimates_cover_all_skus_with_missing_or_held_out_costs(
    spark, folders, folder
):
    data_dir = folders[folder]
    estimates = missing_cost_estimate(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in estimates],
        [sku[:2] for sku in fetch_priced_skus(data_dir) if sku[1] != "training"],
    )
    assert all(0 < row.estimated_cost < math.inf for row in estimates)


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "large"])
def test_cost_estimates_halve_mape_of_global_ratio_baseline(spark, folders, folder):
    data_dir = folders[folder]
    skus = pd.DataFrame(
        fetch_priced_skus(data_dir), columns=["mdc", "role", "price", "cost"]
    )
    training = skus[skus.role == "training"]
    held_out = skus[skus.role == "held_out"]
    estimates = held_out.mdc.map(
        {row.mdc: row[2] for row in missing_cost_estimate(spark, data_dir).collect()}
    )
    baseline = held_out.price * training.cost.sum() / training.price.sum()
    assert len(held_out) >= 100
    assert (estimates / held_out.cost - 1).abs().mean() <= 0.5 * (
        baseline / held_out.cost - 1
    ).abs().mean()


def test_held_out_costs_do_not_leak_into_training(spark, sample_dir):
    skus_df = read_table(spark, sample_dir, "price_base")
    masked_df = skus_df.withColumn(
        "unit_cost", F.when(row_role() == "held_out", 1).otherwise(F.col("unit_cost"))
    )
    assert to_sorted_rows(estimate_costs(masked_df.repartition(5))) == to_sorted_rows(
        estimate_costs(skus_df)
    )


def test_costs_can_be_estimated_without_training_data(table):
    skus_df = table(
        SCHEMAS["price_base"],
        [{"mdc": "A-1", "price_retail": 100, "unit_cost": Decimal(0)}],
    )
    assert 0 < estimate_costs(skus_df).first().estimated_cost < 100


def fetch_stock_outcomes(data_dir):
    rows = fetch_rows(
        data_dir,
        f"""SELECT mdc, store_number, max(units) FILTER (day = DATE '2024-01-07') AS held,
                   bool_or(units <= 0) FILTER (day BETWEEN DATE '2024-01-08' AND DATE '2024-01-14')
            FROM ({DAILY_UNITS}) GROUP BY ALL HAVING held > 0""",
    )
    return {row[:3]: row[3] for row in rows}


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_stockout_risk_covers_all_stock_on_hand(spark, folders, folder):
    data_dir = folders[folder]
    risks = stockout_risk(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in risks], fetch_stock_outcomes(data_dir))
    assert all(0 <= row.risk <= 1 for row in risks)


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "large"])
def test_stockout_risk_meets_auc_and_brier_score_baselines(spark, folders, folder):
    data_dir = folders[folder]
    outcomes = fetch_stock_outcomes(data_dir)
    risks = [
        (row.units, row.risk, outcomes[row[:3]])
        for row in stockout_risk(spark, data_dir).collect()
    ]
    scored = (
        pd.DataFrame(risks, columns=["units", "risk", "ran_out"])
        .dropna()
        .astype({"ran_out": bool})
    )
    assert len(scored) >= 1000
    assert compute_roc_auc(scored.risk, scored.ran_out) >= compute_roc_auc(
        -scored.units, scored.ran_out
    )
    assert ((scored.risk - scored.ran_out) ** 2).mean() < scored.ran_out.var(ddof=0)


def test_stockout_risk_is_independent_of_future_data_and_partitioning(
    spark, sample_dir, configure
):
    balances_df = read_table(spark, sample_dir, "store_balances")
    expected = to_sorted_rows(score_stockout_risk(balances_df, EVALUATION_WEEK[0]))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        to_sorted_rows(
            score_stockout_risk(
                balances_df.where(F.col("end_period") < EVALUATION_WEEK[0]),
                EVALUATION_WEEK[0],
            )
        )
        == expected
    )


def test_stockout_risk_uses_full_history(table):
    def compute_risks(old_units):
        daily_units = [
            old_units[days_ago % 2] if days_ago > 45 else 5 for days_ago in range(1, 90)
        ]
        balances = [
            ("A", "1", units, MIDNIGHT - timedelta(days_ago))
            for days_ago, units in enumerate(daily_units, 1)
        ]
        balances.append(("NEW", "1", 5, MIDNIGHT - timedelta(1)))
        return {
            row.mdc: row.risk
            for row in score_stockout_risk(
                table(BALANCES_SCHEMA, balances), DAY
            ).collect()
        }

    without_stockouts = compute_risks([5, 5])
    with_stockouts = compute_risks([0, 5])
    assert (
        with_stockouts["A"] > without_stockouts["A"]
        and with_stockouts["NEW"] != without_stockouts["NEW"]
    )


def fetch_department_units(data_dir):
    rows = fetch_rows(
        data_dir,
        f"""SELECT warehouse_number, department_name, sum(initial_status)
            FROM store_balances JOIN price_base ON mdc = {normalise_code_sql("mdk")}
            WHERE initial_status > 0 AND warehouse_number IS NOT NULL AND end_period IS NOT NULL
              AND department_name IS NOT NULL
            GROUP BY 1, 2 QUALIFY sum(count(*)) OVER (PARTITION BY warehouse_number) >= 50""",
    )
    return pd.DataFrame(rows).pivot(index=0, columns=1, values=2).fillna(0).sort_index()


def compute_squared_centroid_distances(profiles, segments):
    return ((profiles - profiles.groupby(segments).transform("mean")) ** 2).sum(axis=1)


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "large", "awkward"])
def test_segment_inertia_does_not_exceed_farthest_first_baseline(
    spark, folders, folder
):
    data_dir = folders[folder]
    units = fetch_department_units(data_dir)
    profiles = units.div(units.sum(axis=1), axis=0)
    result = (
        store_segments(spark, data_dir)
        .toPandas()
        .set_index("store_number")
        .sort_index()
    )
    assert result.units.to_dict() == units.sum(axis=1).to_dict() and set(
        result.segment_no
    ) <= {1, 2, 3, 4}
    assert np.allclose(
        result.squared_distance,
        compute_squared_centroid_distances(profiles, result.segment_no),
        rtol=0,
        atol=1e-11,
    )

    seed_distances = [((profiles - profiles.iloc[0]) ** 2).sum(axis=1)]
    for _ in range(3):
        seed_distances.append(
            (
                (profiles - profiles.iloc[np.min(seed_distances, axis=0).argmax()]) ** 2
            ).sum(axis=1)
        )
    assert (
        result.squared_distance.sum()
        <= compute_squared_centroid_distances(
            profiles, np.argmin(seed_distances, axis=0)
        ).sum()
        + 1e-9
    )


def test_fewer_stores_than_segments(spark, sample_dir, empty_dir):
    assert store_segments(spark, empty_dir).isEmpty()
    profiles_df = build_store_profiles(
        *read_tables(spark, sample_dir, "store_balances", "price_base")
    )
    segments_df = segment_stores(profiles_df.orderBy("store_number").limit(2))
    assert_same_rows(
        segments_df.select("segment_no", "squared_distance"), [(1, 0.0), (2, 0.0)]
    )


def test_choose_discounts_selects_optimal_markdown_depth(table):
    stock = {
        "scarce": 10.0,
        "plenty": 200.0,
        "glut": 10_000.0,
        "unmoved": 200.0,
        "unwanted": 50.0,
    }
    skus = [*stock, "gone"]
    orders = dict.fromkeys(skus, (1.0, 20.0)) | {"unwanted": (0.01, 0.0)}
    demand_rows = [(nm_id, sku, *orders[sku], 1.0) for nm_id, sku in enumerate(skus)]
    pricing_rows = [
        (sku, 1000, 400.0, -0.5 if sku == "unmoved" else -2.0) for sku in skus
    ]
    plan_df = choose_discounts(
        table(
            "nm_id bigint, mdc string, daily_orders double, own_orders double, share double",
            demand_rows,
        ),
        table("mdc string, price bigint, cost double, elasticity double", pricing_rows),
        table("mdc string, sku_units double", stock.items()),
        MarkdownPolicy(season_days=50),
    )
    expected = [
        ("scarce", 0, 10.0, "sells_out"),
        ("plenty", 50, 200.0, "sells_out"),
        ("glut", 60, 312.5, "leaves_stock"),
        ("unmoved", 0, 50.0, "leaves_stock"),
        ("unwanted", 60, 3.12, "leaves_stock"),
    ]
    assert_same_rows(
        plan_df.select("mdc", "discount", "expected_units", "outlook"), expected
    )


def test_markdown_plan_keeps_clearance_price_and_discounts_unsold_stock(
    spark, run_over
):
    run = run_over(
        price_list=[make_price_row("A-1", "200"), make_price_row("A-2", "1000")],
        price_base=[
            {"mdc": f"A-{colour}", "price_retail": 1000, "unit_cost": Decimal(300)}
            for colour in (1, 2, 3)
        ],
        cards=[(str(colour), "1", f"A-{colour}") for colour in (1, 2, 3)],
        customer_journey=[
            {"nm_id": "1", "journey_date": DAY - timedelta(40), "order_count": 2}
        ],
        warehouse_remaining=[
            {"mdk": sku, "remaining_at": MIDNIGHT, "total": "5000"}
            for sku in ("A-1", "A-2")
        ],
    )
    plan_df = markdown_plan(spark, run.data_dir)
    assert_same_rows(
        plan_df.select("nm_id", "price", "discount"), [(1, 200, 0), (2, 1000, 70)]
    )


def test_demand_uses_old_orders_and_falls_back_to_product_model_for_unsold_cards(table):
    cards_df = table(
        SCHEMAS["cards"], [("1", "1", "A-1"), ("2", "1", "A-2"), ("3", "3", "B-1")]
    )
    orders = [
        {
            "nm_id": "1",
            "journey_date": DAY - timedelta(days_ago),
            "order_count": int(days_ago > 35),
        }
        for days_ago in range(1, 60)
    ]
    demand_df = estimate_card_demand(
        cards_df,
        table(SCHEMAS["customer_journey"], orders),
        table(SCHEMAS["price_base"], []),
        DAY,
    )
    order_rates = dict(demand_df.select("nm_id", "daily_orders").collect())
    assert order_rates[1] > order_rates[2] > order_rates[3] > 0


def test_elasticity_fit_is_robust_to_mistyped_price(table):
    prices = {
        EVALUATION_WEEK[0]: 1000,
        EVALUATION_WEEK[1]: 900,
        EVALUATION_WEEK[2]: 800,
    }
    price_rows = [
        make_price_row("A", str(price), prices_on_date=pd.Timestamp(day))
        for day, price in prices.items()
    ]
    price_rows.append(
        make_price_row("A", "8,00", prices_on_date=pd.Timestamp(EVALUATION_WEEK[3]))
    )
    actual_prices = {**prices, EVALUATION_WEEK[3]: 800}
    orders = [
        {"nm_id": "1", "journey_date": day, "order_count": 10**11 // price**2}
        for day, price in actual_prices.items()
    ]
    price_base_df = table(SCHEMAS["price_base"], [{"mdc": "A", "price_retail": 1000}])
    periods_df = build_price_periods(
        get_daily_list_prices(table(SCHEMAS["price_list"], price_rows))
    )
    cards_df = table(SCHEMAS["cards"], [("1", "1", "A")])
    observations_df = join_daily_orders_with_prices(
        table(SCHEMAS["customer_journey"], orders), cards_df, periods_df
    )
    assert fit_poisson_elasticities(
        observations_df, price_base_df
    ).first().elasticity == pytest.approx(-2, abs=0.15)


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_markdown_plan_is_a_valid_discount_sheet(spark, folders, folder):
    data_dir = folders[folder]
    cards_df, price_base_df = read_tables(spark, data_dir, "cards", "price_base")
    plan_df = markdown_plan(spark, data_dir)
    assert plan_df.isEmpty() == (folder == "empty")
    assert find_discount_violations(plan_df, cards_df).isEmpty()
    assert find_discounts_below_cost(
        plan_df.where("discount > 0"), price_base_df
    ).isEmpty()
    payload_cols = ["nm_id", "price", "discount"]
    assert_same_rows(
        unpack_discount_requests(build_requests_per_file(plan_df)).select(payload_cols),
        plan_df.select(payload_cols),
    )
