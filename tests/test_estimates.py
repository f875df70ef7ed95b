"""Accuracy tests that compare sketch-based queries against exact counts and ranks."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hemline.functions.sql import normalise_code_sql, parse_money_sql
from hemline.plans.cards.identity import (
    CODE_COLUMNS,
    approx_source_overlap,
    estimate_overlap,
)
from hemline.plans.cards.sql import ALL_CODES
from hemline.plans.prices.history import (
    PRICE_QUANTILES,
    approx_price_quantiles,
    estimate_price_quantiles,
)
from hemline.plans.stock.stores import approx_store_assortment, estimate_assortment
from tests.compare import fetch_rows
from tests.made_up import DAY


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_assortment_estimate_is_within_five_percent(spark, folders, folder):
    data_dir = folders[folder]
    exact_rows = fetch_rows(
        data_dir,
        """SELECT date_trunc('week', end_period)::DATE AS week, warehouse_number, count(*), count(DISTINCT mdk)
           FROM store_balances WHERE COLUMNS(*) IS NOT NULL AND initial_status > 0
           GROUP BY week, ROLLUP (warehouse_number)""",
    )
    estimates = {
        row[:2]: row for row in approx_store_assortment(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for week, store, row_count, sku_count in exact_rows:
        assert estimates[week, store].row_count == row_count
        assert abs(estimates[week, store].sku_estimate - sku_count) <= max(
            0.05 * sku_count, 2
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_quantiles_are_listed_prices_within_one_percent_rank_error(
    spark, folders, folder
):
    data_dir = folders[folder]
    exact_rows = fetch_rows(
        data_dir,
        f"""SELECT prices_on_date::DATE, department, class_name, list_sort(list({parse_money_sql("price")})) FROM price_list
            WHERE prices_on_date IS NOT NULL AND price_zone LIKE '%ПЗ1' AND {parse_money_sql("price")} > 0 GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row for row in approx_price_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for *key, prices in exact_rows:
        estimate = estimates[tuple(key)]
        count = len(prices)
        assert (
            estimate.row_count == count and estimate.p10 <= estimate.p50 <= estimate.p90
        )
        for name, quantile in PRICE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count) + 1
            assert estimate[name] in prices[min_rank - 1 : max_rank]


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_overlap_estimate_is_within_tolerance(spark, folders, folder):
    data_dir = folders[folder]
    rows = fetch_rows(
        data_dir,
        f"SELECT DISTINCT origin, {normalise_code_sql('code')} FROM ({ALL_CODES}) WHERE code IS NOT NULL",
    )
    codes_by_table = {
        name: {code for origin, code in rows if origin == name} for name in CODE_COLUMNS
    }
    pairs = approx_source_overlap(spark, data_dir).collect()
    assert sorted(pair[:2] for pair in pairs) == list(
        combinations(sorted(codes_by_table), 2)
    )
    for pair in pairs:
        left = codes_by_table[pair.left_table]
        right = codes_by_table[pair.right_table]
        assert abs(pair.left_codes - len(left)) <= max(0.03 * len(left), 2)
        assert abs(pair.right_codes - len(right)) <= max(0.03 * len(right), 2)
        assert abs(pair.shared_codes - len(left & right)) <= max(
            0.05 * len(left | right), 3
        )
        assert 0 <= pair.shared_codes <= min(pair.left_codes, pair.right_codes)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    count = 1_000_000
    df = spark.range(1, count + 1).select(
        *(F.col("id").cast("string").alias(name) for name in ("mdk", "price")),
        (F.col("id") + count // 2).cast("string").alias("vendor_code"),
        *(F.lit(DAY).alias(name) for name in ("end_period", "prices_on_date")),
        *(
            F.lit("ПЗ1").alias(name)
            for name in ("warehouse_number", "price_zone", "department", "class_name")
        ),
        F.lit(1).alias("initial_status"),
    )
    assert all(
        abs(row.sku_estimate / count - 1) < 0.05
        for row in estimate_assortment(df).collect()
    )
    estimate = estimate_price_quantiles(df).first()
    assert all(
        abs(float(estimate[name]) / count - quantile) < 0.01
        for name, quantile in PRICE_QUANTILES.items()
    )
    overlap = estimate_overlap({"cards": df, "price_list": df}).first()
    assert (
        abs(overlap.left_codes / count - 1) < 0.03
        and abs(overlap.shared_codes / count - 0.5) < 0.03
    )
