"""Tests for exact query results against independent reference implementations on sample, edge-case and empty data."""

import json

import pytest
from tests import by_hand
from tests.catalogue import QUERIES
from tests.compare import assert_same_rows

QUERIES_WITH_DEDICATED_TESTS = [
    "approx_price_quantiles",
    "approx_source_overlap",
    "approx_store_assortment",
    "card_order_forecast",
    "daily_sync_run",
    "markdown_plan",
    "missing_cost_estimate",
    "sale_reply_summary",
    "stockout_risk",
    "store_segments",
    "unreadable_workbooks",
]


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_reply_summary_matches_python_reference(spark, folders, folder):
    data_dir = folders[folder]
    summaries = QUERIES["sale_reply_summary"](spark, data_dir).collect()
    parsed_rows = [
        (*row[:-1], row.errors_json and json.loads(row.errors_json))
        for row in summaries
    ]
    assert_same_rows(parsed_rows, by_hand.sale_reply_summary(data_dir))
