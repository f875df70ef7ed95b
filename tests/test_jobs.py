"""Tests for job behaviour beyond transformations: quarantine, validation, auditing, reruns and parameters."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hemline.jobs.cards import queue_card_merges
from hemline.jobs.discounts import (
    queue_changed_prices,
    queue_discount_sheets,
    queue_discount_workbooks,
    queue_latest_discounts,
)
from hemline.jobs.run import Run
from hemline.jobs.sales import queue_sale_workbooks
from hemline.operators.checks import MissingColumnsError
from tests.compare import assert_same_rows
from tests.made_up import (
    MIDNIGHT,
    make_arrow_table,
    make_inbox_row,
    make_price_row,
    workbook,
)

YESTERDAY = MIDNIGHT - timedelta(1)


def get_request_bodies(run, kind):
    requests_df = run.outbox(kind).read().orderBy("request_ref", "request_no")
    return [row.request_body for row in requests_df.collect()]


def test_merge_requests_are_queued_for_split_models_and_removed_once_merged(run_over):
    run = run_over(
        cards=[
            ("52", "9", "A-1"),
            (" 41 ", "7", "A-2"),
            (None, None, "A-3"),
            ("1.0", "3", "A-4"),
        ]
    )
    queue_card_merges(run)
    assert get_request_bodies(run, "merge") == ['{"targetIMT":7,"nmIDs":[41,52,null]}']
    assert_same_rows(
        run.quarantined("cards").read(), [("1.0", "3", "A-4", "unreadable nm_id")]
    )
    queue_card_merges(
        run_over(cards=[("52", "7", "A-1"), ("41", "07", "A-2"), ("60", None, "A-3")])
    )
    assert get_request_bodies(run, "merge") == []


def test_discount_workbook_job_quarantines_invalid_files_and_rows(run_over):
    rows = [
        ["mdc", "nm_id", "price", "discount"],
        ["A", 41, 1450, 15],
        ["B", 42, "нет", 5],
        [],
        ["C", "43"],
        ["D", 44],
    ]
    files = {
        "discount/a.xlsx": workbook({"main": rows}),
        "discount/b.xlsx": workbook({"main": [["nm_id", "price"]]}),
    }
    run = replace(
        run_over(workbooks=[make_inbox_row(*file) for file in files.items()]),
        request_size=2,
    )
    queue_discount_workbooks(run)
    assert get_request_bodies(run, "discount") == [
        '{"data":[{"nmID":41,"price":1450,"discount":15},{"nmID":43,"price":null,"discount":null}]}',
        '{"data":[{"nmID":44,"price":null,"discount":null}]}',
    ]
    assert_same_rows(
        run.quarantined("discount_workbooks")
        .read()
        .select("source_file", "row_no", "reason"),
        [
            ("discount/a.xlsx", 3, "unreadable price"),
            ("discount/b.xlsx", None, "missing_columns: discount, mdc"),
        ],
    )


def test_discount_sheet_job_raises_error_listing_all_missing_columns(run_over):
    run = run_over()
    incomplete_table = make_arrow_table(
        "source_file string, row_no bigint, nm_id bigint, price bigint",
        [("a", 0, 1, 1)],
    )
    pq.write_table(
        incomplete_table, Path(run.data_dir, "discount_sheet.parquet", "part-0.parquet")
    )
    with pytest.raises(MissingColumnsError, match="discount, mdc"):
        queue_discount_sheets(run)


def test_sale_workbook_job_queues_one_request_per_file_using_run_parameters(run_over):
    files = {
        "sale/a.xlsx": workbook(
            {"main": [["nm_id", "price", "sale_price"], ["007"], ["008", 10, 0]]}
        ),
        "sale/b.xlsx": workbook({"main": [["nm_id", "price"]]}),
    }
    run = run_over(workbooks=[make_inbox_row(*file) for file in files.items()])
    counts = queue_sale_workbooks(
        replace(run, partner_id="p", sale_start=date(2025, 1, 1))
    )
    assert counts == {"rows": 2, "requests": 2, "quarantined": 0}
    sale_period = {
        "sale_start_date": "2025-01-01T00:00:00+03:00",
        "sale_end_date": "2025-07-20T00:00:00+03:00",
    }
    items = [
        {"price": None, "parent_sku": "007"},
        {"price": 10, "parent_sku": "008", "sale_price": 0, **sale_period},
    ]
    expected = [{"items": items, "partner_id": "p"}, {"items": [], "partner_id": "p"}]
    assert [json.loads(body) for body in get_request_bodies(run, "sale")] == expected


def test_sale_start_defaults_to_today_in_marketplace_timezone(spark):
    def get_marketplace_date():
        return (datetime.now(timezone.utc) + timedelta(hours=3)).date()

    assert (
        get_marketplace_date()
        <= Run(spark, "data", "output").sale_terms.start_day
        <= get_marketplace_date()
    )


def test_jobs_sharing_an_outbox_do_not_overwrite_each_other(run_over):
    run = run_over(
        discount_sheet=[("a.xlsx", 0, "A", 1, 100, 5), ("b.xlsx", 0, "A", 1, 200, 10)],
        price_list=[make_price_row("A", "300")],
        price_base=[{"mdc": "A", "price_retail": 200, "unit_cost": Decimal(50)}],
        cards=[("1", "1", "A")],
    )
    for job in (queue_discount_sheets, queue_changed_prices, queue_latest_discounts):
        job(run)
    items = [
        tuple(json.loads(body)["data"][0].values())
        for body in get_request_bodies(run, "discount")
    ]
    assert items == [(1, 100, 5), (1, 200, 10), (1, 300, 10), (1, 200, 10)]
