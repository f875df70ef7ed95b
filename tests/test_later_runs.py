"""Tests for rerunning jobs against the same output directory after the input has changed."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from hemline.jobs.archive import archive_sources
from hemline.jobs.cards import queue_card_merges
from hemline.jobs.discounts import (
    queue_changed_prices,
    queue_discount_sheets,
    queue_discount_workbooks,
    queue_latest_discounts,
)
from hemline.jobs.run import Run
from hemline.jobs.sales import queue_sale_sheets, queue_sale_workbooks
from hemline.plans.cards.splits import flag_repeated_merges
from tests.compare import assert_same_rows
from tests.made_up import (
    DAY,
    MIDNIGHT,
    SINGLE_SALE_WORKBOOK,
    make_inbox_row,
    make_price_row,
    workbook,
    write_tables,
)

YESTERDAY = MIDNIGHT - timedelta(1)
HEADER = ["mdc", "nm_id", "price", "discount"]
SINGLE_DISCOUNT_TABLES = {"discount_sheet": [("a.xlsx", 0, "A", 1, 100, 99)]}

# Maps each job to (request kind, input that produces one request, rerun input that withdraws it).
WITHDRAWAL_CASES = {
    queue_discount_workbooks: (
        "discount",
        {
            "workbooks": [
                make_inbox_row(
                    "discount/a.xlsx", workbook({"main": [HEADER, ["A", 1, 100, 99]]})
                )
            ]
        },
        {
            "workbooks": [
                make_inbox_row("discount/a.xlsx", workbook({"main": [HEADER]}))
            ]
        },
    ),
    queue_sale_workbooks: (
        "sale",
        {"workbooks": [make_inbox_row("sale/a.xlsx", SINGLE_SALE_WORKBOOK)]},
        {"workbooks": [make_inbox_row("sale/a.xlsx", b"")]},
    ),
    queue_discount_sheets: ("discount", SINGLE_DISCOUNT_TABLES, {}),
    queue_latest_discounts: ("discount", SINGLE_DISCOUNT_TABLES, {}),
    queue_changed_prices: (
        "discount",
        {"price_list": [make_price_row("A", "300")], "cards": [("1", "1", "A")]},
        {},
    ),
    queue_sale_sheets: (
        "sale",
        {"sale_sheet": [("a.xlsx", 0, "A", "1", 100.0, "90")]},
        {},
    ),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", WITHDRAWAL_CASES)
def test_rerun_removes_requests_for_deleted_source_rows(spark, tmp_path_factory, job):
    kind, *inputs = WITHDRAWAL_CASES[job]
    output_dir = str(tmp_path_factory.mktemp("output"))
    for tables, expected_count in zip(inputs, (1, 0)):
        run = Run(
            spark,
            write_tables(tmp_path_factory.mktemp("data"), **tables),
            output_dir,
            DAY,
        )
        assert job(run)["rows"] == run.outbox(kind).read().count() == expected_count


def balances(*days):
    return [("A", "1", 5, day and datetime(2024, 1, day)) for day in days]


def test_unresolved_merge_is_requeued_only_on_a_new_business_day(run_over):
    run = run_over(cards=[("1", "7", "A-1"), ("2", "8", "A-2")])
    request_ids = []
    for day_offset in (0, 0, 1):
        queue_card_merges(replace(run, business_day=DAY + timedelta(day_offset)))
        requests = (
            flag_repeated_merges(run.outbox("merge").read())
            .orderBy("business_date")
            .collect()
        )
        request_ids.append([row.request_id for row in requests])
    assert request_ids[0] == request_ids[1] == request_ids[2][:1] != request_ids[2][1:]
    assert [row[:5] for row in requests] == [
        (DAY, "A", 7, 2, False),
        (DAY + timedelta(1), "A", 7, 2, True),
    ]


def test_archive_syncs_with_source_and_rewrites_only_changed_partitions(run_over):
    def get_files_by_partition(run):
        return {
            Path(file).parent.name: file
            for file in run.archive("store_balances").read().inputFiles()
        }

    first_run = run_over(
        store_balances=[*balances(1, 2, 3, None), (None, "1", 5, MIDNIGHT)]
    )
    archive_sources(first_run)
    original_files = get_files_by_partition(first_run)
    rows = [*balances(1, 2, 2, None, None), ("1", None, 5, MIDNIGHT)]
    second_run = replace(run_over(store_balances=rows), from_archive=True)
    archive_sources(second_run)
    assert_same_rows(second_run.source("store_balances"), rows)
    assert [
        day
        for day, file in get_files_by_partition(second_run).items()
        if original_files[day] == file
    ] == ["day=2024-01-01"]
    assert len(second_run.source("store_balances", since=DAY).inputFiles()) == 1
