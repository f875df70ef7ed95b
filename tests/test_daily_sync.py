"""Integration tests for the seven daily jobs: selection, failure, interruption and restart."""

import itertools

import pytest
from hemline.jobs.cards import queue_card_merges, read_queued_merges
from hemline.jobs.daily import DAILY_JOBS, SyncError, run_daily_sync
from hemline.jobs.run import TARGET_BATCH_SIZES, Run
from hemline.sinks.journal import Journal
from tests import by_hand
from tests.catalogue import SQL
from tests.compare import assert_same_rows, fetch_rows, to_sorted_rows
from tests.made_up import DAY


def read_all_outputs(run):
    outputs = [
        *map(run.target, TARGET_BATCH_SIZES),
        *map(run.outbox, ("discount", "merge", "sale")),
        run.audit,
    ]
    return [to_sorted_rows(output.read()) for output in outputs]


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir, tmp_path_factory):
    run = Run(spark, awkward_dir, str(tmp_path_factory.mktemp("unbroken")), DAY)
    assert run_daily_sync(run) == list(DAILY_JOBS)
    return run


def test_audit_table_records_row_count_per_job(unbroken, awkward_dir):
    def get_expected_rows(name):
        return (
            fetch_rows(awkward_dir, SQL[name])
            if name in SQL
            else getattr(by_hand, name)(awkward_dir)
        )

    expected = [(name, DAY, "ok", len(get_expected_rows(name))) for name in DAILY_JOBS]
    assert_same_rows(unbroken.audit.read().drop("message"), expected)


@pytest.mark.parametrize("stops_at", ["/tables/", "/outbox/", "/audit/", 9])
def test_resumed_run_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch, unbroken, stops_at
):
    run = Run(spark, awkward_dir, str(tmp_path), DAY)
    original_add = Journal.add
    call_counter = itertools.count()

    def add_or_exit(journal, record, after):
        if (
            next(call_counter) >= stops_at
            if isinstance(stops_at, int)
            else stops_at in journal.path
        ):
            raise SystemExit
        original_add(journal, record, after)

    with monkeypatch.context() as patch, pytest.raises(SyncError):
        patch.setattr(Journal, "add", add_or_exit)
        run_daily_sync(run)
    pending_jobs = [name for name in DAILY_JOBS if not run.audit.is_done(name, DAY)]
    assert run_daily_sync(run) == pending_jobs
    assert read_all_outputs(run) == read_all_outputs(unbroken)


def test_cards_are_scanned_once_including_duplicate_null_and_malformed_rows(
    spark, run_over
):
    valid_cards = [
        ("1", "7", "A-1"),
        ("2", "8", "A-2"),
        ("3", "5", None),
        ("4", "6", None),
        (None, None, None),
    ]
    cards = [*valid_cards, ("x", "9", "A-3")] * 2
    run = run_over(cards=cards)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    cards_df = run.source("cards")
    assert queue_card_merges(run, cards_df.mapInArrow(count_rows, cards_df.schema)) == {
        "rows": 2,
        "quarantined": 2,
    }
    merges_df = read_queued_merges(run).select("model_code", "target_imt", "nm_ids")
    assert_same_rows(merges_df, [("A", 7, [1, 2]), (None, 5, [3, 4, None])])
    assert_same_rows(
        run.quarantined("cards").read(), [("x", "9", "A-3", "unreadable nm_id")] * 2
    )
    assert rows_read.value == len(cards)
