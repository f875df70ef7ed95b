"""Tests for the table, outbox and audit log sinks under successful, failed, repeated and concurrent writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hemline.operators.merge import update_matched, upsert
from hemline.sinks.audit import AuditLog
from hemline.sinks.outbox import Outbox
from hemline.sinks.tables import (
    StreamBatch,
    DailyTable,
    EmptySnapshotError,
    MergeOnReadTable,
    SnapshotTable,
)
from tests.compare import assert_same_rows
from tests.made_up import DAY

UNITS_SCHEMA = "key string, units bigint"
REQUESTS_SCHEMA = """
    request_ref string, request_no bigint, item_count bigint, first_key bigint, last_key bigint, request_body string"""


@pytest.fixture
def snapshot(spark, table, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    snapshot_table.replace(table(UNITS_SCHEMA, [("old", 1)]))
    return snapshot_table


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    units = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("executor trouble")
    )
    return spark.range(0, 100, numPartitions=4).select(
        F.lit("new").alias("key"), units.alias("units")
    )


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_replace_aligns_to_stored_schema_and_isolates_existing_readers(snapshot, table):
    previous_df = snapshot.read()
    assert snapshot.replace(table("extra int, units int", [(0, 2), (0, 3)])) == 2
    assert_same_rows(snapshot.read(), [(None, 2), (None, 3)])
    assert_same_rows(previous_df, [("old", 1)])


def test_failed_or_empty_load_preserves_previous_snapshot(
    snapshot, table, failing_rows
):
    with pytest.raises(PySparkException, match="executor trouble"):
        snapshot.replace(failing_rows)
    with pytest.raises(EmptySnapshotError):
        snapshot.replace(table(UNITS_SCHEMA, []))
    assert_same_rows(snapshot.read(), [("old", 1)])


def test_unused_folders_are_listed_but_not_deleted(snapshot, table):
    assert snapshot.unused_folders() == []
    snapshot.merge(table(UNITS_SCHEMA, [("new", 2)]), ["key"], upsert)
    (unused_folder,) = snapshot.unused_folders()
    assert Path(unused_folder).is_dir()
    assert not any(unused_folder in file for file in snapshot.read().inputFiles())


def test_concurrent_write_conflict_fails_later_commit(snapshot, table):
    def upsert_with_concurrent_write(target, changes, keys):
        snapshot.replace(table(UNITS_SCHEMA, [("rival", 5)]))
        return upsert(target, changes, keys)

    with pytest.raises(FileExistsError):
        snapshot.merge(
            table(UNITS_SCHEMA, [("new", 2)]), ["key"], upsert_with_concurrent_write
        )
    assert_same_rows(snapshot.read(), [("rival", 5)])


def test_merge_on_read_table_skips_replayed_batches_and_compacts_deltas(
    spark, table, tmp_path
):
    def sum_units_by_key(base_df, delta_df):
        return (
            base_df.unionByName(delta_df)
            .groupBy("key")
            .agg(F.sum("units").alias("units"))
        )

    totals = MergeOnReadTable(spark, str(tmp_path), sum_units_by_key, max_pending=3)
    for batch_id in range(8):
        for submitted_id in (batch_id, batch_id, 0):
            totals.add(
                table(UNITS_SCHEMA, [("a", 1)]), StreamBatch("stream", submitted_id)
            )
        assert_same_rows(totals.read(), [("a", batch_id + 1)])
        assert len({Path(file).parent for file in totals.read().inputFiles()}) <= 3


def test_small_deltas_do_not_rewrite_large_base_table(spark, tmp_path):
    numbers = MergeOnReadTable(spark, str(tmp_path), max_pending=3)
    numbers.add(spark.range(1000))
    base_files = set(numbers.read().inputFiles())
    for number in range(1000, 1007):
        numbers.add(spark.range(number, number + 1))
    assert base_files < set(numbers.read().inputFiles())
    assert_same_rows(numbers.read(), spark.range(1007))


def test_daily_table_overwrites_only_partitions_in_input(
    spark, table, tmp_path, failing_rows
):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    history = DailyTable(spark, str(tmp_path), "day")
    history.replace_days(
        table(
            f"day date, {UNITS_SCHEMA}",
            [(first_day, "a", 1), (second_day, "a", 2), (second_day, "b", 2)],
        )
    )
    history.replace_days(table(f"{UNITS_SCHEMA}, day date", [("c", 3, second_day)]))
    with pytest.raises(PySparkException):
        history.replace_days(failing_rows.withColumn("day", F.lit(first_day)))
    assert history.days() == [first_day, second_day]
    assert_same_rows(history.read(), [(first_day, "a", 1), (second_day, "c", 3)])


def test_merge_writes_only_changed_and_new_partitions(spark, table, tmp_path):
    schema = f"day date, {UNITS_SCHEMA}"
    old_day = date(2024, 1, 1)
    new_day = date(2024, 1, 16)
    source_rows = [(DAY, "a", 1), (old_day, "a", 1), (None, "a", 1)]
    history = DailyTable(
        spark, str(tmp_path), "day", lambda: table(schema, source_rows)
    )
    assert history.merge(table(schema, []), ["key", "day"], update_matched) == 3
    previous_files = set(history.read().inputFiles())
    source_rows.append((new_day, "a", 1))
    assert (
        history.merge(table(schema, [(DAY, "a", 2)]), ["key", "day"], update_matched)
        == 4
    )
    written_partitions = {
        Path(file).parent.name
        for file in set(history.read().inputFiles()) - previous_files
    }
    assert written_partitions == {f"day={DAY}", f"day={new_day}"}
    assert_same_rows(history.read(), [(DAY, "a", 2), *source_rows[1:]])
    assert history.days() == [old_day, DAY, new_day]


@pytest.mark.parametrize("max_pending", [1, 2, 3])
def test_outbox_keeps_latest_run_per_request_ref(spark, table, tmp_path, max_pending):
    def put_and_get_ids(*requests):
        outbox.put(
            table(
                REQUESTS_SCHEMA,
                [
                    (ref, request_no, 1, 0, 0, body)
                    for ref, request_no, body in requests
                ],
            )
        )
        return {row.request_id for row in outbox.read().collect()}

    outbox = Outbox(spark, str(tmp_path), "discount", max_pending)
    initial_requests = [("a", 1, "a1"), ("a", 2, "a2"), ("b", 1, "b1"), (None, 1, "n1")]
    initial_ids = put_and_get_ids(*initial_requests)
    assert put_and_get_ids(*initial_requests) == initial_ids
    assert len(put_and_get_ids(("a", 1, "shorter"), (None, 1, "n2")) & initial_ids) == 1
    expected = [("a", 1, "shorter"), ("b", 1, "b1"), (None, 1, "n2")]
    assert_same_rows(
        outbox.read().select("request_ref", "request_no", "request_body"), expected
    )


def test_audit_log_returns_latest_attempt_and_retains_history(spark, tmp_path):
    audit = AuditLog(spark, str(tmp_path))
    audit.record("load", DAY, "failed", 0, 'line one\n"ошибка"')
    assert not audit.is_done("load", DAY)
    audit.record("load", DAY, "ok", 5, "")
    assert audit.is_done("load", DAY) and not audit.is_done("load", date(2024, 1, 16))
    assert_same_rows(audit.read(), [("load", DAY, "ok", 5, "")])
    assert (
        audit.attempts().filter("entry_no = 1").first().message == 'line one\n"ошибка"'
    )
