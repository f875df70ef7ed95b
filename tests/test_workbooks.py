"""Tests for reading XLSX files. All files, including the deliberately corrupted ones, are synthetic."""

import random
import zipfile

import pytest
from hemline.jobs.workbooks import workbook_cells
from hemline.plans.workbooks import unreadable_workbooks, workbook_header_check
from tests import by_hand
from tests.compare import assert_same_rows
from tests.made_up import EDGE_CASE_INBOX_FILES, read_input_rows, write_inbox


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_unreadable_files_are_reported_with_failure_reason(spark, folders, folder):
    data_dir = folders[folder]
    report = unreadable_workbooks(spark, data_dir).collect()
    files = read_input_rows(data_dir, "workbooks")
    expected = [
        (file["source_file"], file["feed"])
        for file in files
        if by_hand.read_cells(file["file_bytes"]) is None
    ]
    assert_same_rows([row[:2] for row in report], expected)
    assert all(row.problem for row in report)


def test_directory_input_matches_table_input(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "почта 100%"
    for file in read_input_rows(awkward_dir, "workbooks"):
        path = data_dir / "workbooks" / file["source_file"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    assert_same_rows(
        workbook_header_check(spark, str(data_dir)),
        by_hand.workbook_header_check(awkward_dir),
    )
    assert_same_rows(
        workbook_cells(spark, str(data_dir)), by_hand.workbook_cells(awkward_dir)
    )


def test_every_file_in_directory_is_read_or_reported(spark, tmp_path):
    data_dir = write_inbox(
        tmp_path, EDGE_CASE_INBOX_FILES | {"readme.txt": b"no workbook"}
    )
    expected_verdicts = dict.fromkeys(EDGE_CASE_INBOX_FILES, "unreadable") | {
        "sale/ok.xlsx": "ok",
        "sale/bare": "ok",
    }
    verdicts_df = workbook_header_check(spark, data_dir).select(
        "source_file", "verdict"
    )
    assert dict(verdicts_df.collect()) == expected_verdicts | {
        "readme.txt": "unknown_feed"
    }
    hidden_files = [
        row.source_file
        for row in unreadable_workbooks(spark, data_dir).collect()
        if "hidden" in row.problem
    ]
    assert sorted(hidden_files) == ["sale/.drafts/a.xlsx", "sale/_new.xlsx"]
