"""Naive Python reference implementations of queries that SQL cannot express. They share no code with the library."""

import json
import math
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, timedelta
from io import BytesIO
from xml.dom import minidom

from tests.made_up import read_input_rows

NEEDS = {
    "funnel": ("Товары", 2, {"Артикул WB", "Дата", "Показы"}),
    "discount": ("main", 1, {"mdc", "nm_id", "price", "discount"}),
    "sale": ("main", 1, {"nm_id", "price"}),
}
SALE_WINDOW = ("2024-01-15T00:00:00+03:00", "2024-08-02T00:00:00+03:00")


def _extract_text(node: minidom.Element, tag: str) -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def read_cells(content: bytes) -> dict[str, dict] | None:
    """Return sheet name -> (row, column) -> (is_number, text), or None if the file is not a zip archive."""
    if not zipfile.is_zipfile(BytesIO(content)):
        return None
    archive = zipfile.ZipFile(BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _extract_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    sheets = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in read_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            cell_type = cell.getAttribute("t")
            text = (
                shared_strings[int(_extract_text(cell, "v"))]
                if cell_type == "s"
                else _extract_text(cell, "t") + _extract_text(cell, "v")
            )
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            if text:
                cells[int(row), column] = (cell_type in ("", "n"), text)
    return sheets


def workbook_cells(data_dir: str) -> list[tuple]:
    return [
        (file["source_file"], sheet, *address, *cell)
        for file in read_input_rows(data_dir, "workbooks")
        for sheet, cells in (read_cells(file["file_bytes"]) or {}).items()
        for address, cell in cells.items()
    ]


@dataclass
class ValidatedWorkbook:
    """A workbook and its validation result. Each row maps column headers to cells."""

    name: str
    feed: str
    verdict: str
    missing: list[str] | None = None
    rows: list[dict] = field(default_factory=list)


def _validate_workbook(name: str, feed: str, content: bytes) -> ValidatedWorkbook:
    if feed not in NEEDS:
        return ValidatedWorkbook(name, feed, "unknown_feed")
    sheet, header_row, required = NEEDS[feed]
    sheets = read_cells(content)
    if sheets is None or sheet not in sheets:
        return ValidatedWorkbook(
            name, feed, "unreadable" if sheets is None else "no_sheet"
        )
    cells = sheets[sheet]
    columns = {
        text: column
        for (row, column), (_, text) in sorted(cells.items(), reverse=True)
        if row == header_row
    }
    row_numbers = sorted({row for row, _ in cells if row > header_row})
    rows = [
        {
            header: cells[row, col]
            for header, col in columns.items()
            if (row, col) in cells
        }
        for row in row_numbers
    ]
    missing = sorted(required - set(columns))
    return ValidatedWorkbook(
        name, feed, "missing_columns" if missing else "ok", missing, rows
    )


def load_workbooks(data_dir: str) -> list[ValidatedWorkbook]:
    files = read_input_rows(data_dir, "workbooks")
    return [
        _validate_workbook(file["source_file"], file["feed"], file["file_bytes"])
        for file in files
    ]


def workbook_header_check(data_dir: str) -> list[tuple]:
    return [
        (
            book.name,
            book.feed,
            book.verdict,
            book.missing,
            None if book.missing is None else len(book.rows),
        )
        for book in load_workbooks(data_dir)
    ]


def _parse_int(cell: tuple | None) -> int | None:
    if cell and not (
        re.fullmatch("[+-]?[0-9]+", cell[1]) and -(2**63) <= int(cell[1]) < 2**63
    ):
        raise ValueError(cell)
    return cell and int(cell[1])


def _parse_float(cell: tuple | None) -> float | None:
    if cell and not (
        set(cell[1]) <= set("0123456789+-.eE ") and math.isfinite(float(cell[1]))
    ):
        raise ValueError(cell)
    return cell and float(cell[1])


def _parse_date(cell: tuple) -> date:
    is_number, text = cell
    if is_number and re.fullmatch("[0-9]{1,5}", text):
        return date(1899, 12, 30) + timedelta(int(text))
    if date.fromisoformat(text).isoformat() != text:
        raise ValueError(text)
    return date.fromisoformat(text)


READERS = {
    "funnel": lambda row: (
        row["Артикул WB"][1],
        _parse_date(row["Дата"]),
        _parse_int(row.get("Показы")),
    ),
    "discount": lambda row: tuple(
        _parse_int(row.get(name)) for name in ("nm_id", "price", "discount")
    ),
    "sale": lambda row: (
        row.get("nm_id", [None] * 2)[1],
        _parse_float(row.get("price")),
        _parse_float(row.get("sale_price")),
    ),
}


def get_valid_rows(book: ValidatedWorkbook) -> list[tuple]:
    valid_rows = []
    for row in book.rows:
        try:
            valid_rows.append(READERS[book.feed](row))
        except (KeyError, ValueError):
            continue
    return valid_rows


def _load_valid_workbooks(data_dir: str, feed: str) -> list[ValidatedWorkbook]:
    return sorted(
        (
            book
            for book in load_workbooks(data_dir)
            if (book.feed, book.verdict) == (feed, "ok")
        ),
        key=lambda b: b.name,
    )


def funnel_workbook_update(data_dir: str) -> list[tuple]:
    views = {
        (nm_id, day): count
        for book in _load_valid_workbooks(data_dir, "funnel")
        for nm_id, day, count in get_valid_rows(book)
    }
    return [
        tuple(
            {
                **row,
                "view_count": views.get(
                    (row["nm_id"], row["journey_date"]), row["view_count"]
                ),
            }.values()
        )
        for row in read_input_rows(data_dir, "customer_journey")
    ]


def discount_workbook_requests(data_dir: str) -> list[tuple]:
    requests = []
    for book in _load_valid_workbooks(data_dir, "discount"):
        items = [
            dict(zip(("nmID", "price", "discount"), row))
            for row in get_valid_rows(book)
        ]
        for index in range(math.ceil(len(items) / 999)):
            batch = items[index * 999 :][:999]
            requests.append(
                (
                    book.name,
                    index + 1,
                    len(batch),
                    json.dumps({"data": batch}, separators=(",", ":")),
                )
            )
    return requests


def sale_workbook_requests(data_dir: str) -> list[tuple]:
    return [
        (
            book.name,
            item_no,
            sku,
            price,
            sale_price,
            *((None, None) if sale_price is None else SALE_WINDOW),
            "partner-0001",
        )
        for book in _load_valid_workbooks(data_dir, "sale")
        for item_no, (sku, price, sale_price) in enumerate(get_valid_rows(book), 1)
    ]


def stream_workbook_inbox(data_dir: str) -> list[tuple]:
    def count_requests_and_rows(book: ValidatedWorkbook) -> tuple[int, int, int]:
        if book.verdict != "ok":
            return 0, 0, 0
        valid_count = len(get_valid_rows(book))
        return (
            1 if book.feed == "sale" else math.ceil(valid_count / 999),
            valid_count,
            len(book.rows) - valid_count,
        )

    repricing_books = [
        book for book in load_workbooks(data_dir) if book.feed in ("discount", "sale")
    ]
    return [
        (book.name, book.feed, book.verdict, *count_requests_and_rows(book))
        for book in repricing_books
    ]


def sale_reply_summary(data_dir: str) -> list[tuple]:
    """Return the query's expected rows, with the errors as a parsed list."""

    def summarise_reply(reply: dict) -> tuple:
        try:
            body = json.loads(reply["reply_body"] or "")
        except ValueError:
            body = None
        if not isinstance(body, dict):
            return False, None, None, None, None
        counts = [body.get(key) for key in ("successCount", "errorCount")]
        successes, failures = (
            count if type(count) is int and -(2**63) <= count < 2**63 else None
            for count in counts
        )
        errors = (
            body["errors"]
            if (failures or 0) > 0 and isinstance(body.get("errors"), list)
            else None
        )
        return (
            True,
            successes,
            failures,
            None if errors is None else len(errors),
            errors,
        )

    replies = {
        reply["reply_id"]: reply
        for reply in read_input_rows(data_dir, "market_replies")
        if reply["feed"] == "sale"
    }
    return [
        (key, reply["request_ref"], reply["http_status"], *summarise_reply(reply))
        for key, reply in replies.items()
    ]
