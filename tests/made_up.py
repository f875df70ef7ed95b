"""Builders for synthetic test input: tables, workbook files and a complete edge-case dataset.

All codes, prices, responses and corrupt files in this module are synthetic.
"""

import json
import random
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from hemline.sources.schemas import SCHEMAS

DAY = date(2024, 1, 15)
MIDNIGHT = datetime(2024, 1, 15)
NBSP = "\N{NO-BREAK SPACE}"

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or dicts; dicts may omit columns."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, re.split(r",\s", ddl))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), temp_path)
    temp_path.rename(final_path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables and return the data directory. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_price_row(mdk: str | None, price: str | None, **overrides: object) -> dict:
    """Build a price list row from valid defaults and any ``overrides``."""
    defaults = {
        "brand": "Acme",
        "price_zone": "Зона Acme ПЗ1",
        "prices_on_date": MIDNIGHT,
    }
    return {"mdk": mdk, "price": price, **defaults, **overrides}


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    rels = (
        f'<Relationship Id="r{i}" Type="{LINK_NS}/{kind}" Target="{uri}"/>'
        for i, (kind, uri) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_NS}">{"".join(rels)}</Relationships>'


def make_raw_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from the raw XML of each sheet's rows and the shared strings."""
    tabs = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    # Number the worksheet parts in reverse tab order to simulate a user reordering the tabs.
    paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SHEET_NS}" xmlns:r="{LINK_NS}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            *(("worksheet", path) for path in paths),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NS}">{shared_strings}</sst>',
    }
    for path, rows in zip(paths, sheets.values()):
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{SHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(sheets: Mapping[str, Iterable[Sequence]]) -> bytes:
    """Build an XLSX file from rows of values. Numbers become numeric cells and None omits the cell."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + index)}{row_number}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return make_raw_workbook(
        {
            name: "".join(render_row(*row) for row in enumerate(rows, 1))
            for name, rows in sheets.items()
        }
    )


def make_inbox_row(source_file: str, content: bytes) -> tuple:
    """Build a row of the workbooks table, using the file's top-level directory as the feed."""
    return source_file, source_file.split("/")[0], MIDNIGHT, content


def write_inbox(data_dir: Path | str, files: Mapping[str, bytes]) -> str:
    """Write raw files to the workbook inbox and return the data directory."""
    for name, content in files.items():
        path = Path(data_dir, "workbooks", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(data_dir)


SINGLE_SALE_WORKBOOK = workbook(
    {"main": [["nm_id", "price", "sale_price"], ["007", 5, 4]]}
)
EDGE_CASE_INBOX_FILES = {
    "sale/ok.xlsx": SINGLE_SALE_WORKBOOK,
    "sale/bare": SINGLE_SALE_WORKBOOK,
    "sale/_new.xlsx": SINGLE_SALE_WORKBOOK,
    "sale/.drafts/a.xlsx": SINGLE_SALE_WORKBOOK,
    "sale/empty.xlsx": b"",
    "sale/old.xls": b"an older format",
}


class EdgeCaseDataGenerator:
    """Generate small tables with a high rate of nulls, duplicates, ties and malformed values."""

    CODES = [
        f"{model}-0{colour}X"
        for model in ("AB1", "AB2", "CD10", "EF5", "GH7")
        for colour in range(1, 5)
    ]
    ODD_CODES = [
        *(
            "AB1-01Х",
            "ab1-01x",
            "ab1-01х",
            "AB1-01X ",
            " AB1-02X",
            "АB1-01X",
            "AB1-1X",
            "AB1-011X",
            "CD10-02Х",
        ),
        *(
            "YW607-01X",
            "YW607-01Х",
            "yw607-01x ",
            "",
            " ",
            "-",
            "-01X",
            "AB1",
            "AB1-01X-2",
            "AB1-0😀X",
            "AB1-0ﬁX",
        ),
    ]
    MONEY = ["900,00", "1000,00", f"1{NBSP}299,50", "1299.99", "450"]
    ODD_MONEY = [
        *(
            "1 299,50",
            "1,299.50",
            "12,345",
            "-12,345",
            "+7",
            ".5",
            "5.",
            ".",
            "-",
            "",
            " ",
            " 8,10 ",
            "0",
            "0,004",
        ),
        *(
            "1e3",
            "NaN",
            "9\n",
            "\t9",
            "٣",
            "9999999999999999,994",
            "9999999999999999,995",
            "0" * 50 + "3",
            "5 руб.",
        ),
    ]
    ODD_NUMBERS = [
        *(
            "",
            " ",
            NBSP,
            f"1{NBSP}200",
            "1 200",
            " 7 ",
            "1,5",
            "-2",
            "+3",
            "0",
            "-0",
            ".5",
            "5.",
            "2.5e2",
            "1E+2",
        ),
        *("1e999", "e3", "1d", "1f", "0x10", "NaN", "Infinity", "4\n", "1_0"),
    ]
    ODD_IDS = [
        " 101 ",
        "+102",
        "0103",
        "-4",
        "0",
        "",
        " ",
        "1.0",
        "1e3",
        "нет",
        "7\n",
        str(2**63 - 1),
        str(2**63),
    ]
    ODD_DAYS = [
        "2024-02-30",
        "2024-1-5",
        "10.01.2024",
        "2024-01-10 00:00:00",
        " 2024-01-10",
        "2024-01-10\n",
        "",
    ]
    ODD_BODIES = [
        *(
            "",
            "<html>busy</html>",
            "null",
            "[]",
            '[{"errorCount":1}]',
            '"text"',
            "{}",
            '{"successCount": 1, "err',
        ),
        *(
            '{"errorCount":1} x',
            '{"errorCount":1}{"errorCount":2}',
            '{"errorCount":1},{}',
            '{"errorCount":1}]',
        ),
        *(
            "{'errorCount':1}",
            '{"errorcount":1}',
            '{"errorCount":"3"}',
            '{"errorCount":3.0,"successCount":1e2}',
        ),
        '{"errorCount":9223372036854775808,"successCount":-4,"errors":[]}',
        '{"errorCount":2,"errors":"[{}]"}',
        '{"errorCount":2,"errors":{"code":"A"}}',
        '{"errorCount":null,"errors":null}',
        '{"data":{"errorCount":5}}',
        '\n {"error\\u0043ount" : 2, "errors": [null,7,"{}",[],{},{"code":5,"parent_sku":1},{"code":null}]}\n',
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical: Sequence, edge_cases: Sequence = ()) -> object:
        """Sample a value: 5% null, 20% an edge case (if any are given), otherwise a typical value."""
        draw = self.random.random()
        if draw < 0.05:
            return None
        return self.random.choice(edge_cases if edge_cases and draw < 0.25 else typical)

    def code(self) -> object:
        return self.pick(self.CODES, self.ODD_CODES)

    def moment(self, min_offset: int, max_offset: int) -> object:
        """Sample a nullable timestamp within the day offsets from the business date, favouring day boundaries."""
        times = [timedelta(0), timedelta(hours=21), timedelta(days=1, microseconds=-1)]
        return self.pick(
            [
                MIDNIGHT + timedelta(day) + time
                for day in range(min_offset, max_offset + 1)
                for time in times
            ]
        )

    def card(self) -> object:
        return self.pick([str(number) for number in range(100, 130)], self.ODD_IDS)

    def day(self) -> date:
        return DAY - timedelta(self.random.randrange(-1, 22))

    def repeated(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def sheet_keys(self, feed: str, count: int) -> list[tuple[str, int]]:
        files = [f"{feed}/{name}.xlsx" for name in ("a", "B", "я", "😀", "ﬁ")]
        positions = [*range(-2, 200), 2**16 - 1, 2**16, 2**40]
        return self.random.sample(
            [(name, position) for name in files for position in positions], count
        )

    def price_list(self) -> list:
        zones = [
            "Зона Acme ПЗ2",
            "Зона ПЗ1",
            "Зона Big Co ПЗ1",
            "зона acme пз1",
            "Зона Acme ПЗ1 ",
            "Зона  ПЗ1",
            "",
        ]
        return self.repeated(
            [
                make_price_row(
                    self.code(),
                    self.pick(self.MONEY, self.ODD_MONEY),
                    brand=self.pick(["Acme"], ["ACME", "Acme ", "Big Co", "Big", ""]),
                    price_zone=self.pick(["Зона Acme ПЗ1"], zones),
                    department=self.pick(["Дети"]),
                    reason_for_price_change=self.pick(
                        ["Регулярная цена"], ["Красный ценник", "Акция", "Regular"]
                    ),
                    prices_on_date=self.moment(-20, 2),
                )
                for _ in range(600)
            ]
        )

    def cost_files(self) -> list:
        upload_times = [
            datetime(2024, 1, 2, 9),
            datetime(2024, 1, 12, 9),
            datetime(2024, 1, 12, 17),
        ]
        rows = [
            (
                self.code(),
                self.pick(self.MONEY, self.ODD_MONEY),
                self.pick(upload_times),
            )
            for _ in range(200)
        ]
        return self.repeated(rows)

    def price_base(self) -> list:
        return [
            {
                "mdc": code,
                "brand_name": self.pick(["Acme"], [""]),
                "department_name": self.pick(["Дети"], ["Дом", "Обувь"]),
                "price_type": self.pick(["Regular"], ["Clearance"]),
                "price_retail": self.pick([900, 1000, 1299], [0, -5, 1]),
                "unit_cost": self.pick(
                    [Decimal("900.00"), Decimal("450.10")], [Decimal(0), Decimal(-1)]
                ),
                "buyer_note": self.pick([None, "держать цену"], ["", "я" * 3000]),
            }
            for code in self.random.sample(self.CODES, 16)
            + self.random.sample(self.ODD_CODES, 6)
        ]

    def warehouse_remaining(self) -> list:
        barcodes = [f"{number:013d}" for number in range(1500)]
        return self.repeated(
            [
                {
                    "remaining_at": self.moment(-2, 1),
                    "brand": self.pick(["Acme"], [""]),
                    "mdk": self.code(),
                    "barcode": self.pick(barcodes, ["", " 1", "101", "0101", "5\n"]),
                    "nomenclature": self.pick(["Шарф"], ['две\nстроки, "в кавычках"']),
                    "quantity_in_pack": self.pick(["1"], self.ODD_NUMBERS),
                    "total": self.pick(["0", "1", "4"], self.ODD_NUMBERS),
                }
                for _ in range(120)
            ]
        )

    def store_balances(self) -> list:
        stores = ["0001", "0002", "0003"]
        malformed_stores = ["1", "0001 ", ""]
        rows = [
            (
                self.code(),
                self.pick(stores, malformed_stores),
                self.pick([0, 2, 2], [-2, 9]),
                timestamp,
            )
            for timestamp in (self.moment(-16, 0) for _ in range(2500))
        ]
        window_bounds = MIDNIGHT - timedelta(1), MIDNIGHT - timedelta(14)
        idle_rows = [
            (code, "0009", 3, timestamp)
            for code in self.CODES + self.ODD_CODES
            for timestamp in window_bounds
        ]
        duplicate_rows = [("AB1-01X", "0008", None, MIDNIGHT - timedelta(3))] * 2
        return (
            self.repeated(rows)
            + idle_rows
            + duplicate_rows
            + [("AB1-01X", "0007", 1, MIDNIGHT)]
        )

    def cards(self) -> list:
        bundle_ids = [str(3_000_000_000 + number) for number in range(90)]
        return self.repeated(
            [
                (self.card(), self.pick(bundle_ids, self.ODD_IDS), self.code())
                for _ in range(70)
            ]
        )

    def customer_journey(self) -> list:
        def generate_metrics() -> list:
            counts = [self.pick(range(1, 9), [0, -1, 400]) for _ in range(4)]
            return [
                *counts,
                self.pick([Decimal("10.50"), Decimal(20)], [Decimal(0), Decimal(-30)]),
            ]

        return self.repeated(
            [(self.card() or "", self.day(), *generate_metrics()) for _ in range(900)]
        )

    def funnel_export(self) -> list:
        return [
            (
                *key,
                self.card(),
                self.pick([str(self.day())], self.ODD_DAYS),
                self.pick(range(1, 9)),
                None,
            )
            for key in self.sheet_keys("funnel", 500)
        ]

    def discount_sheet(self) -> list:
        return [
            (
                *key,
                self.code(),
                self.pick(range(100, 140), [-4, 0, 2**63 - 1]),
                self.pick([500, 1000, 1801], [0, -1, 2**63 - 1]),
                self.pick([0, 10, 50], [-1, 99, 100, 101, -(2**63)]),
            )
            for key in self.sheet_keys("discount", 200)
        ]

    def sale_sheet(self) -> list:
        edge_case_prices = [
            0.0,
            -1.0,
            1e21,
            0.1 + 0.2,
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        return [
            (
                *key,
                self.code(),
                self.sale_sku(),
                self.pick([250.0, 999.5], edge_case_prices),
                self.pick(["250"], self.ODD_NUMBERS),
            )
            for key in self.sheet_keys("sale", 200)
        ]

    def sale_sku(self) -> object:
        return self.pick(
            [f"{number:04d}" for number in range(12)], ["", " ", "1", 'a"b\\c', "я\n"]
        )

    def reply_body(self) -> str:
        errors = [
            {
                "parent_sku": self.sale_sku(),
                "code": self.pick(["LOCKED", "UNKNOWN"], ["", "я"]),
                "message": "нет",
            }
            for _ in range(self.random.randrange(6))
        ]
        body = {
            "successCount": 3,
            "errorCount": self.pick([len(errors)], [0]),
            "errors": errors,
        }
        return json.dumps(
            body,
            ensure_ascii=self.random.random() < 0.5,
            indent=self.random.choice([None, 1]),
        )

    def market_replies(self) -> list:
        feeds = self.random.choices(
            ["sale", "sale", "discount", "merge", "Sale"], k=100
        )
        feeds += ["sale"] * len(self.ODD_BODIES)
        bodies = [self.pick([self.reply_body()]) for _ in range(100)] + self.ODD_BODIES
        statuses = {"sale": [200, 299], "discount": [429, 500, 300, 199] * 4 + [200]}
        return self.repeated(
            [
                (
                    reply_id,
                    feed,
                    self.pick(
                        [name for name, _ in self.sheet_keys(feed, 1)], ["unknown"]
                    ),
                    self.random.choice([1, 1, 2]),
                    self.moment(-2, -1) or MIDNIGHT,
                    self.pick(statuses.get(feed, [200]), [429]),
                    body,
                )
                for reply_id, (feed, body) in enumerate(zip(feeds, bodies))
            ]
        )

    def workbooks(self) -> list:
        def generate_sheet(*columns: tuple[str, Sequence, Sequence]) -> list:
            columns = self.random.sample(columns, len(columns))
            rows = [
                [self.pick(typical, edge_cases) for _, typical, edge_cases in columns]
                for _ in range(40)
            ]
            return [[header for header, _, _ in columns], *rows[:20], [], *rows[20:]]

        cards = (range(100, 130), self.ODD_IDS)
        days = (
            ["2024-01-10", "2024-01-11", 45301, 45303],
            [*self.ODD_DAYS, "45301", 45301.5, 123456, -1],
        )
        files = {"other/a.xlsx": workbook({"main": []}), "other/empty.xlsx": b""}
        for name in ("a", "B", "я"):
            funnel = generate_sheet(
                ("Артикул WB", *cards),
                ("Дата", *days),
                ("Показы", range(50), self.ODD_NUMBERS),
            )
            discount = generate_sheet(
                ("mdc", self.CODES, ()),
                ("nm_id", *cards),
                ("price", [999], [9.5]),
                ("discount", [5], ["+5"]),
            )
            sale = generate_sheet(
                ("nm_id", ["007"], [7]),
                ("price", [99.5], self.ODD_NUMBERS),
                ("sale_price", [0, 9], self.ODD_NUMBERS),
            )
            files[f"funnel/{name}.xlsx"] = workbook(
                {"Справка": [["Дата"]], "Товары": [["Выгрузка"], *funnel]}
            )
            files[f"discount/{name}.xlsx"] = workbook(
                {"main": discount, "old": discount}
            )
            files[f"sale/{name}.xlsx"] = workbook({"main": sale})
        duplicate_header_rows = [
            ["price", "nm_id", "price"],
            [1, "a", 2],
            [None, None, 3],
        ]
        for feed in ("funnel", "discount", "sale"):
            files[f"{feed}/cut.xlsx"] = files[f"{feed}/a.xlsx"][:-40]
            files[f"{feed}/empty.xlsx"] = b""
            files[f"{feed}/text.xlsx"] = b"nm_id;price"
            files[f"{feed}/renamed.xlsx"] = workbook({"Main": [["nm_id", "price"]]})
            files[f"{feed}/blank.xlsx"] = workbook({"main": [], "Товары": []})
            files[f"{feed}/no rows.xlsx"] = workbook(
                {"main": [["mdc", "nm_id", "price", "discount"]]}
            )
            files[f"{feed}/twice.xlsx"] = workbook({"main": duplicate_header_rows})
        return [make_inbox_row(*file) for file in files.items()]

    def write(self, data_dir: Path) -> str:
        """Write all twelve tables and return the data directory."""
        return write_tables(
            data_dir, **{name: getattr(self, name)() for name in SCHEMAS}
        )
