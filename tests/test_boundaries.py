"""Boundary tests that compare reports against manually calculated expected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.catalogue import QUERIES
from tests.compare import assert_same_rows
from tests.made_up import MIDNIGHT, make_price_row, write_tables

CYRILLIC_X = "\N{CYRILLIC CAPITAL LETTER HA}"


def january_date(day):
    return date(2024, 1, day)


def at(day, hour=0, minute=0):
    return datetime(2024, 1, day, hour, minute)


def make_balance_rows(code, store, units_by_day):
    return [(code, store, units, at(day)) for day, units in units_by_day.items()]


def warehouse(code, totals_by_day):
    return [
        {"mdk": code, "remaining_at": at(day), "total": total}
        for day, total in totals_by_day.items()
    ]


def listed(code, prices_by_day):
    return [
        make_price_row(code, str(price), prices_on_date=at(day))
        for day, price in prices_by_day.items()
    ]


def funnel(card_id, metric, values_by_day):
    return [
        {"nm_id": card_id, "journey_date": january_date(day), metric: value}
        for day, value in values_by_day.items()
    ]


def sheet(source_file, row_count):
    return [(source_file, 2 * i, "A", i, 100, 0) for i in range(row_count)]


def make_reply_rows(*replies):
    return [
        (reply_id, "discount", *reply, "") for reply_id, reply in enumerate(replies)
    ]


CASES = {
    # A day with no rows ends a stockout period but does not count as a restock.
    "stockout_spells": (
        {
            "store_balances": make_balance_rows(
                "A", "1", {1: 0, 2: -1, 3: 4, 4: 0, 6: 0, 8: 9}
            )
            + make_balance_rows("A", "1", {6: 0})
        },
        [
            ("A", "1", january_date(1), january_date(2), 2, True),
            *(
                ("A", "1", january_date(day), january_date(day), 1, False)
                for day in (4, 6)
            ),
        ],
    ),
    # A day is flagged "doubled" only if all its rows are duplicated. Gaps are reported through yesterday.
    "store_feed_gaps": (
        {
            "store_balances": 2 * make_balance_rows("A", "1", {11: 5, 13: 5})
            + make_balance_rows("B", "1", {13: 1, 15: 1})
        },
        [
            ("1", january_date(11), "doubled", 2),
            ("1", january_date(12), "missing", 0),
            ("1", january_date(14), "missing", 0),
        ],
    ),
    # Two stores tie. Supply is rounded down, so the second store gets only a partial allocation.
    "store_refill_allocation": (
        {
            "store_balances": make_balance_rows("A", "9", {1: 4, 14: 0})
            + make_balance_rows("A", "10", {1: 4, 14: -1})
            + make_balance_rows("A", "2", {1: 3, 14: 0})
            + make_balance_rows("A", "3", {1: 9, 14: 1}),
            "warehouse_remaining": [
                {"mdk": "A", "remaining_at": MIDNIGHT, "total": "6.9"}
            ],
        },
        [("A", "10", 4, 4), ("A", "9", 4, 2), ("A", "2", 3, 0)],
    ),
    # The before and after windows span seven days each; the after window starts on the day of the price cut.
    "price_cut_uplift": (
        {
            "price_list": listed("A", {1: 100, 9: 80, 20: 90}),
            "cards": [("1", "1", "A")],
            "customer_journey": funnel(
                "1", "order_count", {1: 50, 2: 1, 8: 3, 9: 4, 15: 8, 16: 50}
            ),
        },
        [("A", january_date(9), 100, 80, 2, 2, 4, 12, 3.0)],
    ),
    # A cost is effective from the start of its upload day, and the latest upload of each day is used.
    "margin_history": (
        {
            "price_list": listed("A", {1: 100, 2: 100, 3: 50}),
            "cost_files": [
                ("A", "90", at(2, 9)),
                ("A", "60", at(2, 23)),
                ("A", "10", at(4)),
            ],
        },
        [
            ("A", january_date(1), 100, None, None, None),
            ("A", january_date(2), 100, 60, january_date(2), 40),
            ("A", january_date(3), 50, 60, january_date(2), -10),
        ],
    ),
    # A preceding cumulative share of exactly 80% or 95% starts the next class. Ties sort by ID as a string.
    "card_revenue_classes": (
        {
            "customer_journey": [
                {
                    "nm_id": card_id,
                    "journey_date": january_date(1),
                    "order_amount": Decimal(amount),
                }
                for card_id, amount in {
                    "9": 40,
                    "10": 40,
                    "2": 15,
                    "3": 5,
                    "4": 0,
                }.items()
            ]
        },
        [
            ("10", 40, 1, 0.4, "A"),
            ("9", 40, 2, 0.8, "A"),
            ("2", 15, 3, 0.95, "B"),
            ("3", 5, 4, 1.0, "C"),
        ],
    ),
    # 999 rows fit in one request and 1,000 need two. One success completes a request, even if a later attempt fails.
    "outbox_resume": (
        {
            "discount_sheet": sheet("a", 999) + sheet("b", 1000),
            "market_replies": make_reply_rows(
                *(("b", 1, at(day), status) for day, status in ((1, 299), (2, 500))),
                *(("b", 2, at(1), status) for status in (300, 429)),
                ("a", 2, at(1), 200),
            ),
        },
        [("a", 1, 999, 0, None), ("b", 2, 1, 2, 429)],
    ),
    # A spike requires seven prior days and a view count strictly above five times their median.
    "funnel_view_spikes": (
        {
            "customer_journey": funnel(
                "1",
                "view_count",
                dict.fromkeys(range(1, 7), 10) | {7: 99, 8: 50, 9: 51},
            )
        },
        [("1", january_date(9), 51, 10.0, 8)],
    ),
    # A stock increase counts as a day-over-day change with zero outflow. Changes across a date gap are ignored.
    "store_days_of_cover": (
        {
            "store_balances": make_balance_rows(
                "A", "1", {9: 50, 11: 9, 12: 3, 13: 8, 14: 8}
            )
            + make_balance_rows("B", "1", {14: 1})
        },
        [("A", "1", 8, 3, 6, 4.0), ("B", "1", 1, 0, 0, None)],
    ),
    # Balances are required on the first and last days of the 14-day window, but not in between.
    "idle_store_stock": (
        {
            "store_balances": make_balance_rows("A", "1", {1: 2, 14: 2})
            + make_balance_rows("B", "1", {2: 2, 14: 2}),
            "price_base": [{"mdc": code, "unit_cost": Decimal(5)} for code in "AB"],
        },
        [("1", 1, "A", 2, 10)],
    ),
    # A future price equal to today's is not a change, and a SKU with only future prices has no current price.
    "upcoming_price_changes": (
        {
            "price_list": listed("A", {14: 70, 15: 100, 16: 100, 17: 50, 18: 10})
            + listed("B", {16: 1, 17: 2})
        },
        [("A", 100, january_date(17), 50, 0.5)],
    ),
    # Uploads without a valid cost are skipped.
    "cost_upload_changes": (
        {
            "cost_files": [
                ("A", "10", at(1)),
                ("A", "10", at(2)),
                ("A", "0", at(3)),
                ("A", "25", at(3, 9)),
            ]
        },
        [("A", at(3, 9), at(2), 10, 25, 2.5)],
    ),
    # Selling exactly at cost does not count as a loss.
    "discounts_below_cost": (
        {
            "discount_sheet": [
                ("a", percent, "A", 1, 100, percent) for percent in (40, 41, 100, 101)
            ],
            "price_base": [{"mdc": "A", "unit_cost": Decimal(60)}],
        },
        [("a", 41, "A", 1, 59, 60, 1), ("a", 100, "A", 1, 0, 60, 60)],
    ),
    # Timestamp ties go to the later sheet, unchanged terms extend a period, and an older sheet is accepted last.
    "accepted_discount_history": (
        {
            "discount_sheet": [
                (name, 0, "A", 1, price, 5)
                for name, price in zip("abcde", (90, 80, 70, 80, 60))
            ],
            "market_replies": make_reply_rows(
                *((name, 1, at(1), 200) for name in "ab"),
                ("d", 1, at(1, 0, 30), 200),
                ("c", 1, at(1), 429),
                ("c", 1, at(3), 200),
                ("a", 1, at(4), 200),
            ),
        },
        [
            (1, at(1), at(3), 80, 5, "b", 0, False),
            (1, at(3), None, 70, 5, "c", 0, True),
        ],
    ),
    # The first price is backfilled to earlier dates, and a week without balances produces no row.
    "store_stock_ledger": (
        {
            "store_balances": make_balance_rows("A", "1", {1: 5, 7: 3, 15: 4})
            + make_balance_rows("UNPRICED", "1", {15: 9}),
            "price_list": listed("A", {5: 10, 15: 20}),
        },
        [
            ("1", january_date(1), 0, 50, 0, 20, 0, 30),
            ("1", january_date(15), 30, 0, 20, 0, 30, 80),
        ],
    ),
    # Date gaps do not split a period, each day's lowest price is used, and codes are excluded before normalisation.
    "price_history_periods": (
        {
            "price_list": listed("A", {1: 100, 3: 100, 4: 90, 5: 0, 6: 100})
            + listed("A", {4: 95})
            + listed("YW607-01X", {1: 5})
            + listed(f"YW607-01{CYRILLIC_X}", {1: 7})
        },
        [
            ("A", january_date(1), january_date(4), 100, 2),
            ("A", january_date(4), january_date(6), 90, 1),
            ("A", january_date(6), None, 100, 1),
            ("YW607-01X", january_date(1), None, 7, 1),
        ],
    ),
    # The lexicographic maximum may be unparseable, and rows from a minute earlier are not part of the latest upload.
    "latest_top_cost": (
        {
            "cost_files": [
                ("A", cost, at(2, 9)) for cost in ("900,00", "1000,00", None)
            ]
            + [("B", cost, at(2, 9)) for cost in ("5", "n/a")]
            + [("C", None, at(2, 9)), ("D", "7", at(2, 8, 59)), (None, "1", at(2, 9))]
        },
        [
            ("A", 3, "900,00", 900, 1000, True),
            ("B", 2, "n/a", None, 5, True),
            ("C", 1, None, None, None, False),
        ],
    ),
    # Totals are compared to three decimal places, and a zero-quantity row differs from a missing row.
    "warehouse_stock_changes": (
        {
            "warehouse_remaining": warehouse("A", {14: "1", 15: "1.0004"})
            + warehouse("B", {14: "1", 15: "1.001"})
            + warehouse("C", {13: "5", 15: None})
            + warehouse("D", {14: "0", 16: "3"})
            + warehouse(None, {14: "2", 15: "2"})
            + warehouse(None, {14: "2"})
        },
        [
            ("B", None, 1.0, 1.001, "up"),
            ("C", None, None, 0.0, "arrived"),
            ("D", None, 0.0, None, "gone"),
            (None, None, 4.0, 2.0, "down"),
        ],
    ),
    # Two spellings of a code net to zero in one store. A null store adds to the units but not to the store count.
    "network_stock_position": (
        {
            "warehouse_remaining": warehouse("AX", {14: "100", 15: "1.5", 16: "1"}),
            "store_balances": make_balance_rows(f"A{CYRILLIC_X}", "1", {14: 3})
            + make_balance_rows("AX", "1", {14: -3})
            + make_balance_rows("AX", "2", {13: 9, 14: 1, 15: 9})
            + make_balance_rows("AX", None, {14: 4})
            + make_balance_rows("B", "1", {14: None}),
        },
        [("AX", 2.5, 5, 7.5, 1), ("B", 0.0, 0, 0.0, 0)],
    ),
    # Some strings that a plain cast accepts are invalid, while exponents, signs and grouped digits are valid.
    "unreadable_quantities": (
        {
            "warehouse_remaining": [
                {"mdk": "A", "total": text}
                for text in ("1,5", "NaN", "1d", "1e3", "-2", "1 000")
            ]
            + [{"total": "1,5", "quantity_in_pack": " "}]
        },
        [
            ("total", "1,5", "unreadable", 2, 1),
            ("total", "NaN", "unreadable", 1, 1),
            ("total", "1d", "unreadable", 1, 1),
            ("quantity_in_pack", " ", "blank", 1, 0),
        ],
    ),
    # IDs are compared numerically, and the empty model code wins a three-way tie.
    "mixed_bundles": (
        {
            "cards": [
                ("1", "7", "b-1"),
                ("01", "7", "b-2"),
                ("x", "7", "b-3"),
                ("2", " 07", "B"),
                ("3", "7", "-1"),
            ]
            + [("4", "8", "C-1"), ("5", "8", "C-2"), ("6", "8", None)]
        },
        [(7, 3, ["", "B", "b"], 3, "")],
    ),
    # Bundle IDs sort numerically, cards without a bundle also move, and only multi-bundle models cause conflicts.
    "card_bundle_moves": (
        {
            "cards": [
                ("1", "10", "A-1"),
                ("2", "9", "A-2"),
                ("3", None, "A-3"),
                ("4", "x", "A-4"),
            ]
            + [
                ("1", "20", "B-1"),
                ("5", "21", "B-2"),
                ("3", "30", "C-1"),
                ("6", "030", "C-2"),
            ]
        },
        [("A", 1, 10, 9, True), ("A", 3, None, 9, False), ("B", 5, 21, 20, False)],
    ),
    # A chain of six models forms one connected component, and the empty model code adds no edges.
    "bundle_components": (
        {
            "cards": [
                (None, str(model + offset), f"M{model}")
                for model in range(6)
                for offset in (9, 10)
            ]
            + [("1", "3", "LONE"), ("1", "3", "-1"), ("1", "9", "-1")]
        },
        [*((f"M{model}", 9, 6, 7) for model in range(6)), ("LONE", 3, 1, 1)],
    ),
    # Only the closest codes are suggested, with ties. The first letter may be missing; a transposition is two edits.
    "card_sku_suggestions": (
        {
            "price_base": [{"mdc": code} for code in ("AB-1X", "AB-2X", "CD-1")],
            "cards": [
                ("1", "1", code) for code in ("ab-1x ", "AB-3X", "D-1", "BA-1X", "CD-1")
            ],
        },
        [
            ("ab-1x ", "AB-1X", 0),
            ("AB-3X", "AB-1X", 1),
            ("AB-3X", "AB-2X", 1),
            ("D-1", "CD-1", 1),
        ],
    ),
    # Matching is case-sensitive, and warehouse stock counts even when negative store balances outweigh it.
    "stocked_without_card": (
        {
            "store_balances": [
                (code, "1", 2, at(14)) for code in ("A-1X", "A-2", "a-1X")
            ]
            + make_balance_rows("B-1", "1", {14: 0})
            + make_balance_rows("C-1", "1", {14: -5}),
            "warehouse_remaining": warehouse("C-1", {15: "0.5"}),
            "cards": [(None, None, f"A-1{CYRILLIC_X}")],
            "price_base": [{"mdc": "A-2", "price_retail": 50}],
        },
        [
            ("A-2", 0.0, 2, True, 50),
            ("a-1X", 0.0, 2, False, None),
            ("C-1", 0.5, -5, False, None),
        ],
    ),
    # The window covers the 8th to the 14th, views break ties on order amount, and the null model sorts last.
    "merge_priority": (
        {
            "cards": [
                (str(card_id), str(card_id), code)
                for card_id, code in enumerate([*"AABBCC", None, None], 1)
            ],
            "customer_journey": funnel("1", "order_amount", {7: 999, 15: 999})
            + funnel("3", "order_amount", {8: 5, 14: 5})
            + funnel("3", "order_amount", {8: 4})
            + funnel("5", "order_amount", {9: 10})
            + funnel("6", "view_count", {9: 1})
            + funnel("07", "order_amount", {9: 99}),
        },
        [("C", 5, 10, 1, 1), ("B", 3, 10, 0, 2), ("A", 1, 0, 0, 3), (None, 7, 0, 0, 4)],
    ),
    # Each card maps to its minimum code, and a fractional quantity (0.1) counts as in stock.
    "viewed_without_stock": (
        {
            "cards": [
                ("1", "1", "B"),
                ("1", "1", "A"),
                ("2", "1", "B"),
                ("3", "1", "C"),
            ],
            "customer_journey": funnel("1", "open_count", {7: 9, 8: 1, 14: 2, 15: 9})
            + funnel("2", "open_count", {9: 1})
            + funnel("3", "open_count", {9: 0})
            + funnel("4", "open_count", {9: 1}),
            "warehouse_remaining": warehouse("A", {15: "0"})
            + warehouse("B", {15: "0.1"}),
            "store_balances": make_balance_rows("A", "1", {14: 2}),
        },
        [("1", "A", 3, 0, 2, 1)],
    ),
    # Discounts of 0 and 99 are valid, a row can fail multiple checks, and duplicate cards are detected per file.
    "discount_sheet_faults": (
        {
            "cards": [(" 01", "1", f"A{CYRILLIC_X}"), ("2", "1", "B")],
            "discount_sheet": [("a", 0, "AX", 1, 1, 99), ("a", 1, "ax", 1, 0, 100)]
            + [("b", 0, None, 1, 1, 0), ("b", 1, "B", 3, None, -1)],
        },
        [
            ("a", 1, error)
            for error in ("bad_price", "bad_discount", "repeated_card", "wrong_sku")
        ]
        + [
            ("b", 1, error)
            for error in ("missing_value", "bad_discount", "unknown_card")
        ],
    ),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", CASES)
def test_report_boundary_conditions(spark, tmp_path_factory, name):
    tables, expected = CASES[name]
    assert_same_rows(
        QUERIES[name](spark, write_tables(tmp_path_factory.mktemp(name), **tables)),
        expected,
    )


def test_ledger_uses_effective_prices_per_store_and_skips_incomplete_rows(
    spark, tmp_path
):
    balances = [
        *make_balance_rows("AX", "before", {1: 1}),
        *make_balance_rows("AX", "on a change", {4: 1}) * 2,
        *make_balance_rows(f"A{CYRILLIC_X}", "across", {3: 2, 16: -1}),
        *make_balance_rows("AX", "after", {20: 1}),
        *make_balance_rows("UNPRICED", "after", {1: 3}),
        *make_balance_rows(None, "across", {3: 9}),
        *make_balance_rows("AX", None, {3: 9}),
        *make_balance_rows("AX", "across", {9: None}),
        ("AX", "across", 9, None),
    ]
    prices = (
        listed("AX", {2: 10, 4: 20, 9: 30, 16: 40}) * 2
        + listed("AX", {3: "n/a"})
        + listed(None, {1: 99})
    )
    ledger_df = QUERIES["store_stock_ledger"](
        spark, write_tables(tmp_path, store_balances=balances, price_list=prices)
    )
    expected = [
        ("before", january_date(1), 0, 10, 0, 0, 0, 10),
        ("on a change", january_date(1), 0, 40, 0, 0, 0, 40),
        ("across", january_date(1), 0, 20, 0, 0, 0, 20),
        ("across", january_date(15), 20, 0, 0, 120, 60, -40),
        ("after", january_date(1), 0, 0, 0, 0, 0, 0),
        ("after", january_date(15), 0, 40, 0, 0, 0, 40),
    ]
    assert_same_rows(ledger_df, expected)
