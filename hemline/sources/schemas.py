"""Declared schemas of the input tables. Timestamps are in local time, without a time zone."""

SCHEMAS = {
    # Dated price lists, one row per SKU, zone and day.
    "price_list": """
        mdk string, brand string, season string, department string, class_name string, subclass string,
        intake string, reason_for_price_change string, price_zone string, price string,
        prices_on_date timestamp_ntz""",
    # Uploaded purchase costs, one row per delivery lot.
    "cost_files": "mdk string, cost_rub string, date_up timestamp_ntz",
    # The central warehouse's daily stock per SKU and size.
    "warehouse_remaining": """
        remaining_at timestamp_ntz, brand string, season string, department string, class_name string,
        subclass string, collection_name string, model_code string, mdk string, article string,
        barcode string, nomenclature string, intake string, prepack string, quantity_in_pack string,
        total string""",
    # Daily store balances. Identical rows represent different sizes and must be summed, not deduplicated.
    "store_balances": "mdk string, warehouse_number string, initial_status bigint, end_period timestamp_ntz",
    # Marketplace listings: a product card, the bundle it is shown in, and its SKU.
    "cards": "nm_id string, imt_id string, vendor_code string",
    # One row per SKU with its current price and cost; 0 means unknown.
    "price_base": """
        mdc string, brand_name string, season_code string, department_name string, mainclass_name string,
        subclass_name string, intake string, price_type string, price_retail bigint,
        unit_cost decimal(18,2), buyer_note string""",
    # Sales funnel metrics per card and day.
    "customer_journey": """
        nm_id string, journey_date date, view_count bigint, open_count bigint, cart_count bigint,
        order_count bigint, order_amount decimal(18,2)""",
    # Rows from previously ingested workbooks, keyed by source_file and row_no.
    "funnel_export": """
        source_file string, row_no bigint, nm_id string, day_text string, view_count bigint,
        tag_text string""",
    "discount_sheet": """
        source_file string, row_no bigint, mdc string, nm_id bigint, price bigint, discount bigint""",
    "sale_sheet": """
        source_file string, row_no bigint, mdc string, nm_id string, price double, sale_price string""",
    # The inbox of XLSX files, one row per file.
    "workbooks": "source_file string, feed string, received_at timestamp_ntz, file_bytes binary",
    # Marketplace API responses, one per attempt; the log may contain duplicates.
    "market_replies": """
        reply_id bigint, feed string, request_ref string, request_no bigint, received_at timestamp_ntz,
        http_status int, reply_body string""",
}

# Event-time column of each table with a long history.
TIME_COLUMNS = {
    "price_list": "prices_on_date",
    "warehouse_remaining": "remaining_at",
    "store_balances": "end_period",
}

# File names sort chronologically, so these two columns order rows across all sheets of a feed.
SHEET_ORDER = ("source_file", "row_no")

# Declared columns that may be missing from a table, in which case they are read as null.
OPTIONAL_COLUMNS = {"funnel_export": ("tag_text",), "sale_sheet": ("mdc", "sale_price")}
