"""DuckDB reference SQL for the repricing queries."""

from hemline.functions.sql import parse_id_sql, normalise_code_sql, number

DISCOUNT_SHEET_FAULTS = f"""
WITH listings AS (SELECT {parse_id_sql("nm_id")} AS card, {normalise_code_sql("vendor_code")} AS code FROM cards),
facts AS (
    SELECT *, row_no > min(row_no) OVER (PARTITION BY source_file, nm_id) AS repeated,
           EXISTS (SELECT 1 FROM listings WHERE card = nm_id) AS known,
           EXISTS (SELECT 1 FROM listings WHERE card = nm_id AND code = {normalise_code_sql("mdc")}) AS matches
    FROM discount_sheet)
SELECT * FROM (
    SELECT source_file, row_no, unnest([
        CASE WHEN nm_id IS NULL OR price IS NULL OR discount IS NULL THEN 'missing_value' END,
        CASE WHEN price <= 0 THEN 'bad_price' END,
        CASE WHEN discount < 0 OR discount > 99 THEN 'bad_discount' END,
        CASE WHEN nm_id IS NOT NULL AND repeated THEN 'repeated_card' END,
        CASE WHEN nm_id IS NOT NULL AND NOT known THEN 'unknown_card' END,
        CASE WHEN known AND mdc IS NOT NULL AND NOT matches THEN 'wrong_sku' END]) AS fault
    FROM facts)
WHERE fault IS NOT NULL"""

SALE_SHEET_FAULTS = f"""
WITH facts AS (
    SELECT *, row_no > min(row_no) OVER (PARTITION BY source_file, nm_id) AS repeated,
           price IS NULL OR NOT isfinite(price) OR price <= 0 AS bad_price, {number("sale_price")} AS sale
    FROM sale_sheet)
SELECT * FROM (
    SELECT source_file, row_no, unnest([
        CASE WHEN coalesce(nm_id, '') = '' THEN 'no_sku' WHEN repeated THEN 'repeated_sku' END,
        CASE WHEN bad_price THEN 'bad_price' END,
        CASE WHEN sale_price <> '' AND sale IS NULL THEN 'unreadable_sale' WHEN sale <= 0 THEN 'bad_sale' END,
        CASE WHEN NOT bad_price AND sale >= price THEN 'sale_not_lower' END]) AS fault
    FROM facts)
WHERE fault IS NOT NULL"""

_NET_PRICE = "price::DECIMAL(38,0) * (100 - discount) * 0.01"

DISCOUNTS_BELOW_COST = f"""
WITH offers AS MATERIALIZED (
    SELECT source_file, row_no, {normalise_code_sql("mdc")} AS mdc, nm_id, {_NET_PRICE} AS net
    FROM discount_sheet WHERE price > 0 AND discount BETWEEN 0 AND 100)
SELECT source_file, row_no, mdc, nm_id, net::DECIMAL(18,2) AS net_price, unit_cost,
       (unit_cost - net)::DECIMAL(18,2) AS loss_per_unit
FROM offers JOIN price_base USING (mdc) WHERE net < unit_cost"""

_IS_LATEST = (
    "row_number() OVER (PARTITION BY code ORDER BY source_file DESC, row_no DESC) = 1"
)

MARKETPLACE_PRICE_GAPS = f"""
WITH discounts AS (
    SELECT {normalise_code_sql("mdc")} AS code, ({_NET_PRICE})::DOUBLE AS discount_net
    FROM discount_sheet WHERE mdc IS NOT NULL AND price > 0 AND discount BETWEEN 0 AND 99 QUALIFY {_IS_LATEST}),
sales AS (
    SELECT {normalise_code_sql("mdc")} AS code, if({number("sale_price")} > 0, {number("sale_price")}, price) AS sale_net
    FROM sale_sheet WHERE mdc IS NOT NULL AND isfinite(price) AND price > 0 QUALIFY {_IS_LATEST})
SELECT code AS mdc, discount_net, sale_net, discount_net / sale_net AS net_ratio, price_retail
FROM discounts FULL JOIN sales USING (code) LEFT JOIN price_base ON price_base.mdc = code"""

PARSED_REPLIES = r"""
SELECT *, CASE WHEN json_valid(reply_body) AND regexp_matches(reply_body, '^\s*\{') THEN reply_body END AS body
FROM (SELECT DISTINCT * FROM market_replies)"""


def json_integer(key: str) -> str:
    """Return SQL that extracts the JSON integer at ``key`` from a reply's ``body``."""
    value = f"TRY_CAST(body ->> '$.{key}' AS BIGINT)"
    return f"(CASE WHEN json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT') THEN {value} END)"


def _item_errors_sql(replies: str) -> str:
    return f"""
SELECT *, CASE WHEN json_type(entry, '$.code') = 'VARCHAR' THEN entry ->> '$.code' END AS error_code,
       CASE WHEN json_type(entry, '$.parent_sku') = 'VARCHAR' THEN entry ->> '$.parent_sku' END AS sku
FROM (SELECT reply_id, request_ref, received_at, unnest(json_extract(body, '$.errors[*]')) AS entry FROM {replies})
WHERE json_type(entry) = 'OBJECT'"""


REPLY_ERROR_BREAKDOWN = f"""
WITH sale AS (SELECT * FROM ({PARSED_REPLIES}) WHERE feed = 'sale')
SELECT received_at::DATE AS reply_date, error_code, count(*) AS error_count,
       count(DISTINCT reply_id) AS reply_count, count(DISTINCT sku) AS sku_count
FROM ({_item_errors_sql("sale")}) GROUP BY ALL"""

SALE_RETRY_ITEMS = f"""
WITH latest AS (
    SELECT * FROM ({PARSED_REPLIES}) WHERE feed = 'sale' AND http_status BETWEEN 200 AND 299 AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_ref ORDER BY received_at DESC, reply_id DESC) = 1)
SELECT source_file, row_no, nm_id, mdc, list_sort(list_distinct(list(error_code))) AS error_codes
FROM sale_sheet JOIN ({_item_errors_sql("latest")}) ON request_ref = source_file AND sku = nm_id GROUP BY ALL"""

OUTBOX_RESUME = """
WITH requests AS (
    SELECT source_file, (place - 1) // 999 + 1 AS request_no, count(*) AS item_count
    FROM (SELECT source_file, row_number() OVER (PARTITION BY source_file) AS place FROM discount_sheet) GROUP BY ALL),
answers AS (SELECT DISTINCT request_ref AS source_file, * FROM market_replies WHERE feed = 'discount')
SELECT source_file, request_no, item_count, count(reply_id) AS attempts,
       first(http_status ORDER BY received_at DESC, reply_id DESC) AS last_status
FROM requests LEFT JOIN answers USING (source_file, request_no)
GROUP BY ALL HAVING count(*) FILTER (http_status BETWEEN 200 AND 299) = 0"""

ACCEPTED_DISCOUNT_HISTORY = """
WITH items AS (
    SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1) // 999 + 1 AS request_no,
           row_number() OVER (ORDER BY source_file, row_no) AS place
    FROM discount_sheet),
effects AS (
    SELECT request_ref AS source_file, request_no, min(received_at) AS valid_from
    FROM market_replies WHERE feed = 'discount' AND http_status BETWEEN 200 AND 299 GROUP BY ALL),
winners AS (
    SELECT * FROM items JOIN effects USING (source_file, request_no)
    WHERE nm_id IS NOT NULL AND price IS NOT NULL AND discount IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY nm_id, valid_from)),
starts AS (
    SELECT *, max(place) OVER in_time > place AS out_of_order FROM winners
    WINDOW in_time AS (PARTITION BY nm_id ORDER BY valid_from)
    QUALIFY lag([price, discount]) OVER in_time IS DISTINCT FROM [price, discount])
SELECT nm_id, valid_from, lead(valid_from) OVER (PARTITION BY nm_id ORDER BY valid_from) AS valid_to,
       price, discount, source_file, row_no, out_of_order
FROM starts"""
