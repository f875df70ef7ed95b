"""DuckDB SQL for the expected contents of each job's target table on the default business date."""

from hemline.functions.sql import (
    parse_id_sql,
    normalise_code_sql,
    number,
    parse_quantity_sql,
)
from hemline.plans.cards.sql import CARD_CODES, SPLIT_MODELS
from hemline.plans.funnel.sql import CORRECTED_CARD_DAYS, CORRECTED_FUNNEL
from hemline.plans.prices.sql import ACCEPTED_PRICES, PRICE_BASE_CHANGES
from hemline.plans.repricing.sql import DISCOUNTS_BELOW_COST

PRICE_BASE_LOAD = f"""
WITH accepted AS ({ACCEPTED_PRICES})
SELECT *, NULL::VARCHAR AS buyer_note FROM accepted
UNION ALL BY NAME SELECT * FROM price_base ANTI JOIN accepted USING (mdc)"""

PRICE_BASE_PARTIAL_UPSERT = f"""
WITH accepted AS ({ACCEPTED_PRICES})
SELECT accepted.*, buyer_note FROM accepted LEFT JOIN price_base USING (mdc)
UNION ALL BY NAME SELECT * FROM price_base ANTI JOIN accepted USING (mdc)"""

WAREHOUSE_STOCK_LOAD = f"""
SELECT DATE '2024-01-15' AS stock_date, brand, season, department, class_name, subclass, collection_name,
       model_code, mdk AS mdc, article, barcode, nomenclature, intake, prepack,
       {parse_quantity_sql("quantity_in_pack")} AS quantity_in_pack, {parse_quantity_sql("total")} AS total
FROM warehouse_remaining WHERE remaining_at >= TIMESTAMP '2024-01-15'"""

STORE_STOCK_BACKFILL = """
SELECT end_period::DATE + 1 AS stock_date, mdk AS mdc, warehouse_number AS store_number,
       sum(initial_status)::BIGINT AS eop_u
FROM store_balances WHERE end_period IS NOT NULL GROUP BY ALL"""

STORE_STOCK_LOAD = (
    f"SELECT * FROM ({STORE_STOCK_BACKFILL}) WHERE stock_date = DATE '2024-01-15'"
)

FUNNEL_VIEWS_UPDATE = (
    f"SELECT * EXCLUDE (source_file, row_no) FROM ({CORRECTED_FUNNEL})"
)

CARD_MERGE_REQUESTS = f"""
SELECT model_code, bundle_ids[1] AS target_imt, len(nm_ids) AS card_count,
       json_object('targetIMT', bundle_ids[1], 'nmIDs', nm_ids)::VARCHAR AS request_body
FROM ({SPLIT_MODELS})"""

CARD_MERGE_REQUESTS_BATCHED = f"""
WITH parts AS (SELECT *, unnest(range(0, len(nm_ids), 30)) AS skipped FROM ({SPLIT_MODELS}))
SELECT model_code, skipped // 30 + 1 AS request_no, bundle_ids[1] AS target_imt, len(part) AS card_count,
       json_object('targetIMT', bundle_ids[1], 'nmIDs', part)::VARCHAR AS request_body
FROM (SELECT *, nm_ids[skipped + 1:skipped + 30] AS part FROM parts)"""

_DISCOUNT_BODY = """json_object(
    'data', list(json_object('nmID', nm_id, 'price', price, 'discount', discount) ORDER BY place))::VARCHAR"""

DISCOUNT_REQUESTS = f"""
SELECT source_file, place // 999 + 1 AS request_no, count(*) AS item_count,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no, {_DISCOUNT_BODY} AS request_body
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1 AS place FROM discount_sheet)
GROUP BY source_file, request_no"""

_IS_LATEST = (
    "row_number() OVER (PARTITION BY nm_id ORDER BY source_file DESC, row_no DESC) = 1"
)

LATEST_DISCOUNT_REQUESTS = f"""
WITH latest AS (
    SELECT * FROM discount_sheet WHERE nm_id IS NOT NULL AND price IS NOT NULL AND discount IS NOT NULL
    QUALIFY {_IS_LATEST})
SELECT place // 999 + 1 AS request_no, count(*) AS item_count,
       min(nm_id) AS first_nm_id, max(nm_id) AS last_nm_id, {_DISCOUNT_BODY} AS request_body
FROM (SELECT *, row_number() OVER (ORDER BY nm_id) - 1 AS place FROM latest) GROUP BY request_no"""

CHANGED_PRICE_REQUESTS = f"""
WITH items AS (
    SELECT {parse_id_sql("nm_id")} AS card, max(new_price) AS price
    FROM ({PRICE_BASE_CHANGES}) JOIN cards ON {normalise_code_sql("vendor_code")} = mdc
    WHERE new_price > 0 AND new_price IS DISTINCT FROM old_price AND card IS NOT NULL GROUP BY card),
latest AS (SELECT nm_id AS card, discount FROM discount_sheet WHERE discount IS NOT NULL QUALIFY {_IS_LATEST})
SELECT card AS nm_id, (row_number() OVER (ORDER BY card) - 1) // 999 + 1 AS request_no, price,
       coalesce(discount, 0) AS discount
FROM items LEFT JOIN latest USING (card)"""

SALE_REQUESTS_BATCHED = f"""
WITH kept AS (
    SELECT *, {number("sale_price")} AS sale, row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1 AS place
    FROM sale_sheet WHERE coalesce(sale_price, '') = '' OR sale IS NOT NULL)
SELECT source_file, place // 999 + 1 AS request_no, place % 999 + 1 AS item_no, nm_id AS parent_sku,
       CASE WHEN isfinite(price) THEN price END AS price, sale AS sale_price,
       CASE WHEN sale IS NOT NULL THEN '2024-01-15T00:00:00+03:00' END AS sale_start_date,
       CASE WHEN sale IS NOT NULL THEN '2024-08-02T00:00:00+03:00' END AS sale_end_date,
       'partner-0001' AS partner_id
FROM kept"""

PUBLISHED_SKU_OVERVIEW = f"""
WITH loaded AS MATERIALIZED ({PRICE_BASE_LOAD}),
warehouse AS (SELECT {normalise_code_sql("mdc")} AS code, sum(total) AS held FROM ({WAREHOUSE_STOCK_LOAD}) GROUP BY code),
stores AS (SELECT {normalise_code_sql("mdc")} AS code, sum(eop_u) AS shelved FROM ({STORE_STOCK_LOAD}) GROUP BY code),
demand AS (
    SELECT {normalise_code_sql("code")} AS code, sum(view_count) AS shown, sum(order_count) AS ordered
    FROM ({CORRECTED_CARD_DAYS}) JOIN ({CARD_CODES}) USING (nm_id) GROUP BY 1),
losses AS (
    WITH price_base AS (FROM loaded)
    SELECT mdc AS code, count(*) AS losing FROM ({DISCOUNTS_BELOW_COST}) GROUP BY code)
SELECT mdc, price_retail, unit_cost, coalesce(held, 0) AS warehouse_units, coalesce(shelved, 0)::BIGINT AS store_units,
       coalesce(shown, 0)::BIGINT AS view_count, coalesce(ordered, 0)::BIGINT AS order_count,
       coalesce(losing, 0) AS below_cost_rows
FROM (SELECT *, mdc AS code FROM loaded) LEFT JOIN warehouse USING (code) LEFT JOIN stores USING (code)
     LEFT JOIN demand USING (code) LEFT JOIN losses USING (code)"""

SOURCE_DAY_ARCHIVE = """
SELECT source_table, moment::DATE AS source_date, count(*) AS row_count, count(DISTINCT mdk) AS sku_count,
       min(moment) AS first_at, max(moment) AS last_at
FROM (SELECT 'price_list' AS source_table, mdk, prices_on_date AS moment FROM price_list
      UNION ALL SELECT 'warehouse_remaining', mdk, remaining_at FROM warehouse_remaining
      UNION ALL SELECT 'store_balances', mdk, end_period FROM store_balances)
GROUP BY ALL"""
