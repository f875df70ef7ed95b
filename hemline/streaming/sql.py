"""DuckDB reference SQL for each stream's final result after all input has been processed."""

from hemline.functions.sql import (
    normalise_code_sql,
    parse_money_sql,
    parse_quantity_sql,
)
from hemline.plans.cards.sql import SPLIT_MODELS
from hemline.plans.funnel.sql import CORRECTED_FUNNEL
from hemline.plans.prices.sql import IS_SHOP_PRICE, NEWEST_LOTS, PRICE_TYPE
from hemline.plans.repricing.sql import PARSED_REPLIES, json_integer

STREAM_STORE_STOCK = """
SELECT mdk AS mdc, warehouse_number AS store_number, end_period::DATE AS balance_date,
       sum(initial_status)::BIGINT AS eop_u, count(*) AS row_count
FROM store_balances WHERE end_period IS NOT NULL GROUP BY mdc, store_number, balance_date
QUALIFY balance_date = max(balance_date) OVER (PARTITION BY mdc, store_number)"""

STREAM_WAREHOUSE_INGEST = f"""
SELECT remaining_at::DATE AS stock_date, brand, department, count(*) AS row_count,
       sum({parse_quantity_sql("total")}) AS total_units, count(*) - count({parse_quantity_sql("total")}) AS unknown_totals
FROM warehouse_remaining WHERE remaining_at IS NOT NULL GROUP BY ALL"""

STREAM_PRICE_UPSERT = f"""
WITH winners AS (
    SELECT {normalise_code_sql("mdk")} AS mdc, {PRICE_TYPE} AS new_type,
           trunc(coalesce({parse_money_sql("price")}, 0))::BIGINT AS new_price, prices_on_date AS priced_at
    FROM price_list WHERE prices_on_date < TIMESTAMP '2024-01-16' AND {IS_SHOP_PRICE}
    QUALIFY row_number() OVER (PARTITION BY mdc ORDER BY priced_at DESC, new_price DESC, new_type NULLS LAST) = 1)
SELECT mdc, if(priced_at IS NULL, price_type, new_type) AS price_type,
       coalesce(new_price, price_retail) AS price_retail, priced_at, unit_cost, buyer_note
FROM price_base FULL JOIN winners USING (mdc)"""

STREAM_LATEST_COST = f"""
SELECT *, coalesce({parse_money_sql("top_text")}, 0)::DECIMAL(18,2) AS unit_cost
FROM (SELECT mdk, date_up, max(cost_rub) AS top_text FROM ({NEWEST_LOTS}) WHERE mdk IS NOT NULL GROUP BY ALL)"""

STREAM_FUNNEL_UPDATES = f"""
SELECT nm_id, journey_date, view_count, order_count, source_file, row_no FROM ({CORRECTED_FUNNEL})"""

STREAM_SPLIT_MODELS = f"SELECT model_code, bundle_count, bundle_ids[1] AS target_imt, nm_ids FROM ({SPLIT_MODELS})"

STREAM_REPLY_HEALTH = f"""
SELECT feed, date_trunc('hour', received_at) AS hour_start, count(*) AS reply_count,
       count(*) FILTER (http_status BETWEEN 200 AND 299) AS accepted_count,
       count(*) FILTER (http_status = 429) AS throttled_count,
       reply_count - accepted_count - throttled_count AS failed_count,
       coalesce(sum({json_integer("errorCount")}), 0)::BIGINT AS item_errors
FROM ({PARSED_REPLIES}) GROUP BY feed, hour_start"""
