"""DuckDB reference SQL for the funnel queries on the default business day."""

from hemline.functions.sql import day, normalise_code_sql, model
from hemline.plans.cards.sql import CARD_CODES, SPLIT_MODELS
from hemline.plans.prices.sql import PRICE_HISTORY_PERIODS
from hemline.plans.stock.sql import NETWORK_STOCK_POSITION

RANKED_EXPORT = f"""
SELECT *, nm_id IS NOT NULL AND journey_date IS NOT NULL AS valid,
       row_number() OVER (PARTITION BY nm_id, journey_date ORDER BY source_file DESC, row_no DESC) AS place
FROM (SELECT *, {day("day_text")} AS journey_date FROM funnel_export)"""

CORRECTED_FUNNEL = f"""
SELECT j.* REPLACE (if(e.row_no IS NULL, j.view_count, e.view_count) AS view_count), e.source_file, e.row_no
FROM customer_journey j LEFT JOIN ({RANKED_EXPORT}) e
  ON e.nm_id = j.nm_id AND e.journey_date = j.journey_date AND e.place = 1"""


def _card_days_sql(funnel: str) -> str:
    return f"""
SELECT nm_id, journey_date, max(view_count) AS view_count, max(open_count) AS open_count,
       max(cart_count) AS cart_count, max(order_count) AS order_count, max(order_amount) AS order_amount
FROM {funnel} GROUP BY nm_id, journey_date"""


CARD_DAYS = _card_days_sql("customer_journey")
CORRECTED_CARD_DAYS = _card_days_sql(f"({CORRECTED_FUNNEL})")
LAST_WEEK = f"SELECT * FROM ({CARD_DAYS}) WHERE journey_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'"

FUNNEL_EXPORT_OUTCOMES = f"""
WITH marked AS (
    SELECT source_file,
           CASE WHEN NOT valid THEN 'invalid' WHEN place > 1 THEN 'overruled'
                WHEN count(j.nm_id) = 0 THEN 'unmatched'
                WHEN bool_or(j.view_count IS DISTINCT FROM e.view_count) THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM ({RANKED_EXPORT}) e LEFT JOIN customer_journey j ON j.nm_id = e.nm_id AND j.journey_date = e.journey_date
    GROUP BY source_file, row_no, valid, place)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (outcome = 'invalid') AS invalid_rows,
       count(*) FILTER (outcome = 'overruled') AS overruled_rows,
       count(*) FILTER (outcome = 'unmatched') AS unmatched_rows,
       count(*) FILTER (outcome = 'changed') AS changed_rows,
       count(*) FILTER (outcome = 'unchanged') AS unchanged_rows
FROM marked GROUP BY source_file"""

MODEL_FUNNEL_WEEKLY = f"""
SELECT {model("code")} AS model_code, date_trunc('week', journey_date)::DATE AS week_start,
       count(DISTINCT nm_id) AS card_count,
       coalesce(sum(d.view_count), 0)::BIGINT AS view_count, coalesce(sum(d.open_count), 0)::BIGINT AS open_count,
       coalesce(sum(d.cart_count), 0)::BIGINT AS cart_count, coalesce(sum(d.order_count), 0)::BIGINT AS order_count,
       coalesce(sum(d.order_amount), 0) AS order_amount,
       CASE WHEN sum(d.view_count) > 0 THEN coalesce(sum(d.order_count), 0) / sum(d.view_count) END AS order_rate
FROM ({CORRECTED_CARD_DAYS}) d LEFT JOIN ({CARD_CODES}) USING (nm_id) GROUP BY model_code, week_start"""

FUNNEL_VIEW_SPIKES = f"""
WITH viewed AS (SELECT * FROM ({CORRECTED_CARD_DAYS}) WHERE view_count > 0)
SELECT nm_id, d.journey_date, d.view_count, median(h.view_count::DOUBLE) AS usual_views, count(*) AS history_days
FROM viewed d JOIN viewed h USING (nm_id) WHERE d.journey_date - h.journey_date BETWEEN 1 AND 14
GROUP BY nm_id, d.journey_date, d.view_count HAVING history_days >= 7 AND d.view_count > 5 * usual_views"""

CARD_REVENUE_CLASSES = f"""
WITH revenues AS (SELECT nm_id, sum(order_amount) AS revenue FROM ({CARD_DAYS}) GROUP BY nm_id HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS rank_no, sum(revenue) OVER best AS reached, sum(revenue) OVER () AS total
    FROM revenues WINDOW best AS (ORDER BY revenue DESC, nm_id))
SELECT nm_id, revenue, rank_no, reached::DOUBLE / total::DOUBLE AS running_share,
       CASE WHEN (reached - revenue) * 5 < total * 4 THEN 'A'
            WHEN (reached - revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked"""

MERGE_PRIORITY = f"""
WITH members AS (
    SELECT model_code, bundle_ids[1] AS target_imt, unnest(nm_ids)::VARCHAR AS nm_id FROM ({SPLIT_MODELS})),
models AS (
    SELECT model_code, target_imt, coalesce(sum(order_amount), 0) AS order_amount,
           coalesce(sum(view_count), 0)::BIGINT AS view_count
    FROM members LEFT JOIN ({LAST_WEEK}) USING (nm_id) GROUP BY model_code, target_imt)
SELECT *, row_number() OVER (ORDER BY order_amount DESC, view_count DESC, model_code NULLS LAST) AS send_no
FROM models"""

VIEWED_WITHOUT_STOCK = f"""
WITH opened AS (
    SELECT nm_id, {normalise_code_sql("code")} AS mdc, sum(open_count)::BIGINT AS open_count,
           coalesce(sum(order_count), 0)::BIGINT AS order_count
    FROM ({LAST_WEEK}) JOIN ({CARD_CODES}) USING (nm_id) GROUP BY nm_id, code)
SELECT opened.*, coalesce(store_units, 0) AS store_units, coalesce(stores_in_stock, 0) AS stores_in_stock
FROM opened LEFT JOIN ({NETWORK_STOCK_POSITION}) USING (mdc)
WHERE open_count > 0 AND coalesce(warehouse_units, 0) <= 0"""

SKU_CARD_DAYS = f"""
SELECT nm_id, {normalise_code_sql("code")} AS mdc, journey_date, order_count
FROM ({CARD_DAYS}) JOIN ({CARD_CODES}) USING (nm_id) WHERE order_count IS NOT NULL"""

PRICE_CUT_UPLIFT = f"""
WITH periods AS ({PRICE_HISTORY_PERIODS}),
cuts AS (
    SELECT mdc, b.valid_from AS cut_date, a.list_price AS old_price, b.list_price AS new_price
    FROM periods a JOIN periods b USING (mdc) WHERE a.valid_to = b.valid_from AND b.list_price < a.list_price),
compared AS (
    SELECT cuts.*,
           count(*) FILTER (journey_date < cut_date) AS days_before,
           count(*) FILTER (journey_date >= cut_date) AS days_after,
           sum(order_count) FILTER (journey_date < cut_date)::BIGINT AS orders_before,
           sum(order_count) FILTER (journey_date >= cut_date)::BIGINT AS orders_after
    FROM cuts JOIN ({SKU_CARD_DAYS}) USING (mdc) WHERE journey_date - cut_date BETWEEN -7 AND 6 GROUP BY ALL)
SELECT *, CASE WHEN orders_before > 0 THEN (orders_after / days_after) / (orders_before / days_before) END AS uplift
FROM compared WHERE days_before > 0 AND days_after > 0"""
