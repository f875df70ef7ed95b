"""DuckDB reference SQL for the expected results of the stock queries on the default business day."""

from hemline.functions.sql import (
    normalise_code_sql,
    model,
    parse_quantity_sql,
    remove_spaces_sql,
)
from hemline.plans.prices.sql import PRICE_HISTORY_PERIODS


def _daily_units_sql(sku_expr: str) -> str:
    return f"""
SELECT {sku_expr} AS mdc, warehouse_number AS store_number, end_period::DATE AS day,
       sum(initial_status)::BIGINT AS units
FROM store_balances WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""


DAILY_UNITS = _daily_units_sql("mdk")
NORMALISED_DAILY_UNITS = _daily_units_sql(normalise_code_sql("mdk"))

WAREHOUSE_UNITS = f"""
SELECT {normalise_code_sql("mdk")} AS mdc, sum(coalesce({parse_quantity_sql("total")}, 0)) AS held
FROM warehouse_remaining WHERE remaining_at >= TIMESTAMP '2024-01-15' AND mdk IS NOT NULL GROUP BY ALL"""

UNREADABLE_QUANTITIES = f"""
SELECT origin, raw_text, if({remove_spaces_sql("raw_text")} = '', 'blank', 'unreadable') AS fault,
       count(*) AS row_count, count(DISTINCT mdk) AS sku_count
FROM (SELECT 'total' AS origin, total AS raw_text, mdk FROM warehouse_remaining
      UNION ALL SELECT 'quantity_in_pack', quantity_in_pack, mdk FROM warehouse_remaining)
WHERE raw_text IS NOT NULL AND ({remove_spaces_sql("raw_text")} = '' OR {parse_quantity_sql("raw_text")} IS NULL)
GROUP BY origin, raw_text"""

WAREHOUSE_STOCK_CHANGES = f"""
WITH parsed AS (
    SELECT *, remaining_at::DATE AS day, coalesce({parse_quantity_sql("total")}, 0) AS units FROM warehouse_remaining),
totals AS (
    SELECT mdk AS mdc, barcode,
           round(sum(units) FILTER (day = DATE '2024-01-14'), 3) AS old_total,
           round(sum(units) FILTER (day = DATE '2024-01-15'), 3) AS new_total
    FROM parsed GROUP BY ALL)
SELECT *, CASE WHEN old_total IS NULL THEN 'arrived' WHEN new_total IS NULL THEN 'gone'
               WHEN new_total > old_total THEN 'up' ELSE 'down' END AS change_kind
FROM totals WHERE old_total IS DISTINCT FROM new_total"""

NETWORK_STOCK_POSITION = f"""
WITH shelves AS (
    SELECT {normalise_code_sql("mdk")} AS mdc, warehouse_number, sum(initial_status) AS units
    FROM store_balances WHERE end_period::DATE = DATE '2024-01-14' AND mdk IS NOT NULL GROUP BY ALL),
stores AS (
    SELECT mdc, sum(units) AS shelved, count(warehouse_number) FILTER (units > 0) AS stocked FROM shelves GROUP BY mdc)
SELECT mdc, coalesce(held, 0) AS warehouse_units, coalesce(shelved, 0)::BIGINT AS store_units,
       warehouse_units + store_units AS total_units, coalesce(stocked, 0) AS stores_in_stock
FROM ({WAREHOUSE_UNITS}) FULL JOIN stores USING (mdc)"""

STOCKED_WITHOUT_CARD = f"""
WITH codes AS (SELECT {normalise_code_sql("vendor_code")} AS code FROM cards WHERE vendor_code IS NOT NULL)
SELECT mdc, warehouse_units, store_units,
       {model("mdc")} IN (SELECT {model("code")} FROM codes) AS model_listed, price_retail
FROM ({NETWORK_STOCK_POSITION}) LEFT JOIN price_base USING (mdc)
WHERE (warehouse_units > 0 OR store_units > 0) AND mdc NOT IN (SELECT code FROM codes)"""

STORE_REFILL_ALLOCATION = f"""
WITH days AS ({NORMALISED_DAILY_UNITS}),
needs AS (
    SELECT mdc, store_number, max(earlier.units) AS wanted
    FROM days closing JOIN days earlier USING (mdc, store_number)
    WHERE closing.day = DATE '2024-01-14' AND closing.units <= 0 AND earlier.day < closing.day AND earlier.units > 0
    GROUP BY ALL),
queued AS (
    SELECT *, floor(least(greatest(coalesce(held, 0), 0), 1e30))::HUGEINT AS supply,
           sum(wanted) OVER (PARTITION BY mdc ORDER BY wanted DESC, store_number) AS reached
    FROM needs LEFT JOIN ({WAREHOUSE_UNITS}) USING (mdc))
SELECT mdc, store_number, wanted, (least(reached, supply) - least(reached - wanted, supply))::BIGINT AS allocated
FROM queued"""

STOCKOUT_SPELLS = f"""
WITH days AS ({DAILY_UNITS}),
bare AS (SELECT mdc, store_number, day FROM days WHERE units <= 0),
starts AS (SELECT * FROM bare EXCEPT SELECT mdc, store_number, day + 1 FROM bare),
ends AS (SELECT * FROM bare EXCEPT SELECT mdc, store_number, day - 1 FROM bare),
spells AS (
    SELECT mdc, store_number, s.day AS first_day, min(e.day) AS last_day
    FROM starts s JOIN ends e USING (mdc, store_number) WHERE e.day >= s.day GROUP BY ALL)
SELECT s.*, last_day - first_day + 1 AS day_count, d.units IS NOT NULL AS refilled
FROM spells s LEFT JOIN days d ON d.mdc = s.mdc AND d.store_number = s.store_number AND d.day = last_day + 1"""

STORE_DAYS_OF_COVER = f"""
WITH days AS ({DAILY_UNITS}),
steps AS (
    SELECT mdc, store_number, count(*) AS seen, sum(greatest(a.units - b.units, 0)) AS fallen
    FROM days a JOIN days b USING (mdc, store_number)
    WHERE b.day = a.day + 1 AND b.day <= DATE '2024-01-14' GROUP BY ALL)
SELECT mdc, store_number, units, coalesce(seen, 0) AS step_count, coalesce(fallen, 0)::BIGINT AS outflow,
       units::DOUBLE * step_count / nullif(outflow, 0) AS days_of_cover
FROM days LEFT JOIN steps USING (mdc, store_number) WHERE day = DATE '2024-01-14' AND units > 0"""

IDLE_STORE_STOCK = f"""
WITH idle AS (
    SELECT mdc, store_number, min(units) AS units FROM ({DAILY_UNITS})
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-14' GROUP BY ALL
    HAVING count(DISTINCT units) = 1 AND count(*) FILTER (day IN (DATE '2024-01-01', DATE '2024-01-14')) = 2),
valued AS (
    SELECT idle.*, units * unit_cost::DECIMAL(38,2) AS tied_cost
    FROM idle JOIN price_base ON price_base.mdc = {normalise_code_sql("idle.mdc")} WHERE units > 0 AND unit_cost > 0)
SELECT store_number, row_number() OVER (PARTITION BY store_number ORDER BY tied_cost DESC, mdc)::INT AS rank_no,
       mdc, units, tied_cost
FROM valued QUALIFY rank_no <= 5"""

STOCK_VALUATION = f"""
SELECT (2 - grouping(store_number) - grouping(department_name))::INT AS group_depth, store_number, department_name,
       coalesce(sum(s.units), 0)::BIGINT AS units,
       coalesce(sum(s.units * price_retail) FILTER (price_retail > 0), 0)::BIGINT AS retail_value,
       coalesce(sum(s.units) FILTER (coalesce(price_retail, 0) <= 0), 0)::BIGINT AS unpriced_units,
       coalesce(sum(s.units * unit_cost::DECIMAL(38,2)) FILTER (unit_cost > 0), 0) AS cost_value,
       coalesce(sum(s.units) FILTER (coalesce(unit_cost, 0) <= 0), 0)::BIGINT AS uncosted_units
FROM ({NORMALISED_DAILY_UNITS}) s LEFT JOIN price_base USING (mdc)
WHERE day = DATE '2024-01-14' AND s.units > 0 GROUP BY ROLLUP (store_number, department_name)"""

STORE_FEED_GAPS = """
WITH copies AS (SELECT *, count(*) AS times FROM store_balances GROUP BY ALL),
firsts AS (SELECT warehouse_number AS store_number, min(end_period)::DATE AS first_day
           FROM store_balances WHERE warehouse_number IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT store_number, unnest(generate_series(first_day, DATE '2024-01-14', INTERVAL 1 DAY))::DATE AS balance_date
    FROM firsts)
SELECT store_number, balance_date, if(count(times) = 0, 'missing', 'doubled') AS fault,
       coalesce(sum(times), 0)::BIGINT AS row_count
FROM calendar LEFT JOIN copies ON warehouse_number = store_number AND end_period::DATE = balance_date
GROUP BY store_number, balance_date HAVING count(*) FILTER (times % 2 = 1) = 0"""

STORE_STOCK_LEDGER = f"""
WITH periods AS MATERIALIZED ({PRICE_HISTORY_PERIODS}),
priced AS (
    SELECT r.*, date_trunc('week', day)::DATE AS week_start, coalesce(
        (SELECT arg_max(list_price, valid_from) FROM periods p WHERE p.mdc = r.mdc AND valid_from <= day),
        (SELECT arg_min(list_price, valid_from) FROM periods p WHERE p.mdc = r.mdc), 0)::DECIMAL(38,2) AS price
    FROM ({NORMALISED_DAILY_UNITS}) r),
steps AS MATERIALIZED (
    SELECT *, lag(units) OVER pair AS held, lag(price) OVER pair AS old_price, lead(week_start) OVER pair AS next_week
    FROM priced WINDOW pair AS (PARTITION BY mdc, store_number ORDER BY day)),
weeks AS (
    SELECT store_number, week_start, sum(if(held IS NULL, units * price, 0)) AS first_seen_value,
           sum(greatest(units - held, 0) * price) AS inflow_value,
           sum(greatest(held - units, 0) * price) AS outflow_value,
           coalesce(sum(held * (price - old_price)), 0) AS repriced_value
    FROM steps GROUP BY ALL),
closed AS (
    SELECT *, (SELECT sum(units * price) FROM steps s
               WHERE s.store_number = w.store_number AND s.week_start <= w.week_start
                 AND coalesce(next_week, 'infinity') > w.week_start) AS closing_value
    FROM weeks w)
SELECT store_number, week_start,
       lag(closing_value, 1, 0) OVER (PARTITION BY store_number ORDER BY week_start) AS opening_value,
       * EXCLUDE (store_number, week_start)
FROM closed"""
