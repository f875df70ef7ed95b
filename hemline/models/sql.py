"""DuckDB SQL for price elasticity, the only model with a closed-form solution."""

from hemline.plans.funnel.sql import SKU_CARD_DAYS
from hemline.plans.prices.sql import PRICE_HISTORY_PERIODS

PRICE_ELASTICITY = f"""
WITH observations AS (
    SELECT nm_id, mdc, list_price, ln(list_price::DOUBLE) AS log_price, ln(1 + order_count::DOUBLE) AS log_orders
    FROM ({SKU_CARD_DAYS}) JOIN ({PRICE_HISTORY_PERIODS}) USING (mdc)
    WHERE order_count >= 0 AND journey_date >= valid_from AND coalesce(journey_date < valid_to, true)),
centred AS (
    SELECT nm_id, mdc, log_price - avg(log_price) OVER card AS x, log_orders - avg(log_orders) OVER card AS y,
           count(DISTINCT list_price) OVER card > 1 AS varies
    FROM observations WINDOW card AS (PARTITION BY nm_id))
SELECT department_name, count(DISTINCT nm_id) AS card_count, count(*) AS observation_count,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred LEFT JOIN price_base USING (mdc) GROUP BY department_name"""
