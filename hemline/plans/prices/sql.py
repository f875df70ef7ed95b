"""DuckDB reference SQL for the price queries on the default business day."""

from hemline.functions.sql import (
    normalise_code_sql,
    parse_money_sql,
    extract_zone_brand_sql,
)

IS_SHOP_PRICE = f"ends_with(price_zone, 'ПЗ1') AND brand = {extract_zone_brand_sql('price_zone')} AND mdk <> 'YW607-01X'"

# Maps back-office price change reasons to price types. Defined separately to stay independent of the code under test.
_LABELS = "MAP {'Красный ценник': 'Clearance', 'Регулярная цена': 'Regular', 'Специальная цена': 'Special price'}"
PRICE_TYPE = f"coalesce(({_LABELS})[reason_for_price_change], reason_for_price_change)"

NEWEST_LOTS = "SELECT * FROM cost_files QUALIFY date_up = max(date_up) OVER ()"


def _price_extract_sql(is_shop_price: str, cost_key: str) -> str:
    return f"""
WITH costs AS (SELECT {cost_key} AS cost_key, max(cost_rub) AS top_text FROM ({NEWEST_LOTS}) GROUP BY ALL),
collapsed AS (
    SELECT DISTINCT mdk, brand, season, department, class_name, subclass, intake,
           {PRICE_TYPE} AS price_type, {parse_money_sql("price")} AS amount, {parse_money_sql("top_text")} AS cost
    FROM price_list LEFT JOIN costs ON cost_key = {cost_key}
    WHERE prices_on_date >= TIMESTAMP '2024-01-15' AND {is_shop_price})
SELECT {normalise_code_sql("mdk")} AS mdc, brand AS brand_name, season AS season_code, department AS department_name,
       class_name AS mainclass_name, subclass AS subclass_name, intake, price_type,
       CAST(trunc(coalesce(amount, 0)) AS BIGINT) AS price_retail,
       CAST(coalesce(cost, 0) AS DECIMAL(18,2)) AS unit_cost
FROM collapsed"""


PRICE_BASE_EXTRACT = _price_extract_sql(IS_SHOP_PRICE, "mdk")

PRICE_EXTRACT_CASE_BLIND = _price_extract_sql(
    f"""upper(right(price_zone, 3)) = 'ПЗ1' AND upper(rtrim(mdk, ' ')) <> 'YW607-01X'
        AND upper(rtrim(brand, ' ')) = upper({extract_zone_brand_sql("price_zone")})""",
    "upper(rtrim(mdk, ' '))",
)

PRICE_KEY_CONFLICTS = f"""
SELECT mdc, count(*) AS row_count, count(DISTINCT offered) AS version_count,
       min(price_retail) AS min_price, max(price_retail) AS max_price,
       min(unit_cost) AS min_cost, max(unit_cost) AS max_cost
FROM ({PRICE_BASE_EXTRACT}) offered GROUP BY mdc HAVING count(*) > 1"""

ACCEPTED_PRICES = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({PRICE_BASE_EXTRACT})) QUALIFY count(*) OVER (PARTITION BY mdc) = 1"""

_COMPARED_COLUMNS = """brand_name department_name intake mainclass_name price_retail price_type season_code
    subclass_name unit_cost""".split()
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)

PRICE_BASE_CHANGES = f"""
WITH offered AS (SELECT DISTINCT mdc FROM ({PRICE_BASE_EXTRACT})),
marked AS (
    SELECT coalesce(o.mdc, b.mdc) AS mdc,
           list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS differing,
           CASE WHEN o.mdc IS NOT NULL AND a.mdc IS NULL THEN 'refused' WHEN b.mdc IS NULL THEN 'new'
                WHEN o.mdc IS NULL THEN 'not_offered' END AS one_sided,
           b.price_retail AS old_price, a.price_retail AS new_price,
           b.unit_cost AS old_cost, a.unit_cost AS new_cost
    FROM offered o LEFT JOIN ({ACCEPTED_PRICES}) a ON a.mdc = o.mdc FULL JOIN price_base b ON b.mdc = o.mdc)
SELECT mdc, coalesce(one_sided, if(len(differing) > 0, 'changed', 'same')) AS change_kind,
       if(one_sided IS NULL, differing, []) AS changed_columns, old_price, new_price, old_cost, new_cost
FROM marked"""

MONEY_TEXT_VALUES = f"""
SELECT origin, raw_text, {parse_money_sql("raw_text")} AS amount, count(*) AS row_count
FROM (SELECT 'price' AS origin, price AS raw_text FROM price_list
      UNION ALL SELECT 'cost', cost_rub FROM cost_files)
WHERE raw_text IS NOT NULL GROUP BY origin, raw_text"""

PRICE_ROW_OUTCOMES = f"""
SELECT brand,
       CASE WHEN prices_on_date IS NULL THEN 'no_date'
            WHEN prices_on_date < TIMESTAMP '2024-01-15' THEN 'past'
            WHEN price_zone IS NULL OR NOT ends_with(price_zone, 'ПЗ1') THEN 'other_zone'
            WHEN mdk IS NULL THEN 'no_sku'
            WHEN mdk = 'YW607-01X' THEN 'excluded'
            WHEN price_zone NOT LIKE '% % %' THEN 'bad_zone'
            WHEN brand IS DISTINCT FROM {extract_zone_brand_sql("price_zone")} THEN 'other_brand'
            WHEN {parse_money_sql("price")} IS NULL THEN 'zero_filled'
            ELSE 'priced' END AS outcome,
       count(*) AS row_count, count(DISTINCT mdk) AS sku_count
FROM price_list GROUP BY ALL"""

LATEST_TOP_COST = f"""
SELECT mdk, row_count, top_text, {parse_money_sql("top_text")} AS text_order_cost, amount_order_cost,
       text_order_cost IS DISTINCT FROM amount_order_cost AS differs
FROM (SELECT mdk, count(*) AS row_count, max(cost_rub) AS top_text, max({parse_money_sql("cost_rub")}) AS amount_order_cost
      FROM ({NEWEST_LOTS}) WHERE mdk IS NOT NULL GROUP BY mdk)"""

UPLOAD_COSTS = f"""
SELECT {normalise_code_sql("mdk")} AS mdc, date_up, max({parse_money_sql("cost_rub")}) AS unit_cost
FROM cost_files WHERE mdk IS NOT NULL AND date_up IS NOT NULL AND {parse_money_sql("cost_rub")} > 0 GROUP BY ALL"""

COST_UPLOAD_CHANGES = f"""
WITH uploads AS ({UPLOAD_COSTS})
SELECT later.mdc, later.date_up, earlier.date_up AS previous_date_up, earlier.unit_cost AS previous_cost,
       later.unit_cost, later.unit_cost::DOUBLE / earlier.unit_cost::DOUBLE AS cost_ratio
FROM uploads later ASOF JOIN uploads earlier ON later.mdc = earlier.mdc AND later.date_up > earlier.date_up
WHERE later.unit_cost <> earlier.unit_cost"""

LIST_PRICES = f"""
SELECT {normalise_code_sql("mdk")} AS mdc, prices_on_date::DATE AS list_date, min({parse_money_sql("price")}) AS list_price
FROM price_list WHERE prices_on_date IS NOT NULL AND {IS_SHOP_PRICE} AND {parse_money_sql("price")} > 0 GROUP BY ALL"""

PRICE_HISTORY_PERIODS = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY mdc ORDER BY list_date)
              - row_number() OVER (PARTITION BY mdc, list_price ORDER BY list_date) AS run
    FROM ({LIST_PRICES}))
SELECT mdc, min(list_date) AS valid_from,
       lead(min(list_date)) OVER (PARTITION BY mdc ORDER BY min(list_date)) AS valid_to,
       list_price, count(*) AS listed_days
FROM marked GROUP BY mdc, list_price, run"""

UPCOMING_PRICE_CHANGES = f"""
WITH prices AS ({LIST_PRICES}),
held AS (SELECT mdc, arg_max(list_price, list_date) AS current_price
         FROM prices WHERE list_date <= DATE '2024-01-15' GROUP BY mdc)
SELECT mdc, current_price, min(list_date) AS change_date, arg_min(list_price, list_date) AS next_price,
       next_price::DOUBLE / current_price::DOUBLE AS price_ratio
FROM held JOIN prices USING (mdc)
WHERE list_date > DATE '2024-01-15' AND list_price <> current_price GROUP BY mdc, current_price"""

MARGIN_HISTORY = f"""
SELECT p.mdc, list_date, list_price, unit_cost, date_up::DATE AS cost_date,
       CAST(list_price - unit_cost AS DECIMAL(18,2)) AS margin
FROM ({LIST_PRICES}) p LEFT JOIN ({UPLOAD_COSTS}) c ON c.mdc = p.mdc AND date_up::DATE <= list_date
QUALIFY row_number() OVER (PARTITION BY p.mdc, list_date ORDER BY date_up DESC) = 1"""

CATEGORY_MARGINS = """
SELECT CAST(3 - grouping(brand_name) - grouping(department_name) - grouping(mainclass_name) AS INT) AS group_depth,
       brand_name, department_name, mainclass_name, count(*) AS sku_count,
       count(*) FILTER (costed) AS costed_count,
       count(*) FILTER (costed AND price_retail < unit_cost) AS below_cost_count,
       count(*) FILTER (price_type = 'Clearance') AS clearance_count,
       CAST(sum(price_retail - unit_cost) FILTER (costed) AS DOUBLE)
           / CAST(sum(price_retail) FILTER (costed) AS DOUBLE) AS margin_share
FROM (SELECT *, price_retail > 0 AND unit_cost > 0 AS costed FROM price_base)
GROUP BY ROLLUP (brand_name, department_name, mainclass_name)"""
