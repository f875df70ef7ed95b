"""DuckDB reference SQL for the card queries."""

from hemline.functions.sql import (
    parse_id_sql,
    normalise_code_sql,
    model,
    plain_code_sql,
)

VALID_CARDS = f"""
SELECT {model("vendor_code")} AS model_code, vendor_code, {parse_id_sql("c.nm_id")} AS nm_id, {parse_id_sql("c.imt_id")} AS imt_id
FROM cards c
WHERE (c.nm_id IS NULL) = ({parse_id_sql("c.nm_id")} IS NULL) AND (c.imt_id IS NULL) = ({parse_id_sql("c.imt_id")} IS NULL)"""

CARD_CODES = "SELECT nm_id, min(vendor_code) AS code FROM cards WHERE vendor_code IS NOT NULL GROUP BY nm_id"

SORTED_CARD_LIST = f"""
SELECT row_number() OVER (ORDER BY vendor_code NULLS LAST, nm_id NULLS LAST, imt_id NULLS LAST) AS list_no, *
FROM ({VALID_CARDS})"""

SPLIT_MODELS = f"""
SELECT model_code, count(DISTINCT imt_id) AS bundle_count, count(*) AS total_mdc,
       list_sort(list(DISTINCT imt_id), 'ASC', 'NULLS LAST') AS bundle_ids,
       list_sort(list(DISTINCT vendor_code), 'ASC', 'NULLS LAST') AS vendor_codes,
       list_sort(list(DISTINCT nm_id), 'ASC', 'NULLS LAST') AS nm_ids
FROM ({VALID_CARDS}) GROUP BY model_code HAVING bundle_count > 1"""

CARD_BUNDLE_MOVES = f"""
WITH members AS (
    SELECT DISTINCT model_code, nm_id, imt_id AS from_imt, min(imt_id) OVER (PARTITION BY model_code) AS to_imt
    FROM ({VALID_CARDS}) QUALIFY count(DISTINCT imt_id) OVER (PARTITION BY model_code) > 1)
SELECT *, EXISTS (SELECT 1 FROM members o WHERE o.nm_id = m.nm_id AND o.model_code IS DISTINCT FROM m.model_code)
          AS contested
FROM members m WHERE nm_id IS NOT NULL AND from_imt IS DISTINCT FROM to_imt"""

MERGE_FOLLOW_UP = f"""
SELECT model_code, bundle_ids[1] AS target_imt,
       CASE WHEN count(reply_id) = 0 THEN 'not_sent'
            WHEN bool_or(http_status BETWEEN 200 AND 299) THEN 'split_again' ELSE 'failing' END AS status,
       count(DISTINCT reply_id) AS attempts,
       first(http_status ORDER BY received_at DESC, reply_id DESC) AS last_status
FROM ({SPLIT_MODELS}) LEFT JOIN market_replies ON feed = 'merge' AND request_ref = model_code
GROUP BY model_code, target_imt"""

MIXED_BUNDLES = f"""
WITH members AS (
    SELECT *, count(DISTINCT nm_id) OVER (PARTITION BY imt_id, model_code) AS share
    FROM ({VALID_CARDS}) WHERE COLUMNS(*) IS NOT NULL)
SELECT imt_id, count(DISTINCT model_code) AS model_count, list_sort(list(DISTINCT model_code)) AS model_codes,
       count(DISTINCT nm_id) AS card_count, first(model_code ORDER BY share DESC, model_code) AS main_model
FROM members GROUP BY imt_id HAVING model_count > 1"""

BUNDLE_COMPONENTS = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT {model("vendor_code")} AS model_code, {parse_id_sql("imt_id")} AS bundle
    FROM cards WHERE model_code <> '' AND bundle IS NOT NULL),
reach(model_code, bundle) AS (
    SELECT * FROM members
    UNION
    SELECT r.model_code, onward.bundle
    FROM reach r JOIN members via ON via.bundle = r.bundle JOIN members onward ON onward.model_code = via.model_code)
SELECT model_code, min(bundle) AS component_id, count(*) OVER (PARTITION BY min(bundle)) AS model_count,
       count(*) AS bundle_count
FROM reach GROUP BY model_code"""

ALL_CODES = """
SELECT 'cards' AS origin, vendor_code AS code FROM cards
UNION ALL SELECT 'cost_files', mdk FROM cost_files
UNION ALL SELECT 'price_list', mdk FROM price_list
UNION ALL SELECT 'store_balances', mdk FROM store_balances
UNION ALL SELECT 'warehouse_remaining', mdk FROM warehouse_remaining"""

SKU_SPELLING_VARIANTS = f"""
SELECT {plain_code_sql("code")} AS plain_code, list_sort(list(DISTINCT code)) AS spellings,
       count(DISTINCT {normalise_code_sql("code")}) AS folded_count, count(DISTINCT origin) AS table_count, count(*) AS row_count
FROM ({ALL_CODES}) GROUP BY plain_code HAVING count(DISTINCT code) > 1"""

# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single-byte characters.
CARD_SKU_SUGGESTIONS = f"""
WITH strays AS (
    SELECT DISTINCT vendor_code, {plain_code_sql("vendor_code")} AS typed FROM cards ANTI JOIN price_base ON mdc = vendor_code),
pairs AS (
    SELECT vendor_code, mdc, typed, known,
           array_to_string(list_sort(list_distinct(string_split(typed || known, ''))), '') AS letters
    FROM strays, (SELECT mdc, {plain_code_sql("mdc")} AS known FROM price_base)
    WHERE abs(length(typed) - length(known)) <= 1 AND levenshtein(typed, known) <= 4),
alphabet AS (SELECT string_agg(chr(i::INT), '' ORDER BY i) AS one_byte FROM range(1, 128) t(i))
SELECT vendor_code, mdc,
       levenshtein(translate(typed, letters, one_byte), translate(known, letters, one_byte))::INT AS edit_distance
FROM pairs, alphabet
QUALIFY edit_distance <= 1 AND edit_distance = min(edit_distance) OVER (PARTITION BY vendor_code)"""

SKU_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {normalise_code_sql("code")} AS mdc, kind, link
    FROM (SELECT mdk AS code, 'barcode' AS kind, barcode AS link FROM warehouse_remaining
          UNION ALL SELECT vendor_code, 'card', nm_id FROM cards)
    WHERE code <> '' AND regexp_full_match(link, '[0-9]+')),
neighbours AS (SELECT DISTINCT a.mdc, b.mdc AS other FROM links a JOIN links b USING (kind, link)),
reach(mdc, other) AS (
    SELECT * FROM neighbours UNION SELECT r.mdc, n.other FROM reach r JOIN neighbours n ON n.mdc = r.other)
SELECT mdc, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY mdc HAVING group_size > 1"""
