"""DuckDB equivalents of this package's column expressions, used in each query's reference SQL."""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def parse_money_sql(text: str) -> str:
    """Return SQL that parses a monetary amount."""
    cleaned = f"trim(replace(replace({text}, chr(160), ''), ',', '.'), ' ')"
    return f"(CASE WHEN regexp_full_match({cleaned}, '{_DECIMAL}') THEN TRY_CAST({cleaned} AS DECIMAL(18,2)) END)"


def number(text: str) -> str:
    """Return SQL that parses a finite number from a sheet cell."""
    cleaned = f"trim({text}, ' ')"
    value = f"TRY_CAST({cleaned} AS DOUBLE)"
    is_well_formed = f"regexp_full_match({cleaned}, '{_DECIMAL}([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_well_formed} AND isfinite({value}) THEN {value} END)"


def remove_spaces_sql(text: str) -> str:
    """Return SQL that removes regular and no-break spaces."""
    return f"replace(replace({text}, chr(160), ''), ' ', '')"


def parse_quantity_sql(text: str) -> str:
    """Return SQL that parses a warehouse quantity."""
    return f"(CASE WHEN {remove_spaces_sql(text)} = '' THEN 0 ELSE {number(remove_spaces_sql(text))} END)"


def parse_id_sql(text: str) -> str:
    """Return SQL that parses a card or bundle ID."""
    value = f"TRY_CAST(trim({text}, ' ') AS BIGINT)"
    return f"(CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN {value} END)"


def day(text: str) -> str:
    """Return SQL that parses a date in strict yyyy-MM-dd format."""
    value = f"TRY_CAST({text} AS DATE)"
    return f"(CASE WHEN length({text}) = 10 AND CAST({value} AS VARCHAR) = {text} THEN {value} END)"


def normalise_code_sql(code: str) -> str:
    """Return SQL that replaces Cyrillic Х and х in a SKU code with Latin X and x."""
    return f"translate({code}, 'Хх', 'Xx')"


def plain_code_sql(code: str) -> str:
    """Return SQL that converts a SKU code to its canonical form."""
    return f"translate(trim({code}, ' '), 'Ххabcdefghijklmnopqrstuvwxyz', 'XXABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def model(code: str) -> str:
    """Return SQL that extracts the product model from a SKU code."""
    return f"string_split({code}, '-')[1]"


def extract_zone_brand_sql(zone: str) -> str:
    """Return SQL that extracts the brand from a price zone name."""
    return f"(CASE WHEN len(string_split({zone}, ' ')) > 2 THEN string_split({zone}, ' ')[2] END)"
