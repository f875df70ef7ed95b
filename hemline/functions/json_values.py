"""Strict parsing of external JSON, independent of session settings and input length.

``from_json`` alone cannot distinguish 5 from "5", rounds long decimals and ignores trailing content. To avoid
this, every number and string is first encoded as a string with a space as its type marker: a suffix for
numbers and a prefix for strings. The parser then handles both as strings. ``parse_object``, ``as_object``
and ``as_array`` return values in this encoding, and the ``as_`` functions expect it as input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.columns import ColumnOrName, as_column

_STRING_CONTENT = r'(?:[^"\\]++|\\(?s:.))*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# An unterminated string consumes the rest of the input. A number in key position is not matched.
_SCALAR = rf'"({_STRING_CONTENT})(?:"|\\?\z)|(?<![0-9])({_NUMBER})(?![ \t\r\n]*+:)'
_MARKED_SCALAR = rf'"(?:([^" ]++) "| ({_STRING_CONTENT})("))'

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
    "columnNameOfCorruptRecord": "fault",
}


def _parse_members(
    encoded: Column, keys: tuple[str, ...], *internal_fields: str
) -> Column:
    """Parse an encoded object. Its keys are space-prefixed, so they cannot collide with ``internal_fields``."""
    fields = [*(f"` {key}`" for key in keys), *internal_fields]
    return F.from_json(
        encoded, ", ".join(f"{field} string" for field in fields), _STRICT_JSON_OPTIONS
    )


def _members_to_struct(objects: Column, keys: tuple[str, ...]) -> Column:
    """Convert an array of at most one parsed object to a struct with a field per key, or null if empty."""
    return F.get(
        F.transform(
            objects, lambda obj: F.struct(*(obj[f" {key}"].alias(key) for key in keys))
        ),
        0,
    )


def parse_object(text: ColumnOrName, *keys: str) -> Column:
    """Extract ``keys`` into a struct, returning null unless the text is exactly one complete JSON object.

    Duplicate keys resolve to the last value. To detect trailing content, a sentinel field is inserted before
    the final brace; it appears at the top level only if that brace closes the first object.
    """
    encoded = F.regexp_replace(F.btrim(text, F.lit(" \t\r\n")), _SCALAR, '"$2 $1"')
    with_sentinel = F.regexp_replace(
        F.regexp_replace(encoded, r"^\{[ \t\r\n]*+\}", '{"":0}'), r"\}\z", ',"seal":""}'
    )
    parsed = F.when(
        as_column(text).rlike(r"^[ \t\r\n]*+\{"),
        _parse_members(with_sentinel, keys, "seal", "fault"),
    )
    return _members_to_struct(
        F.filter(
            F.array(parsed), lambda obj: obj["seal"].isNotNull() & obj["fault"].isNull()
        ),
        keys,
    )


def as_object(value: ColumnOrName, *keys: str) -> Column:
    """Extract ``keys`` from an encoded JSON object into a struct; return null for any other value."""
    value = as_column(value)
    return F.when(
        value.startswith("{"),
        _members_to_struct(F.array(_parse_members(value, keys)), keys),
    )


def as_array(value: ColumnOrName) -> Column:
    """Extract the elements of an encoded JSON array; return null for any other value."""
    return F.when(
        as_column(value).startswith("["),
        F.from_json(value, "array<string>", _STRICT_JSON_OPTIONS),
    )


def as_integer(value: ColumnOrName) -> Column:
    """Decode a JSON integer that fits in a bigint; return null for any other value."""
    return F.regexp_extract(value, r"^(-?[0-9]+) \z", 1).try_cast("bigint")


def as_text(value: ColumnOrName) -> Column:
    """Decode a JSON string; return null for any other value."""
    return F.when(as_column(value).startswith(" "), F.substr(value, F.lit(2)))


def as_json(value: ColumnOrName) -> Column:
    """Decode an array or object back to JSON text, preserving numeric literals exactly."""
    return F.regexp_replace(value, _MARKED_SCALAR, "$1$3$2$3")
