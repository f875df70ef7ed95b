"""Normalisation and parsing of SKU codes such as 'ABC123-01X'."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.columns import ColumnOrName

# Cyrillic homoglyphs mistyped in SKU codes, mapped to their Latin equivalents.
HOMOGLYPHS = {"Х": "X", "х": "x"}


def normalise_code(code: ColumnOrName) -> Column:
    """Replace only Cyrillic Х and х with Latin X and x to match the codes in the price base."""
    for cyrillic, latin in HOMOGLYPHS.items():
        code = F.replace(code, F.lit(cyrillic), F.lit(latin))
    return code


def plain_code(code: ColumnOrName) -> Column:
    """Return the canonical code: homoglyphs replaced, spaces trimmed and ASCII letters uppercased."""
    return F.translate(
        F.trim(normalise_code(code)), string.ascii_lowercase, string.ascii_uppercase
    )


def model_code(code: ColumnOrName) -> Column:
    """Extract the product model: the prefix before the first dash, or the whole code if it has no dash."""
    return F.substring_index(code, "-", 1)
