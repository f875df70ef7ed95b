"""Expressions for price type labels and price zones."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.columns import ColumnOrName, as_column

# Maps back-office price change reasons to price types.
PRICE_TYPES = {
    "Красный ценник": "Clearance",
    "Регулярная цена": "Regular",
    "Специальная цена": "Special price",
}


def price_type(reason: ColumnOrName, labels: Mapping[str, str] = PRICE_TYPES) -> Column:
    """Map a price change reason to its price type; unmapped reasons pass through unchanged."""
    reason = as_column(reason)
    return F.coalesce(
        *(
            F.when(reason == known_reason, label)
            for known_reason, label in labels.items()
        ),
        reason
    )


def extract_zone_brand(zone: ColumnOrName) -> Column:
    """Extract the brand between the first two spaces of a zone such as 'Зона Acme ПЗ1', or null if absent."""
    first_two_words = F.substring_index(zone, " ", 2)
    return F.when(
        first_two_words != as_column(zone), F.substring_index(first_two_words, " ", -1)
    )
