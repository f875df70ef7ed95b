"""JSON payloads for the marketplace APIs: individual items and the request bodies that wrap them."""

import json
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.columns import ColumnOrName, as_column
from hemline.settings import MARKET_ZONE, PARTNER_ID, SALE_DAYS, today

# Schemas for the three request types, using the marketplace APIs' field names.
DISCOUNT_BODY_SCHEMA = (
    "data array<struct<nmID: bigint, price: bigint, discount: bigint>>"
)
SALE_BODY_SCHEMA = (
    "items array<struct<price: double, parent_sku: string, sale_price: double,"
    " sale_start_date: string, sale_end_date: string>>, partner_id string"
)
MERGE_BODY_SCHEMA = "targetIMT bigint, nmIDs array<bigint>"


@dataclass(frozen=True)
class SaleTerms:
    """Seller account and sale period. The start defaults to today in the marketplace time zone."""

    partner_id: str = PARTNER_ID
    start_day: date = field(default_factory=today)
    days: int = SALE_DAYS

    def window(self) -> tuple[str, str]:
        """Return the sale's start and end, both at midnight, as ISO 8601 strings."""
        start = datetime.combine(self.start_day, time.min, MARKET_ZONE)
        return start.isoformat(), (start + timedelta(days=self.days)).isoformat()


def _json_object(**values: ColumnOrName) -> Column:
    fields = [as_column(value).alias(key) for key, value in values.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def discount_item(
    card_id: ColumnOrName, price: ColumnOrName, discount: ColumnOrName
) -> Column:
    """Build the JSON item for a card's price and discount; missing values are written as null."""
    return _json_object(nmID=card_id, price=price, discount=discount)


def discount_body(items: ColumnOrName) -> Column:
    """Build a discount request body from an array of JSON item strings."""
    return F.concat(F.lit('{"data":['), F.array_join(items, ","), F.lit("]}"))


def sale_item(
    sku: ColumnOrName, price: ColumnOrName, sale_price: ColumnOrName, terms: SaleTerms
) -> Column:
    """Build a SKU's JSON item. A missing price is written as null; a missing sale price omits the sale fields."""
    start, end = terms.window()
    item_with_sale = _json_object(
        price=price,
        parent_sku=sku,
        sale_price=sale_price,
        sale_start_date=F.lit(start),
        sale_end_date=F.lit(end),
    )
    return F.when(F.isnotnull(sale_price), item_with_sale).otherwise(
        _json_object(price=price, parent_sku=sku)
    )


def sale_body(items: ColumnOrName, terms: SaleTerms) -> Column:
    """Build a sale-price request body from an array of JSON item strings."""
    suffix = f'],"partner_id":{json.dumps(terms.partner_id)}}}'
    return F.concat(F.lit('{"items":['), F.array_join(items, ","), F.lit(suffix))


def merge_body(target_bundle_id: ColumnOrName, card_ids: ColumnOrName) -> Column:
    """Build a request body that merges an array of cards into the target bundle."""
    return _json_object(targetIMT=target_bundle_id, nmIDs=card_ids)
