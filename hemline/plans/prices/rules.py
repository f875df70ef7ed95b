"""Rules that determine which price list rows count as a SKU's shop price."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.columns import ColumnOrName, as_column
from hemline.functions.pricing import extract_zone_brand
from hemline.plans.prices.costs import CostOrder

# The name suffix of a brand's first price zone, and the SKUs excluded from the price base.
FIRST_ZONE = "ПЗ1"
EXCLUDED_CODES = ("YW607-01X",)


@dataclass(frozen=True)
class PriceRules:
    """Filters for shop prices: rows in the first zone of the SKU's own brand, for a SKU that is not excluded.

    With ``case_blind``, string comparisons mimic a database collation that ignores case and trailing spaces.
    ``cost_order`` sets how a SKU's lots are ranked to find its cost.
    """

    zone_suffix: str = FIRST_ZONE
    excluded_codes: tuple[str, ...] = EXCLUDED_CODES
    case_blind: bool = False
    cost_order: CostOrder = "text"

    def comparable(self, column: ColumnOrName) -> Column:
        """Normalise a string column for comparison according to ``case_blind``."""
        return F.lower(F.rtrim(column)) if self.case_blind else as_column(column)

    def in_zone(self) -> Column:
        """Check whether the price zone ends with ``zone_suffix``."""
        if not self.case_blind:
            return F.col("price_zone").endswith(self.zone_suffix)
        suffix = F.right("price_zone", F.lit(len(self.zone_suffix)))
        return self.comparable(suffix) == self.comparable(F.lit(self.zone_suffix))

    def not_excluded(self) -> Column:
        """Check whether the SKU code is non-null and not excluded. Uses the raw code, without ``normalise_code``."""
        excluded = [self.comparable(F.lit(code)) for code in self.excluded_codes]
        return F.col("mdk").isNotNull() & ~self.comparable("mdk").isin(excluded)

    def own_brand(self) -> Column:
        """Check whether the brand in the zone name matches the row's brand. Two-word brands never match."""
        return self.comparable(extract_zone_brand("price_zone")) == self.comparable(
            "brand"
        )

    def is_shop_price(self) -> Column:
        """Check whether the row passes the zone, exclusion and brand rules."""
        return self.in_zone() & self.not_excluded() & self.own_brand()


DEFAULT_RULES = PriceRules()
