"""Default business settings, which callers can override."""

from datetime import date, datetime, timedelta, timezone

# Default business day for queries over a data directory.
DEFAULT_DAY = date(2024, 1, 15)

# Marketplace parameters: time zone, maximum items per price request, maximum discount in
# percent, and sale duration in days.
MARKET_ZONE = timezone(timedelta(hours=3))
REQUEST_SIZE = 999
MAX_DISCOUNT = 99
SALE_DAYS = 200

# Seller account ID on the marketplace that receives sale prices.
PARTNER_ID = "partner-0001"


def today() -> date:
    """Return the current date in the marketplace time zone, regardless of the host's time zone."""
    return datetime.now(MARKET_ZONE).date()
