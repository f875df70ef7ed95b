"""Date and local timestamp expressions that are independent of the session time zone.

Predicates compare the raw column with literals, allowing predicate pushdown and the use of database indexes.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.columns import ColumnOrName, as_column

ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(days=7)

# Spreadsheets store dates as the number of days since this epoch.
SPREADSHEET_EPOCH = date(1899, 12, 30)


def on_or_after(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a date or timestamp is on or after ``day``."""
    return as_column(timestamp) >= F.lit(day)


def before(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a date or timestamp is before the start of ``day``."""
    return as_column(timestamp) < F.lit(day)


def in_days_before(timestamp: ColumnOrName, day: date, lookback_days: int) -> Column:
    """Check whether a date or timestamp falls within the ``lookback_days`` full days before ``day``."""
    return on_or_after(timestamp, day - timedelta(days=lookback_days)) & before(
        timestamp, day
    )


def is_previous_day(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a date or timestamp falls on the day before ``day``."""
    return in_days_before(timestamp, day, 1)


def calendar_day(timestamp: ColumnOrName) -> Column:
    """Return the date of a local timestamp; midnight belongs to the new day."""
    return as_column(timestamp).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a local timestamp to the hour. ``date_trunc`` would convert it to the session time zone."""
    day = calendar_day(timestamp)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.hour(timestamp), F.lit(0), F.lit(0)
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_serial_date(text: ColumnOrName) -> Column:
    """Parse a spreadsheet serial date of up to five digits, returning null if it is invalid."""
    text = as_column(text)
    return F.date_add(
        F.lit(SPREADSHEET_EPOCH),
        F.when(text.rlike(r"^[0-9]{1,5}\z"), text.try_cast("int")),
    )
