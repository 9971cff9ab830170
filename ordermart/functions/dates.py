"""Order-date and event-time parsing.

Parsing is strict: a text must match one accepted layout exactly, with no
surrounding blanks, and name a real calendar day.  Anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

# Accepted order-date layouts: (regular expression of the exact shape, Spark datetime pattern).
ORDER_DATE_LAYOUTS = (
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", "M/d/yyyy H:mm"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
)

# Accepted audit-log time layouts.
EVENT_TIME_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "dd/MM/yyyy HH:mm"),
)


def _parse_layouts(text: Column, layouts) -> Column:
    """Timestamp of the first layout whose shape matches; NULL otherwise."""
    result = None
    for shape, pattern in layouts:
        parsed = F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))
        result = parsed if result is None else F.coalesce(result, parsed)
    return result


def order_date(column: str | Column, data_type=None) -> Column:
    """Calendar date of an order-date text; a DATE column passes through."""
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, DateType):
        return c
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    return F.to_date(_parse_layouts(c, ORDER_DATE_LAYOUTS))


def event_time(column: str | Column) -> Column:
    """Timestamp of an audit-log time text in any accepted layout."""
    c = F.col(column) if isinstance(column, str) else column
    return _parse_layouts(c, EVENT_TIME_LAYOUTS)


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")
