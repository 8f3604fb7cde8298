"""Column expressions for the raw order time text and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable time: after optional surrounding white space, a four-digit year,
# one- or two-digit month, day, hour, minute and second, one space between the
# date and the time. Anything after the seconds is ignored.
TIME_PREFIX = r"^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: str | Column) -> Column:
    """Parse order time text as a UTC instant; unreadable text gives NULL.

    Canonical text (``yyyy-MM-dd HH:mm:ss`` exactly) is parsed directly; only
    other text pays for the regular expression that extracts the readable
    prefix, since ``coalesce`` stops at the first non-NULL result. Both paths
    parse strictly (so 2021-02-30 or hour 24 give NULL) with an explicit UTC
    offset, which keeps the result independent of the session time zone, and
    the fast path accepts a subset of what the prefix path accepts, with the
    same value.
    """
    text = _col(c)
    # Exactly 19 characters starting with a digit: a four-digit year, no sign.
    plain = (F.length(text) == 19) & F.substring(text, 1, 1).between("0", "9")
    canonical = F.when(plain, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    prefix = F.regexp_extract(text, TIME_PREFIX, 1)
    lenient = F.try_to_timestamp(F.concat(prefix, F.lit("Z")), F.lit("yyyy-M-d H:m:sX"))
    return F.coalesce(canonical, lenient)


def coerce_timestamp(c: str, data_type: str) -> Column:
    """Parse ``c`` unless its stored type already is a timestamp."""
    if data_type.startswith("timestamp"):
        return F.col(c).cast("timestamp")
    return parse_utc_timestamp(c)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole days from start to end, truncated toward zero.

    23h59m59s late is 0 days, 12 hours early is 0 days, 24 hours late is 1.
    """
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return F.call_function("div", micros, F.lit(86_400_000_000)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts).cast("timestamp")) / 86_400).cast("int"))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a DATE."""
    return F.trunc(utc_date(ts), "month")


def months_between_calendar(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months from ``earlier`` to ``later`` (12 × years + months); NULL-safe."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
