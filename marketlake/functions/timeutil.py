"""Time helpers that do not depend on the session time zone.

All stored timestamps are instants. Days, hours and months are taken in UTC from the
microsecond count, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.config import micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ts_literal(ts: datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.timestamp_micros(F.lit(micros(ts)))


def date_literal(d: date) -> Column:
    return F.lit(d)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(us / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def midnight_utc(d: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    col = F.col(d) if isinstance(d, str) else d
    return F.timestamp_micros(F.unix_date(col).cast("long") * F.lit(MICROS_PER_DAY))


def parse_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Strict date parse; NULL for any other layout, padding included."""
    return F.try_to_date(F.col(text) if isinstance(text, str) else text, fmt)


def parse_utc_timestamp(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Strict parse of a UTC wall-clock text into an instant; NULL when it does not match."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit(fmt + " Z"))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)
