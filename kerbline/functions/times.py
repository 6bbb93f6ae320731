"""Strict parsing of timestamps and dates.

Timestamps are represented as epoch seconds and day boundaries are at UTC midnight, so no result
depends on the session's time zone, ANSI mode or parser policy.
"""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import to_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def epoch_seconds(col_name: str) -> Column:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss`` column to epoch seconds; invalid values become null.

    Spark's cast validates the digits and the calendar date, but also accepts shorter fields, a
    ``T`` separator, fractional seconds, time zones and padding. Checking the length and four byte
    positions rejects all of those, at a fraction of the cost of a regex or a date formatter.
    """
    byte_at = f"substr(binary(`{col_name}`), {{}}, 1)".format
    return F.expr(f"""IF(
        octet_length(`{col_name}`) = 19
            AND {byte_at(5)} = binary('-') AND {byte_at(11)} = binary(' ') AND {byte_at(17)} = binary(':')
            AND {byte_at(19)} >= binary('0') AND {byte_at(19)} <= binary('9'),
        unix_timestamp(try_cast(`{col_name}` AS TIMESTAMP_NTZ)),
        NULL
    )""")


def strict_date(col_name: str) -> Column:
    """Parse a ``yyyy-MM-dd`` column to a date; invalid values become null."""
    text = F.col(col_name)
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(to_column(seconds) / SECONDS_PER_DAY))


def month_text(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(to_column(day).cast("string"), 1, 7)


def midnight_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return calendar.timegm(day.timetuple())
