"""Dates and times."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schemas import DATE, TIME

_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_us_date(text: Column) -> Column:
    """Read month/day/year with a four-digit year; null for other text and for days that don't exist."""
    return F.when(
        text.rlike(_US_DATE_PATTERN),
        F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2").try_cast(DATE),
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """A timestamp without a zone that reads as ``value`` whatever zones Python and the session are in."""
    return F.lit(value.isoformat()).cast(TIME)


def time_or_default(time: Column | str, now: datetime | None = None) -> Column:
    """Fill a missing time with ``now``, or with the time at which the query runs."""
    return F.coalesce(time, timestamp_ntz_literal(now) if now else F.localtimestamp())
