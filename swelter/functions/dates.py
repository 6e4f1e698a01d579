"""Date and time expressions that are independent of the session time zone."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVICE_TIME_ZONE = "America/Sao_Paulo"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
DAYS_PER_YEAR = 365.25

# Reference date (January 1) at which the annual cycle has phase zero.
CYCLE_START = date(2022, 1, 1)

# Strict yyyy-MM-dd. A plain Spark cast also accepts "2024-1-5", whitespace or a time component.
DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse ``text`` as a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def year_angle(day: Column | str) -> Column:
    """Return the date's phase in the annual cycle, in radians."""
    return F.datediff(day, F.lit(CYCLE_START)) * (2 * math.pi / DAYS_PER_YEAR)


def time_slot_index(instant: Column, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing ``instant``, from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / window_seconds)


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_slot_index(instant, HOUR_SECONDS) * HOUR_SECONDS)


def utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(time_slot_index(instant, DAY_SECONDS).cast("int"))


def local_day(instant: Column, time_zone: str = SERVICE_TIME_ZONE) -> Column:
    """Return the date in ``time_zone``, using the DST rules in effect at ``instant``."""
    return utc_day(F.from_utc_timestamp(instant, time_zone))


def local_yesterday(instant: Column, time_zone: str = SERVICE_TIME_ZONE) -> Column:
    return F.date_sub(local_day(instant, time_zone), 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
