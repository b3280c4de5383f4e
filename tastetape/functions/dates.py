"""Date and timestamp parsers. Malformed input returns null, regardless of session time zone or ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_FEED_TIME_PATTERN = r"\A[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:[0-5]\d [+-](?:[01]\d|2[0-3])[0-5]\d (?!0000)\d{4}\z"
_WRITTEN_DATE_PATTERN = (
    r"\A([A-Za-z]{3}\.?|[A-Za-z]+) (\d{1,2}),?(?: (?!0000)(\d{4}))?\z"
)


def _month_number(month_name: Column) -> Column:
    spellings = " ".join(f"{month} {month[:3]}" for month in MONTHS).lower()
    position = F.array_position(F.split(F.lit(spellings), " "), F.lower(month_name))
    return F.ceil(position / 2).cast("int")


def leading_date(text: Column | str) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, or return null if invalid."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d", 0).try_cast("date")


def parse_feed_time(text: Column | str) -> Column:
    """Parse text like ``Sun Feb 25 10:22:12 -0500 2018`` into a ``timestamp_ntz`` in UTC."""

    def int_at(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    month = _month_number(F.substring(text, 5, 3))
    local_ts = F.try_make_timestamp_ntz(
        int_at(27, 4), month, int_at(9), int_at(12), int_at(15), int_at(18)
    )
    mins_to_utc = F.when(F.substring(text, 21, 1) == "-", 1).otherwise(-1) * (
        int_at(22) * 60 + int_at(24)
    )
    return F.when(
        F.regexp_like(text, F.lit(_FEED_TIME_PATTERN)),
        local_ts + F.make_dt_interval(mins=mins_to_utc),
    )


def parse_written_date(text: Column | str, default_year: int) -> Column:
    """Parse a date like ``March 5, 2018``, ``Mar. 5 2018`` or ``March 5``."""
    month, day, year = (
        F.regexp_extract(text, _WRITTEN_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    year = F.coalesce(F.nullif(year, F.lit("")), F.lit(str(default_year)))
    month = _month_number(F.replace(month, F.lit("."))).cast("string")
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")
