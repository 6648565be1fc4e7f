"""Bank statement date parsing, and date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    trunc,
    try_to_date,
    unix_date,
    unix_seconds,
)

# Day first, with a four- or two-digit year: 22/05/2026, 22-05-26, 22-May-2026, 22 May 26.
DATE_PATTERN = (
    r"(?U)\A\s*([0-9]{1,2}"
    r"(?:/[0-9]{1,2}/|-[0-9]{1,2}-|-[A-Za-z]{3}-|\s+[A-Za-z]{3}\s+)"
    r"(?:(?!0000)[0-9]{4}|[0-9]{2}))\s*\z"
)
TWO_DIGIT_1900S_PATTERN = "69|[789][0-9]"
SECONDS_PER_DAY = 86_400


def parse_date(text: Column | str) -> Column:
    """Parse a day-first date string. Unrecognised formats and invalid dates return null instead of raising."""
    date_str = nullif(regexp_extract(text, DATE_PATTERN, 1), lit(""))
    year_first = regexp_replace(date_str, r"(\w+)\W+(\w+)\W+(\w+)", "$3-$2-$1")
    expanded_1900s = regexp_replace(
        year_first, f"^({TWO_DIGIT_1900S_PATTERN})-", "19$0"
    )
    return try_to_date(
        regexp_replace(expanded_1900s, "^[0-9]{2}-", "20$0"), "yyyy-[MMM][M]-d"
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)
