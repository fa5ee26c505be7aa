"""Date and time expressions. Timestamps are naive and independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two source timestamp formats: yyyy-MM-dd HH:mm:ss and M/d/yyyy H:mm.
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
SLASH_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"

# Spreadsheet serial dates count days from this epoch; the bounds cover the years 1 to 9999.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL_DAY = -693_593
LAST_SERIAL_DAY = 2_958_465
SECONDS_PER_DAY = 86_400


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def month_start(moment: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(moment.cast("date"), "month")


def year_month(day: Column) -> Column:
    """Return a date's year and month as one integer, such as 202403."""
    return F.year(day) * 100 + F.month(day)


def hour_start(moment: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would convert through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the weekday (Monday is 0) and month (1 to 12) of a date, keyed by feature name."""
    return {"day_of_week": F.weekday(day), "month": F.month(day)}


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in either source format; return null for anything else."""
    iso = F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(SLASH_TIMESTAMP_PATTERN),
        F.regexp_replace(text, SLASH_TIMESTAMP_PATTERN, "$3-$1-$2 $4:00"),
    )
    return iso.try_cast("timestamp_ntz")


def parse_timestamp_strict(text: Column, time_format: str) -> Column:
    """Parse a valid timestamp that exactly matches a Spark pattern; return null otherwise."""

    def token_to_regex(token: re.Match) -> str:
        if token[1] is None:
            return re.escape(token[0].strip("'"))
        is_numeric = token[1] in "ydHhmsS" or token[0] in ("M", "MM")
        return (
            rf"\d{{{len(token[0])},{max(2, len(token[0]))}}}" if is_numeric else ".+?"
        )

    format_regex = re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, time_format)
    # Append an explicit UTC offset so the text is never parsed in the session time zone.
    utc_ts = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X"))
    naive_ts = F.timestamp_add(
        "MICROSECOND", F.unix_micros(utc_ts), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.when(text.rlike(rf"\A{format_regex}\z") & (F.year(naive_ts) > 0), naive_ts)


def serial_time(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp (nearest second); null if out of range."""
    seconds = F.round(days * SECONDS_PER_DAY).try_cast("bigint")
    in_range = seconds.between(
        FIRST_SERIAL_DAY * SECONDS_PER_DAY, (LAST_SERIAL_DAY + 1) * SECONDS_PER_DAY - 1
    )
    epoch = F.lit(SERIAL_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.when(in_range, seconds), epoch)
