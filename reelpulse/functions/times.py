"""UTC time arithmetic that is independent of the session time zone and tolerates out-of-range device timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    try_subtract,
    unix_millis,
)

MICROS_PER_MS = 1000
SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# 9999-01-01 00:00 UTC: a sentinel timestamp later than the end of every window.
MAX_TIMESTAMP_MS = 253_370_764_800_000


def epoch_ms(iso: str) -> int:
    """Epoch milliseconds of an ISO-8601 instant such as ``2025-03-13T00:00Z``."""
    instant = datetime.fromisoformat(iso)
    if instant.tzinfo is None:
        raise ValueError(f"{iso!r} needs a time zone, such as a trailing Z")
    return round(instant.timestamp() * SECOND_MS)


def format_duration(ms: int) -> str:
    """Format ``ms`` as a duration string for windows, watermarks and triggers."""
    return f"{ms} milliseconds"


def interval(ms: int) -> Column:
    """Convert ``ms`` to an interval that can be added to a timestamp."""
    return expr(f"INTERVAL {format_duration(ms)}")


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``width``."""
    return try_subtract(value, pmod(value, lit(width)))


def period_index(value: Column, width: int) -> Column:
    """Return the index of the epoch-aligned period of length ``width`` that contains ``value``."""
    return call_function("div", floor_to(value, width), lit(width))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(unix_millis(timestamp), DAY_MS).cast("int"))


def follows_within(earlier: Column, later: Column, max_gap: int) -> Column:
    """Return true if ``later`` is strictly after ``earlier`` by at most ``max_gap``; false if either is null."""
    return coalesce(try_subtract(later, earlier).between(1, max_gap), lit(False))


def iso_utc(ms: Column) -> Column:
    """Format epoch milliseconds as an ISO-8601 UTC string such as ``2025-03-04T08:05:00.000Z``.

    ``date_format`` uses the session time zone, so the string is built from individual fields.
    Values outside the supported date range fall back to the raw number as a string.
    """
    ms_of_day = pmod(ms, lit(DAY_MS))

    def format_field(unit_ms: int, modulus: int, digits: int) -> Column:
        return lpad((floor(ms_of_day / unit_ms) % modulus).cast("string"), digits, "0")

    date_str = date_from_unix_date(period_index(ms, DAY_MS).try_cast("int")).cast(
        "string"
    )
    time_str = concat_ws(
        ":",
        format_field(HOUR_MS, 24, 2),
        format_field(MINUTE_MS, 60, 2),
        format_field(SECOND_MS, 60, 2),
    )
    iso_str = concat(
        date_str, lit("T"), time_str, lit("."), format_field(1, SECOND_MS, 3), lit("Z")
    )
    return coalesce(iso_str, ms.cast("string"))
