"""Timestamp and UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000

# Spark's cast validates digits and ranges, but also accepts bare dates, unpadded fields and times
# without a zone. The pattern checks only the layout, which is faster than revalidating the digits.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)....-..-..T..:..:.\d(?:\.\d{1,6}+)?+(?:Z|[+-]..:.\d)\z"
)


def instant(text: str) -> str:
    """Return SQL that parses an ISO-8601 timestamp.

    The input must have seconds, an optional fraction, and then Z or a UTC offset. Other formats
    and invalid dates yield null instead of an error.
    """
    return f"IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP), NULL)"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def micros_between(start: str, end: str) -> str:
    """Return SQL for ``end - start`` in microseconds, which is negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def add_micros(timestamp: str, micros: str) -> Column:
    """Add a signed number of microseconds to a timestamp, rounding any fraction down."""
    return expr(f"timestamp_micros(unix_micros({timestamp}) + floor({micros}))")


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ``2026-03-02T00:09:40.028016+00:00`` for tools that expect strings."""
    # Avoid date_format: it uses the session time zone, where some local times do not exist.
    micros_of_day = f"pmod(unix_micros({timestamp}), 86400000000)"
    time_sql = f"""format_string(
        'T%02d:%02d:%02d.%06d+00:00',
        {micros_of_day} DIV 3600000000,
        {micros_of_day} DIV 60000000 % 60,
        {micros_of_day} DIV 1000000 % 60,
        {micros_of_day} % 1000000
    )"""
    return expr(f"concat(STRING({utc_date(timestamp)}), {time_sql})")
