"""UTC calendar arithmetic on epoch milliseconds.

Unlike Spark's ``hour``, ``to_date`` and ``date_format``, these functions ignore the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The first millisecond of year 1 and the last of year 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"


def period_start(millis: str, period_ms: int) -> Column:
    """Floor ``millis`` to the start of its epoch-aligned period, in epoch milliseconds."""
    return expr(f"({millis}) - pmod({millis}, {period_ms}L)")


def period_number(millis: str, period_ms: int) -> Column:
    """Return the index of the period containing ``millis``, counting from zero at the epoch."""
    return expr(_period_number_sql(millis, period_ms))


def as_timestamp(millis: str) -> Column:
    """Convert ``millis`` to a timestamp, returning null outside years 1 to 9999 to avoid overflow."""
    return expr(timestamp_sql(millis))


def timestamp_sql(millis: str) -> str:
    """Return the SQL expression for ``as_timestamp``."""
    return f"if({millis} between {_MIN_EPOCH_MS} and {_MAX_EPOCH_MS}, timestamp_millis({millis}), null)"


def utc_date(millis: str) -> Column:
    """Return the UTC date."""
    return expr(utc_date_sql(millis))


def utc_date_sql(millis: str) -> str:
    """Return the SQL expression for ``utc_date``."""
    return f"date_from_unix_date(try_cast({_period_number_sql(millis, DAY)} as int))"


def hour_of_day(millis: str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return expr(f"int(pmod({millis}, {DAY}L) div {HOUR})")


def day_of_week(millis: str) -> Column:
    """Return the UTC day of week, 1 (Sunday) to 7 (Saturday). The epoch was a Thursday, hence the offset of 4."""
    return expr(f"int(pmod({_period_number_sql(millis, DAY)} + 4, 7) + 1)")


def format_display_time(timestamp: str) -> Column:
    """Format a timestamp for dashboards and alerts, e.g. ``2025-01-31 09:05:00+00:00``."""
    return expr(f"concat({_format_seconds_sql(timestamp)}, '+00:00')")


def format_arrival_time(timestamp: str) -> Column:
    """Format a timestamp for ``ingested_at``, e.g. ``2025-01-31T09:05:00.123400``, omitting a zero fraction."""
    micros = _format_microseconds_sql(timestamp)
    fraction = f"if({micros} = '000000', '', concat('.', {micros}))"
    return expr(
        f"concat(replace({_format_seconds_sql(timestamp)}, ' ', 'T'), {fraction})"
    )


def format_message_time(timestamp: str) -> Column:
    """Format a timestamp for JSON messages, e.g. ``2025-01-31T09:05:00.000Z``, with microsecond precision if needed."""
    micros = _format_microseconds_sql(timestamp)
    fraction = f"left({micros}, if(unix_micros({timestamp}) % 1000 = 0, 3, 6))"
    return expr(
        f"concat(replace({_format_seconds_sql(timestamp)}, ' ', 'T'), '.', {fraction}, 'Z')"
    )


def parse_arrival_time(text: str) -> Column:
    """Parse an ISO timestamp without an offset as UTC; return null for other formats and invalid dates."""
    return when(
        expr(text).rlike(_ISO_TIMESTAMP_PATTERN + r"\z"),
        expr(f"try_cast(concat({text}, 'Z') as timestamp)"),
    )


def parse_message_time(text: str) -> Column:
    """Parse an ISO timestamp with an optional offset, defaulting to UTC; return null for invalid input."""
    has_offset = expr(text).rlike(_ISO_TIMESTAMP_PATTERN + r"(Z|[+-]\d\d:\d\d)\z")
    return when(has_offset, expr(f"try_cast({text} as timestamp)")).otherwise(
        parse_arrival_time(text)
    )


def _period_number_sql(millis: str, period_ms: int) -> str:
    return f"((({millis}) - pmod({millis}, {period_ms}L)) div {period_ms}L)"


def _format_seconds_sql(timestamp: str) -> str:
    return f"string(timestampadd(second, unix_seconds({timestamp}), timestamp_ntz'1970-01-01 00:00:00'))"


def _format_microseconds_sql(timestamp: str) -> str:
    return f"lpad(string(pmod(unix_micros({timestamp}), 1000000)), 6, '0')"
