"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)

# Format used to label a fetch period by its start time.
PERIOD_FORMAT = "yyyy-MM-dd_HH-mm-ss"

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_ISO_UTC_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z\z"
_ISO_INSTANT_PARTS = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}(?::?\d{2})?)?\z"
)


def as_instant(value: str | datetime) -> datetime:
    """Convert a job parameter to a UTC datetime, rejecting timezone-naive values as ambiguous."""
    ts = datetime.fromisoformat(value) if isinstance(value, str) else value
    if ts.tzinfo is None:
        raise ValueError(f"{value!r} needs a UTC offset, such as +00:00")
    return ts.astimezone(UTC)


def floor_to_hour(ts: datetime) -> datetime:
    """Round a datetime down to a whole UTC hour."""
    return EPOCH + (ts - EPOCH) // HOUR * HOUR


def ceil_to_hour(ts: datetime) -> datetime:
    """Round a datetime up to a whole UTC hour."""
    return EPOCH - (EPOCH - ts) // HOUR * HOUR


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + to_microseconds(duration))


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the number of ``unit`` intervals between two timestamps, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), to_microseconds(unit))


def hour_start(ts: Column | str, origin: datetime = EPOCH) -> Column:
    """Return the start of the hourly window containing ``ts``, aligned to ``origin``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros - to_microseconds(origin - EPOCH), to_microseconds(HOUR))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(ts), to_microseconds(DAY)).cast("int")
    )


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def period_label(start: Column | str) -> Column:
    """Return the label of the fetch period that begins at ``start``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    start_ntz = epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(start)
    return F.date_format(start_ntz, PERIOD_FORMAT)


def iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""

    def extract_group(index: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ISO_INSTANT_PARTS, index)
        return F.when(extracted == "", default).otherwise(extracted)

    normalised = F.concat(
        extract_group(1, ""), extract_group(2, ":00"), extract_group(3, "Z")
    )
    return (
        F.when(text.rlike(_ISO_UTC_INSTANT), text)
        .when(text.rlike(_ISO_INSTANT_PARTS), normalised)
        .try_cast("timestamp")
    )
