"""Date and time helpers. They use UTC unless a job specifies a zone, regardless of the session time zone."""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SECOND_US = 1_000_000

UTC_ZONE = "UTC"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def as_date(value: date | str) -> date:
    """Normalize a date or ``yyyy-MM-dd`` string to a date, raising ``ValueError`` for anything else."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    try:
        parsed = date.fromisoformat(value)
    except (TypeError, ValueError):
        parsed = None
    if parsed is None or parsed.isoformat() != value:
        raise ValueError(f"not a yyyy-MM-dd date: {value!r}")
    return parsed


def midnight_ms(day: date) -> int:
    """Return the start of ``day`` (UTC) in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. The result stays exact beyond 2^53."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether the timestamp falls in the years 1970 to 9999."""
    return epoch_ms.between(0, midnight_ms(date.max) + DAY_MS - 1)


def validate_timezone(zone: str) -> None:
    """Refuse anything but the name of a time zone, such as ``Asia/Shanghai``."""
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError):
        raise ValueError(f"not a time zone: {zone!r}") from None


def to_local_ms(epoch_ms: Column, zone: str = UTC_ZONE) -> Column:
    """Shift epoch milliseconds to wall-clock time in ``zone``. Inputs before 1970 or results after 9999 yield null."""
    if zone == UTC_ZONE:
        return F.when(is_valid_epoch_ms(epoch_ms), epoch_ms)
    validate_timezone(zone)
    upper_bound_ms = midnight_ms(date.max) + DAY_MS
    timestamp = F.timestamp_millis(
        F.when(epoch_ms.between(0, upper_bound_ms + DAY_MS), epoch_ms)
    )
    local_ms = F.unix_millis(F.from_utc_timestamp(timestamp, zone))
    return F.when(local_ms < upper_bound_ms, local_ms)


def in_date_range(epoch_ms: Column, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp is in ``[start_date, end_date)``. Supports predicate pushdown."""
    return (epoch_ms >= midnight_ms(start_date)) & (epoch_ms < midnight_ms(end_date))


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_date_string(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as a ``yyyy-MM-dd`` UTC date."""
    return utc_date(epoch_ms).cast("string")


def hours_of_day() -> Column:
    """Return an array of the hours ``00`` to ``23``."""
    return F.lit([f"{hour:02}" for hour in range(24)])


def utc_hour(epoch_ms: Column) -> Column:
    """Return the timestamp's UTC hour as ``00`` to ``23``."""
    return F.lpad(
        F.floor(F.pmod(epoch_ms, F.lit(DAY_MS)) / HOUR_MS).cast("string"), 2, "0"
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def day_of(time_text: Column) -> Column:
    """Extract ``yyyy-MM-dd`` from a ``yyyy-MM-dd HH:mm:ss`` string, returning null if it is invalid."""
    day = F.substring(time_text, 1, 10)
    return F.when(
        time_text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z")
        & day.try_cast("date").isNotNull(),
        day,
    )


def extract_hour(time_text: Column) -> Column:
    """Extract ``HH`` from an already validated timestamp string."""
    return F.substring(time_text, 12, 2)


def epoch_ms_of(time_text: Column) -> Column:
    """Convert a ``yyyy-MM-dd HH:mm:ss`` UTC string to epoch milliseconds, returning null if it is invalid."""
    return F.when(
        day_of(time_text).isNotNull(),
        F.unix_millis(F.concat(time_text, F.lit("Z")).try_cast("timestamp")),
    )


def age_on(birthday_text: Column, as_of: date) -> Column:
    """Compute the age in whole years on ``as_of``, or null if the birth date is invalid or later than ``as_of``.

    In non-leap years, a 29 February birthday counts as 1 March.
    """
    birth_date = parse_date(birthday_text)
    is_before_birthday = F.substring(birthday_text, 6, 5) > f"{as_of:%m-%d}"
    return F.when(
        birth_date <= F.lit(as_of),
        as_of.year - F.year(birth_date) - is_before_birthday.cast("int"),
    )
