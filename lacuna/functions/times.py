"""Timezone-independent timestamp arithmetic, parsing and formatting.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert these values through the session time zone and shift them around daylight-saving transitions,
so this module avoids those functions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = datetime.max
SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US

_EPOCH = datetime(1970, 1, 1)
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
# Group 1 captures the wall-clock time. A time zone suffix is only valid after a time of day.
_ISO_TIME = rf"^((?!0000)\d{{4}}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?))(?:Z|{_OFFSET})?\z"
_CALENDAR_DATE = r"^((?!0000)\d{4}-\d\d?-\d\d?)\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), time)


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``time``."""
    return F.timestamp_add("MICROSECOND", F.lit(micros), time)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return add_micros(timestamp_literal(_EPOCH), _to_column(micros))


def floor_to(time: Column | str, step_us: int) -> Column:
    """Round ``time`` down to a multiple of ``step_us`` microseconds since the Unix epoch."""
    return add_micros(time, -F.pmod(epoch_micros(time), F.lit(step_us)))


def duration_us() -> Column:
    """Return the duration of a row's ``[start_ts, end_ts)`` interval in microseconds."""
    return micros_between("start_ts", "end_ts")


def lasts_at_least(seconds: Column | str) -> Column:
    """Check whether a row's interval lasts at least ``seconds``, at microsecond precision."""
    return duration_us() >= _to_column(seconds).cast("long") * SECOND_US


def cover_end(end: Column | str) -> Column:
    """Convert a granule's inclusive end to an exclusive end: the next whole second, capped at ``OPEN_END``.

    Rounding up avoids a spurious gap between a granule that ends at 23:59:59 and the next granule.
    """
    next_second = add_micros(
        end, SECOND_US - F.pmod(epoch_micros(end), F.lit(SECOND_US))
    )
    return F.when(
        _to_column(end) >= timestamp_literal(OPEN_END.replace(microsecond=0)),
        timestamp_literal(OPEN_END),
    ).otherwise(next_second)


def is_open_ended(end: Column | str = "end_ts") -> Column:
    """Check whether ``end`` is in year 9999, the sentinel for an ongoing interval."""
    return _to_column(end) >= timestamp_literal(datetime(OPEN_END.year, 1, 1))


def resolve_open_end(end: Column | str, as_of: datetime) -> Column:
    """Return ``as_of`` for an open-ended interval, otherwise ``end``."""
    return F.when(is_open_ended(end), timestamp_literal(as_of)).otherwise(
        _to_column(end)
    )


def period_start(time: Column | str, unit: str) -> Column:
    """Truncate a timestamp to the start date of its ``day``, ``week`` (Monday), ``month`` or ``year``."""
    date = _to_column(time).cast("date")
    return date if unit == "day" else F.trunc(date, unit)


def parse_wall_time(text: Column | str) -> Column:
    """Parse an ISO timestamp, ignoring any UTC offset. Return null if it is invalid."""
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def parse_utc_time(text: Column | str) -> Column:
    """Parse an ISO timestamp and convert it to UTC, assuming UTC if it has no offset. Return null if it is invalid."""
    offset = F.regexp_substr(text, F.lit(rf"{_OFFSET}\z")).try_cast(
        "interval hour to minute"
    )
    return parse_wall_time(text) - F.coalesce(offset, F.expr("INTERVAL 0 MINUTE"))


def parse_date(text: Column | str) -> Column:
    """Parse a year-month-day date with optional zero-padding of month and day. Return null if it is invalid."""
    return F.regexp_extract(text, _CALENDAR_DATE, 1).try_cast("date")


def render(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss``, with six fractional digits if the fraction is nonzero."""
    text = _to_column(time).cast("string")
    width = F.when(text.contains("."), len("YYYY-MM-DD hh:mm:ss.ffffff")).otherwise(
        len("YYYY-MM-DD hh:mm:ss")
    )
    return F.rpad(text, width, "0")


def render_iso(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss.ffffffZ``."""
    text = F.replace(_to_column(time).cast("string"), F.lit(" "), F.lit("T"))
    with_decimal_point = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.concat(
        F.rpad(with_decimal_point, len("YYYY-MM-DDThh:mm:ss.ffffff"), "0"), F.lit("Z")
    )
