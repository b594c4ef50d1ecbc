"""Dates and times: ISO-8601 commit dates, wall clocks, calendar parts.

Every helper here is independent of ``spark.sql.session.timeZone``: instants
are turned into wall clocks through their epoch value, never through a
session-zone cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted commit date text: date, 'T', time, up to six fraction digits, then
# 'Z' or a signed hh:mm offset.
ISO_8601_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
# The shape alone, with a fraction of any length: enough to read the offset.
ISO_8601_SHAPE_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# The same shape as a Spark datetime pattern; the fraction is optional and
# takes one to six digits.
ISO_8601_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant_text(text: Column | str) -> Column:
    """True when the text has the accepted ISO-8601 shape (null for null text)."""
    return _col(text).rlike(ISO_8601_REGEX)


def has_iso_offset_shape(text: Column | str) -> Column:
    """True for date, 'T', time, any fraction, then 'Z' or a signed hh:mm offset."""
    return _col(text).rlike(ISO_8601_SHAPE_REGEX)


def parse_iso_instant(text: Column | str) -> Column:
    """The instant an ISO-8601 commit date denotes, or null.

    Null for null text, for text of another shape and for impossible calendar
    times such as 2024-02-30.  The written offset is applied and then dropped.
    """
    t = _col(text)
    return F.when(is_iso_instant_text(t), F.try_to_timestamp(t, F.lit(ISO_8601_PATTERN)))


def offset_minutes(text: Column | str) -> Column:
    """Minutes east of UTC written in an ISO-8601 date text ('Z' is 0)."""
    t = _col(text)
    tail = F.regexp_extract(t, r"(Z|([+-])(\d{2}):(\d{2}))$", 0)
    sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(tail, 2, 2).cast("int")
    minutes = F.substring(tail, 5, 2).cast("int")
    return F.when(tail == "Z", F.lit(0)).otherwise(sign * (hours * 60 + minutes)).cast("int")


def written_wall_clock(text: Column | str) -> Column:
    """The wall clock written in an ISO-8601 text, in its own offset."""
    t = _col(text)
    as_if_utc = F.try_to_timestamp(F.concat(F.substring(t, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return utc_wall_clock(as_if_utc)


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as a TIMESTAMP_NTZ wall clock in UTC."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def wall_clock(ts: Column | str, tz: str = "UTC") -> Column:
    """An instant as a TIMESTAMP_NTZ wall clock in zone ``tz`` (DST aware)."""
    utc = utc_wall_clock(ts)
    if _is_utc(tz):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def _is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC")


def wall_micros(ts: Column | str, tz: str = "UTC") -> Column:
    """Microseconds since 1970-01-01 00:00 of the wall clock in ``tz``.

    For UTC this is the instant's own epoch value, so calendar parts come
    from integer arithmetic without any date conversion per row.
    """
    if _is_utc(tz):
        return F.unix_micros(_col(ts))
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("MICROSECOND", epoch, wall_clock(ts, tz))


def day_number(micros: Column) -> Column:
    """Days since 1970-01-01 of a wall-clock microsecond value."""
    return F.floor(micros / F.lit(US_PER_DAY))


def hour_of_day(micros: Column) -> Column:
    """Hour 0-23 of a wall-clock microsecond value."""
    return F.pmod(F.floor(micros / F.lit(US_PER_HOUR)), F.lit(24)).cast("int")


def weekday_index(micros: Column) -> Column:
    """0 for Monday through 6 for Sunday (1970-01-01 was a Thursday)."""
    return F.pmod(day_number(micros) + 3, F.lit(7)).cast("int")


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.date_from_unix_date(day_number(wall_micros(ts, tz)).cast("int"))


def week_start(date: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding ``date``."""
    return F.date_trunc("week", _col(date)).cast("date")


def newest_instant(df, column: str):
    """The latest instant in ``column`` as an aware UTC datetime (None if empty).

    The value crosses to Python as epoch microseconds, so the Python
    process's own time zone plays no part.
    """
    from datetime import datetime, timezone

    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    if micros is None:
        return None
    return datetime.fromtimestamp(micros // 1_000_000, tz=timezone.utc).replace(microsecond=micros % 1_000_000)


def utc_timestamp(value) -> Column:
    """A literal instant from a Python datetime (naive means UTC) or ISO text."""
    from datetime import datetime, timezone

    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def utc_timestamp_ntz(value) -> Column:
    """A literal UTC wall clock (TIMESTAMP_NTZ) from a datetime or ISO text."""
    return utc_wall_clock(utc_timestamp(value))



def days_before(ts: Column, days: Column) -> Column:
    """``days`` times 24 hours before ``ts``, whatever the session time zone does meanwhile."""
    return F.timestamp_micros(F.unix_micros(ts) - days.cast("bigint") * 86_400_000_000)
