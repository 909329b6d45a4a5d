"""Date and time expressions.

All times here are naive (``TIMESTAMP_NTZ``): flight and weather times are
local clock readings and are compared as written, without zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import strip

# Date layouts found in on-time exports, tried in this order.
FLIGHT_DATE_FORMATS = (
    "M/d/yyyy h:mm:ss a",
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyyMMdd",
    "yyyy-MM-dd'T'HH:mm:ss",
)

# Layouts of observation times in weather exports.
OBSERVATION_TIME_FORMATS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd'T'HH:mm:ss")

# Shape a text must have before a layout is tried. A failed parse is costly
# (the parser throws), so texts that cannot match skip it; a text that can
# parse under a layout always has its shape, so results are unchanged.
LAYOUT_SHAPES = {
    "M/d/yyyy h:mm:ss a": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$",
    "yyyy-M-d": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "yyyy/M/d": r"^\d{4}/\d{1,2}/\d{1,2}$",
    "yyyyMMdd": r"^\d{8}$",
    "yyyy-MM-dd'T'HH:mm:ss": r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd HH:mm": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$",
}



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _session_is_utc() -> bool:
    session = SparkSession.getActiveSession()
    zone = session.conf.get("spark.sql.session.timeZone") if session else "UTC"
    return zone.upper() in ("UTC", "GMT", "Z", "ETC/UTC", "ETC/GMT", "+00:00")


def _parse_layout(s: Column, layout: str) -> Column:
    """Naive time of a text under one layout, or null.

    Spark's parser reads a wall clock in the session time zone. Under UTC
    that round-trips exactly, so the plain parse is used. In a zone with
    daylight saving a reading inside the spring-forward gap would move, so
    the text is pinned to UTC explicitly and turned into a naive time
    through epoch microseconds.
    """
    if _session_is_utc():
        return F.try_to_timestamp(s, F.lit(layout)).cast("timestamp_ntz")
    instant = F.try_to_timestamp(F.concat(s, F.lit(" Z")), F.lit(layout + " X"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def _first_format(s: Column, formats) -> Column:
    tries = []
    for f in formats:
        parsed = _parse_layout(s, f)
        shape = LAYOUT_SHAPES.get(f)
        tries.append(F.when(s.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*tries)


def parse_flight_date(c: Column | str, formats=FLIGHT_DATE_FORMATS, strip_text: bool = True) -> Column:
    """Parse a flight date written in any of ``formats``; else epoch digits; else null.

    The first format that parses the whole stripped text wins. Text of
    digits only is an epoch time whose unit follows its length: 9-10
    digits seconds, 12-13 milliseconds, 18-19 nanoseconds (UTC wall clock).
    """
    s = strip(c) if strip_text else _col(c)
    digits = s.rlike(r"^[0-9]+$")
    n = F.length(s)
    num = s.try_cast("long")
    epoch = (
        F.when(digits & n.between(9, 10), F.timestamp_add("SECOND", num, _epoch()))
        .when(digits & n.between(12, 13), F.timestamp_add("MILLISECOND", num, _epoch()))
        .when(digits & n.between(18, 19), F.timestamp_add("MICROSECOND", F.floor(num / 1000), _epoch()))
    )
    return F.coalesce(_first_format(s, formats), epoch)


def parse_observation_time(c: Column | str, formats=OBSERVATION_TIME_FORMATS, strip_text: bool = True) -> Column:
    """Parse a weather observation time; ``M`` (missing) and junk give null."""
    return _first_format(strip(c) if strip_text else _col(c), formats)


def day_start(ts: Column | str) -> Column:
    """Midnight of the day of a naive timestamp, still naive."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def round_quarter_hour(ts: Column | str) -> Column:
    """Round a naive time to the nearest quarter hour, exact halves to even.

    Fractions of a second are ignored: 00:07:29 and 00:07:30 give 00:00,
    00:07:31 gives 00:15 and 00:22:30 gives 00:30. The result can be the next
    midnight. Days are whole multiples of 96 quarter hours (an even number),
    so rounding seconds since the epoch gives the same bucket and the same
    tie parity as rounding seconds of the day. ``(k + 0.5)`` is exact in
    binary, so ``bround`` sees true ties only. The input is referenced once,
    which keeps composed expressions small when the optimizer inlines them.
    """
    secs = F.timestamp_diff("SECOND", _epoch(), _col(ts))
    buckets = F.bround(secs / 900.0, 0).cast("long")
    return F.timestamp_add("SECOND", buckets * 900, _epoch())


def compose_event_time(day: Column | str, minutes: Column | str) -> Column:
    """Day plus minutes after midnight, rounded to the quarter hour.

    ``2400`` arrives here as 0 minutes, so it means the start of ``day``.
    A null day or null minutes give null.
    """
    return round_quarter_hour(F.timestamp_add("MINUTE", _col(minutes), day_start(day)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_clock(ts: Column | str) -> Column:
    """The UTC clock time of an instant as a naive time, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch())


def add_flight_date(df, src: str = "FL_DATE", dst: str = "FL_DATE_TS"):
    """Add the parsed flight date; the stripped text is computed once per row."""
    return (
        df.withColumn("_date_text", strip(src))
        .withColumn(dst, parse_flight_date("_date_text", strip_text=False))
        .drop("_date_text")
    )
