"""Reading instants from text, and time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DDTHH:MM:SS[.fraction]Z', or the same with a space for T and a +hh:mm / -hh:mm offset.
_EVT_ZULU = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z\z"
_EVT_OFFSET = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?([+-]\d{2}:\d{2})\z"
# 'YYYY-MM-DD', T or space, 'HH:MM:SS[.fraction]', optional Z; always UTC.
_UTC_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?\z"


def _seconds(whole: Column, fraction: Column) -> Column:
    # Seconds with up to microsecond precision; longer fractions are truncated.
    frac = F.substring(F.concat(F.coalesce(fraction, F.lit("")), F.lit(".000000")), 2, 6)
    return F.concat(whole, F.lit("."), F.regexp_replace(frac, r"\.", "0")).cast("decimal(8,6)")


def _from_regex(text: Column, pattern: str, zone: Column | None) -> Column:
    part = [F.regexp_extract(text, pattern, i) for i in range(1, 9 if zone is None else 8)]
    tz = zone if zone is not None else F.regexp_extract(text, pattern, 8)
    frac = F.nullif(F.regexp_extract(text, pattern, 7), F.lit(""))
    ts = F.try_make_timestamp(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
                              part[3].cast("int"), part[4].cast("int"), _seconds(part[5], frac), tz)
    return F.when(text.rlike(pattern), ts)


def parse_event_instant(text: Column) -> Column:
    """Device ``EvtDateTime``: ISO text with 'Z', or a space form with an explicit offset; else NULL."""
    return F.coalesce(_from_regex(text, _EVT_ZULU, F.lit("UTC")),
                      _from_regex(text, _EVT_OFFSET, None))


def parse_utc_instant(text: Column) -> Column:
    """'YYYY-MM-DD[T ]HH:MM:SS[.fraction][Z]' read as UTC; anything else NULL."""
    return _from_regex(text, _UTC_TEXT, F.lit("UTC"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


def plus_seconds(ts: Column, seconds: float) -> Column:
    """``ts`` shifted by a number of seconds, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * 1_000_000))))
