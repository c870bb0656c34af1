"""Local-time, event-time and window expressions.

All instants are Spark ``TIMESTAMP`` values (UTC instants). Nothing here reads
the session time zone, so results do not change with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of a local time: yyyy-MM-ddTHH:mm:ss.SSS in ASCII
# digits, nothing before or after. \z (not $) so a trailing newline fails.
LOCAL_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
LOCAL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_local_time(text: Column | str) -> Column:
    """True when the text has exactly the local-time layout (dates not checked)."""
    return F.coalesce(_col(text).rlike(LOCAL_TIME_SHAPE), F.lit(False))


def local_time_to_instant(text: Column | str, zone: str) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss.SSS`` wall-clock text of ``zone`` as an instant.

    Impossible dates (30 February), hour 24 and any other layout give NULL.
    The zone is appended to the text, so the parse never consults the session
    zone. A wall time skipped by daylight saving moves forward by the gap and a
    repeated one takes the earlier instant (java.time's resolution rules).
    """
    t = _col(text)
    parsed = F.try_to_timestamp(
        F.concat(t, F.lit(" " + zone)), F.lit(LOCAL_TIME_FORMAT + " VV")
    )
    return F.when(is_local_time(t), parsed)


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def window_start(ts: Column | str, size_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_seconds`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    size_us = F.lit(size_seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, size_us))


def local_seconds(ts: Column | str, zone: str) -> Column:
    """Seconds since 1970-01-01 00:00 of the wall clock of ``zone`` at ``ts``."""
    return F.unix_seconds(F.from_utc_timestamp(_col(ts), zone))


def local_minute_of_day(ts: Column | str, zone: str) -> Column:
    """Minute of the local day (0-1439) of an instant, in ``zone``."""
    return F.floor(F.pmod(local_seconds(ts, zone), F.lit(86_400)) / 60).cast("int")


def local_minute_of_day_from_text(text: Column | str) -> Column:
    """Minute of the day written in a valid local-time text (hour*60 + minute)."""
    t = _col(text)
    return (
        F.substring(t, 12, 2).try_cast("int") * 60 + F.substring(t, 15, 2).try_cast("int")
    )


def local_date_from_text(text: Column | str) -> Column:
    """Calendar date written in a valid local-time text."""
    return F.to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def format_label(ts: Column | str, label_zone: str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` wall-clock text of an instant in ``label_zone``.

    ``date_format`` on a TIMESTAMP renders in the session zone, so the instant is
    first shifted to a zone-free TIMESTAMP_NTZ holding the label zone's wall time.
    """
    wall = F.timestamp_add(
        "SECOND",
        local_seconds(ts, label_zone),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
