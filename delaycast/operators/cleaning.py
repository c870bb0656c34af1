"""Cleaning the raw export: headers, empty fields, times, durations, repeats.

All jobs take the export as ``incident_rows`` (``row_id`` plus the 21 raw text
fields) and are narrow (map-only) unless stated, so they fuse with the scan in
one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.config import EXPORT_FIELDS, Defaults
from delaycast.functions.durations import with_durations
from delaycast.functions.slots import slot_of_minute
from delaycast.functions.times import (
    epoch_millis,
    local_minute_of_day_from_text,
    local_time_to_instant,
)

_D = Defaults()


def present(c: str | Column) -> Column:
    """Neither NULL nor empty; a blank counts as present."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(col) > 0, F.lit(False))


def not_header(c: str = "occurred_on", header: str = _D.header_time) -> Column:
    """False only when the time field is exactly the header text."""
    return ~F.col(c).eqNullSafe(header)


def drop_header_rows(rows: DataFrame, time_col: str = "occurred_on", header: str = _D.header_time) -> DataFrame:
    """Remove header records wherever they occur; every column unchanged."""
    return rows.where(not_header(time_col, header))


def clean_delay_incidents(rows: DataFrame) -> DataFrame:
    """Records fit for the delay feed: ``row_id, occurred_on, boro, delay_text``.

    Headers go; time, area and duration must be present. The area is
    upper-cased (full Unicode mapping, untrimmed). Time validity is not
    checked here.
    """
    return rows.where(
        not_header()
        & present("occurred_on")
        & present("boro")
        & present("how_long_delayed")
    ).select(
        "row_id",
        "occurred_on",
        F.upper("boro").alias("boro"),
        F.col("how_long_delayed").alias("delay_text"),
    )


def clean_reason_incidents(rows: DataFrame) -> DataFrame:
    """Records fit for the cause feed: ``row_id, occurred_on, reason``.

    Headers go; time and cause must be present; the cause is lower-cased (full
    Unicode mapping, untrimmed). Area and duration are not checked.
    """
    return rows.where(not_header() & present("occurred_on") & present("reason")).select(
        "row_id", "occurred_on", F.lower("reason").alias("reason")
    )


def assign_event_time(rows: DataFrame, zone: str = _D.zone, time_col: str = "occurred_on") -> DataFrame:
    """``row_id, occurred_on, event_ts, epoch_ms`` for rows with a readable local time."""
    ts = local_time_to_instant(time_col, zone)
    return (
        rows.select("row_id", F.col(time_col).alias("occurred_on"), ts.alias("event_ts"))
        .where(F.col("event_ts").isNotNull())
        .withColumn("epoch_ms", epoch_millis("event_ts"))
    )


def normalize_durations(rows: DataFrame) -> DataFrame:
    """``row_id, delay_text, delay_min, duration_rule`` for every row (NULL text reads as '')."""
    staged = rows.select("row_id", F.coalesce("how_long_delayed", F.lit("")).alias("delay_text"))
    return with_durations(staged, "delay_text").select(
        "row_id", "delay_text", "delay_min", "duration_rule"
    )


def typed_incidents(rows: DataFrame, zone: str = _D.zone) -> DataFrame:
    """One typed, cleaned incident table for both report families.

    Non-header rows with a readable local time: ``row_id, busbreakdown_id,
    event_ts, area, reason, delay_min, duration_rule, slot``. Area and cause
    are case-folded and NULL when absent; minutes and rule are NULL when the
    duration is absent; slot is NULL outside both slots.
    """
    staged = rows.where(not_header()).select(
        "row_id",
        "busbreakdown_id",
        "occurred_on",
        local_time_to_instant("occurred_on", zone).alias("event_ts"),
        F.when(present("boro"), F.upper("boro")).alias("area"),
        F.when(present("reason"), F.lower("reason")).alias("reason"),
        F.when(present("how_long_delayed"), F.col("how_long_delayed")).alias("_delay_text"),
    ).where(F.col("event_ts").isNotNull())
    staged = with_durations(staged, "_delay_text")
    has_delay = F.col("_delay_text").isNotNull()
    return staged.select(
        "row_id",
        "busbreakdown_id",
        "event_ts",
        "area",
        "reason",
        F.when(has_delay, F.col("delay_min")).alias("delay_min"),
        F.when(has_delay, F.col("duration_rule")).alias("duration_rule"),
        slot_of_minute(local_minute_of_day_from_text("occurred_on")).alias("slot"),
    )


def delay_incidents(rows: DataFrame, zone: str = _D.zone, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records the delay ingest accepts, typed: ``row_id, occurred_on, event_ts, area, delay_text, delay_min``.

    Not headers; time, area and duration present; time readable. Repeated
    records stay. ``extra`` raw columns are carried through.
    """
    staged = clean_delay_incidents_with(rows, extra)
    staged = staged.withColumn("event_ts", local_time_to_instant("occurred_on", zone)).where(
        F.col("event_ts").isNotNull()
    )
    out = with_durations(staged, "delay_text")
    return out.select(
        "row_id", *extra, "occurred_on", "event_ts", F.col("boro").alias("area"), "delay_text", "delay_min"
    )


def clean_delay_incidents_with(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``clean_delay_incidents`` carrying ``extra`` raw columns."""
    return rows.where(
        not_header() & present("occurred_on") & present("boro") & present("how_long_delayed")
    ).select(
        "row_id",
        *extra,
        "occurred_on",
        F.upper("boro").alias("boro"),
        F.col("how_long_delayed").alias("delay_text"),
    )


def reason_incidents(rows: DataFrame, zone: str = _D.zone, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records the cause ingest accepts, typed: ``row_id, occurred_on, event_ts, reason``."""
    staged = rows.where(not_header() & present("occurred_on") & present("reason")).select(
        "row_id", *extra, "occurred_on", F.lower("reason").alias("reason")
    )
    return staged.withColumn("event_ts", local_time_to_instant("occurred_on", zone)).where(
        F.col("event_ts").isNotNull()
    )


def dedupe_incident_rows(rows: DataFrame) -> DataFrame:
    """Drop exact repeats of export records, keeping the first in file order.

    Two non-header records repeat each other when all 21 fields match (NULL
    equals NULL). Returns ``row_id, busbreakdown_id`` of the kept records.
    A hash aggregate on the 21 fields with a partial ``min`` before the
    shuffle; groups are small (a record and its copies).
    """
    fields = list(EXPORT_FIELDS)
    return (
        rows.where(not_header())
        .groupBy(*fields)
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id", "busbreakdown_id")
    )


def quarantine_bad_incidents(rows: DataFrame, zone: str = _D.zone) -> DataFrame:
    """Non-header records the delay ingest rejects or reads as zero, with the first problem.

    ``missing_time``, ``bad_time``, ``missing_area``, ``missing_delay``,
    ``unreadable_delay`` (duration rule 0), checked in that order. All fields
    stay as they were, so that records can be mended and read again.
    """
    staged = rows.where(not_header()).withColumn("_ts", local_time_to_instant("occurred_on", zone))
    staged = with_durations(staged, "how_long_delayed", "_min", "_rule")
    problem = (
        F.when(~present("occurred_on"), F.lit("missing_time"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(~present("boro"), F.lit("missing_area"))
        .when(~present("how_long_delayed"), F.lit("missing_delay"))
        .when(F.col("_rule") == 0, F.lit("unreadable_delay"))
    )
    return staged.select(*rows.columns, problem.alias("problem")).where(F.col("problem").isNotNull())


def area_spelling_variants(rows: DataFrame) -> DataFrame:
    """Each distinct raw area text with its upper-cased form and row count."""
    return (
        rows.where(not_header() & present("boro"))
        .groupBy(F.col("boro").alias("raw_boro"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("raw_boro", F.upper("raw_boro").alias("area"), "n")
    )
