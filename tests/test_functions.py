"""Table-driven cases for local times, durations, slots and number formatting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaycast.functions.durations import with_durations
from delaycast.functions.slots import slot_of_minute
from delaycast.functions.text import with_double_text
from delaycast.functions.times import (
    epoch_millis,
    format_label,
    local_minute_of_day,
    local_minute_of_day_from_text,
    local_time_to_instant,
)

# (text, minutes, rule): readings the duration rules must give.
DURATION_CASES = [
    ("20-30 MIN", 25.0, 1), ("25/30 MINS", 27.5, 1), ("10-15mints", 12.5, 1), ("5-10MINS", 7.5, 1),
    ("1/2 HOUR", 90.0, 1), ("20-30", 25.0, 2), ("1hr/1hr 30", 75.0, 3), ("1hour45min", 105.0, 4),
    ("1 HOUR 15M", 75.0, 4), ("30min/45mi", 37.5, 5), ("1hr/30min?", 90.0, 6), ("45min/1hr", 52.5, 7),
    ("45 MINUTES", 45.0, 8), ("20 mins.", 20.0, 8), ("25 MNS", 25.0, 8), ("20 m,ins", 20.0, 8),
    ("25--min", 25.0, 8), ("1 HR", 60.0, 8), ("1hr late", 60.0, 8), ("20", 20.0, 9), ("0", 0.0, 9),
    ("15 to 20m", 17.5, 10), ("15 - 25 m", 20.0, 10), ("1:30?mins", 90.0, 11), ("ott-20", 15.0, 12),
    ("01-feb", 1.5, 13), ("10-nov", 10.5, 13), ("10-dic", 11.0, 13), ("", 0.0, 0), ("?", 0.0, 0),
    ("minutes", 0.0, 0), ("traffic", 0.0, 0), ("1310", 0.0, 0),
    ("1-2", 90.0, 2), ("2-4", 180.0, 2), ("3-4", 3.5, 2), ("1hr 30", 60.0, 8), ("1 hour 15 min.", 60.0, 8),
    ("1hr/ 1hr 30", 60.0, 8), ("20min-30min", 20.0, 8), ("5 miles", 5.0, 8), ("10-mag", 10.0, 8),
    ("9999 min", 9999.0, 8), ("3", 180.0, 9), ("4", 4.0, 9), ("60", 60.0, 9), ("1 30 min", 15.5, 10),
    ("-20", 10.0, 12), ("oct-20", 10.0, 12), ("20-", 10.0, 13), ("61", 0.0, 0), (" 20", 0.0, 0),
    ("20 ", 0.0, 0), ("12/30 m", 0.0, 0), ("1-2 h", 0.0, 0), ("1.5 hours", 0.0, 0), ("1:30", 0.0, 0),
    ("15 TO 20 MIN", 0.0, 0), ("OTT-20", 0.0, 0), ("20-30 MIN\n", 0.0, 0), ("20\n", 0.0, 0),
    ("٢٠", 0.0, 0), ("20–30 MIN", 0.0, 0), ("20;30", 0.0, 0),
]


def test_duration_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DURATION_CASES], "delay_text string")
    got = {r["delay_text"]: (r["delay_min"], r["duration_rule"]) for r in with_durations(df, "delay_text").collect()}
    for text, minutes, rule in DURATION_CASES:
        assert got[text] == (minutes, rule), text


def test_null_duration_reads_as_empty(spark):
    df = spark.createDataFrame([(None,)], "delay_text string")
    row = with_durations(df, "delay_text").first()
    assert (row["delay_min"], row["duration_rule"]) == (0.0, 0)


# (local text, epoch ms or None when the text is not a readable local time).
TIME_CASES = [
    ("2015-09-01T07:29:00.000", 1441106940000),
    ("2016-03-13T02:30:00.000", 1457854200000),
    ("2016-11-06T01:30:00.000", 1478410200000),
    ("2015-09-01T07:29:00", None),
    ("2015-09-01T07:29:00.5", None),
    ("2015-02-30T07:00:00.000", None),
    ("2015-09-01T24:00:00.000", None),
    ("09/01/2015 07:29:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("2015-09-01T07:29:00.000\n", None),
    (" 2015-09-01T07:29:00.000", None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_local_times_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
        rows = df.select("t", epoch_millis(local_time_to_instant("t", "America/New_York")).alias("ms")).collect()
        got = {r["t"]: r["ms"] for r in rows}
        for text, ms in TIME_CASES:
            assert got[text] == ms, text
        label = df.limit(1).select(format_label(F.timestamp_millis(F.lit(1704067200000)), "UTC")).first()[0]
        assert label == "2024-01-01T00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


SLOT_CASES = [
    ("2024-01-08T04:59:59.999", None),
    ("2024-01-08T05:00:00.000", "Slot A"),
    ("2024-01-08T11:59:59.999", "Slot A"),
    ("2024-01-08T12:00:00.000", "Slot B"),
    ("2024-01-08T19:00:59.999", "Slot B"),
    ("2024-01-08T19:01:00.000", None),
    ("2024-07-08T19:00:30.000", "Slot B"),
]


def test_slots_from_text_and_from_instant_agree(spark):
    df = spark.createDataFrame([(t,) for t, _ in SLOT_CASES], "t string")
    ts = local_time_to_instant("t", "America/New_York")
    rows = df.select(
        "t",
        slot_of_minute(local_minute_of_day_from_text("t")).alias("a"),
        slot_of_minute(local_minute_of_day(ts, "America/New_York")).alias("b"),
    ).collect()
    for r in rows:
        assert r["a"] == dict(SLOT_CASES)[r["t"]] == r["b"], r["t"]


def test_double_text_is_shortest_java_layout(spark):
    values = [25.0, 12.5, 37.333333333333336, 0.000998, 1e7, 9999999.5, 0.002, 0.0, 1e23, 2.0**60, -3.25,
              0.1 + 0.2, 123456.789, 5e-324, 1e-3, 100.0]
    expected = ["25.0", "12.5", "37.333333333333336", "9.98E-4", "1.0E7", "9999999.5", "0.002", "0.0", "1.0E23",
                "1.152921504606847E18", "-3.25", "0.30000000000000004", "123456.789", "5.0E-324", "0.001", "100.0"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r["i"]: r["s"] for r in with_double_text(df, "x", "s").collect()}
    for i, (v, e) in enumerate(zip(values, expected)):
        assert got[i] == e, v
        assert float(got[i]) == v
