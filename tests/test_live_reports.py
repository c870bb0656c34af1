"""The whole live run from export files to reports, against batch jobs over the same messages."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from delaycast.config import MEAN_DELAY_HORIZONS, TOP_REASON_HORIZONS
from delaycast.operators.ingest import publish_feeds_from_lines
from delaycast.operators.windows import horizon_counts, horizon_means
from delaycast.plans import live
from delaycast.sources import export, tables
from delaycast.sources.feeds import decode_delay_feed
from delaycast.streaming.reports import read_reports
from tests.compare import normalize, spark_rows

# Made-up export lines: header with a byte-order mark, CRLF, a quoted ";", a short line, a night-time event last.
FIELDS = "2022;1;AM;B1;R1;{reason};S;{time};;{area};C;{delay}"
LINES = [
    "﻿School_Year;Busbreakdown_ID;Run_Type;Bus_No;Route_Number;Reason;Schools_Serviced;Occurred_On;Created_On;Boro;Bus_Company_Name;How_Long_Delayed",
    FIELDS.format(reason="Flat Tire", time="2022-01-04T07:00:00.000", area="Bronx", delay="20-30 MIN") + "\r",
    FIELDS.format(reason="flat tire", time="2022-01-03T08:00:00.000", area="BRONX", delay="10"),
    FIELDS.format(reason="Other", time="2022-01-03T09:00:00.000", area="Queens", delay='"15;late"'),
    FIELDS.format(reason="Flat Tire", time="2022-01-03T14:00:00.000", area="Bronx", delay="25"),
    "2022;1;AM",
    "",
    FIELDS.format(reason="Other", time="2022-01-05T23:30:00.000", area="Bronx", delay="5"),
]


def raw_files() -> str:
    folder = tempfile.mkdtemp(prefix="delaycast-raw-")
    for number, part in enumerate((LINES[:4], LINES[4:])):
        with open(f"{folder}/{number}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + "\n" for line in part))
    return folder


def test_scan_of_raw_files(spark):
    rows = export.scan_incidents(export.read_export_files(spark, raw_files())).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.n_fields) for r in rows] == [
        ("0.csv", 1, 12), ("0.csv", 2, 12), ("0.csv", 3, 12), ("0.csv", 4, 13), ("1.csv", 1, 12), ("1.csv", 2, 3), ("1.csv", 3, 1), ("1.csv", 4, 12)]
    assert tuple(rows[1])[3:] == ("Flat Tire", "2022-01-04T07:00:00.000", "Bronx", "20-30 MIN")
    assert rows[3].delay_text == '"15' and tuple(rows[5])[3:] == (None,) * 4


def test_reports_of_raw_files(spark):
    out, checkpoint = tempfile.mkdtemp(prefix="delaycast-out-"), tempfile.mkdtemp(prefix="delaycast-checkpoint-")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        live.main(["all", "--input", raw_files(), "--out", out, "--checkpoint", checkpoint])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    lines = {t: [r.line for r in spark.read.parquet(f"{out}/{t}").orderBy("window_start").collect()] for t in ("output-query-1-day", "output-query-2-day")}
    assert lines == {
        "output-query-1-day": ["2022-01-03T00:00:00, BRONX, 17.5, QUEENS, 0.0", "2022-01-04T00:00:00, BRONX, 25.0"],
        "output-query-2-day": ["2022-01-03T00:00:00, Slot A, flat tire, other, Slot B, flat tire", "2022-01-04T00:00:00, Slot A, flat tire, Slot B"]}


def test_reports_equal_batch_jobs(spark, sf0001):
    """History published in several stretches: the jobs resume between them, and nothing is late."""
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        got = live.live_reports_from_files(spark, sf0001).cache()
        got.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    messages = publish_feeds_from_lines(tables.export_lines(spark, sf0001)).select(
        "topic", F.encode("value", "UTF-8").alias("value"), F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    events = decode_delay_feed(messages.where("topic = 'input-query-1'")).cache()
    last = events.agg(F.max("event_ts")).first()[0]
    size = {name: seconds for name, seconds, _ in MEAN_DELAY_HORIZONS}
    topic = {name: t for name, _, t in MEAN_DELAY_HORIZONS}
    means = horizon_means(events, list(size.items())).collect()
    closed = [(topic[r.horizon], r.window_start, None, r.area, r.mean_delay) for r in means if r.window_start.timestamp() + size[r.horizon] <= last.timestamp()]
    assert spark_rows(got.where("slot IS NULL")) == normalize(closed)
    ranks = got.where("slot IS NOT NULL").groupBy("topic", "window_start", "slot").agg(F.sort_array(F.collect_list("value"), False).alias("n"))
    counts = live_counts(spark, messages)
    assert {(r.topic, r.window_start, r.slot): r.n for r in ranks.collect()} == counts


def live_counts(spark, messages) -> dict:
    """The three largest counts of each closed window and slot."""
    from delaycast.plans.batch import slotted_reasons
    from delaycast.sources.feeds import decode_reason_feed

    feed = messages.where("topic = 'input-query-2'")
    last = decode_reason_feed(feed).agg(F.max("event_ts")).first()[0].timestamp()
    found: dict = {}
    size = {name: (seconds, t) for name, seconds, t in TOP_REASON_HORIZONS}
    for r in horizon_counts(slotted_reasons(feed), [(n, s) for n, (s, _) in size.items()], ["slot", "reason"]).collect():
        seconds, topic = size[r.horizon]
        if r.window_start.timestamp() + seconds <= last:
            found.setdefault((topic, r.window_start, r.slot), []).append(float(r.n))
    return {key: sorted(n, reverse=True)[:3] for key, n in found.items()}
