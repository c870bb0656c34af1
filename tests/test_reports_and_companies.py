"""Report history, concurrent delays and company names, on small made-up rows and against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from delaycast.operators.companies import unify_company_names
from delaycast.operators.concurrency import peak_concurrent
from delaycast.operators.history import report_history
from delaycast.plans import analysis

VERSION = "row_id long, occurred_on string, busbreakdown_id string, last_updated_on string, how_long_delayed string"


def test_history_of_batches_in_any_order(spark):
    rows = [
        (1, "t", "A", "2022-01", "10"), (2, "t", "A", "2022-03", "30"), (3, "t", "A", "2022-02", "20"), (4, "t", "A", None, "0"),
        (5, "t", "A", "2022-02", "21"), (6, "t", "B", None, None), (7, "t", "", "2022", "1"), (8, "t", None, "2022", "1"),
        (9, "Occurred_On", "Busbreakdown_ID", "Last_Updated_On", "How_Long_Delayed")]
    expected = {("A", None, "2022-01", 4, "0"), ("A", "2022-01", "2022-02", 1, "10"), ("A", "2022-02", "2022-03", 5, "21"), ("A", "2022-03", None, 2, "30"),
                ("B", None, None, 6, None)}
    for order in ([0, 1, 2, 3, 4, 5, 6, 7, 8], [8, 4, 2, 0, 6], [5, 3, 1, 7]), ([1, 3], [4], [0, 2, 5], [0, 2, 5]):
        stored = None
        for batch in order:
            stored = report_history(spark.createDataFrame([rows[i] for i in batch], VERSION), stored)
        assert {tuple(r) for r in stored.collect()} == expected


def test_history_ends_in_the_latest_versions(spark, sf0001):
    current = analysis.report_version_history(spark, sf0001).where("valid_to IS NULL").select("busbreakdown_id", "row_id", "valid_from", "how_long_delayed")
    assert set(current.collect()) == set(analysis.upsert_incident_table(spark, sf0001).collect())


def test_company_spellings(spark):
    names = ["Acme Bus", "ACME-BUS (B12)", "acme bus", "acme bus", "Straße 1", "STRASSE1", "(B12)", "(B13)", "Acme (x) Bus", "?", "Acme Bus (B1) "]
    frame = spark.createDataFrame([("t", n) for n in names + ["", None]] + [("Occurred_On", "Bus_Company_Name")], "occurred_on string, bus_company_name string")
    assert {r.raw_company: (r.company, r.n) for r in unify_company_names(frame).collect()} == {
        "Acme Bus": ("acme bus", 1), "ACME-BUS (B12)": ("acme bus", 1), "acme bus": ("acme bus", 2), "Straße 1": ("STRASSE1", 1), "STRASSE1": ("STRASSE1", 1),
        "(B12)": ("(B12)", 1), "(B13)": ("(B13)", 1), "?": ("?", 1), "Acme (x) Bus": ("Acme (x) Bus", 1), "Acme Bus (B1) ": ("Acme Bus (B1) ", 1)}


def brute_peaks(events: list[tuple]) -> dict:
    spans = defaultdict(list)
    for area, start, minutes in events:
        if minutes > 0:
            spans[area].append((start, start + dt.timedelta(minutes=min(minutes, 1e8))))
    peaks: dict = {}
    for area, all_spans in spans.items():
        for at, _ in sorted(all_spans):
            n, key = sum(a <= at < b for a, b in all_spans), (at.date(), area)
            if n > peaks.get(key, (0,))[0]:
                peaks[key] = (n, at)
    return peaks


@pytest.mark.parametrize("case", ["by hand", "stored"])
def test_peaks_equal_counting_at_every_start(spark, sf0001, case):
    def at(day, hour, minute=0):
        return dt.datetime(2022, 1, day, hour, minute)

    if case == "by hand":
        events = [("A", at(1, 23), 120.0), ("A", at(2, 0, 30), 10.0), ("A", at(2, 0, 40), 30.0), ("A", at(2, 1), 5.0), ("A", at(4, 1), 0.0), ("A", at(5, 1), 0.5),
                  ("A", at(1, 1), 9e15), ("B", at(2, 2), 5.0), ("B", at(2, 2), 5.0), ("B", at(2, 9), 1.0), ("B", at(2, 9), 1.0)]
        frame = spark.createDataFrame(events, "area string, event_ts timestamp, delay_min double")
        got = peak_concurrent(frame)
    else:
        rows = {r.busbreakdown_id: r.row_id for r in analysis.upsert_incident_table(spark, sf0001).collect()}
        from delaycast.plans import batch

        events = [(r.area, r.event_ts, r.delay_min) for r in batch.export_delay_events(spark, sf0001, extra=("row_id", "busbreakdown_id")).collect()
                  if rows.get(r.busbreakdown_id) == r.row_id]
        got = analysis.peak_concurrent_delays(spark, sf0001)
    assert {(r.window_start.date(), r.area): (r.peak_n, r.peak_at) for r in got.collect()} == brute_peaks(events)
