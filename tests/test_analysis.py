"""Analysis jobs checked against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delaycast.operators.components import connected_components
from delaycast.operators.sessions import sessionize
from delaycast.plans import analysis, batch
from delaycast.plans import reference_sql as ref
from tests.compare import duck, spark_rows


def test_sessions_match_a_sequential_scan(spark, sf001):
    got = spark_rows(analysis.bus_incident_sessions(spark, sf001))
    events = (
        batch.export_delay_events(spark, sf001, extra=("bus_no",))
        .where(F.length("bus_no") > 0)
        .select("bus_no", "event_ts")
        .toPandas()
        .sort_values(["bus_no", "event_ts"])
    )
    expected = []
    for bus, g in events.groupby("bus_no"):
        start = prev = None
        n = 0
        for ts in g["event_ts"]:
            if prev is not None and (ts - prev).total_seconds() > 7 * 86_400:
                expected.append((bus, start.to_pydatetime(), prev.to_pydatetime(), n))
                start, n = None, 0
            if start is None:
                start = ts
            prev, n = ts, n + 1
        expected.append((bus, start.to_pydatetime(), prev.to_pydatetime(), n))
    assert got == sorted(expected, key=repr)


def test_sessions_split_by_small_buckets_agree(spark):
    base = dt.datetime(2024, 1, 1)
    # Invented bus incidents: gaps just under, at and over the limit, ties, one lone event.
    offsets = [0, 0, 3, 6.99, 13.99, 20.99 + 0.02, 40, 40, 47, 100]
    rows = [("B1", base + dt.timedelta(days=d)) for d in offsets] + [("B2", base)]
    df = spark.createDataFrame(rows, "bus_no string, event_ts timestamp")
    fine = spark_rows(sessionize(df, "bus_no", bucket_seconds=600))
    coarse = spark_rows(sessionize(df, "bus_no", bucket_seconds=30 * 86_400))
    assert fine == coarse
    assert [r[3] for r in fine if r[0] == "B1"] == [5, 1, 3, 1]


def test_components_match_union_find(spark, sf001):
    got = dict(spark_rows(analysis.school_route_components(spark, sf001)))
    lists = (
        spark.read.parquet(f"{sf001}/incident_rows.parquet")
        .where((F.col("occurred_on") != "Occurred_On") | F.col("occurred_on").isNull())
        .select("schools_serviced")
        .toPandas()["schools_serviced"]
    )
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in lists:
        if not s:
            continue
        codes = [c.strip(" ") for c in s.split(",")]
        codes = [c for c in codes if c]
        for c in codes:
            parent.setdefault(c, c)
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    expected = {c: min(m) for m in members.values() for c in m}
    assert got == expected


def test_components_on_a_chain(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(40)] + [("x", "y")], "src string, dst string")
    got = dict(spark_rows(connected_components(edges)))
    assert set(got.values()) == {"0", "x"}
    assert len(got) == 43


def test_replay_order_is_dense_and_never_goes_back(spark, sf001):
    got = analysis.replay_delay_feed_in_time_order(spark, sf001).toPandas().sort_values("offset")
    assert list(got["offset"]) == list(range(len(got)))
    keys = got["key"].astype("int64")
    assert (keys.diff().dropna() >= 0).all()
    con = duck(sf001)
    expected = sorted(con.sql(ref.PUBLISH_DELAY_FEED_SQL).fetchall())
    assert sorted(zip(got["key"], got["value"])) == expected


def test_upsert_keeps_latest_version_and_is_idempotent(spark, sf001, scratch_dir):
    from delaycast.operators.upsert import merge_latest

    got = analysis.upsert_incident_table(spark, sf001, table_root=f"{scratch_dir}/reports")
    updates = analysis.report_versions(spark.read.parquet(f"{sf001}/incident_rows.parquet"))
    key, version, payload = analysis.REPORT_KEY, analysis.REPORT_VERSION, analysis.REPORT_PAYLOAD
    # Applying the rows in three batches in file order gives the same table.
    stored = None
    for lo, hi in [(0, 4000), (4000, 8000), (8000, 10**12)]:
        part = updates.where((F.col("row_id") >= lo) & (F.col("row_id") < hi))
        stored = merge_latest(stored, part, key, version, payload).checkpoint()
    assert spark_rows(got) == spark_rows(stored.select(*got.columns))
    pdf = updates.toPandas()
    pdf["_lu"] = pdf["last_updated_on"].fillna("")
    best = pdf.sort_values(["busbreakdown_id", "_lu", "row_id"]).groupby("busbreakdown_id").tail(1)
    assert len(best) == got.count()


def test_percentiles_are_within_rank_error(spark, sf001):
    got = analysis_rows = batch.delay_percentiles_week(spark, sf001).toPandas()
    values = duck(sf001).sql(ref.DELAY_VALUES_WEEK_SQL).df()
    groups = {k: sorted(g["delay_min"]) for k, g in values.groupby(["window_start", "area"])}
    for r in analysis_rows.itertuples():
        vals = groups[(r.window_start, r.area)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - q * n) for k in ranks) <= tol + 1, (r, q)
    assert len(got) == len(groups)


def test_arrival_lag_quantiles_are_within_rank_error(spark, sf001):
    got = batch.feed_arrival_lag(spark, sf001).toPandas()
    lags = duck(sf001).sql(ref.ARRIVAL_LAGS_SQL).df()
    for r in got.itertuples():
        vals = sorted(lags[lags["partition"] == r.partition]["lag_s"])
        n = len(vals)
        assert r.n == n and abs(r.max_lag_s - vals[-1]) < 1e-6
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, int(0.01 * n)) + 1


def test_distinct_buses_within_five_percent(spark, sf001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(batch.distinct_buses_day(spark, sf001))}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(sf001).sql(ref.DISTINCT_BUSES_DAY_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, (n_rows, n_buses) in exact.items():
        assert got[k][0] == n_rows
        assert abs(got[k][1] - n_buses) <= 0.05 * n_buses


def test_report_text_round_trip(spark, sf001, scratch_dir):
    got = spark_rows(analysis.export_report_text(spark, sf001, out_path=f"{scratch_dir}/text"))
    expected = spark_rows(analysis.report_lines_by_topic(spark, sf001))
    assert got == expected
    assert {t for t, _ in got} == {
        "output-query-1-day", "output-query-1-week", "output-query-1-month", "output-query-2-day", "output-query-2-week"
    }


def test_export_files_read_back_with_exact_line_numbers(spark, sf001, scratch_dir):
    import os

    from delaycast.sources.export import read_export_files

    lines = spark.read.parquet(f"{sf001}/export_lines.parquet").toPandas()
    # A few typed durations end in a newline, which a line-delimited file cannot
    # hold inside a line; both sides carry a placeholder for it instead.
    lines["line"] = lines["line"].str.replace("\n", "\x01", regex=False)
    folder = os.path.join(scratch_dir, "export_files")
    os.makedirs(folder)
    for name, g in lines.groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(g.sort_values("line_no")["line"]) + "\n")
    # Small splits, so files span several partitions.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = spark_rows(read_export_files(spark, folder))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # The line reader drops a byte-order mark at the start of a file.
    expected = sorted(
        ((r.file_name, r.line_no, r.line.lstrip("\ufeff") if r.line_no == 1 else r.line) for r in lines.itertuples()),
        key=repr,
    )
    assert got == expected
