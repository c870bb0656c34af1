"""End-to-end analysis jobs over a folder of stored tables.

Like ``plans.batch``, every function takes ``(spark, base_dir)`` and returns a
DataFrame; written tables go below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.config import MEAN_DELAY_HORIZONS, TOP_REASON_HORIZONS, Defaults
from delaycast.functions.times import local_date_from_text, window_start
from delaycast.operators import cleaning, models
from delaycast.operators.companies import unify_company_names as company_names
from delaycast.operators.components import connected_components
from delaycast.operators.concurrency import peak_concurrent
from delaycast.operators.history import report_history
from delaycast.operators.ingest import publish_delay_feed
from delaycast.operators.lateness import late_events
from delaycast.operators.ordering import number_in_order
from delaycast.operators.reports import delay_report, reason_report
from delaycast.operators.sessions import sessionize
from delaycast.operators.stats import school_codes
from delaycast.operators.upsert import latest_versions, merge_latest, write_version
from delaycast.plans import batch
from delaycast.session import run_folder
from delaycast.sources import feeds, tables
from delaycast.sources.report_text import read_report_text, write_report_text

_D = Defaults()


def late_events_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per horizon and window, delay events a zero-slack stream would discard as late."""
    decoded = feeds.decode_delay_feed(tables.delay_messages(spark, base_dir), keep=("timestamp",))
    horizons = [(n, s) for n, s, _ in MEAN_DELAY_HORIZONS]
    return late_events(decoded.select("timestamp", "partition", "offset", "event_ts"), horizons)


def bus_incident_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bus's delay incidents grouped into episodes split by more than seven quiet days."""
    events = batch.export_delay_events(spark, base_dir, extra=("bus_no",)).where(cleaning.present("bus_no"))
    return sessionize(events, "bus_no", gap_seconds=7 * 86_400).select("bus_no", "session_start", "session_end", "n")


def school_route_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schools grouped into clusters linked by shared reports (smallest code names the cluster).

    Each record links its codes to the record's smallest code (a star), so a
    long list adds as many links as codes, never all pairs.
    """
    codes = school_codes(tables.incident_rows(spark, base_dir), record="row_id")
    star = codes.groupBy("row_id").agg(F.min("school_code").alias("_hub"))
    edges = codes.join(star, "row_id").select(
        F.col("school_code").alias("src"), F.col("_hub").alias("dst")
    )
    comps = connected_components(edges)
    return comps.select(F.col("vertex").alias("school_code"), "component")


def replay_delay_feed_in_time_order(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Delay messages of the export numbered in event-time order on one partition; written and read back."""
    msgs = publish_delay_feed(tables.incident_rows(spark, base_dir))
    # Ties between equal keys are open; the value's hash spreads a hot key over several ranges.
    numbered = number_in_order(msgs, [F.col("key").cast("long"), F.xxhash64("value")], "offset")
    path = out_path or run_folder(spark, "replay_delay_feed")
    numbered.select(
        F.lit(_D.delay_topic).alias("topic"),
        F.lit(0).alias("partition"),
        "offset",
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
    ).write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    return back.select(
        "offset", feeds.utf8_text(F.col("key")).alias("key"), feeds.utf8_text(F.col("value")).alias("value")
    )


REPORT_KEY = "busbreakdown_id"
REPORT_VERSION = ["last_updated_on", "row_id"]
REPORT_PAYLOAD = ["how_long_delayed"]


def report_versions(rows: DataFrame) -> DataFrame:
    """Non-header export records with a report number, as report versions."""
    return rows.where(cleaning.not_header() & cleaning.present(REPORT_KEY)).select(
        REPORT_KEY, *REPORT_VERSION, *REPORT_PAYLOAD
    )


def upsert_incident_table(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the export into a stored report table keyed by report number, latest version kept.

    The whole export is merged into an empty table, then merged again: the
    second merge leaves the table unchanged. Returns the newest version.
    """
    root = table_root or run_folder(spark, "reports")
    updates = report_versions(tables.incident_rows(spark, base_dir))
    first = write_version(spark, root, 0, merge_latest(None, updates, REPORT_KEY, REPORT_VERSION, REPORT_PAYLOAD))
    stored = spark.read.parquet(first)
    second = write_version(
        spark, root, 1, merge_latest(stored, updates, REPORT_KEY, REPORT_VERSION, REPORT_PAYLOAD)
    )
    return spark.read.parquet(second).select("busbreakdown_id", "row_id", "last_updated_on", "how_long_delayed")


def report_version_history(spark: SparkSession, base_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Every version of each report with its period of validity, merged into a stored history if there is one."""
    path = run_folder(spark, "report-history")
    report_history(tables.incident_rows(spark, base_dir), stored).write.parquet(path)
    return spark.read.parquet(path)


def peak_concurrent_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most delays under way at the same moment per area and UTC day; each report counts once, as last updated."""
    rows = tables.incident_rows(spark, base_dir).where(cleaning.not_header() & cleaning.present(REPORT_KEY))
    latest = latest_versions(rows, REPORT_KEY, REPORT_VERSION, ["occurred_on", "boro", "how_long_delayed"])
    return peak_concurrent(cleaning.delay_incidents(latest))


def unify_company_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each spelling of a bus company with the company's commonest one."""
    return company_names(tables.incident_rows(spark, base_dir))


def report_lines_by_topic(spark: SparkSession, base_dir: str, label_zone: str = _D.label_zone) -> DataFrame:
    """``topic, line`` of every mean-delay and top-cause report line."""
    delay_topics = F.create_map(*[x for n, _, t in MEAN_DELAY_HORIZONS for x in (F.lit(n), F.lit(t))])
    reason_topics = F.create_map(*[x for n, _, t in TOP_REASON_HORIZONS for x in (F.lit(n), F.lit(t))])
    d = delay_report(batch.mean_delay_horizons_table(spark, base_dir), label_zone).select(
        delay_topics[F.col("horizon")].alias("topic"), "line"
    )
    r = reason_report(batch.top_reasons_horizons_table(spark, base_dir), label_zone).select(
        reason_topics[F.col("horizon")].alias("topic"), "line"
    )
    return d.unionByName(r)


def export_report_text(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Save every report topic as headerless text, one folder per topic; return the lines read back."""
    path = out_path or run_folder(spark, "report_text")
    write_report_text(report_lines_by_topic(spark, base_dir), path)
    return read_report_text(spark, path)


def _category(c):
    # Model categories need a non-empty name; absent values form their own category.
    return F.when(cleaning.present(c), c).otherwise(F.lit("(none)"))


def delay_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted delay records, exact repeats removed, with model features."""
    rows = tables.incident_rows(spark, base_dir)
    kept = cleaning.dedupe_incident_rows(rows).select("row_id")
    events = cleaning.delay_incidents(rows, extra=("reason", "bus_company_name", "busbreakdown_id")).join(kept, "row_id")
    events = events.select(
        "row_id",
        "busbreakdown_id",
        "occurred_on",
        "area",
        _category(F.lower("reason")).alias("reason"),
        _category(F.col("bus_company_name")).alias("company"),
        "delay_min",
    )
    return models.delay_features(events)


def predict_delay_minutes(spark: SparkSession, base_dir: str, seed: int = 11) -> DataFrame:
    """Fit a delay model on 80% of reports and score the held-out 20%, all versions of a report on one side.

    Returns the held-out incidents: ``row_id, area, reason, company,
    delay_min, prediction``.
    """
    data = delay_model_inputs(spark, base_dir)
    held_out = F.pmod(F.xxhash64("busbreakdown_id", F.lit(seed)), F.lit(5)) == 0
    train, test = data.where(~held_out), data.where(held_out)
    model = models.fit_delay_model(train)
    return models.predict_minutes(model, test).select("row_id", "area", "reason", "company", "delay_min", "prediction")


def forecast_daily_incidents(spark: SparkSession, base_dir: str, horizon_days: int = 28) -> DataFrame:
    """Forecast each area's daily delay incidents for the weeks after the feed's last local date."""
    decoded = feeds.decode_delay_feed(tables.delay_messages(spark, base_dir))
    events = decoded.select("area", local_date_from_text("occurred_on").alias("local_date"))
    daily = models.daily_counts(events)
    first_date, last_date = daily.agg(F.min("local_date"), F.max("local_date")).first()
    return models.forecast_daily_counts(daily, first_date, last_date, horizon_days)


def students_on_delayed_buses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and area: accepted delay records and the students on board.

    Student counts are read only when the field is all ASCII digits; other
    values leave the record out of the sum (``n_counted`` says how many
    records carried a count).
    """
    events = batch.export_delay_events(spark, base_dir, extra=("number_of_students_on_the_bus",))
    digits = F.col("number_of_students_on_the_bus").rlike(r"\A[0-9]+\z")
    students = F.when(digits, F.col("number_of_students_on_the_bus").try_cast("long"))
    return events.groupBy(window_start("event_ts", 86_400).alias("window_start"), "area").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(students).alias("n_counted"),
        F.coalesce(F.sum(students), F.lit(0)).alias("students"),
    )


def breakdown_share_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and school year: records, breakdowns and their share of the records.

    Non-header records; company and school year exactly as written (NULL forms
    its own group); a breakdown is ``breakdown_or_running_late`` = 'Breakdown'.
    """
    rows = tables.incident_rows(spark, base_dir).where(cleaning.not_header())
    is_breakdown = F.col("breakdown_or_running_late") == "Breakdown"
    agg = rows.groupBy(F.col("bus_company_name").alias("company"), "school_year").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(is_breakdown, 1)).alias("n_breakdown")
    )
    return agg.withColumn("share", F.col("n_breakdown") / F.col("n"))
