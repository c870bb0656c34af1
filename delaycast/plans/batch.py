"""End-to-end batch jobs over a folder of stored tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``{base_dir}/{table}.parquet`` and returns the result as a DataFrame; nothing
is collected. Jobs that deliver tables write them below the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.config import MEAN_DELAY_HORIZONS, TOP_REASON_HORIZONS, Defaults
from delaycast.functions.slots import slot_of_minute
from delaycast.functions.times import local_date_from_text, local_minute_of_day_from_text
from delaycast.operators import cleaning, ingest, stats
from delaycast.operators.ranking import top_k
from delaycast.operators.reports import delay_report as build_delay_report
from delaycast.operators.reports import reason_report as build_reason_report
from delaycast.operators.windows import cube_means, horizon_counts, horizon_means, sliding_means, window_mean
from delaycast.session import run_folder
from delaycast.sources import export, feeds, tables

_D = Defaults()
DAY = 86_400
WEEK = 7 * DAY
MONTH = 30 * DAY


def _horizons(spec) -> list[tuple[str, int]]:
    return [(name, secs) for name, secs, _ in spec]


# ---------------------------------------------------------------- export cleaning


def scan_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positional cause, time, area and duration fields of every raw export line."""
    return export.scan_incidents(tables.export_lines(spark, base_dir))


def drop_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export records without the header records that recur inside the file."""
    return cleaning.drop_header_rows(tables.incident_rows(spark, base_dir))


def assign_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time instant of every record whose local time is readable."""
    return cleaning.assign_event_time(tables.incident_rows(spark, base_dir))


def normalize_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes and duration rule of every record's free-text delay."""
    return cleaning.normalize_durations(tables.incident_rows(spark, base_dir))


def clean_delay_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records fit for the delay feed, area upper-cased."""
    return cleaning.clean_delay_incidents(tables.incident_rows(spark, base_dir))


def clean_reason_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records fit for the cause feed, cause lower-cased."""
    return cleaning.clean_reason_incidents(tables.incident_rows(spark, base_dir))


def typed_incidents(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the typed incident table (to ``out_path`` or a run folder) and read it back."""
    df = cleaning.typed_incidents(tables.incident_rows(spark, base_dir))
    path = out_path or run_folder(spark, "typed_incidents")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedupe_incident_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First occurrence of every export record, exact repeats removed."""
    return cleaning.dedupe_incident_rows(tables.incident_rows(spark, base_dir))


def quarantine_bad_incidents(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the records the delay ingest rejects, whole and with their first problem; returns their ids and problems."""
    df = cleaning.quarantine_bad_incidents(tables.incident_rows(spark, base_dir))
    path = out_path or run_folder(spark, "quarantine")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("row_id", "problem")


def area_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw area spellings with the upper-cased area they fold into."""
    return cleaning.area_spelling_variants(tables.incident_rows(spark, base_dir))


def duration_rule_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct texts and minute range per duration rule."""
    return stats.duration_rule_audit(tables.incident_rows(spark, base_dir))


# ---------------------------------------------------------------- ingest


def _published(spark: SparkSession, msgs: DataFrame, topic: str, out_path: str | None, name: str) -> DataFrame:
    path = out_path or run_folder(spark, name)
    feeds.write_messages(msgs, topic, path=path)
    back = spark.read.parquet(path).where(F.col("topic") == topic)
    return back.select(feeds.utf8_text(F.col("key")).alias("key"), feeds.utf8_text(F.col("value")).alias("value"))


def publish_delay_feed(
    spark: SparkSession, base_dir: str, topic: str = _D.delay_topic, out_path: str | None = None
) -> DataFrame:
    """Publish a delay message (``key, value``) per accepted export record to a message table; read it back."""
    msgs = ingest.publish_delay_feed(tables.incident_rows(spark, base_dir))
    return _published(spark, msgs, topic, out_path, "delay_feed")


def publish_reason_feed(
    spark: SparkSession, base_dir: str, topic: str = _D.reason_topic, out_path: str | None = None
) -> DataFrame:
    """Publish a cause message per export record with a time and a cause to a message table; read it back."""
    msgs = ingest.publish_reason_feed(tables.incident_rows(spark, base_dir))
    return _published(spark, msgs, topic, out_path, "reason_feed")


def publish_feeds_from_files(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Scan raw export lines and publish both feeds to message tables; return the messages."""
    msgs = ingest.publish_feeds_from_lines(tables.export_lines(spark, base_dir))
    path = out_path or run_folder(spark, "feeds")
    feeds.to_envelope(msgs, F.col("topic")).write.mode("overwrite").partitionBy("topic").parquet(path)
    back = spark.read.parquet(path)
    return back.select(
        "topic", feeds.utf8_text(F.col("key")).alias("key"), feeds.utf8_text(F.col("value")).alias("value")
    )


# ---------------------------------------------------------------- feed decoding


def decode_delay_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed delay events from the stored delay feed."""
    return feeds.decode_delay_feed(tables.delay_messages(spark, base_dir))


def decode_reason_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed cause events from the stored cause feed."""
    return feeds.decode_reason_feed(tables.reason_messages(spark, base_dir))


def slotted_reasons(messages: DataFrame, zone: str = _D.zone) -> DataFrame:
    """Decoded cause events inside a slot: ``partition, offset, event_ts, slot, reason``."""
    decoded = feeds.decode_reason_feed(messages, zone)
    slot = slot_of_minute(local_minute_of_day_from_text("occurred_on"))
    return decoded.select("partition", "offset", "event_ts", slot.alias("slot"), "reason").where(
        F.col("slot").isNotNull()
    )


def assign_time_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cause events labelled with their time-of-day slot; events outside both dropped."""
    return slotted_reasons(tables.reason_messages(spark, base_dir))


# ---------------------------------------------------------------- mean delay


def _delay_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_delay_feed(tables.delay_messages(spark, base_dir)).select(
        "event_ts", "area", "delay_min"
    )


def mean_delay_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per area in each UTC day, from the delay feed."""
    return window_mean(_delay_events(spark, base_dir), DAY)


def mean_delay_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per area in each epoch-aligned 7-day window, from the delay feed."""
    return window_mean(_delay_events(spark, base_dir), WEEK)


def mean_delay_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per area in each epoch-aligned 30-day window, from the delay feed."""
    return window_mean(_delay_events(spark, base_dir), MONTH)


def mean_delay_horizons_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """1-, 7- and 30-day means per area from one scan of the delay feed."""
    return horizon_means(_delay_events(spark, base_dir), _horizons(MEAN_DELAY_HORIZONS))


def deliver_by_horizon(df: DataFrame, path: str, spec) -> DataFrame:
    """Write each horizon's rows to its own folder (named after its topic); read all back."""
    topic_of = F.create_map(*[x for name, _, topic in spec for x in (F.lit(name), F.lit(topic))])
    df.withColumn("topic", topic_of[F.col("horizon")]).write.mode("overwrite").partitionBy("topic").parquet(path)
    return df.sparkSession.read.parquet(path).drop("topic")


def mean_delay_horizons(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """All three mean-delay horizons from one run, each delivered to its own table."""
    df = mean_delay_horizons_table(spark, base_dir)
    return deliver_by_horizon(df, out_path or run_folder(spark, "mean_delay"), MEAN_DELAY_HORIZONS)


def delay_report(spark: SparkSession, base_dir: str, label_zone: str = _D.label_zone) -> DataFrame:
    """Report line per horizon and window listing each area's mean delay."""
    return build_delay_report(mean_delay_horizons_table(spark, base_dir), label_zone)


def export_delay_events(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Delay events straight from the export: the records the delay ingest accepts."""
    return cleaning.delay_incidents(tables.incident_rows(spark, base_dir), extra=extra)


def export_mean_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three mean-delay horizons recomputed from the export, newest window included."""
    return horizon_means(export_delay_events(spark, base_dir), _horizons(MEAN_DELAY_HORIZONS))


def mean_delay_last_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per area over 24-hour windows starting every whole UTC hour."""
    return sliding_means(_delay_events(spark, base_dir), DAY, 3_600).select(
        "window_start", "area", "n", "mean_delay"
    )


def mean_delay_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay and report count per bus company in each 30-day window."""
    events = export_delay_events(spark, base_dir, extra=("bus_company_name",)).withColumnRenamed(
        "bus_company_name", "company"
    )
    out = horizon_means(events, [("30 days", MONTH)], key="company", with_count=True)
    return out.select("window_start", "company", "n", "mean_delay")


def delay_cube(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write incident counts and mean delays per 30-day window for every mix of area, cause and company, and read them back."""
    events = export_delay_events(spark, base_dir, extra=("reason", "bus_company_name")).select(
        "event_ts", "area", F.nullif(F.lower("reason"), F.lit("")).alias("reason"),
        F.col("bus_company_name").alias("company"), "delay_min",
    )
    path = out_path or run_folder(spark, "delay_cube")
    cube_means(events, MONTH, ["area", "reason", "company"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mean_delay_local_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay per area per New York calendar day."""
    events = export_delay_events(spark, base_dir)
    return events.groupBy(local_date_from_text("occurred_on").alias("local_date"), "area").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay_min").alias("mean_delay")
    )


def delay_percentiles_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile delay per area per 7-day window."""
    return stats.window_quantiles(_delay_events(spark, base_dir), WEEK)


def distinct_buses_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buses with a delay report per area and UTC day."""
    events = export_delay_events(spark, base_dir, extra=("bus_no",)).where(cleaning.present("bus_no"))
    return stats.distinct_per_window(events, DAY, "area", "bus_no")


def feed_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker partition, how long after the incident delay messages arrive."""
    decoded = feeds.decode_delay_feed(tables.delay_messages(spark, base_dir), keep=("timestamp",))
    return stats.feed_arrival_lag(decoded)


# ---------------------------------------------------------------- top causes


def _reason_counts(spark: SparkSession, base_dir: str, spec=TOP_REASON_HORIZONS) -> DataFrame:
    events = slotted_reasons(tables.reason_messages(spark, base_dir))
    return horizon_counts(events, _horizons(spec), ["slot", "reason"])


def window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cause events per horizon, window, slot and cause (1 and 7 days)."""
    return _reason_counts(spark, base_dir)


def _top(counts: DataFrame, k: int = _D.top_k) -> DataFrame:
    return top_k(counts, ["horizon", "window_start", "slot"], "n", k, tie=["reason"])


def top_reasons_horizons_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three causes per slot for both horizons, from one scan of the cause feed."""
    return _top(_reason_counts(spark, base_dir))


def top_reasons_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three causes per slot in each UTC day."""
    counts = _reason_counts(spark, base_dir, TOP_REASON_HORIZONS[:1])
    return _top(counts).select("window_start", "slot", "reason", "n")


def top_reasons_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three causes per slot in each 7-day window (counts over the whole week)."""
    counts = _reason_counts(spark, base_dir, TOP_REASON_HORIZONS[1:])
    return _top(counts).select("window_start", "slot", "reason", "n")


def top_reasons_horizons(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Both top-cause horizons from one run, each delivered to its own table."""
    df = top_reasons_horizons_table(spark, base_dir)
    return deliver_by_horizon(df, out_path or run_folder(spark, "top_reasons"), TOP_REASON_HORIZONS)


def reason_report(spark: SparkSession, base_dir: str, label_zone: str = _D.label_zone) -> DataFrame:
    """Report line per horizon and window naming each slot's top causes."""
    return build_reason_report(top_reasons_horizons_table(spark, base_dir), label_zone)


def export_top_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-cause reports for the whole history, recomputed from the export."""
    events = cleaning.reason_incidents(tables.incident_rows(spark, base_dir))
    slotted = events.select(
        "event_ts", "reason", slot_of_minute(local_minute_of_day_from_text("occurred_on")).alias("slot")
    ).where(F.col("slot").isNotNull())
    counts = horizon_counts(slotted, _horizons(TOP_REASON_HORIZONS), ["slot", "reason"])
    return _top(counts)


def _weekly_reasons_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tables.incident_rows(spark, base_dir).where(cleaning.present("boro"))
    events = cleaning.reason_incidents(rows, extra=("boro",)).select(
        "event_ts", F.upper("boro").alias("area"), "reason"
    )
    return horizon_counts(events, [("7 days", WEEK)], ["area", "reason"])


def reason_trend_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cause's share of an area's records per 7-day window, and its change from the window before."""
    return stats.share_trend(_weekly_reasons_by_area(spark, base_dir), "area", "reason", WEEK)


def top_reasons_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three causes per area in each 7-day window, from the export."""
    counts = _weekly_reasons_by_area(spark, base_dir)
    return top_k(counts, ["window_start", "area"], "n", _D.top_k, tie=["reason"]).select(
        "window_start", "area", "reason", "n"
    )


def reason_share_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each cause within each time slot over the whole cause feed."""
    events = slotted_reasons(tables.reason_messages(spark, base_dir))
    counts = events.groupBy("slot", "reason").agg(F.count(F.lit(1)).alias("n"))
    return stats.share_within(counts, "slot")


# ---------------------------------------------------------------- other export analyses


def late_report_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company, how long after the incident reports are entered."""
    return stats.late_report_entries(tables.incident_rows(spark, base_dir))


def incidents_per_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reports touching each school code."""
    return stats.incidents_per_school(tables.incident_rows(spark, base_dir))


def worst_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten routes with the most distinct reports in each school year."""
    return stats.worst_routes(tables.incident_rows(spark, base_dir))
