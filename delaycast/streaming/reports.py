"""Live report lines from two chained windows, with no step outside the stream.

The first window keeps one mean per area, or one count per slot and cause. When
the watermark closes it, its results enter a second window of the same length,
which gathers them into one row: the report's entries and its text line. Each
window leaves the stream once, through Spark's own Kafka or file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaycast.config import SLOTS, Defaults
from delaycast.functions.slots import slot_of_minute
from delaycast.functions.text import with_double_text
from delaycast.functions.times import format_label, local_minute_of_day
from delaycast.sources.feeds import decode_delay_feed, decode_reason_feed

_D = Defaults()

REPORT_SCHEMA = "window_start TIMESTAMP, line STRING, entries ARRAY<STRUCT<slot: STRING, name: STRING, value: DOUBLE>>"


def _gathered(results: DataFrame, seconds: int, *columns: str) -> DataFrame:
    """One row per closed window: ``window_start`` and its results in order as ``items``."""
    whole = F.window("window", f"{seconds} seconds")
    return results.groupBy(whole.alias("whole")).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("items")).select(
        F.col("whole.start").alias("window_start"), "items")


def mean_delay_reports(messages: DataFrame, seconds: int, *, zone: str = _D.zone, label_zone: str = _D.label_zone, slack: str = "0 seconds") -> DataFrame:
    """Streaming ``window_start, line, entries``: each area's mean delay in windows of ``seconds``."""
    events = decode_delay_feed(messages, zone).select("event_ts", "area", "delay_min").withWatermark("event_ts", slack)
    means = events.groupBy(F.window("event_ts", f"{seconds} seconds").alias("window"), "area").agg(F.avg("delay_min").alias("mean"))
    rows = _gathered(with_double_text(means, "mean", "text"), seconds, "area", "text", "mean")
    words = F.flatten(F.transform("items", lambda x: F.array(x.area, x.text)))
    return rows.select(
        "window_start", F.concat_ws(", ", format_label("window_start", label_zone), words).alias("line"),
        F.transform("items", lambda x: F.struct(F.lit(None).cast("string").alias("slot"), x.area.alias("name"), x["mean"].alias("value"))).alias("entries"))


def top_reason_reports(messages: DataFrame, seconds: int, *, k: int = _D.top_k, zone: str = _D.zone, label_zone: str = _D.label_zone,
                       slack: str = "0 seconds", slots=SLOTS) -> DataFrame:
    """Streaming ``window_start, line, entries``: the ``k`` commonest causes of each slot in windows of ``seconds``.

    Events outside all slots still advance the watermark: the slot is taken from
    the watermarked time, so the filter can't move below the watermark.
    """
    events = decode_reason_feed(messages, zone).select("event_ts", "reason").withWatermark("event_ts", slack)
    slotted = events.withColumn("slot", slot_of_minute(local_minute_of_day("event_ts", zone), slots)).where("slot IS NOT NULL")
    counts = slotted.groupBy(F.window("event_ts", f"{seconds} seconds").alias("window"), "slot", "reason").agg(F.count(F.lit(1)).alias("n"))
    rows = _gathered(counts.withColumn("order", -F.col("n")), seconds, "order", "reason", "slot")

    def top(label: str):
        return F.slice(F.filter("items", lambda x: x.slot == label), 1, k)

    tops = [(label, top(label)) for label, _, _ in slots]
    words = [part for label, items in tops for part in (F.lit(label), F.transform(items, lambda x: x.reason))]
    entries = F.transform(F.concat(*(items for _, items in tops)), lambda x: F.struct(x.slot.alias("slot"), x.reason.alias("name"), (-x.order).cast("double").alias("value")))
    return rows.select("window_start", F.concat_ws(", ", format_label("window_start", label_zone), *words).alias("line"), entries.alias("entries"))


def start_reports(reports: DataFrame, topic: str, checkpoint: str, *, bootstrap_servers: str | None = None, out: str | None = None,
                  available_now: bool = False, trigger_every: str | None = None) -> StreamingQuery:
    """Send each report's line to ``topic`` of a broker, or add reports to the table ``{out}/{topic}``.

    A restart on the same checkpoint resumes where the query stopped. Delivery is
    at least once to a broker and exactly once to a table.
    """
    if bootstrap_servers is not None:
        writer = reports.select(F.lit(topic).alias("topic"), F.col("line").alias("value")).writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    elif out is not None:
        writer = reports.writeStream.format("parquet").option("path", f"{out}/{topic}")
    else:
        raise ValueError("start_reports needs bootstrap_servers or out")
    writer = writer.outputMode("append").option("checkpointLocation", f"{checkpoint}/{topic}").queryName(f"{topic} {checkpoint}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_every:
        writer = writer.trigger(processingTime=trigger_every)
    return writer.start()


def read_reports(spark: SparkSession, out: str, topics: list[str]) -> DataFrame:
    """``topic, window_start, slot, name, value`` of all reports that ``start_reports`` added to tables."""
    parts = [spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/{t}").select(F.lit(t).alias("topic"), "window_start", F.inline("entries")) for t in topics]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
