"""Windows over live feeds, feed landing and the report table, as Structured Streaming queries.

Decoded events get a zero-slack watermark on their event time. A window is
emitted once (append mode), when the watermark passes its end, and rows for a
window that the watermark has passed are dropped as late. Causes get the
watermark *before* the slot filter, so night-time events also advance event time;
the slot is derived from the watermarked time, which keeps Catalyst from pushing
the filter below the watermark.

``streaming.reports`` gathers such windows into the lines of the report topics.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaycast.config import MEAN_DELAY_HORIZONS, SLOTS, TOP_REASON_HORIZONS, Defaults
from delaycast.functions.slots import slot_of_minute
from delaycast.functions.times import local_minute_of_day
from delaycast.operators.lateness import drop_late
from delaycast.operators.upsert import delta_path, latest_versions, version_path
from delaycast.session import posix_path
from delaycast.sources.feeds import decode_delay_feed, decode_reason_feed

_D = Defaults()


def mean_delay_updates(
    messages: DataFrame, horizons=MEAN_DELAY_HORIZONS, zone: str = _D.zone, slack: str = "0 seconds",
    watermarks: DataFrame | None = None,
) -> DataFrame:
    """Streaming ``horizon, window_start, area, mean_delay`` of closed windows.

    With ``watermarks`` (``operators.lateness.day_watermarks``), rows are late by their day of arrival, wherever triggers end.
    """
    events = decode_delay_feed(messages, zone, keep=("timestamp",)).select("timestamp", "event_ts", "area", "delay_min")
    events = events.withWatermark("event_ts", slack)
    parts = []
    for name, secs, _ in horizons:
        in_time = events if watermarks is None else drop_late(events, watermarks, secs)
        agg = in_time.groupBy(F.window("event_ts", f"{secs} seconds").alias("w"), "area").agg(
            F.avg("delay_min").alias("mean_delay")
        )
        parts.append(agg.select(F.lit(name).alias("horizon"), F.col("w.start").alias("window_start"), "area", "mean_delay"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reason_count_updates(
    messages: DataFrame, horizons=TOP_REASON_HORIZONS, zone: str = _D.zone, slack: str = "0 seconds", slots=SLOTS,
    watermarks: DataFrame | None = None,
) -> DataFrame:
    """Streaming ``horizon, window_start, slot, reason, n`` of closed windows; ``watermarks`` as in ``mean_delay_updates``."""
    events = decode_reason_feed(messages, zone, keep=("timestamp",)).select("timestamp", "event_ts", "reason")
    events = events.withWatermark("event_ts", slack)
    slotted = events.withColumn("slot", slot_of_minute(local_minute_of_day("event_ts", zone), slots)).where(
        F.col("slot").isNotNull()
    )
    parts = []
    for name, secs, _ in horizons:
        in_time = slotted if watermarks is None else drop_late(slotted, watermarks, secs)
        agg = in_time.groupBy(F.window("event_ts", f"{secs} seconds").alias("w"), "slot", "reason").agg(
            F.count(F.lit(1)).alias("n")
        )
        parts.append(
            agg.select(F.lit(name).alias("horizon"), F.col("w.start").alias("window_start"), "slot", "reason", "n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_rows(rows: DataFrame, path: str, checkpoint: str, *, available_now: bool = False, trigger_every: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, each exactly once across restarts."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_every:
        writer = writer.trigger(processingTime=trigger_every)
    return writer.start()


def start_feed_landing(
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    trigger_every: str | None = None,
) -> StreamingQuery:
    """Land a feed as an append-only Parquet table of decoded events.

    The file sink records each committed batch in the table's own log, so a
    restart on the same checkpoint neither loses nor duplicates a message.
    No watermark applies: late events are landed too.
    """
    return start_rows(decode(messages), table_path, checkpoint, available_now=available_now, trigger_every=trigger_every)


def start_export_merge(
    records: DataFrame,
    table_root: str,
    checkpoint: str,
    key: str,
    version: list[str],
    payload: list[str],
    *,
    compact_every: int = 16,
    available_now: bool = False,
    trigger_every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of report versions into a stored table.

    Batch N appends only its own rows, as delta N. Once at least ``compact_every``
    deltas, and as many as the newest compacted version was made of, have come
    after that version, they are merged with it into version N. A version so holds
    twice the batches of the one before, and all versions together cost work in
    proportion to the input. The
    merge keeps the latest version per key and is commutative and idempotent,
    so a replayed batch that rewrites its delta changes nothing, and readers
    (``latest_table``) merge the newest version with the later deltas.
    """
    cols = [key] + version + payload

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*cols).write.mode("overwrite").parquet(delta_path(table_root, batch_id))
        base = max((v for v in _complete(table_root, "version=") if v < batch_id), default=-1)
        if batch_id - base >= max(compact_every, base + 1):
            merged = latest_table(spark, table_root, key, version, payload, upto=batch_id)
            merged.write.mode("overwrite").parquet(version_path(table_root, batch_id))

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_every:
        writer = writer.trigger(processingTime=trigger_every)
    return writer.start()


def _complete(table_root: str, prefix: str) -> list[int]:
    table_root = posix_path(table_root)
    if not os.path.isdir(table_root):
        return []
    out = []
    for d in os.listdir(table_root):
        if d.startswith(prefix) and os.path.exists(os.path.join(table_root, d, "_SUCCESS")):
            out.append(int(d.split("=", 1)[1]))
    return sorted(out)


def latest_table(
    spark: SparkSession,
    table_root: str,
    key: str,
    version: list[str],
    payload: list[str],
    upto: int | None = None,
) -> DataFrame | None:
    """The stored table as of batch ``upto`` (default: all): newest version merged with later deltas.

    Version ``upto`` itself is left aside, so a replayed compaction never reads the folder it overwrites.
    """
    versions = [v for v in _complete(table_root, "version=") if upto is None or v < upto]
    base = versions[-1] if versions else -1
    deltas = [d for d in _complete(f"{table_root}/deltas", "batch=") if d > base and (upto is None or d <= upto)]
    parts = ([version_path(table_root, base)] if versions else []) + [delta_path(table_root, d) for d in deltas]
    if not parts:
        return None
    return latest_versions(spark.read.parquet(*parts), key, version, payload)
