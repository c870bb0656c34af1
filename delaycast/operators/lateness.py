"""Which events a zero-slack event-time stream would discard as late.

Rows are taken in arrival order (message timestamp, partition, offset). A row's
watermark is the largest event time among all rows strictly before it; the row
is late for a horizon when its window ends at or before that watermark.

The running maximum over a global order is computed in two levels so that no
task holds more than one arrival chunk: the largest event time per chunk of
arrival time (a table bounded by the time span, not by the data) gives the
watermark carried into each chunk, and a window inside each chunk adds the
rows before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions.times import window_start


def arrival_watermarks(
    events: DataFrame,
    order: tuple[str, ...] = ("timestamp", "partition", "offset"),
    ts: str = "event_ts",
    chunk_seconds: int = 600,
) -> DataFrame:
    """``events`` plus ``watermark``: the largest ``ts`` of all rows earlier in ``order``."""
    first = order[0]
    staged = events.withColumn("_chunk", window_start(first, chunk_seconds))
    per_chunk = staged.groupBy("_chunk").agg(F.max(ts).alias("_chunk_max"))
    carried = per_chunk.select(
        "_chunk",
        F.max("_chunk_max")
        .over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    within = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_before", F.max(ts).over(within))
    joined = staged.join(carried, "_chunk")
    return joined.withColumn("watermark", F.greatest("_carried", "_before")).drop("_chunk", "_carried", "_before")


def day_watermarks(events: DataFrame, arrival: str = "timestamp", ts: str = "event_ts") -> DataFrame:
    """``day, watermark``: for each UTC day of arrival, the largest ``ts`` of all events that arrived on earlier days."""
    days = events.groupBy(window_start(arrival, 86_400).alias("day")).agg(F.max(ts).alias("_latest"))
    # One row per day: a bounded table, ordered without partitions.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("day", F.max("_latest").over(earlier).alias("watermark"))


def drop_late(events: DataFrame, watermarks: DataFrame, size_seconds: int, arrival: str = "timestamp", ts: str = "event_ts") -> DataFrame:
    """``events`` without those whose window of ``size_seconds`` ended at or before the watermark of their day of arrival."""
    marked = events.withColumn("day", window_start(arrival, 86_400)).join(F.broadcast(watermarks), "day", "left")
    window_end = F.unix_micros(window_start(ts, size_seconds)) + size_seconds * 1_000_000
    return marked.where(F.col("watermark").isNull() | (window_end > F.unix_micros("watermark"))).drop("day", "watermark")


def late_events(events: DataFrame, horizons, ts: str = "event_ts") -> DataFrame:
    """``horizon, window_start, n_late`` for every window with at least one late row."""
    marked = arrival_watermarks(events, ts=ts)
    per_horizon = marked.select(
        ts,
        "watermark",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("horizon"), F.lit(s).alias("size")) for n, s in horizons])
        ).alias("_h"),
    )
    us = F.unix_micros(ts)
    size_us = F.col("_h.size").cast("long") * 1_000_000
    start_us = us - F.pmod(us, size_us)
    late = per_horizon.where(F.timestamp_micros(start_us + size_us) <= F.col("watermark"))
    return late.groupBy(
        F.col("_h.horizon").alias("horizon"), F.timestamp_micros(start_us).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("n_late"))
