"""Gap-based sessions per key (a bus's incident episodes).

An event starts a new session when more than ``gap`` passed since the key's
previous event. Events of one key within a bucket no longer than the gap always
belong together, so they are first summed up per (key, bucket), before the
shuffle; only these summaries, whose number per key is bounded by the time span
and not by the data, are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame, key: str, ts: str = "event_ts", gap_seconds: int = 7 * 86_400, bucket_seconds: int = 3_600
) -> DataFrame:
    """``key, session_start, session_end, n`` for gap-separated sessions; buckets are never longer than the gap."""
    bucket_us = min(bucket_seconds, gap_seconds) * 1_000_000
    buckets = events.groupBy(key, F.floor(F.unix_micros(ts) / bucket_us).alias("_b")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    by_key = Window.partitionBy(key).orderBy("_b")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_key))
    starts = buckets.withColumn("_start", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), F.col("_first")))
    return (
        starts.withColumn("session_start", F.max("_start").over(by_key))
        .groupBy(key, "session_start")
        .agg(F.max("_last").alias("session_end"), F.sum("_n").alias("n"))
    )
