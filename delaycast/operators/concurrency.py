"""How many delays are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000
# Longer delays would outlast every event time there can be; the bound keeps microseconds within 64 bits.
LONGEST_MINUTES = 5e9


def peak_concurrent(events: DataFrame) -> DataFrame:
    """``window_start, area, peak_n, peak_at`` from ``area, event_ts, delay_min``: each UTC day's most delays at once.

    A delay lasts from its event time up to, not including, its end, and those
    begun on earlier days count. Only moments at which a delay starts are looked
    at, so a day without one has no row; delays of 0 minutes never start.

    Starts and ends are added up per moment, then per day. Each day begins with
    the delays still open from all days before, so a busy area's days are swept
    by different tasks.
    """
    length = (F.least(F.col("delay_min"), F.lit(LONGEST_MINUTES)) * 60_000_000).cast("long")
    start = F.unix_micros("event_ts")
    moments = F.array(F.struct(start.alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
                      F.struct((start + length).alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change")))
    steps = events.where("delay_min > 0").select("area", F.inline(moments)).groupBy("area", F.floor(F.col("at") / DAY).alias("day"), "at").agg(
        F.sum("starts").alias("starts"), F.sum("change").alias("change"))
    before = Window.partitionBy("area").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("area", "day").agg(F.sum("change").alias("change"))
    opened = days.select(F.col("area").alias("of"), F.col("day").alias("on"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("open"))
    so_far = Window.partitionBy("area", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.withColumn("n", F.sum("change").over(so_far)).where("starts > 0")
    peaks = counted.groupBy("area", "day").agg(F.max(F.struct("n", (-F.col("at")).alias("earliest"))).alias("peak"))
    return peaks.join(opened, F.col("area").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on"))).select(
        F.timestamp_micros(F.col("day") * DAY).alias("window_start"), "area", (F.col("peak.n") + F.col("open")).alias("peak_n"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"))
