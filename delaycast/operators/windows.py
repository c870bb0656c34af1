"""Event-time windows: tumbling means and counts over several horizons.

Windows are tumbling and aligned to 1970-01-01T00:00Z: ``[start, start +
size)`` with ``start`` a multiple of the size. A "day" therefore runs from
midnight to midnight UTC, a 7-day window starts on a Thursday and a 30-day
window on any day of the month.

Several horizons are computed from one scan: rows are first reduced to a sum
and a count per key and base window (the greatest common divisor of the
sizes, a day for 1/7/30 days), and the base windows are then rolled up into
each horizon. The first aggregate combines map-side, so the shuffle carries
one row per key and day per task however skewed the keys are; longer means
are computed from the rows' sums and counts, never by averaging means.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.functions.times import window_start


def _window_start_var(ts: Column, size_seconds: Column) -> Column:
    us = F.unix_micros(ts)
    size_us = size_seconds.cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(us - F.pmod(us, size_us))


def _horizon_table(horizons) -> Column:
    return F.explode(
        F.array(
            *[F.struct(F.lit(name).alias("horizon"), F.lit(secs).alias("size")) for name, secs in horizons]
        )
    )


def window_mean(
    events: DataFrame, size_seconds: int, key: str = "area", value: str = "delay_min", ts: str = "event_ts"
) -> DataFrame:
    """``window_start, key, mean_delay``: unrounded mean of ``value`` per window and key."""
    return events.groupBy(window_start(ts, size_seconds).alias("window_start"), F.col(key)).agg(
        F.avg(value).alias("mean_delay")
    )


def horizon_means(
    events: DataFrame,
    horizons,
    key: str = "area",
    value: str = "delay_min",
    ts: str = "event_ts",
    with_count: bool = False,
) -> DataFrame:
    """``horizon, window_start, key, mean_delay`` for every ``(name, seconds)`` horizon.

    One scan: per key and base window a sum and a count, then a roll-up of the
    base windows into each horizon.
    """
    base = reduce(gcd, [secs for _, secs in horizons])
    per_base = events.groupBy(window_start(ts, base).alias("_base"), F.col(key)).agg(
        F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    rolled = per_base.select(key, "_base", "_sum", "_n", _horizon_table(horizons).alias("_h"))
    out = rolled.groupBy(
        F.col("_h.horizon").alias("horizon"),
        _window_start_var(F.col("_base"), F.col("_h.size")).alias("window_start"),
        F.col(key),
    ).agg((F.sum("_sum") / F.sum("_n")).alias("mean_delay"), F.sum("_n").alias("n"))
    cols = ["horizon", "window_start", key, "mean_delay"] + (["n"] if with_count else [])
    return out.select(*cols)


def horizon_counts(events: DataFrame, horizons, keys: list[str], ts: str = "event_ts") -> DataFrame:
    """``horizon, window_start, *keys, n``: row counts per horizon, window and keys."""
    base = reduce(gcd, [secs for _, secs in horizons])
    per_base = events.groupBy(window_start(ts, base).alias("_base"), *keys).agg(
        F.count(F.lit(1)).alias("_n")
    )
    rolled = per_base.select(*keys, "_base", "_n", _horizon_table(horizons).alias("_h"))
    return rolled.groupBy(
        F.col("_h.horizon").alias("horizon"),
        _window_start_var(F.col("_base"), F.col("_h.size")).alias("window_start"),
        *keys,
    ).agg(F.sum("_n").alias("n"))


def sliding_means(
    events: DataFrame,
    size_seconds: int,
    slide_seconds: int,
    key: str = "area",
    value: str = "delay_min",
    ts: str = "event_ts",
) -> DataFrame:
    """``window_start, key, n, mean_delay`` over windows ``[h, h + size)`` starting every slide.

    Rows are first reduced to a sum and a count per key and slide bucket; each
    bucket is then copied into the ``size / slide`` windows that hold it, so
    the fan-out applies to buckets, not to rows.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    per_slide = events.groupBy(window_start(ts, slide_seconds).alias("_b"), F.col(key)).agg(
        F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    steps = size_seconds // slide_seconds
    fanned = per_slide.select(
        key,
        "_sum",
        "_n",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(steps - 1)),
                lambda i: F.timestamp_micros(F.unix_micros("_b") - i.cast("long") * slide_seconds * 1_000_000),
            )
        ).alias("window_start"),
    )
    return fanned.groupBy("window_start", key).agg(
        F.sum("_n").alias("n"), (F.sum("_sum") / F.sum("_n")).alias("mean_delay")
    )


def cube_means(events: DataFrame, window_seconds: int, keys: list[str]) -> DataFrame:
    """``window_start, by_<key>..., <key>..., n, mean_delay`` for every subset of ``keys``.

    ``by_<key>`` tells whether a row is split by the key; if not, the key is null. Rows are summed up by all keys
    before they are multiplied by the number of subsets.
    """
    base = events.groupBy(window_start("event_ts", window_seconds).alias("window_start"), *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("delay_min").alias("_sum")
    )
    subsets = [["window_start", *some] for size in range(len(keys) + 1) for some in combinations(keys, size)]
    cube = base.groupingSets(subsets, "window_start", *keys).agg(
        *((F.grouping(k) == 0).alias(f"by_{k}") for k in keys),
        F.sum("_n").alias("n"), (F.sum("_sum") / F.sum("_n")).alias("mean_delay"),
    )
    return cube.select("window_start", *(f"by_{k}" for k in keys), *keys, "n", "mean_delay")
