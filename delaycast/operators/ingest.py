"""Ingest: turning export records into feed messages.

One message per accepted record (repeats included): the key is the decimal
epoch milliseconds of the incident's local time, the value the fields joined
by ``;`` with nothing trimmed or parsed. A map-only job: scan, filter,
project, write; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.config import Defaults
from delaycast.functions.times import epoch_millis, local_time_to_instant
from delaycast.operators.cleaning import clean_delay_incidents, clean_reason_incidents, not_header, present
from delaycast.sources.export import BORO_POS, DELAY_POS, OCCURRED_ON_POS, REASON_POS, line_pieces

_D = Defaults()


def _keyed(df: DataFrame, zone: str, *value_cols: str) -> DataFrame:
    ts = local_time_to_instant("occurred_on", zone)
    return (
        df.select(
            ts.alias("_ts"),
            F.concat_ws(";", *[F.col(c) for c in value_cols]).alias("value"),
        )
        .where(F.col("_ts").isNotNull())
        .select(epoch_millis("_ts").cast("string").alias("key"), "value")
    )


def publish_delay_feed(rows: DataFrame, zone: str = _D.zone) -> DataFrame:
    """``key, value`` delay messages for the records the delay ingest accepts."""
    return _keyed(clean_delay_incidents(rows), zone, "occurred_on", "boro", "delay_text")


def publish_reason_feed(rows: DataFrame, zone: str = _D.zone) -> DataFrame:
    """``key, value`` cause messages for records with a readable time and a cause."""
    return _keyed(clean_reason_incidents(rows), zone, "occurred_on", "reason")


def publish_feeds_from_lines(
    lines: DataFrame,
    zone: str = _D.zone,
    delay_topic: str = _D.delay_topic,
    reason_topic: str = _D.reason_topic,
) -> DataFrame:
    """``topic, key, value`` of both feeds from raw export lines, in one pass.

    Lines are split by position; a field past the line's end counts as empty,
    so short or malformed lines are simply not published.
    """
    p = line_pieces(F.col("line"))
    fields = lines.select(
        F.get(p, OCCURRED_ON_POS).alias("occurred_on"),
        F.get(p, REASON_POS).alias("reason"),
        F.get(p, BORO_POS).alias("boro"),
        F.get(p, DELAY_POS).alias("delay_text"),
    ).where(not_header() & present("occurred_on"))
    fields = fields.withColumn("_ts", local_time_to_instant("occurred_on", zone)).where(
        F.col("_ts").isNotNull()
    )
    delay_ok = present("boro") & present("delay_text")
    reason_ok = present("reason")
    msgs = fields.select(
        epoch_millis("_ts").cast("string").alias("key"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(
                        delay_ok,
                        F.struct(
                            F.lit(delay_topic).alias("topic"),
                            F.concat_ws(";", "occurred_on", F.upper("boro"), "delay_text").alias("value"),
                        ),
                    ),
                    F.when(
                        reason_ok,
                        F.struct(
                            F.lit(reason_topic).alias("topic"),
                            F.concat_ws(";", "occurred_on", F.lower("reason")).alias("value"),
                        ),
                    ),
                )
            )
        ).alias("_m"),
    )
    return msgs.select(F.col("_m.topic").alias("topic"), "key", F.col("_m.value").alias("value"))
