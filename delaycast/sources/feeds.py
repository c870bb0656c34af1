"""Message feeds: reading, decoding and writing keyed text messages.

Each feed is a topic of messages in the broker's envelope (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``...). The delay feed carries
``local time;AREA;duration text`` and the cause feed ``local time;cause``, both
keyed by the decimal epoch milliseconds of the local time.

The transport is a parameter: a Kafka broker (``bootstrap_servers``) or a
folder of Parquet files holding the same envelope, which is how history is
stored and replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.config import Defaults
from delaycast.functions.durations import with_durations
from delaycast.functions.times import local_time_to_instant
from delaycast.llm.expressions import once
from delaycast.sources.tables import MESSAGE_SCHEMA

_D = Defaults()


def value_fields(value: Column) -> Column:
    """Fields of a message value: UTF-8 text split on every ``;``.

    Invalid bytes read as U+FFFD; trailing empty fields are dropped, as a
    plain string split does on the sender's side.
    """
    return F.split(F.regexp_replace(utf8_text(value), ";+\\z", ""), ";", -1)


def utf8_text(value: Column) -> Column:
    """Binary UTF-8 as text, each invalid byte read as U+FFFD (never an error)."""
    return F.make_valid_utf8(value.cast("string"))


def _decoded(messages: DataFrame, min_fields: int, zone: str, keep: tuple[str, ...]) -> DataFrame:
    # Fields and times are generated once per message, or every later condition would parse them again.
    fields = once(value_fields(F.col("value")))
    staged = messages.select(
        "partition", "offset", *keep, fields.alias("_f")
    ).where(F.col("_f").isNotNull() & (F.size("_f") >= min_fields))
    staged = staged.withColumn("occurred_on", F.get("_f", 0))
    return staged.withColumn("event_ts", once(local_time_to_instant("occurred_on", zone))).where(
        F.col("event_ts").isNotNull()
    )


def decode_delay_feed(messages: DataFrame, zone: str = _D.zone, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed delay events from delay messages.

    ``partition, offset, occurred_on, event_ts, area, delay_text, delay_min``
    (plus ``keep`` columns of the envelope). Messages without three fields or
    with an unreadable time are dropped; area and duration text are taken as
    they are; the key and later fields are ignored.
    """
    staged = _decoded(messages, 3, zone, keep).select(
        "partition",
        "offset",
        *keep,
        "occurred_on",
        "event_ts",
        F.get("_f", 1).alias("area"),
        F.get("_f", 2).alias("delay_text"),
    )
    out = with_durations(staged, "delay_text")
    return out.select(
        "partition", "offset", *keep, "occurred_on", "event_ts", "area", "delay_text", "delay_min"
    )


def decode_reason_feed(messages: DataFrame, zone: str = _D.zone, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed cause events from cause messages.

    ``partition, offset, occurred_on, event_ts, reason`` (plus ``keep``).
    Messages without two fields or with an unreadable time are dropped; the
    cause is taken as it is.
    """
    return _decoded(messages, 2, zone, keep).select(
        "partition", "offset", *keep, "occurred_on", "event_ts", F.get("_f", 1).alias("reason")
    )


def read_feed(
    spark: SparkSession,
    topic: str = _D.delay_topic,
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic as an unbounded stream, from the earliest offset.

    With ``bootstrap_servers`` the topic is read from Kafka; with ``path`` from a
    folder of Parquet files in the message envelope (filtered on ``topic``).
    Nothing is decoded or filtered otherwise. Once a query has a checkpoint, it
    resumes from the checkpoint's offsets, not from the start.
    """
    opts = dict(options or {})
    if bootstrap_servers is not None:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("read_feed needs bootstrap_servers or path")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.parquet(path).where(F.col("topic") == topic)


def to_envelope(messages: DataFrame, topic: str | Column) -> DataFrame:
    """``key, value`` text messages as the binary envelope of ``topic``."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return messages.select(
        topic_col.alias("topic"),
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def write_messages(
    messages: DataFrame,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
) -> None:
    """Write ``key, value`` text messages (key may be NULL) to a topic.

    To Kafka when ``bootstrap_servers`` is given, else appended as Parquet to
    ``path`` partitioned by topic, one folder per topic.
    """
    env = to_envelope(messages, topic)
    if bootstrap_servers is not None:
        (
            env.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("write_messages needs bootstrap_servers or path")
    env.write.mode("append").partitionBy("topic").parquet(path)
