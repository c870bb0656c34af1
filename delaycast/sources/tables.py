"""Loading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Envelope of a message topic as stored from the broker.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Raw lines of export files.
EXPORT_LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def incident_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export, one row per record with every field as raw text."""
    return read_table(spark, base_dir, "incident_rows")


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text lines of export files, before any splitting."""
    return read_table(spark, base_dir, "export_lines")


def delay_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored messages of the delay feed, in the broker's envelope."""
    return read_table(spark, base_dir, "delay_messages")


def reason_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored messages of the cause feed, in the broker's envelope."""
    return read_table(spark, base_dir, "reason_messages")
