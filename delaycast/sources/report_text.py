"""Report topics saved as headerless text, one folder per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write ``topic, line`` rows as UTF-8 text, one folder per topic.

    The text writer stores each line as it is: no header, quotes or escapes.
    """
    lines.select("topic", "line").write.mode("overwrite").partitionBy("topic").text(path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """``topic, line`` rows read back from ``write_report_text`` folders."""
    return spark.read.text(path).select(F.col("topic").cast("string").alias("topic"), F.col("value").alias("line"))
