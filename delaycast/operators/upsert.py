"""Keeping the latest version of each report.

A report (``busbreakdown_id``) is re-sent with a later ``last_updated_on`` and
changed fields. The stored table keeps one version per report: the greatest
``last_updated_on`` as text (NULL lowest), then the greatest row position.
Merging is a union with the stored table and a ``max`` of a struct per report,
so it is commutative, associative and idempotent: batches can be applied in
any grouping and re-applied without changing the table.

Without a transactional table format, a batch merge writes a new version
folder and readers take the newest one. A streaming merge appends each
micro-batch as a delta named after the batch and compacts the deltas into a
new version from time to time (``streaming.jobs.start_export_merge``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame, key: str, version: list[str], payload: list[str]
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` columns (compared in order)."""
    best = F.max(F.struct(*[F.col(c) for c in version + payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in version + payload])


def merge_latest(stored: DataFrame | None, updates: DataFrame, key: str, version: list[str], payload: list[str]) -> DataFrame:
    """The stored table with ``updates`` merged in, keeping the latest version of each key."""
    cols = [key] + version + payload
    union = updates.select(*cols) if stored is None else stored.select(*cols).unionByName(updates.select(*cols))
    return latest_versions(union, key, version, payload)


def write_version(spark: SparkSession, table_root: str, version_no: int, merged: DataFrame) -> str:
    """Write ``merged`` as version ``version_no`` of the table; returns its folder."""
    path = version_path(table_root, version_no)
    merged.write.mode("overwrite").parquet(path)
    return path


def version_path(table_root: str, version_no: int) -> str:
    return f"{table_root.rstrip('/')}/version={version_no:09d}"


def delta_path(table_root: str, batch_no: int) -> str:
    return f"{table_root.rstrip('/')}/deltas/batch={batch_no:09d}"
