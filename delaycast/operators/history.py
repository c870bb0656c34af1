"""Every version of a report with the period in which it was valid.

A stored history and a batch of updates are merged by taking both as one set of
versions, so batches may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.operators.cleaning import not_header, present


def report_history(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``busbreakdown_id, valid_from, valid_to, row_id, how_long_delayed`` of export rows, merged into a ``stored`` history.

    A version is a report's text at one ``last_updated_on`` (its ``valid_from``); of
    repeated rows of a version the last counts. It ends where the next one
    begins. Versions without a date come before all others, and a version that
    arrives late splits the period of the one before it.
    """
    versions = rows.where(not_header() & present("busbreakdown_id")).select(
        "busbreakdown_id", F.col("last_updated_on").alias("valid_from"), "row_id", "how_long_delayed")
    if stored is not None:
        versions = versions.unionByName(stored.drop("valid_to"))
    last = F.max(F.struct("row_id", "how_long_delayed")).alias("last")
    versions = versions.groupBy("busbreakdown_id", "valid_from").agg(last)
    following = Window.partitionBy("busbreakdown_id").orderBy(F.asc_nulls_first("valid_from"))
    return versions.select("busbreakdown_id", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "last.*")
