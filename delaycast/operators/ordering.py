"""Dense, gap-free positions in a global order, computed in parallel.

A window without partitions would put every row in one task. Instead rows are
range-partitioned and sorted on the order key, each partition's size is
counted (one small row per partition), the sizes are turned into starting
positions, and each row adds its index within the partition. The sorted data
is checkpointed first, so the positions are stable if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.session import checkpoint_root

_INDEX_BITS = 33


def number_in_order(df: DataFrame, order: list[Column], name: str = "offset", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: positions 0, 1, 2, ... following ``order`` (ties in any order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    # As many ranges as the input has splits (so range size follows the data),
    # and never fewer than the shuffle setting.
    n = partitions or max(df.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, safe to broadcast.
    starts = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _INDEX_BITS)
    return (
        ordered.join(F.broadcast(starts), "_pid")
        .withColumn(name, F.col("_start") + index)
        .drop("_pid", "_mid", "_start")
    )
