"""Connected components of an undirected graph given as an edge table.

Minimum-label propagation with pointer jumping: every vertex starts with its
own label, takes the smallest label among itself and its neighbours, then the
label of its label. Each round is a few joins and hash aggregates; labels are
checkpointed to the session's shared folder every round so the lineage stays
short and a lost executor recomputes at most one round. The loop stops when a
round changes no label; only that count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """``vertex, component``: the smallest vertex of each vertex's component."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    vertices = (
        edges.select(F.col(src).alias("vertex"))
        .unionByName(edges.select(F.col(dst).alias("vertex")))
        .distinct()
    )
    labels = vertices.select("vertex", F.col("vertex").alias("label")).checkpoint()

    for _ in range(max_rounds):
        neighbour_min = (
            both.join(labels.withColumnRenamed("vertex", "b"), "b")
            .groupBy(F.col("a").alias("vertex"))
            .agg(F.min("label").alias("_nl"))
        )
        hop = labels.join(neighbour_min, "vertex", "left").select(
            "vertex", F.least("label", F.coalesce("_nl", "label")).alias("label")
        )
        jumped = (
            hop.alias("x")
            .join(hop.alias("y"), F.col("x.label") == F.col("y.vertex"))
            .select(F.col("x.vertex").alias("vertex"), F.least("x.label", "y.label").alias("label"))
            .checkpoint()
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "vertex")
            .where(F.col("label") != F.col("_old"))
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return labels.select("vertex", F.col("label").alias("component"))
