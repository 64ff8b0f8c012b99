"""Connected components of a graph given as edges, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: neighbours of a node are linked to the smallest node around it.

    ``edges`` are distinct ``(node, other)`` pairs with ``node > other``. The large step looks at
    all neighbours and moves the larger ones, the small step looks at the smaller ones and moves
    them and the node itself. Both keep what is connected connected. The minimum is aggregated
    before the join, so a node with very many neighbours is one row there.
    """
    if larger_only:
        around = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        around = edges
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    if larger_only:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "least")
    else:
        moved = moved.select(F.col("other").alias("node"), "least").unionByName(least)
    return moved.where("node <> least").select("node", F.col("least").alias("other")).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, least)`` for every node of ``edges`` that can reach a smaller one.

    ``edges`` has two long columns; direction, repeats and loops do not matter, and rows with a
    null are no edges. Nodes that are the smallest of their component are not listed. Each round
    is written to the shared folder, so a lost executor costs one round at most.
    """
    spark, at = edges.sparkSession, run_folder(edges.sparkSession, "components")
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns)
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"), (a != b).alias("real"))
    now, before, rounds = now.where("real").select("node", "other").distinct(), None, 0
    while True:
        now.write.parquet(f"{at}/{rounds}")
        now = spark.read.parquet(f"{at}/{rounds}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select("node", F.col("other").alias("least"))
        before, rounds = state, rounds + 1
        now = _toward_minimum(_toward_minimum(now, larger_only=True), larger_only=False)
