"""Connected components of an edge table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.sinks import Workspace


def connected_components(edges: DataFrame, ws: Workspace, name: str = "components") -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a``, ``b``).

    Returns ``node`` and ``root`` for every node other than its own root.
    Alternates two rewrites until nothing changes: first every node sends its
    larger neighbours to its smallest neighbour, then its smaller ones.  Each
    pass keeps at most one edge per input edge and is written to the workspace,
    so lost executors cost a pass at most and plans stay short.
    """
    def save(df: DataFrame, k: int) -> tuple[DataFrame, tuple]:
        ws.overwrite(df.where("a <> b").distinct(), f"{name}_{k}")
        kept = ws.read(f"{name}_{k}")
        state = kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return kept, tuple(state)

    # an edge points from its larger to its smaller node
    current, state = save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    k, before = 0, None
    while state != before:
        k, before = k + 1, state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # here every edge points to a smaller node; a node keeps its smallest and hands on the others
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current, state = save(small.unionByName(least.select("a", F.col("m").alias("b"))), k)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
