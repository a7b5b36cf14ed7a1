"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodovia.sources.storage import new_run_dir


def _written(df: DataFrame, root: str, name: str) -> DataFrame:
    """``df`` written under ``root`` and read back. Joins of written tables start from plain shuffles, whose
    hot keys adaptive execution can split."""
    df.write.parquet(f"{root}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge (the first two columns of ``edges``): the component
    is the smallest node it is linked with, directly or over any number of edges.

    Each round lets every node point to its smallest neighbour, follows the pointers to their ends by
    doubling, and merges the nodes that end in the same place. Rounds and doublings both grow with the
    logarithm of the longest chain. Edges with a null end are ignored; loops name a node of its own."""
    root = new_run_dir(edges.sparkSession, "components")
    a, b = (F.col(c) for c in edges.columns[:2])
    pairs = _written(edges.where(a.isNotNull() & b.isNotNull())
                     .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), root, "pairs-0")
    labels, level = None, 0
    while labels is None or not pairs.isEmpty():
        level += 1
        both = pairs.union(pairs.select("b", "a")).toDF("node", "other")
        to = _written(both.groupBy("node").agg(F.min("other").alias("low"))
                      .select("node", F.least("node", "low").alias("to")), root, f"to-{level}-0")
        step = 0
        while True:
            step += 1
            ahead = to.toDF("at", "next")
            jumped = _written(to.join(ahead, F.col("to") == F.col("at")).select("node", F.col("next").alias("to"), (
                F.col("next") != F.col("to")).alias("moved")), root, f"to-{level}-{step}")
            to = jumped.select("node", "to")
            if jumped.where("moved").isEmpty():
                break
        ends_a, ends_b = to.toDF("a", "low_a"), to.toDF("b", "low_b")
        pairs = _written(pairs.join(ends_a, "a").join(ends_b, "b").where("low_a != low_b")
                         .select(F.least("low_a", "low_b").alias("a"), F.greatest("low_a", "low_b").alias("b")).distinct(),
                         root, f"pairs-{level}")
        if labels is None:
            labels = to.toDF("node", "component")
        else:
            merged = to.toDF("component", "lower")
            labels = _written(labels.join(merged, "component", "left").select(
                "node", F.coalesce("lower", "component").alias("component")), root, f"labels-{level}")
    return labels
