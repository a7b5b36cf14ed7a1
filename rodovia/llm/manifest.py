"""A Merkle manifest of a dataset: one digest for the whole, and a short proof for each row.

Rows of a tree, in order, are its leaves; every eight nodes in a row become one parent until one is left. Each
parent's children are spread over eight columns, a column per slot. All columns together give the parent's
digest, all but a node's own its siblings, so one shuffle per level serves both. The digests on top of the trees
are the leaves of a last tree, whose top is the digest of the dataset.

A proof is an array with an entry per level, from the leaf up: the digests to the left and right of the node.
Digests are lower-case hexadecimal SHA-256; a parent's is that of its children's digests in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rodovia.llm.corpus import staged

FANOUT = 8


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as the length of its UTF-8 text, a colon and the text, or ``-`` if null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The digest on top that a leaf with this digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``at``, the place within its ``tree`` from 0, and ``size``, how many nodes the tree has.

    Rows are sorted across tasks and numbered within each; the counts per task and tree then give the places, so
    no tree has to fit in a task."""
    ranged = staged(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33)), "leaves")
    runs = ranged.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = staged(runs.select("tree", "task", F.sum("n").over(tree).alias("size"), (
        F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift")), "leaf-runs")
    return ranged.join(runs, ["tree", "task"]).select("tree", (F.col("row") + F.col("shift")).alias("at"), "size", "digest", "record")


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes``, each parent with its children in the columns ``slot0`` to ``slot7``."""
    slot, child = F.pmod("at", F.lit(FANOUT)), F.struct("digest", "record")
    slots = [F.any_value(F.when(slot == s, child), F.lit(True)).alias(f"slot{s}") for s in range(FANOUT)]
    level = nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at")).agg(
        F.ceil(F.max("size") / FANOUT).alias("size"), *slots)
    digest = F.sha2(F.concat_ws("", *[f"slot{s}.digest" for s in range(FANOUT)]), 256)
    return level.select("tree", "at", "size", digest.alias("digest"), *[f"slot{s}" for s in range(FANOUT)])


def _children(level: DataFrame, proofs: DataFrame) -> DataFrame:
    """``tree, at, digest, record, proof`` of the nodes below ``level``, whose own proofs are given."""
    digests = [F.col(f"slot{s}.digest") for s in range(FANOUT)]
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(f"slot{s}").alias("node"), F.struct(
        F.concat_ws("", F.lit(""), *digests[:s]).alias("left"),
        F.concat_ws("", F.lit(""), *digests[s + 1:]).alias("right")).alias("siblings")) for s in range(FANOUT)])
    return (level.join(proofs.select("tree", "at", "proof"), ["tree", "at"]).select("tree", "at", "proof", F.explode(slots).alias("s"))
            .where("s.node is not null")
            .select("tree", (F.col("at") * FANOUT + F.col("s.slot")).alias("at"), "s.node.digest", "s.node.record",
                    F.concat(F.array("s.siblings"), F.col("proof")).alias("proof")))


def _forest(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of each tree (``tree, digest``), and all levels above the leaves."""
    levels, nodes, tops = [], leaves, leaves.where("size = 1").select("tree", "digest")
    while not nodes.where("size > 1").isEmpty():
        nodes = staged(_parents(nodes if levels else leaves), "manifest-level")
        levels.append(nodes)
        tops = tops.union(nodes.where("size = 1").select("tree", "digest"))
        nodes = nodes.withColumn("record", F.lit(None).cast("int"))
    return tops, levels


def _proven(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, record, digest, proof`` of all leaves, where ``tops`` has the proof of each tree's top node."""
    above = None
    for level in [*reversed(levels), leaves]:
        ends = level.where("size = 1").join(tops, "tree")
        if level is leaves:
            ends = ends.select("tree", "at", "digest", "record", "proof")
            return ends if above is None else above.union(ends)
        own = ends.select("tree", "at", "proof")
        above = _children(level, own if above is None else above.select("tree", "at", "proof").union(own))


def with_proofs(rows: DataFrame, tree: str, *order: str, digest: str = "digest") -> DataFrame:
    """``rows`` with ``subroot`` (top of the row's tree), ``root`` (digest of the whole dataset) and ``proof``.

    Rows with the same value of the column ``tree`` form a tree; null is a value, and the first. In a tree rows
    ascend by the columns ``order``, null first; ties by their digest, so repeated rows change nothing. Trees
    ascend by their value in UTF-8 bytes. Columns of the result's names in ``rows`` are replaced. An empty table
    has no root and stays empty."""
    rows = rows.drop("subroot", "root", "proof")
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    nodes = rows.select(key.alias("tree"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)],
                        F.col(digest).alias("digest"), F.struct(*rows.columns).alias("record"))
    leaves = staged(_numbered(nodes, *[f"order{i}" for i in range(len(order))], "digest"), "manifest-leaves")
    tops, levels = _forest(leaves)
    subroots = staged(_numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest",
                                            F.struct(F.col("tree").alias("name")).alias("record")), "name"), "manifest-subroots")
    top, upper = _forest(subroots)
    root = top.first()
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    proven = _proven(subroots, upper, top.select("tree", nothing.alias("proof")))
    trees = staged(proven.select(F.col("record.name").alias("tree"), F.col("digest").alias("subroot"), "proof"), "manifest-trees")
    return (_proven(leaves, levels, trees.select("tree", "proof")).join(trees.select("tree", "subroot"), "tree")
            .select("record.*", "subroot", F.lit(root and root["digest"]).alias("root"), "proof"))
