import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rodovia.llm.manifest import fold, proof_digest, row_digest, with_proofs
from tests.conftest import data_dir


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a list of digests, and for each the siblings on its way there."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for j, members in enumerate(groups[i:i + 8]):
                for m in members:
                    paths[m] += run[:j] + run[j + 1:]
            above.append(sha("".join(run)))
            merged.append([m for g in groups[i:i + 8] for m in g])
        nodes, groups = above, merged
    return nodes[0], paths


def by_hand(rows):
    """``id -> (leaf, subroot, root, digest of the siblings)`` of rows ``(id, tree, text)``."""
    trees = defaultdict(list)
    for r in rows:
        trees[r[1]].append(r)
    tops, below = [], []
    for name in sorted(trees, key=lambda t: (t is not None, (t or "").encode())):
        own = sorted(trees[name], key=lambda r: r[0])
        top, paths = climb([leaf(r) for r in own])
        tops.append(top)
        below.append((own, paths))
    root, upper = climb(tops)
    return {r[0]: (leaf(r), top, root, sha("".join(p + up))) for top, up, (own, paths) in zip(tops, upper, below) for r, p in zip(own, paths)}


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, "id long, tree string, text string")
    docs = docs.withColumn("leaf", row_digest(F.col("id"), F.col("tree"), F.col("text")))
    return with_proofs(docs, "tree", "id", digest="leaf")


# Made-up rows: trees of one, eight, nine and 70 leaves, more than eight trees, null tree and text, empty text.
ROWS = ([(i, "en", f"text {i}") for i in range(70)] + [(100 + i, "é", "same") for i in range(8)] + [(200 + i, None, None) for i in range(9)]
        + [(300 + i, f"t{i}", "") for i in range(9)] + [(400, "", "ü")])


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:9], ROWS[69:79]])
def test_digests_and_proofs(spark, rows):
    got = manifest(spark, rows).withColumn("p", proof_digest(F.col("proof"))).withColumn("up", fold(F.col("leaf"), F.col("proof"))).collect()
    assert {r["id"]: (r["leaf"], r["subroot"], r["root"], r["p"]) for r in got} == by_hand(rows)
    assert len(got) == len(rows) and all(r["up"] == r["root"] for r in got)


def test_changed_rows_are_found(spark):
    wrong = fold(F.when(F.col("id") % 2 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")), F.col("proof"))
    assert {r["id"] for r in manifest(spark, ROWS).where(wrong != F.col("root")).collect()} == {r[0] for r in ROWS if r[0] % 2 == 0}


def test_empty_table_and_repeated_rows(spark):
    assert manifest(spark, []).collect() == []
    rows = [(1, "en", "twice"), (1, "en", "twice"), (None, "en", None)]
    got = manifest(spark, rows).collect()
    assert len(got) == 3 and len({r["root"] for r in got}) == 1


def test_root_does_not_depend_on_input_order(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "lang", row_digest(F.col("text")).alias("digest"))
    roots = {r[0] for d in (docs, docs.orderBy("digest").repartition(7)) for r in with_proofs(d, "lang", "doc_id").select("root").distinct().collect()}
    assert len(roots) == 1
