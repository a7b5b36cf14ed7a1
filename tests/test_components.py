import random

from pyspark.sql import functions as F

from rodovia.operators.components import connected_components


def brute_force(edges):
    label = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_random_graphs(spark):
    rng = random.Random(8)
    for n, m in ((30, 20), (200, 190)):
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
        got = connected_components(spark.createDataFrame(edges, "a long, b long"))
        assert {r.node: r.component for r in got.collect()} == brute_force(edges)


def test_long_chain_and_hub(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame([(order[i], order[i + 1]) for i in range(999)], "a long, b long")
    hub = spark.range(100_000).select((F.col("id") + 2000).alias("a"), F.lit(50_000).cast("long").alias("b"))
    got = connected_components(chain.union(hub)).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in got} == {(0, 1000), (2000, 100_000)}


def test_nulls_loops_and_no_edges(spark):
    rows = spark.createDataFrame([(1, None), (None, None), (4, 4)], "a long, b long")
    assert [tuple(r) for r in connected_components(rows).collect()] == [(4, 4)]
    assert connected_components(rows.limit(0)).collect() == []
