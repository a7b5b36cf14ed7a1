import re
from collections import defaultdict

import pytest

from rodovia.llm import mixing


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def levels(sizes, share=1.5, most=2.0):
    """Targets by plain water-filling: clamp what is above its cap, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3.0, 1.0, 2.0)[i % 3] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(sizes), {}
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def check(rows, got, per_document=1):
    """``rows`` are (doc_id, text, source); sums of taken words must come as near to the targets as documents allow."""
    sizes, largest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += words(text)
        largest[source] = max(largest[source], words(text))
    want = levels(sizes)
    assert sorted((str(r.doc_id), r.size, str(r.source)) for r in got) == sorted((str(i), words(t), str(s)) for i, t, s in rows)
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.taken <= 2 * r.size
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] * per_document


def test_targets_and_reruns(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source").collect()]
    got = mixing.source_mix(spark, sf_dir).collect()
    check(rows, got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.source_mix(spark, sf_dir).collect()))


def test_odd_rows(spark, tmp_path):
    """Null sources, texts and ids, repeated rows, sources without words, and columns named like results."""
    rows = [(1, "a b c", "x"), (2, None, "x"), (3, "", "empty"), (4, "d e", None), (4, "d e", None), (None, "f", None), (5, "g " * 500, "y"),
            (6, "h", "y"), (7, "i j", "Ä"), *[(k, "k l m", "z") for k in range(10, 60)]]
    schema = "doc_id long, text string, source string, target string, copies int, size string"
    docs = spark.createDataFrame([(*r, "clash", 9, "clash") for r in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check(rows, mixing.source_mix(spark, str(tmp_path)).collect(), per_document=2)
    mixed = mixing.mix_documents(docs, mixing.cyclic_weights(docs))
    assert mixed.columns == docs.columns and mixed.where("text = 'a b c'").count() <= 2
    assert mixing.mix_documents(docs.limit(0), mixing.cyclic_weights(docs.limit(0))).collect() == []
