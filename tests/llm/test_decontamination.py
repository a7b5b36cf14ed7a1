import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rodovia.llm import decontamination as dec
from rodovia.llm.words import words_of


def runs(text, size=5):
    w = (text or "").lower().split()
    size = min(size, len(w))
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set(), size


def expected(docs, items, overlap):
    out = set()
    for d, text in docs:
        for i, item in items:
            want, size = runs(item)
            w = (text or "").lower().split()
            have = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if size else set()
            if want and len(want & have) >= overlap * len(want):
                out.add((d, i))
    return out


def test_finds_every_planted_item(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    got = {(r.doc_id, r.item_id) for r in dec.benchmark_leaks(spark, sf_dir).collect()}
    want = expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 0.8)
    assert got == want and want


def test_odd_documents_and_several_passes(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 40)))) for i in range(60)] + [(90, None), (91, ""), (92, "One two")]
    long = " ".join(rng.choices(words, k=50_000))
    docs = [(1, None), (2, ""), (3, items[0][1].upper()), (4, long + " " + items[1][1] + " " + long), (5, "one  two"),
            (6, f"{items[2][1]}\n{items[3][1]}"), (6, f"{items[2][1]}\n{items[3][1]}"), (None, "x " + items[4][1]), (7, long)]
    d = spark.createDataFrame([(*x, 0.5) for x in docs], "doc_id long, text string, score double")
    b = spark.createDataFrame([(*x, 0.5) for x in items], "item_id long, text string, overlap double")
    want = expected(docs, items, 0.8)
    one = dec.contaminated(d, b).collect()
    assert {(r.doc_id, r.item_id) for r in one} == want
    monkeypatch.setattr(dec, "INDEX_BYTES", 2000)
    many = dec.contaminated(d, b).collect()
    assert sorted((str(r.doc_id), r.item_id, round(r.score, 9)) for r in many) == sorted(
        (str(r.doc_id), r.item_id, round(r.score, 9)) for r in one)
    assert dec.contaminated(d.limit(0), b).collect() == [] == dec.contaminated(d, b.limit(0)).collect()


def test_block_bounds_lose_no_match():
    """All scores at or above the threshold are found, as by scoring every pair."""
    rng = np.random.default_rng(4)
    items = [(" ".join(f"t{k}" for k in rng.zipf(1.4, 20) % 90),) for _ in range(70)]
    bags = [set(t.split()) for t, in items]
    hashes = {w: int(words_of(pa.array([w]), lower=True).hashes.astype(np.int64)[0]) for w in set().union(*bags)}
    index = dec.build_index(items, dec.Totals(len(items), 20.0, 20), {h: sum(w in b for b in bags) for w, h in hashes.items()})
    key = np.unique(rng.integers(0, 50, 2000) * len(index.terms) + rng.integers(0, len(index.terms), 2000))
    passage, term = key // len(index.terms), key % len(index.terms)
    full = np.zeros((50, len(items)))
    for p, t in zip(passage, term):
        own = slice(index.first[t], index.first[t + 1])
        full[p, index.items[own]] += index.weights[own]
    where, item, score = dec._search(index, passage, term, 0.5)
    assert set(zip(where, item)) == set(zip(*np.nonzero(full >= 0.5))) and np.allclose(score, full[where, item])


def test_answer_must_overlap_too(spark):
    items = spark.createDataFrame([(1, "what is the name of the river here", "it is the long blue one")], "item_id int, q string, a string")
    docs = spark.createDataFrame([(1, "what is the name of the river here it is the long blue one"),
                                  (2, "what is the name of the river here nobody knows at all")], "doc_id long, text string")
    found = dec.contaminated(docs, items, parts=("q", "a"), threshold=0.3)
    assert [r.doc_id for r in found.withColumn("x", F.lit(1)).collect()] == [1]
