import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rodovia.llm import language_model as lm


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text) + [None]


def check_base(docs, got):
    """Counts and base score by plain Python."""
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in docs}
    counts = Counter(w for i, t in docs if not held[i] for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(docs)
    for i, text in docs:
        own, r = words(text), got[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9, abs=1e-11 * len(own)) and r.score < 0


@pytest.mark.parametrize("sent", [500_000, 1_000, 0])
def test_counts_and_held_out_gain(spark, sf_dir, monkeypatch, sent):
    monkeypatch.setattr(lm, "MOST_SENT", sent)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    got = {r.doc_id: r for r in lm.text_scores(spark, sf_dir).collect()}
    check_base(docs, got)
    held = [r for r in got.values() if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.1  # log10 per token on texts the model never saw


def test_probabilities_add_up():
    """Over all known words, one unseen word per class and the end of the text."""
    rng = np.random.default_rng(0)
    classes = np.concatenate((rng.integers(1, lm.CLASSES, lm.KEYS - 2), [0, 1]))
    weights = rng.normal(size=(lm.FEATURES, lm.CLASSES)).astype(np.float32)
    model = lm.Model(np.zeros(0, np.uint64), classes, np.zeros(lm.CLASSES, np.float32), weights)
    history = lm.features_of(np.array([3, 700, 12, lm.END, 5]), np.array([0, 4]))
    assert (history[0] == [lm.START, 3, 700, 12, lm.START]).all() and history[1][1] == lm.KEYS + lm.START
    assert np.allclose(np.exp(lm.log_classes(model, history)).sum(1), 1, atol=1e-5)


def test_odd_rows(spark):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    rows = [(1, None), (2, ""), (3, "é É a A"), (4, "x " * 70_000), (5, "x y"), (9, "new words only")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string")
    check_base(rows, {r.doc_id: r for r in lm.score_documents(df, held).collect()})
    assert lm.score_documents(df.limit(0), held).collect() == []
    assert all(r.n_known == 0 for r in lm.score_documents(df, F.lit(True)).collect())
