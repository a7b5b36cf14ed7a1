import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rodovia.llm import language_id as li
from rodovia.llm.words import text_buffers
from tests.conftest import data_dir

# Made-up texts: gaps, accents, marks, one letter, no letter, null.
TEXTS = ["the  cat", None, "", "a", "é!x", "12 34 !!", "THE CAT" * 40, "no\nwhere"]


def runs(text):
    """Runs of two to four bytes with letters in all but the first and last place, as they are counted."""
    b = "".join(c.lower() if c.isalpha() and c.isascii() else c if not c.isascii() else " " for c in text or "").encode()
    parts = [b[i:i + n] for n in (2, 3, 4) for i in range(len(b) - n + 1)]
    return [p for p in parts if (b" " not in p[1:-1] if len(p) > 2 else p != b"  ")]


@pytest.mark.parametrize("step", [5, 64, 1 << 20])
def test_features_are_those_of_each_text_alone(monkeypatch, step):
    monkeypatch.setattr(li, "STEP", step)
    data, bounds = text_buffers(pa.array(TEXTS))
    found = [[] for _ in TEXTS]
    for buckets, cuts in li.subwords(data, bounds):
        for i, own in enumerate(found):
            own.extend(buckets[cuts[i]:cuts[i + 1]])
    assert [len(f) for f in found] == [len(runs(t)) for t in TEXTS]
    ids = {}
    for text, own in zip(TEXTS, found):
        one = pa.array([text or ""])
        alone = [b for buckets, _ in li.subwords(*text_buffers(one)) for b in buckets]
        assert sorted(own) == sorted(alone)
        if step > len(data):
            for run, bucket in zip(runs(text), own):
                assert ids.setdefault(run, bucket) == bucket


def test_unseen_texts_get_their_language(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    unseen = li.held_out(F.col("doc_id"))
    model = li.fit(li.sample_features(docs.where(~unseen), 100, 400))
    rows = li.predict_language(docs.where(unseen), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.99
    assert np.mean([r["accepted"] for r in rows]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_unlike_texts_are_rejected():
    """Made-up features: two languages that share nothing, and texts in which both are mixed and mislabelled."""
    rng = np.random.default_rng(1)

    def row(lang, low, high):
        at = np.unique(rng.integers(low, high, 60))
        return lang, at.astype("<u2").tobytes(), np.ones(len(at), "<f4").tobytes()

    rows = [row("a", 0, 500) for _ in range(150)] + [row("b", 500, 1000) for _ in range(150)]
    rows += [row("ab"[i % 2], 0, 1000) for i in range(100)]
    model = li.fit(rows)
    assert model.languages == ["a", "b"] and 0.5 < model.min_probability < 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "a", 1.0) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang_pred string, best double")
    scores = np.zeros((2, li.BUCKETS), np.int64)
    scores[1] = li.SCALE
    got = {r["doc_id"]: r for r in li.predict_language(docs, li.LanguageModel(scores, ["x", "y"], 1.0, 0.7)).collect()}
    assert [got[i]["lang_pred"] for i in range(len(TEXTS))] == ["y", "und", "und", "x", "y", "und", "y", "y"]
    assert got[1]["score"] == 0 and not got[1]["accepted"] and got[0]["accepted"] and got[0]["best"] == 1.0


def test_nothing_learnt_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "text", None), (None, "text", "en")], "doc_id long, text string, lang string")
    model = li.fit(li.sample_features(docs, 10, 10))
    assert [r["lang_pred"] for r in li.predict_language(docs, model).collect()] == ["und", "und"]
    assert li.predict_language(docs.limit(0), model).collect() == []
