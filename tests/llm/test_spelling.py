import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rodovia.llm.spelling import letter_runs, spelling_forms
from tests.conftest import data_dir


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_comparing_all(uses, min_letters, min_count, ratio):
    n = {w: c for w, c in Counter(u for u in uses if u is not None).items() if len(w) >= min_letters and c >= min_count}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def found(spark, uses, **limits):
    rows = spark.createDataFrame([(u,) for u in uses], "word string")
    return {tuple(r) for r in spelling_forms(rows, **limits).collect()}


# Made-up words: equal letters in a row, accents, a chain of ever more frequent forms, one very long pair.
WORDS = (["aab"] * 30 + ["ab"] * 3 + ["aaab"] * 3 + ["abb"] * 300 + ["açb"] * 2 + ["aXb"] * 2 + ["zzz"] * 4 + ["zzzz"] * 4
         + ["b" * 5000] * 2 + ["b" * 4999] * 20 + ["once", None, None, ""])


def test_equals_comparing_all_words(spark):
    got = found(spark, WORDS, min_letters=2, min_count=2, ratio=10)
    assert got == by_comparing_all(WORDS, 2, 2, 10)
    assert ("ab", "abb", "abb") in {r[:3] for r in got}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("abç", min_size=1, max_size=5), max_size=60))
def test_random_words(spark, words):
    uses = [w for i, w in enumerate(words) for _ in range(1 + i % 4 * 3)]
    assert found(spark, uses, min_letters=1, min_count=1, ratio=3) == by_comparing_all(uses, 1, 1, 3)


def test_no_words(spark):
    assert found(spark, []) == set()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_words_of_texts(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    want = Counter()
    for (text,) in docs.select("text").collect():
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(w) > 6)
    got = letter_runs(docs, 7).groupBy("word").count().collect()
    assert {r["word"]: r["count"] for r in got} == want
