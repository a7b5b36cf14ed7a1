import random

from rodovia.llm import similarity_join as sj


def runs(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def expected(rows, n=4, threshold=85):
    sets = [runs(t, n) if i is not None else set() for i, t in rows]
    label = [i for i, _ in rows]
    changed = True
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted(((i, len(s), c) for (i, _), s, c in zip(rows, sets, label)), key=str)


def made_up_texts(rng, n):
    """Near copies, chains of edits and texts that share a passage, all invented."""
    words = [f"w{k}" for k in range(500)]
    common = rng.choices(words, k=40)
    rows, base = [], rng.choices(words, k=90)
    for i in range(n):
        kind = rng.randrange(5)
        if kind == 0:
            text = rng.choices(words, k=rng.randint(1, 80))
        elif kind == 1:
            text = rng.choices(words, k=rng.randint(0, 25)) + common
        else:
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            base = text if kind == 4 else base
        rows.append((i * 7 % 1009 + 3, " ".join(text)))
    return rows


def check(spark, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int").repartition(3)
    assert sorted((tuple(r) for r in sj.similar_documents(df).collect()), key=str) == expected(rows)


def test_matches_all_pairs(spark):
    check(spark, made_up_texts(random.Random(1), 500))


def test_blocks_and_frequent_tokens(spark, monkeypatch):
    monkeypatch.setattr(sj, "GROUP", 40)
    monkeypatch.setattr(sj, "FREQUENT", 5)
    monkeypatch.setattr(sj, "MOST_TOLD", 100)
    check(spark, made_up_texts(random.Random(2), 400))


def test_odd_rows(spark):
    long = " ".join(str(k % 977) for k in range(60_000))
    check(spark, [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A  B"), (6, "a b c"), (9, long), (8, long + " end"), (7, "x"),
                  (7, "x"), (10, "é É é É"), (None, "a b"), (11, "a a a a a a a"), (12, "a a a a")])


def test_empty_table(spark):
    assert sj.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
