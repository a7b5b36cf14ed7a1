import random

from pyspark.sql import functions as F

from rodovia.llm import substrings as sub

SCHEMA = "doc_id long, text string, found string"


def expected(rows, window):
    """Brute force over all windows."""
    first = {}
    for i, text in rows:
        w = (text or "").encode().split()
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, (i is not None, i or 0)), (i is not None, i or 0))
    out = []
    for i, text in rows:
        w = (text or "").encode().split()
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < (i is not None, i or 0):
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


def check(spark, rows, window=13):
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(5)
    got = sub.remove_repeats(df, window)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, window)


def test_random_texts_with_shared_passages(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(40)]
    shared = [" ".join(rng.choices(vocabulary, k=n)) for n in (12, 13, 14, 40, 200)]
    rows = []
    for i in range(120):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(3)]
        rows.append((rng.randint(0, 10**12), f"{parts[0]} {rng.choice(shared)}\n{parts[1]}\t{rng.choice(shared)} {parts[2]}"))
    check(spark, rows)


def test_odd_rows(spark):
    long = " ".join(str(k % 977) for k in range(60_000))
    rows = [(1, None), (2, ""), (3, "a b"), (4, "x " * 50), (5, "x " * 30), (6, long), (7, "new " + long), (7, "new " + long),
            (None, " ".join("abcdefghijklmnopq")), (8, " ".join("abcdefghijklmnopq")), (-5, " ".join("bcdefghijklmnop"))]
    check(spark, rows)


def test_common_passage_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        text = " ".join(f"v{k}" for k in range(60))
        check(spark, [(i, f"{i} {text} {i % 3} tail") for i in range(200)])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_common_words_in_very_many_texts(spark):
    """Each text differs from all others in one word, so nothing repeats."""
    df = spark.range(400_000, numPartitions=8).select(F.col("id").alias("doc_id"), F.concat("id", F.lit(" b c d e f g h i j k l m")).alias("text"))
    assert sub.remove_repeats(df).where("n_removed > 0").count() == 0


def test_empty_table(spark):
    assert sub.remove_repeats(spark.createDataFrame([], SCHEMA)).withColumn("x", F.lit(1)).collect() == []
