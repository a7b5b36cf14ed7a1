import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rodovia.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    runs = {}
    for i in range(len(words) - 4):
        runs.setdefault(tuple(words[i:i + 5]), []).append(i)
    inside = {k for v in runs.values() if len(v) > 1 for i in v for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_counts_match_plain_python(spark, sf_dir):
    rng = random.Random(3)
    texts = ["", None, "\n\n", "a b c d e a b c d e", "é|ü <b>\né|ü <b>\n  \n  \n", "x " * 70_000, "one two\r\none two\r\none two",
             *[" ".join(rng.choices("abcdef", k=rng.randint(1, 60))) for _ in range(60)]]
    odd = spark.createDataFrame([(-1 - i, t, None, "clash") for i, t in enumerate(texts)],
                                "doc_id long, text string, lang string, n_words string")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", F.lit("clash").alias("n_words"))
    docs = docs.unionByName(odd)
    got = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for r in docs.collect():
        g = got[r.doc_id]
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words, g.base_failed) == expected(r.text)
        assert not (g.kept and g.base_failed)


def test_verdict_agrees_with_labels(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = quality.quality_rules(spark, sf_dir).where("not base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.35


def test_symbols_between_letters(spark, sf_dir):
    """Made-up junk: symbols behind every word add characters and tokens alike."""
    rng = random.Random(4)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    rows = []
    for r in docs.where("length(text) between 500 and 5000").orderBy("doc_id").limit(40).collect():
        text = " ".join(w + rng.choice("#*$%&|") * 3 for w in r.text.split())
        rows.append((-1 - r.doc_id, text, r.lang))
    got = quality.quality_verdicts(docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert got.where("doc_id < 0 and kept").count() == 0


def test_tokens_are_those_of_whole_texts(spark, sf_dir):
    tokenizer = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for r in quality.quality_rules(spark, sf_dir).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id] or ""))


def test_letters():
    texts = ["", "a1é. ñ", "#€ 日本", "हिन्दी!"]
    data = "".join(texts).encode()
    at = np.cumsum([0, *[len(t.encode()) for t in texts]])
    assert quality.letters(np.frombuffer(data, np.uint8), at).tolist() == [0, 4, 2, 6]


def test_empty_table(spark):
    assert quality.quality_verdicts(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
