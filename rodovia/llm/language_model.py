"""Score texts with a maximum-entropy language model learnt from the corpus.

The probability of a word is that of its class given the words before it, times that of the word in its
class. The class comes from a softmax over hashed n-gram and skip features; words in a class follow
their smoothed counts, with room for one unseen word per class, so all probabilities add up to one.

Counts, word classes and weights are learnt from every training document. Weights are trained in
rounds: each task updates a copy on its own documents, and the changes are averaged per feature by an
aggregation. Documents are scored in sparse numpy batches; counts of frequent words travel with the
tasks, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus, staged
from rodovia.llm.words import Words, mix, slices, words_of

SMOOTH = 0.1
CLASSES = 24
NAMED = 512  # most frequent words with a feature of their own; the others share one by their ending
ENDINGS = 512
END, START = NAMED + ENDINGS, NAMED + ENDINGS + 1  # end of a text, and what stands before its first word
KEYS = START + 1
PAIRS = 1 << 13  # hashed features of the last two words
OFFSETS = (0, KEYS, 2 * KEYS, 3 * KEYS)  # of the features: last word, the one before, the third, both last
FEATURES = 3 * KEYS + PAIRS
ROUNDS = 3
BATCH = 1 << 15  # words in one update
RATE = 2.0
#: Most word counts sent along with tasks (16 bytes each); rarer words are joined.
MOST_SENT = 500_000
COLUMNS = [f"w{k}" for k in range(CLASSES)]


class Model(NamedTuple):
    named: np.ndarray  # sorted hashes of the most frequent words
    classes: np.ndarray  # class of each key
    bias: np.ndarray
    weights: np.ndarray  # a row per feature


def endings(words: Words) -> np.ndarray:
    """A code from 0 to ENDINGS - 1 for the last two bytes of each word."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    return (last * 37 + before * 11) % ENDINGS


def keys_of(words: Words, named: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word and of the end of each text, and where each text starts."""
    keys = NAMED + endings(words)
    if len(named):
        at = np.minimum(np.searchsorted(named, words.hashes), len(named) - 1)
        keys = np.where(named[at] == words.hashes, at, keys)
    n = len(words.bounds) - 1
    return np.insert(keys, words.bounds[1:], END), words.bounds[:-1] + np.arange(n)


def features_of(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Four features of what stands before each word."""
    before = []
    for back in (1, 2, 3):
        k = np.concatenate((np.full(back, START), keys))[:len(keys)]
        for step in range(back):
            at = starts + step
            k[at[at < np.append(starts[1:], len(keys))]] = START
        before.append(k)
    pair = (mix((before[0] * KEYS + before[1]).astype(np.uint64)) % np.uint64(PAIRS)).astype(np.int64)
    return np.stack([before[0], KEYS + before[1], 2 * KEYS + before[2], 3 * KEYS + pair])


def log_classes(model: Model, features: np.ndarray) -> np.ndarray:
    """Natural log probability of every class after each history."""
    x = model.bias + model.weights[features[0]]
    for f in features[1:]:
        x += model.weights[f]
    x -= x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"), lower=True)
        word, at, times = np.unique(words.hashes, return_index=True, return_counts=True)
        yield pa.record_batch([word.astype(np.int64), endings(words)[at].astype(np.int32), times], names=["word", "ending", "count"])


def count_neighbours(named: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, starts = keys_of(words_of(batch.column("text"), lower=True), named)
            pair, times = np.unique(features_of(keys, starts)[0] * KEYS + keys, return_counts=True)
            yield pa.record_batch([pair.astype(np.int32), times], names=["pair", "count"])

    return run


def group_keys(together: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Classes of keys with similar neighbours (k-means); the end of a text is class 0 alone."""
    seen = together.sum(0) + together.sum(1)
    profile = np.sqrt(np.concatenate((together.T, together), 1) / np.maximum(seen, 1)[:, None])
    order = np.argsort(-seen, kind="stable")
    centres = profile[order[:1]]
    nearest = ((profile - centres[0])**2).sum(1)
    for _ in range(CLASSES - 2):  # start from frequent keys far from each other
        centres = np.concatenate((centres, profile[[(nearest * np.sqrt(seen)).argmax()]]))
        nearest = np.minimum(nearest, ((profile - centres[-1])**2).sum(1))
    for _ in range(rounds):
        label = (-2 * profile @ centres.T + (centres**2).sum(1)).argmin(1)
        for c in range(CLASSES - 1):
            if seen[label == c].sum():
                centres[c] = np.average(profile[label == c], 0, seen[label == c])
    label += 1
    label[END] = 0
    return label


def update(model: Model):
    """One task's changes of the weights: per feature how often it was seen, and the change times that."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = model.weights.copy(), np.zeros(FEATURES)
        own = model._replace(weights=weights)
        for batch in slices(batches, "text", 4 << 20):
            keys, starts = keys_of(words_of(batch.column("text"), lower=True), model.named)
            features, target = features_of(keys, starts), model.classes[keys]
            for a in range(0, len(keys), BATCH):
                f, y = features[:, a:a + BATCH], target[a:a + BATCH]
                error = -np.exp(log_classes(own, f))
                error[np.arange(len(y)), y] += 1
                flat = f.reshape(-1)
                times = np.bincount(flat, minlength=FEATURES)
                step = np.stack([np.bincount(flat, np.tile(e, len(f)), FEATURES) for e in error.T], 1)
                weights += (RATE / len(f) * step / (times + 5)[:, None]).astype(np.float32)
                seen += times
        at = np.flatnonzero(seen)
        change = (weights[at] - model.weights[at]) * seen[at, None]
        yield pa.record_batch([at.astype(np.int32), seen[at], *change.T.astype(np.float64)], names=["feature", "seen", *COLUMNS])

    return run


def learn(docs: DataFrame, words: DataFrame) -> Model:
    """Learn from all texts; ``words`` has their word counts."""
    top = words.orderBy(F.desc("count"), "word").limit(NAMED).select("word").collect()
    named = np.sort(np.array([r.word for r in top], np.int64).astype(np.uint64))
    texts = docs.select("doc_id", "text")
    pairs = texts.select("text").mapInArrow(count_neighbours(named), "pair int, count long").groupBy("pair").agg(F.sum("count").alias("n"))
    pairs = pairs.toPandas()
    together = np.bincount(pairs["pair"], pairs["n"], KEYS * KEYS).reshape(KEYS, KEYS)
    classes = group_keys(together)
    shares = np.bincount(classes, together.sum(0), CLASSES) + 1
    model = Model(named, classes, np.log(shares / shares.sum()).astype(np.float32), np.zeros((FEATURES, CLASSES), np.float32))
    schema = "feature int, seen double, " + ", ".join(f"{c} double" for c in COLUMNS)
    for k in range(ROUNDS):
        part = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k).select("text")
        change = (part.mapInArrow(update(model), schema).groupBy("feature")
                  .agg(*[(F.sum(c) / F.sum("seen")).alias(c) for c in COLUMNS])).toPandas()
        weights = model.weights.copy()
        weights[change["feature"].to_numpy()] += change[COLUMNS].to_numpy(np.float32)
        model = model._replace(weights=weights)
    return model


def score(model: Model, sent: np.ndarray, counts: np.ndarray, size: np.ndarray, end_count: int):
    """Per document the words, the known ones, two sums of logarithms, and the words whose counts weren't sent.
    ``size`` has the smoothed total of each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            words = words_of(batch.column("text"), lower=True)
            keys, starts = keys_of(words, model.named)
            features, target = features_of(keys, starts), model.classes[keys]
            log = np.empty(len(keys))
            for a in range(0, len(keys), BATCH):
                y = target[a:a + BATCH]
                log[a:a + BATCH] = log_classes(model, features[:, a:a + BATCH])[np.arange(len(y)), y]
            context = np.add.reduceat(log / np.log(10) - np.log10(size)[target], starts)
            n, rest, known = len(starts), np.ones(len(words.hashes), bool), np.zeros(len(words.hashes))
            if len(sent):
                at = np.minimum(np.searchsorted(sent, words.hashes), len(sent) - 1)
                rest = sent[at] != words.hashes
                known = np.where(rest, 0, np.log10(counts[at] + SMOOTH))
            row = np.repeat(np.arange(n), np.diff(words.bounds))
            ends = np.concatenate(([0], np.cumsum(rest)))[words.bounds].astype(np.int32)
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(words.bounds) + 1),
                pa.array(np.bincount(row, ~rest, n).astype(np.int64) + (end_count > 0)), pa.array(context),
                pa.array(np.bincount(row, known, n) + np.log10(end_count + SMOOTH)),
                pa.ListArray.from_arrays(ends, words.hashes[rest].astype(np.int64))],
                names=["doc_id", "held_out", "n_tokens", "n_sent", "context", "sent_logs", "rest"])

    return run


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """For every row of ``docs`` its length and log10 probability (``score``), and for comparison that of
    word counts alone (``base_score``).

    The model learns from the rows for which the condition ``held_out`` is false. A-Z count as lower case;
    each text ends with an end token. A null text is empty; without any training text all words are
    unseen."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    words = staged(training.select("text").mapInArrow(count_words, "word long, ending int, count long")
                   .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count")), "lm-words")
    texts = training.count()
    model = learn(training, words)
    # Totals per class: of named words by themselves, of the others by their ending.
    named = set(model.named.astype(np.int64).tolist())
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    is_named = F.col("word").isin(list(named)) if named else F.lit(False)
    for r in words.where(~is_named).groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        total[model.classes[NAMED + r.ending]] += r.n
        distinct[model.classes[NAMED + r.ending]] += r.v
    for r in words.where(is_named).collect():
        own = model.classes[np.searchsorted(model.named, np.array([r.word]).astype(np.uint64))[0]]
        total[own] += r["count"]
        distinct[own] += 1
    n_tokens, n_words = int(total.sum()) + texts, int(distinct.sum()) + (texts > 0)
    size = total + SMOOTH * (distinct + 1)
    size[0] = texts + SMOOTH  # the end of a text is alone in its class
    frequent = words.groupBy("count").agg(F.count("*").alias("words")).toPandas().sort_values("count", ascending=False)
    fits = frequent[frequent["words"].cumsum() <= MOST_SENT]["count"]
    least = int(fits.min()) if len(fits) else np.iinfo(np.int64).max
    sent = words.where(F.col("count") >= least).select("word", "count").toPandas()
    hashes = sent["word"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(hashes)
    scored = staged(docs.mapInArrow(
        score(model, hashes[order], sent["count"].to_numpy(np.int64)[order], size, texts),
        "doc_id long, held_out boolean, n_tokens long, n_sent long, context double, sent_logs double, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "lm-scores")
    rare = words.where(F.col("count") < least).select("word", "count")
    count = F.coalesce("count", F.lit(0))
    joined = (scored.select("row", F.explode("rest").alias("word")).join(rare, "word", "left").groupBy("row")
              .agg(F.sum(F.log10(count + SMOOTH)).alias("rare_logs"), F.count("count").alias("n_rare")))
    logs = F.col("sent_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_sent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(n_tokens + SMOOTH * (n_words + 1)))).alias("base_score"),
        (logs + F.col("context")).alias("score"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw the tenth of them held out by their id."""
    number = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return score_documents(read_corpus(spark, tables_dir), number % 10 == 0)
