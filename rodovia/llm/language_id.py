"""Language identification by averaged subword embeddings.

A text's features are the runs of two, three and four bytes inside its words, hashed into a fixed number of
buckets. Each bucket has a vector; the mean vector of a text goes through a linear softmax over the languages.
Both are learnt by stochastic gradient descent from a bounded sample of labelled texts. A fifth of the sample
is held back to calibrate the model: a temperature makes its probabilities fit how often it is right, and a
text is rejected below the probability at which too many held-back texts were wrong.

As averaging and the last layer are both linear, the learnt model is one number per bucket and language. Texts
are scored by adding these up as integers, so a text's result depends neither on its neighbours nor on the
order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodovia.llm.corpus import read_corpus
from rodovia.llm.words import slices, text_buffers

BITS = 15
BUCKETS = 1 << BITS
STEP = 1 << 20  # bytes looked at in one go
SCALE = 1 << 20  # a score of 1 as an integer
UNKNOWN = "und"

#: Bytes of letters: A-Z as a-z, and all bytes of characters beyond ASCII. Others count as a gap, byte 32.
FOLDED = np.full(256, 32, np.uint32)
FOLDED[97:123] = FOLDED[65:91] = np.arange(97, 123)
FOLDED[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    """Scores per bucket and language, the languages, and what calibration found."""

    scores: np.ndarray  # languages x buckets, in units of 1 / SCALE
    languages: list[str]
    temperature: float
    min_probability: float


def subwords(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of texts that lie one after the other in ``data``, in steps of bounded size: buckets, and where
    those of each text begin and end. A run may touch a gap with its first and last byte only."""
    for a in range(0, len(data), STEP):
        b = min(a + STEP, len(data))
        piece = FOLDED[data[a:b + 3]]
        letter = piece != 32
        cuts = np.clip(bounds, a, b) - a
        text_end = np.repeat(bounds[1:] - a, np.diff(cuts))
        code, inside = piece, letter[:-1] | letter[1:]
        for size, mark in ((2, 0x2545F491), (3, 0x85EBCA6B), (4, 0x27D4EB2F)):
            n = len(piece) - size + 1
            if n < 1:
                break
            code = code[:n] * np.uint32(0x01000193) + piece[size - 1:]
            if size > 2:
                inside = inside[:n] & letter[size - 2:-1]
            starts = min(n, b - a)
            at = np.flatnonzero(inside[:starts] & (np.arange(size, starts + size) <= text_end[:starts]))
            buckets = (code[at] + np.uint32(mark)) * np.uint32(0x9E3779B1)
            buckets = (buckets ^ buckets >> np.uint32(15)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS)
            yield buckets.astype(np.int64), np.searchsorted(at, cuts)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang`` and the sparse feature counts of each text."""
    for batch in slices(batches, "text"):
        for i in range(batch.num_rows):
            data, bounds = text_buffers(batch.column("text").slice(i, 1))
            counts = np.zeros(BUCKETS, np.int64)
            for buckets, _ in subwords(data, bounds):
                counts += np.bincount(buckets, minlength=BUCKETS)
            at = np.flatnonzero(counts)
            yield pa.record_batch([batch.column("lang").slice(i, 1), pa.array([at.astype("<u2").tobytes()]),
                                   pa.array([counts[at].astype("<f4").tobytes()])], names=["lang", "buckets", "counts"])


def sample_features(labelled: DataFrame, per_language: int, documents: int) -> list:
    """Features of at most ``documents`` texts, ``per_language`` of each language at most, chosen by a hash of the id.

    Only ids and languages are compared to choose them, so no language's texts meet in one task."""
    keys = labelled.where("doc_id is not null and lang is not null").select("doc_id", "lang", F.xxhash64("doc_id", F.lit(7)).alias("h"))
    # First the smallest hashes of each of many parts, so that what meets in a language's task is bounded.
    for group in (["lang", F.pmod("h", F.lit(256))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("h", "doc_id"))
        keys = keys.withColumn("rank", rank).where(F.col("rank") <= per_language)
    chosen = keys.orderBy("rank", "h", "lang").limit(documents)
    texts = labelled.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("lang", "text")
    return texts.limit(documents).mapInArrow(_bucket_counts, "lang string, buckets binary, counts binary").collect()


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(rows: list, dimensions: int = 16, epochs: int = 6, rate: float = 0.5, max_errors: float = 0.01, seed: int = 5) -> LanguageModel:
    """Learn from rows of ``lang, buckets, counts``; ``max_errors`` is the share of wrong answers that decides
    below which probability a text is rejected."""
    rows = sorted(((r[0], bytes(r[1]), bytes(r[2])) for r in rows if len(r[1])))
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel(np.zeros((0, BUCKETS), np.int64), [], 1.0, 1.0)
    texts = [(np.frombuffer(b, "<u2").astype(np.int64), np.frombuffer(c, "<f4"), languages.index(lang)) for lang, b, c in rows]
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    held = order[:len(order) // 5] if len(order) >= 50 else order
    learn = order[len(order) // 5:] if len(order) >= 50 else order
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions))
    output = np.zeros((dimensions, len(languages)))
    steps, done = epochs * len(learn), 0
    for _ in range(epochs):
        for i in random.permutation(learn):
            at, count, label = texts[i]
            share = (count / count.sum())[:, None]
            mean = (vectors[at] * share).sum(0)
            error = _softmax(mean @ output)
            error[label] -= 1
            step = rate * (1 - done / steps)
            back = output @ error
            output -= step * np.outer(mean, error)
            # A bucket that holds little of the text still moves: steps follow the root of its share.
            vectors[at] -= step * np.sqrt(share) * back
            done += 1
    scores = vectors @ output
    logits = np.array([(scores[texts[i][0]] * (texts[i][1] / texts[i][1].sum())[:, None]).sum(0) for i in held])
    labels = np.array([texts[i][2] for i in held])
    grid = np.geomspace(0.02, 20, 60)
    loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    best = _softmax(logits / temperature)
    sure, wrong = best.max(1), best.argmax(1) != labels
    down = np.argsort(-sure)
    good = np.flatnonzero(np.cumsum(wrong[down]) <= max_errors * np.arange(1, len(down) + 1))
    least = float(sure[down[good[-1]]]) if len(good) else 1.0
    return LanguageModel(np.rint(scores.T * SCALE).astype(np.int64), languages, temperature, least)


def _scorer(shared):
    """Index and probability of the most likely language of each text, beside the record it belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, languages, temperature, _ = shared.value
        for batch in slices(batches, "text"):
            data, bounds = text_buffers(batch.column("text"))
            sums, sizes = np.zeros((max(len(languages), 1), batch.num_rows), np.int64), np.zeros(batch.num_rows, np.int64)
            for buckets, cuts in subwords(data, bounds):
                sizes += np.diff(cuts)
                filled = np.flatnonzero(np.diff(cuts))
                for k in range(len(languages) if len(filled) else 0):
                    sums[k, filled] += np.add.reduceat(scores[k][buckets], cuts[filled])
            chance = _softmax(sums.T / SCALE / np.maximum(sizes, 1)[:, None] / temperature)
            yield pa.record_batch([batch.column("record"), batch.column("letters"), pa.array(chance.argmax(1).astype(np.int32)),
                                   pa.array(chance.max(1))], names=["record", "letters", "best", "score"])

    return run


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without its ``text``, with ``lang_pred``, ``score`` (its probability, 0 to 1) and ``accepted``
    (whether that is enough).

    A text without a letter, or null, is ``und`` with score 0 and isn't accepted; so is every text when nothing was
    learnt. Columns of those names are replaced. Whole texts count, whatever their length."""
    others = docs.drop("text", "lang_pred", "score", "accepted")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    records = docs.select(F.struct(*others.columns).alias("record"), letters.alias("letters"), "text")
    schema = T.StructType([*records.schema.fields[:2], T.StructField("best", T.IntegerType()), T.StructField("score", T.DoubleType())])
    scored = records.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(model)), schema)
    names = F.array(*[F.lit(x) for x in model.languages]).cast("array<string>")
    score = F.when(F.col("letters"), F.col("score")).otherwise(0.0)
    return scored.select("record.*", F.when(F.col("letters"), F.get(names, "best")).otherwise(UNKNOWN).alias("lang_pred"),
                         score.alias("score"), (F.col("letters") & (score >= model.min_probability)).alias("accepted"))


def held_out(doc_id: Column) -> Column:
    """One document in four, by a checksum of its id, that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str, per_language: int = 400, documents: int = 1600) -> DataFrame:
    """Language of every document, learnt from at most ``documents`` labelled ones that aren't held out."""
    docs = read_corpus(spark, tables_dir)
    model = fit(sample_features(docs.where(~held_out(F.col("doc_id"))), per_language, documents))
    return predict_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
