"""Quality rules from how a public tokenizer takes a text.

Text that a language model would learn from is cut into tokens much like the rest of its language.
For every document three figures are measured: letters and digits per token, the share of tokens that fall
back to single bytes, and the entropy of its tokens. Each language has bands around its own medians, computed
over all documents; a document outside a band is rejected. Few tokens scatter more, so the band for
letters per token narrows with the root of the token count, and entropies are compared among
documents of similar length.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus, staged
from rodovia.llm.words import FACTOR, mix, row_of, shingles, slices, text_buffers, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5
MEASURES = ("doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_letters long, n_tokens long, byte_share double, entropy double")
#: Widths of the bands in robust standard deviations; entropy has only a lower bound.
FERTILITY_BAND, ENTROPY_BAND = 8.0, 3.0
BYTE_BAND = 0.2  # share of tokens above the language's median
LEAST_SPREAD = 0.1  # bits: entropies closer than this never count as different
NORMAL = 1.4826  # median absolute deviation to standard deviation


@lru_cache(1)
def _is_letter() -> np.ndarray:
    """For each code point whether it is a letter, a digit or a mark on one."""
    return np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(sys.maxunicode + 1)])


def letters(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Letters and digits in each row's bytes."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    found = _is_letter()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    return np.diff(np.searchsorted(first[found], at))


def _count(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags lie in each row's bytes."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), at))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each row inside windows of five words that its text holds more than once."""
    row = row_of(bounds)
    depth = np.zeros(len(hashes) + 1, np.int64)
    codes = shingles(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(np.arange(len(codes)) + REPEAT_WINDOW <= bounds[row[:len(codes)] + 1])
    at = at[pd.Series(mix(codes[at] + row[at].astype(np.uint64) * FACTOR)).duplicated(keep=False).to_numpy()]
    depth[at] += 1
    depth[at + REPEAT_WINDOW] -= 1
    return np.bincount(row, np.cumsum(depth[:-1]) > 0, minlength=len(bounds) - 1).astype(np.int64)


def measure(model: bytes):
    """Rows of MEASURES for documents. Texts are encoded whole, as the tokenizer joins and marks words by what
    stands before them. Line breaks and tabs, which it always writes as bytes, don't count as fallen back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        tokenizer = SentencePieceProcessor(model_proto=model)
        size = tokenizer.vocab_size()
        is_byte = np.array([tokenizer.is_byte(i) for i in range(size)])
        is_byte[[tokenizer.piece_to_id(f"<0x{c:02X}>") for c in b"\t\n\v\f\r"]] = False
        for batch in slices(batches, "text", 4 << 20):
            n = batch.num_rows
            texts = batch.column("text")
            words, (data, at) = words_of(texts), text_buffers(texts)
            found = tokenizer.encode([t or "" for t in texts.to_pylist()], num_threads=1)
            count = np.fromiter(map(len, found), np.int64, n)
            tokens = np.fromiter(chain.from_iterable(found), np.int64, int(count.sum()))
            row = np.repeat(np.arange(n), count)
            ranked = np.sort(row * size + tokens)
            new = np.flatnonzero(np.diff(ranked, prepend=-1))
            times = np.diff(np.append(new, len(ranked)))
            spent = np.bincount(ranked[new] // size, times * np.log2(times), minlength=n)
            some = np.maximum(count, 1)
            word_bytes = np.bincount(row_of(words.bounds), words.ends - words.starts, minlength=n).astype(np.int64)
            raw = data.tobytes()
            columns = [batch.column("doc_id"), batch.column("language"), np.diff(words.bounds),
                       word_bytes - _count((data & 0xC0) == 0x80, at), _count(SYMBOLS[data], at),
                       np.array([repeated_lines(raw[a:b]) for a, b in zip(at[:-1], at[1:])], np.int64),
                       repeated_words(words.hashes, words.bounds), letters(data, at), count,
                       np.bincount(row, is_byte[tokens], minlength=n) / some, np.log2(some) - spent / some]
            names = [c.split()[0] for c in MEASURES.split(", ")]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    return run


def judge(measures: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed`` (too short or repetitive) and ``kept``."""
    length = F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))
    m = (measures.withColumn("language", F.coalesce("language", F.lit(""))).withColumn("length", length)
         .withColumn("fertility", F.col("n_letters") / F.greatest("n_tokens", F.lit(1))))

    def middle(column):
        return F.percentile_approx(column, 0.5, 1000)

    by_language = staged(m.where("n_tokens > 0").groupBy("language").agg(
        middle("fertility").alias("mid_fertility"), middle("byte_share").alias("mid_bytes")), "quality-bands")
    by_length = staged(m.groupBy("language", "length").agg(middle("entropy").alias("mid_entropy")), "quality-bands")
    m = (m.join(by_language, "language", "left").join(by_length, ["language", "length"], "left")
         .withColumn("off_fertility", F.abs(F.col("fertility") - F.col("mid_fertility")) * F.sqrt("n_tokens"))
         .withColumn("off_entropy", F.col("entropy") - F.col("mid_entropy")))
    fertility_spread = staged(m.where("n_tokens > 0").groupBy("language").agg(
        middle("off_fertility").alias("spread_fertility")), "quality-bands")
    entropy_spread = staged(m.groupBy("language", "length").agg(
        middle(F.abs("off_entropy")).alias("spread_entropy")), "quality-bands")
    outside = ((F.col("off_fertility") > FERTILITY_BAND * NORMAL * F.col("spread_fertility"))
               & (F.col("spread_fertility") > 0)
               | (F.col("off_entropy") < -ENTROPY_BAND * NORMAL * F.greatest("spread_entropy", F.lit(LEAST_SPREAD)))
               | (F.col("byte_share") > F.col("mid_bytes") + BYTE_BAND))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (m.join(fertility_spread, "language", "left").join(entropy_spread, ["language", "length"], "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(outside, F.lit(False))))


def quality_verdicts(docs: DataFrame, model_path: str | None = None, language: str = "lang") -> DataFrame:
    """For each document its measures, ``base_failed`` and ``kept``.

    ``language`` names the column whose values get bands of their own (null is one of them);
    ``model_path`` a sentencepiece model with byte fallback. A null text has no words and fails."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(language).cast("string").alias("language"), "text")
    return judge(staged(rows.mapInArrow(measure(model), MEASURES), "quality-measures"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return quality_verdicts(read_corpus(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "language", "n_tokens", "fertility", "byte_share", "entropy")
