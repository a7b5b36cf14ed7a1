"""Spelling variants: words one letter apart, and the frequent form that each rare one stands for.

Every beginning of a word is a node of a trie, every ending a node of the trie of reversed words. A node's
number follows from its parent's number and the letter between them, so all tasks number a node alike
without a shared table. A word cut at any place is a pair (beginning, ending) of such numbers, and so is a
word with one letter skipped. Two words share a pair exactly when one has a letter more than the other, or
another letter, at that place. Words that share a pair differ in the letter there, so no pair has more words
than the alphabet has letters, and a shuffle by pairs has no hot group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rodovia.llm.corpus import staged
from rodovia.llm.words import mix, slices

#: Letters of the words, as the inside of a Java character class.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# How a pair came about: the whole word, or with a letter skipped. Of a run of equal letters only the last
# skipped one counts, as skipping any of them gives the same word.
WHOLE, SKIPPED, SKIPPED_AGAIN = 0, 1, 2
LETTER_STEP, DEPTH_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def letter_runs(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """``doc_id, word`` for every run of at least ``min_letters`` letters in the texts, A-Z in lower case.
    A null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{min_letters},}})"), F.lit(1))
    word = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run"))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", word.alias("word"))


def _path_numbers(letters: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """What the letter at each depth adds to the number of the node below it."""
    powers = np.full(int(depth.max()) + 1 if len(depth) else 1, DEPTH_STEP)
    powers[0] = 1
    return mix(letters.astype(np.uint64) * LETTER_STEP) * np.multiply.accumulate(powers)[depth]


def trie_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of trie nodes of each word of a column ``word``, with the word's number and how the pair came about."""
    for batch in slices(batches, "word", 1 << 18):
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(size)
        row = np.repeat(np.arange(len(words)), size)
        at = np.arange(len(letters)) - (ends - size)[row]
        ahead = np.concatenate(([np.uint64(0)], np.cumsum(_path_numbers(letters, at))))
        behind = np.concatenate(([np.uint64(0)], np.cumsum(_path_numbers(letters, size[row] - 1 - at))))
        # Nodes before and after the letter at each position; the sums wrap around, so differences are exact.
        here = np.arange(len(letters))
        start, end = (ends - size)[row], ends[row]
        before, after = mix(ahead[here] - ahead[start]), mix(behind[end] - behind[here + 1])
        rest = mix(behind[end] - behind[here])
        again = np.zeros(len(letters), bool)
        again[:-1] = (letters[:-1] == letters[1:]) & (row[:-1] == row[1:])
        whole_word = mix(ahead[ends] - ahead[ends - size])
        number = batch.column("number").to_numpy()
        yield pa.record_batch([
            pa.array(np.concatenate((before, before, whole_word)).view(np.int64)),
            pa.array(np.concatenate((after, rest, np.full(len(words), mix(np.zeros(1, np.uint64))[0]))).view(np.int64)),
            pa.array(np.concatenate((number[row], number[row], number))),
            pa.array(np.concatenate((np.where(again, SKIPPED_AGAIN, SKIPPED), np.full(len(row) + len(words), WHOLE))).astype(np.int8)),
        ], names=["beginning", "ending", "number", "kind"])


def near_words(words: DataFrame) -> DataFrame:
    """``number, n_near, best``: how many words one letter away each word has, and the smallest number among them.

    ``words`` has distinct ``word`` with a ``number``. Words without near ones are left out."""
    pairs = words.select("number", "word").mapInArrow(trie_pairs, "beginning long, ending long, number long, kind byte")
    pair = Window.partitionBy("beginning", "ending")
    skipped, exact = (F.col("kind") != WHOLE).cast("int"), (F.col("kind") == SKIPPED).cast("int")
    others = F.when(F.col("kind") == WHOLE, F.sum(exact).over(pair)).otherwise(
        F.sum(skipped).over(pair) - 1 + F.when(F.col("kind") == SKIPPED, F.sum(1 - skipped).over(pair)).otherwise(0))
    in_order = pair.orderBy("number")
    best = F.coalesce(F.when(F.row_number().over(in_order) > 1, F.first("number").over(in_order)), F.lead("number").over(in_order))
    return (pairs.select("number", others.alias("others"), best.alias("best")).where("best is not null")
            .groupBy("number").agg(F.sum("others").alias("n_near"), F.min("best").alias("best")))


def _followed(links: DataFrame) -> DataFrame:
    """``number, root``: where the links ``number, form`` end. Each round doubles the steps already followed."""
    ends = staged(links.toDF("number", "root"), "word-roots")
    while True:
        ahead = ends.toDF("at", "next")
        jumped = staged(ends.join(ahead, ends["root"] == ahead["at"], "left").select(
            "number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        ends = jumped.select("number", "root")
        if jumped.where("moved").isEmpty():
            return ends


def spelling_forms(occurrences: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each distinct word with the form it is probably a misspelling of.

    ``occurrences`` has a column ``word``, a row per use. Words shorter than ``min_letters`` code points or used
    less than ``min_count`` times are left out, as are nulls. ``n`` counts a word's uses and ``n_near`` the words
    one inserted, deleted or replaced code point away. Its ``form`` is the most used of these (ties: the first in
    code-point order) if that has at least ``ratio`` times its uses, else null; ``form_n`` counts the form's uses.
    ``root`` is the last of the forms followed from the word, or the word itself. An empty table stays empty."""
    counts = (occurrences.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_count))
    # Numbers rise from the most used word to the least, so the best of several words has the smallest.
    order = [F.col("n").desc(), F.substring("word", 1, 64)]
    words = staged(counts.repartitionByRange(*order).sortWithinPartitions(F.col("n").desc(), "word")
                   .select("word", "n", F.monotonically_increasing_id().alias("number")), "words")
    best = words.toDF("form", "form_n", "best")
    near = staged(words.join(near_words(words), "number", "left").join(best, "best", "left").select(
        "number", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("best", "form", "form_n")]), "near-words")
    roots = _followed(near.where("best is not null").select("number", "best"))
    names = words.select(F.col("word").alias("last"), F.col("number").alias("root"))
    return near.join(roots.join(names, "root").select("number", "last"), "number", "left").select(
        "word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n")
