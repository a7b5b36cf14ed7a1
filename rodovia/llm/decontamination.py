"""Find benchmark items inside training documents.

The items form a small inverted index with BM25 weights, scaled so that each item scores 1 against its
own words. Every document is read in overlapping passages, each long enough to hold any item, and each
passage is a query: block maxima bound the score of a block of items, and only blocks that can reach the
threshold are scored in full (block-max WAND). All items above the threshold are then verified: the
document must hold most of the word runs of the question and of the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus, staged, word_count
from rodovia.llm.pieces import spread
from rodovia.llm.words import row_of, shingles, slices, words_of

K1, B = 1.2, 0.75
BLOCK = 16  # items
SHINGLE = 5  # words
#: Text bytes of the items in one index. More items are searched in further passes, so what each task
#: holds stays bounded. Weights and passages come from all items, so scores don't depend on the split.
INDEX_BYTES = 4 << 20
MATCHES = "doc_id long, item long, score double, overlap double"


class Index(NamedTuple):
    terms: np.ndarray  # sorted word hashes
    first: np.ndarray  # of each term in items and weights
    items: np.ndarray
    weights: np.ndarray
    block_first: np.ndarray  # of each term in blocks and most
    blocks: np.ndarray
    most: np.ndarray  # largest weight of the term in the block
    longest: int  # words in any item
    parts: list[list[tuple[int, np.ndarray]]]  # run length and word runs of each part of each item


class Totals(NamedTuple):
    """Of all items, whatever index they are in."""

    items: int
    mean_words: float
    longest: int  # words in an item


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each item, and the index it belongs to."""
    for batch in batches:
        words = words_of(batch.column("text"), lower=True)
        row = row_of(words.bounds)
        order = np.lexsort((words.hashes, row))
        row, word = row[order], words.hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
        yield pa.record_batch([batch.column("part").take(pa.array(row[new])), pa.array(word[new].astype(np.int64))],
                              names=["part", "word"])


def build_index(items: list[tuple[str, ...]], totals: Totals, holders: dict[int, int]) -> Index:
    """Index some of all items; ``holders`` has the number of items with each of their words, by its signed hash."""
    words = words_of(pa.array([" ".join(x or "" for x in parts) for parts in items], pa.string()), lower=True)
    terms, term = np.unique(words.hashes, return_inverse=True)
    length = np.diff(words.bounds)
    pair, times = np.unique(term * len(items) + row_of(words.bounds), return_counts=True)
    term, item = pair // len(items), pair % len(items)
    held = np.array([holders[t] for t in terms.astype(np.int64).tolist()], np.int64)
    rarity = np.log1p((totals.items - held + 0.5) / (held + 0.5))
    norm = K1 * (1 - B + B * length / max(1.0, totals.mean_words))
    weight = rarity[term] * times * (K1 + 1) / (times + norm[item])
    weight = weight / np.bincount(item, weight, minlength=len(items))[item]
    key = term * (len(items) // BLOCK + 1) + item // BLOCK
    start = np.flatnonzero(np.diff(key, prepend=-1))
    edges = np.arange(len(terms) + 1)
    runs = []
    for parts in items:
        own = [words_of(pa.array([x or ""], pa.string()), lower=True).hashes for x in parts]
        runs.append([(min(SHINGLE, len(h)), np.unique(shingles(h, min(SHINGLE, len(h))))) for h in own if len(h)])
    return Index(terms, np.searchsorted(term, edges), item, weight, np.searchsorted(term[start], edges), item[start] // BLOCK,
                 np.maximum.reduceat(weight, start) if len(start) else weight, max(1, totals.longest), runs)


def _search(index: Index, passage: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages, items and scores at or above the threshold, from the distinct terms of each passage."""
    n_blocks = int(index.blocks.max(initial=0)) + 1
    size = np.diff(index.block_first)[term]
    block = np.repeat(passage, size) * n_blocks + spread(index.blocks, index.block_first[term], size)
    bound = np.bincount(block, spread(index.most, index.block_first[term], size), minlength=1)
    hopeful = bound >= threshold - 1e-9
    alive = np.zeros(int(passage.max(initial=0)) + 1, bool)
    alive[np.flatnonzero(hopeful) // n_blocks] = True
    passage, term = passage[alive[passage]], term[alive[passage]]
    size = np.diff(index.first)[term]
    item, owner = spread(index.items, index.first[term], size), np.repeat(passage, size)
    inside = hopeful[owner * n_blocks + item // BLOCK]
    weight = spread(index.weights, index.first[term], size)[inside]
    n_items = len(index.parts)
    pair, at = np.unique(owner[inside] * n_items + item[inside], return_inverse=True)
    score = np.bincount(at, weight, minlength=len(pair))
    found = score >= threshold - 1e-9
    return pair[found] // n_items, pair[found] % n_items, score[found]


def search(index: Index, threshold: float, overlap: float):
    """Rows of MATCHES for documents; ``item`` is the position in the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            words = words_of(batch.column("text"), lower=True)
            place = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
            hit = np.flatnonzero(index.terms[place] == words.hashes)
            if not len(hit):
                continue
            # Passages are two steps long and start at every step, so one of them holds any item whole.
            row = row_of(words.bounds)[hit]
            steps = np.diff(words.bounds) // index.longest + 2
            before = np.cumsum(steps) - steps
            passage = before[row] + (hit - words.bounds[row]) // index.longest
            key = np.unique(np.concatenate((passage, passage + 1)) * len(index.terms) + np.tile(place[hit], 2))
            where, item, score = _search(index, key // len(index.terms), key % len(index.terms), threshold)
            doc = np.searchsorted(before, where, "right") - 1
            best: dict[tuple[int, int], float] = {}
            for pair, s in zip(zip(doc.tolist(), item.tolist()), score.tolist()):
                best[pair] = max(s, best.get(pair, 0.0))
            ids, out, held, held_doc = batch.column("doc_id"), [], {}, -1
            for (d, i), s in sorted(best.items()):
                if d != held_doc:
                    held, held_doc = {}, d
                shares = []
                for size, part in index.parts[i]:
                    if size not in held:
                        held[size] = np.unique(shingles(words.hashes[words.bounds[d]:words.bounds[d + 1]], size))
                    shares.append(float(np.isin(part, held[size], assume_unique=True).mean()))
                if shares and min(shares) >= overlap:
                    out.append((ids[d].as_py(), i, s, min(shares)))
            if out:
                yield pa.record_batch([pa.array(x) for x in zip(*out)], names=["doc_id", "item", "score", "overlap"])

    return run


def contaminated(docs: DataFrame, items: DataFrame, parts: tuple[str, ...] = ("text",), threshold: float = 0.6,
                 overlap: float = 0.8) -> DataFrame:
    """``doc_id, item_id, score, overlap``: every document that holds a benchmark item.

    ``parts`` names the text columns of an item (such as question and answer). ``overlap`` is the least
    share of five-word runs of each part that the document must have; shorter parts count as one run.
    Words compare without regard to the case of A-Z. Null and empty texts match nothing."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    whole = F.concat_ws(" ", *parts)
    size = items.agg(F.count("*").alias("items"), F.avg(word_count(whole)).alias("mean_words"), F.max(word_count(whole)).alias("longest"),
                     F.sum(F.octet_length(whole)).alias("bytes")).first()
    passes, found = math.ceil((size.bytes or 0) / INDEX_BYTES), []
    part = F.pmod(F.xxhash64("item_id", *parts), F.lit(max(1, passes))).alias("part")
    words = items.select(part, whole.alias("text")).mapInArrow(item_words, "part long, word long")
    held = staged(words.groupBy("word").agg(F.count("*").alias("holders"), F.collect_set("part").alias("parts")), "item-words")
    for k in range(passes):
        rows = items.where(part == k).select("item_id", *parts).orderBy("item_id", *parts).collect()
        holders = {r.word: r.holders for r in held.where(F.array_contains("parts", k)).select("word", "holders").collect()}
        index = build_index([tuple(r[1:]) for r in rows], Totals(size.items, size.mean_words, size.longest), holders)
        if not len(index.terms):
            continue
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(texts.mapInArrow(search(index, threshold, overlap), MATCHES).join(F.broadcast(names), "item"))
    if not found:
        return texts.limit(0).join(items.limit(0).select("item_id")).selectExpr(
            "doc_id", "item_id", "0D AS score", "0D AS overlap")
    return reduce(DataFrame.union, found).select("doc_id", "item_id", "score", "overlap")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark table."""
    return contaminated(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
