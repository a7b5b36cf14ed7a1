"""Remove passages that an earlier document already holds.

Seed and extend: a passage of ``window`` words always contains the anchor its word runs agree on (the
smallest hash among its short word runs), so equal passages meet when documents are grouped by
anchor. From there the match is extended word by word in both directions: each window around the
anchor is compared by its own hash, and neighbouring matches join into maximal repeats.

Windows repeated within one slice of input are settled there and then, and only the first document
of the slice is sent on, so a passage that very many documents share never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus
from rodovia.llm.words import FACTOR, mix, row_of, shingles, slices, words_of

ANCHOR = 5  # words
#: ``place`` holds 32 bits of the anchor, which only bring windows together, and below them the first window's
#: start: shuffled rows stay small. ``codes`` has 64 bits for each window, which decide; of a certain repeat it has
#: the length alone, in 4 bytes.
SEEDS = "place long, doc_id long, codes binary"
REPEATS = "doc_id long, start int, length int"
#: Ids of null: smaller than any other, so that their rows count as the earliest.
NULL_ID = -(2**63)


def _windows(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor and the hash of each window of consecutive words."""
    runs = shingles(hashes, ANCHOR)
    n, span = len(hashes) - window + 1, window - ANCHOR + 1
    anchors, width = runs, 1
    while width * 2 <= span:
        anchors, width = np.minimum(anchors[:-width], anchors[width:]), width * 2
    anchors = np.minimum(anchors[:n], anchors[span - width:span - width + n])
    whole = np.zeros(n, np.uint64)
    for at in [*range(0, span - 1, ANCHOR), span - 1]:
        whole = whole * np.uint64(0xD1342543DE82EF95) + runs[at:at + n]
    return anchors, mix(whole)


def _later(codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have a code that also occurs with a smaller id."""
    order = np.argsort(codes)
    ranked = codes[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    least = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.append(first, len(codes))))
    out = np.zeros(len(codes), bool)
    out[order] = ids[order] > least
    return out


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the stretches over which all columns stay the same."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _place(anchors: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Starts have their bytes reversed: their zeros then follow those of the row's header and compress with them."""
    return (anchors << np.uint64(32) | start.astype(np.uint32).byteswap()).astype(np.int64)


def seeds(window: int):
    """Rows of SEEDS for documents: per anchor the hashes of the windows around it, from the first
    document of the slice that has them; and the repeats already certain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            if len(words.hashes) < window:
                continue
            ids = batch.column("doc_id").fill_null(NULL_ID).to_numpy(zero_copy_only=False)
            anchors, codes = _windows(words.hashes, window)
            row = row_of(words.bounds)[:len(codes)]
            start = np.arange(len(codes)) - words.bounds[row]
            whole = np.flatnonzero(np.arange(len(codes)) + window <= words.bounds[row + 1])
            if not len(whole):
                continue
            anchors, codes, row, start = anchors[whole], codes[whole], row[whole], start[whole]
            later = _later(codes, ids[row])
            gap = start - np.arange(len(start))  # constant over neighbouring windows
            first, length = _runs(np.where(later, np.uint64(0), anchors), row, gap, later)
            open_, known = ~later[first], later[first]
            data = codes[~later]
            ends = np.concatenate(([0], np.cumsum(length[open_]))).astype(np.int32) * 8
            n = int(open_.sum())
            binary = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.record_batch([_place(anchors[first[open_]], start[first[open_]]), ids[row[first[open_]]], binary],
                                  names=["place", "doc_id", "codes"])
            if known.any():  # certain repeats are spread by document, not by anchor
                doc, at = ids[row[first[known]]], start[first[known]]
                yield pa.record_batch([
                    _place(mix(doc.astype(np.uint64) * FACTOR), at), doc,
                    pa.array([x.tobytes() for x in length[known].astype(np.int32)], pa.binary())],
                    names=["place", "doc_id", "codes"])

    return run


def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among seeds sorted by anchor and document. Of an anchor that goes on in the next
    batch, only the first document of each window is kept in memory."""
    names = ["anchor", "doc_id", "code", "start"]
    held = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32)]
    for batch in batches:
        place = batch.column("place").to_numpy()
        batch = batch.append_column("anchor", pa.array((place >> 32).astype(np.int32)))
        batch = batch.append_column("start", pa.array((place & 0xFFFFFFFF).astype(np.uint32).byteswap().astype(np.int32)))
        known = pc.binary_length(batch.column("codes")).to_numpy() == 4
        if known.any():
            done = batch.filter(pa.array(known))
            length = np.frombuffer(b"".join(done.column("codes").to_pylist()), np.int32)
            yield pa.record_batch([done.column("doc_id"), done.column("start"), length], names=["doc_id", "start", "length"])
            batch = batch.filter(pa.array(~known))
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        last = anchor[-1]
        shared = np.zeros(len(anchor), bool)
        shared[1:] = anchor[1:] == anchor[:-1]
        shared[:-1] |= shared[1:]
        shared |= (anchor == last) | (len(held[0]) > 0) & (anchor == (held[0][0] if len(held[0]) else 0))
        part = batch.filter(pa.array(shared))
        codes = part.column("codes").to_pylist()
        length = np.fromiter(map(len, codes), np.int64, len(codes)) // 8
        code = np.frombuffer(b"".join(codes), np.uint64)
        step = np.arange(len(code)) - np.repeat(np.cumsum(length) - length, length)
        rows = [np.repeat(anchor[shared], length), np.repeat(part.column("doc_id").to_numpy(), length), code,
                (np.repeat(part.column("start").to_numpy(), length) + step).astype(np.int32)]
        rows = dict(zip(names, (np.concatenate(x) for x in zip(held, rows))))
        later = _later(mix(rows["anchor"].astype(np.uint64) + rows["code"] * FACTOR), rows["doc_id"])
        keep = ~later & (rows["anchor"] == last)
        held = [rows[c][keep] for c in names]
        doc, at = rows["doc_id"][later], rows["start"][later]
        if len(doc):
            first, size = _runs(doc, at - np.arange(len(at)))
            yield pa.record_batch([doc[first], at[first], size.astype(np.int32)], names=["doc_id", "start", "length"])


def repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, start, length``: stretches of ``length`` consecutive windows from word ``start`` that a
    document with a smaller id has too. One repeat can be listed in several pieces."""
    anchor = F.shiftright("place", 32)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(seeds(window), SEEDS)
            .repartition(anchor).sortWithinPartitions(anchor, "doc_id").mapInArrow(extend, REPEATS))


def cut(window: int):
    """Take the repeated words out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, out = batch.column("found").to_pylist(), []
            for text, spans in zip(batch.column("text").to_pylist(), found):
                words = (text or "").encode().split()
                total = len(words)
                if spans:
                    depth = np.zeros(total + 1, np.int64)
                    np.add.at(depth, [s["start"] for s in spans], 1)
                    np.add.at(depth, [s["start"] + s["length"] + window - 1 for s in spans], -1)
                    words = list(compress(words, np.cumsum(depth[:-1]) == 0))
                out.append((total, total - len(words), b" ".join(words).decode()))
            yield pa.record_batch([batch.column("doc_id"), pa.array([x[0] for x in out], pa.int64()),
                                   pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row: ``kept`` has the words that no repeat covers,
    joined by single spaces.

    A repeat is a run of at least ``window`` words, compared as written, that also occurs in a document
    with a smaller id. Passages repeated only within a document or among rows of one id stay. A null
    text has no words; a null id counts as the smallest. ``doc_id`` identifies a text."""
    found = (repeats(docs, window).groupBy(F.col("doc_id").alias("d_id"))
             .agg(F.collect_list(F.struct("start", "length")).alias("found")))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return (docs.select("doc_id", "text", key.alias("key")).join(found, F.col("key") == F.col("d_id"), "left")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text", "found")
            .mapInArrow(cut(window), "doc_id long, n_words long, n_removed long, kept string"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document, the words removed as repeats, and a digest of what is kept."""
    return remove_repeats(read_corpus(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
