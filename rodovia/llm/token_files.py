"""Token ids of a corpus in compact files, in order of document id.

A file is Parquet with a row for each run of documents: their ids and lengths, and their token ids as
one stream cut into blocks of 128. A block stores its smallest id, the rest as differences of the
width that fits nine in ten of them, and the wider ones as exceptions (patched frame of reference).
The bit where each block starts is kept beside the stream, so any block can be read alone.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus
from rodovia.llm.pieces import shared_pieces, split_pieces, spread
from rodovia.llm.words import slices, words_of
from rodovia.sources.storage import new_run_dir

BLOCK = 128
FITS = 0.9  # share of a block's differences that its width holds
FILE = ("part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, base binary, width binary, "
        "starts binary, packed binary, exception_at binary, exception binary")
DOCUMENT = "part int, first long, doc_id long, n_tokens long, ids binary"


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Encode unsigned 32-bit ids; the last block is filled up with its own last id."""
    blocks = np.concatenate((ids, np.repeat(ids[-1:], -len(ids) % BLOCK))).reshape(-1, BLOCK)
    base = blocks.min(1) if len(ids) else np.zeros(0, np.uint32)
    rest = blocks - base[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    width = np.partition(bits, int(FITS * BLOCK), axis=1)[:, int(FITS * BLOCK)] if len(ids) else np.zeros(0, np.uint8)
    wide = bits > width[:, None]
    at = np.flatnonzero(wide)
    exception = rest.reshape(-1)[at]
    rest[wide] = 0
    size = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        own = rest[rows].astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4)
        coded = np.packbits(np.unpackbits(own, axis=2)[:, :, 32 - w:].reshape(len(rows), -1), axis=1)
        packed[starts[rows][:, None] + np.arange(coded.shape[1])] = coded
    return {"base": base.astype("<u4").tobytes(), "width": width.tobytes(), "starts": starts.astype("<u8").tobytes(),
            "packed": packed.tobytes(), "exception_at": at.astype("<u8").tobytes(),
            "exception": exception.astype("<u4").tobytes()}


def unpack(row: dict[str, bytes], count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack`` made."""
    base, width = np.frombuffer(row["base"], "<u4"), np.frombuffer(row["width"], np.uint8)
    starts, packed = np.frombuffer(row["starts"], "<u8").astype(np.int64), np.frombuffer(row["packed"], np.uint8)
    out = np.zeros((len(base), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        coded = packed[starts[rows][:, None] + np.arange(int(w) * BLOCK // 8)]
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, 32 - w:] = np.unpackbits(coded, axis=1).reshape(len(rows), BLOCK, w)
        out[rows] = np.packbits(bits, axis=2).reshape(len(rows), BLOCK * 4).view(">u4")
    out.reshape(-1)[np.frombuffer(row["exception_at"], "<u8").astype(np.int64)] = np.frombuffer(row["exception"], "<u4")
    return (out + base[:, None]).reshape(-1)[:count]


def word_encoder(vocabulary: bytes):
    """Token ids of strings with a vocabulary of the tokenizers library."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(vocabulary)

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for i in range(0, len(texts), 20_000)
                for x in tokenizer.encode_batch_fast(texts[i:i + 20_000], add_special_tokens=False)]

    return encode


def encode_documents(vocabulary: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, before = shared_pieces(hashlib.sha256(vocabulary).hexdigest(), lambda: word_encoder(vocabulary)), 0
        for batch in slices(batches, "text", 4 << 20):
            words = words_of(batch.column("text"))
            first, last, hashes, bounds = split_pieces(words)
            at = pieces.look_up(words.data, first, last, hashes)
            sizes = pieces.sizes[at]
            ends = np.concatenate(([0], np.cumsum(sizes)))[bounds[1:]]
            ids = np.insert(spread(pieces.ids, pieces.starts[at], sizes), ends, end_id).astype(np.uint32)
            lengths = np.diff(ends, prepend=0) + 1
            row = {"part": batch.column("part")[0].as_py(), "first": before, "n_ids": len(ids),
                   "doc_ids": batch.column("doc_id").to_pylist(), "lengths": lengths, **pack(ids)}
            before += len(ids)
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), *[(c, pa.binary()) for c in (
                    "base", "width", "starts", "packed", "exception_at", "exception")]]))

    return run


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, end_id: int = 1) -> None:
    """Encode every whole text, each followed by ``end_id``, in ascending order of ``doc_id`` (null first,
    equal ids by text). A null text has the end alone; an empty table gives an empty file."""
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(encode_documents(vocabulary, end_id), FILE).write.parquet(path))


def decode_documents(with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                raw = memoryview(unpack(row, row["n_ids"]).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                spans = [raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), row["lengths"])]
                yield pa.record_batch([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["first"] + ends - row["lengths"], pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                    pa.array(spans if with_ids else [zlib.crc32(s) for s in spans], pa.binary() if with_ids else pa.int64())],
                    names=["part", "first", "doc_id", "n_tokens", "ids" if with_ids else "ids_crc32"])

    return run


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids`` (unsigned 32-bit, little-endian) of each document, or
    ``ids_crc32`` in place of the ids. ``start`` counts the ids of all documents before it."""
    rows = spark.read.schema(FILE).parquet(path)
    parts = rows.groupBy(F.col("part").alias("p")).agg(F.sum("n_ids").alias("n"))
    offsets = parts.select("p", (F.sum("n").over(Window.orderBy("p")) - F.col("n")).alias("offset"))
    schema = DOCUMENT if with_ids else DOCUMENT.replace("ids binary", "ids_crc32 long")
    return (rows.mapInArrow(decode_documents(with_ids), schema).join(F.broadcast(offsets), F.col("part") == F.col("p"))
            .select("doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids" if with_ids else "ids_crc32"))


def token_files(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents to files, read them back, and give each one's place, length and checksum."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        data = f.read()
    path = new_run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, tables_dir), path, data)
    return read_token_files(spark, path, with_ids=False)
