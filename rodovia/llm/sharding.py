"""Shuffle a corpus into shards in two passes.

The first pass scatters records by seeded hashes into buckets small enough for one task's memory;
the second shuffles each bucket (Fisher-Yates) and numbers its records. The shard depends only on
the record's id and the number of shards (highest hash wins), so one more shard takes records only
into itself. Buckets are parts of a shard, so neither a shard nor a group of equal texts has to fit
in a task. Rows that repeat an id stay in one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus, staged
from rodovia.sources.storage import new_run_dir

BUCKET_BYTES = 16 << 20


def shard_of(key: str, shards: int, seed: int = 11):
    """The shard whose seeded hash with ``key`` is the highest, from 0 (null keys count as a value)."""
    scores = F.array(*[F.xxhash64(F.lit(seed), F.lit(s), F.col(key)) for s in range(shards)])
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def shuffle_into_shards(docs: DataFrame, shards: int, total_bytes: int, seed: int = 11,
                        bucket_bytes: int = BUCKET_BYTES, size: str | None = None) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its place in the shard from 0 without gaps.

    ``total_bytes`` is the size of all records and decides how many buckets there are. Columns of
    those names in ``docs`` are replaced. An empty table stays empty."""
    docs = docs.drop("shard", "slot")
    per_shard = max(1, math.ceil(total_bytes / shards / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.lit(per_shard)).cast("int")
    counts = docs.select(shard_of("doc_id", shards, seed).alias("s"), bucket.alias("b")).groupBy("s", "b").count()
    before = F.sum("count").over(Window.partitionBy("s").orderBy("b")) - F.col("count")
    offsets = staged(counts.select("s", "b", before.alias("offset")), "shard-offsets")
    records = docs.select(shard_of("doc_id", shards, seed).alias("shard"), bucket.alias("bucket"),
                          F.struct(*docs.columns).alias("record"))
    # The number of tasks is fixed here, not by adaptive execution: the seeded permutation depends on it.
    buckets = (records.repartition(shards * per_shard, "shard", "bucket").groupBy("shard", "bucket")
               .agg(F.array_sort(F.collect_list("record")).alias("records")))
    # A task shuffles one bucket after the other, so they come in a fixed order.
    return (buckets.join(offsets, (F.col("shard") == F.col("s")) & (F.col("bucket") == F.col("b")))
            .sortWithinPartitions("shard", "bucket").select("shard", "offset", F.posexplode(F.shuffle("records", seed)).alias("pos", "record"))
            .select("record.*", "shard", (F.col("offset") + F.col("pos")).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """Whole documents with their shard and slot."""
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    return shuffle_into_shards(docs, shards, total, seed)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write sharded documents as Parquet, a folder per shard, and return them as read from there; slots tell the
    order of records."""
    sharded.write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def shard_slots(spark: SparkSession, tables_dir: str, shards: int = 24, seed: int = 11) -> DataFrame:
    """Deal whole documents into 24 shards and write these; return shard and slot of each document as its shard
    holds it, and its shard if there were one more."""
    written = write_shards(shard_documents(read_corpus(spark, tables_dir), shards, seed), new_run_dir(spark, "shards"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", shards + 1, seed).alias("grown_shard"))
