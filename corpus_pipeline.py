"""From raw documents to a shuffled training corpus.

Each stage takes and returns a table of documents: low quality goes first, then near copies and documents
that hold benchmark items; the rest is mixed by source and dealt into shards. ``run`` writes every
stage's result to the session's shared folder, so a stage works on exactly what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus, staged
from rodovia.llm.decontamination import contaminated
from rodovia.llm.mixing import cyclic_weights, mix_documents
from rodovia.llm.quality import quality_verdicts
from rodovia.llm.sharding import shard_documents
from rodovia.llm.similarity_join import similar_documents


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` except those whose id is in the first column of ``ids``."""
    gone = staged(ids.toDF("gone_id").distinct(), "removed-documents")
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike their language to a tokenizer."""
    return _without(docs, quality_verdicts(docs).where(~F.col("kept")).select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word runs."""
    groups = similar_documents(docs, n=5, threshold=80)
    return _without(docs, groups.where("component_id != doc_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return _without(docs, contaminated(docs, read_corpus(spark, tables_dir, "benchmark")).select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_documents(docs, cyclic_weights(docs))


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shuffle_and_shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
