"""Remove lines that many sites share.

Each line's sites are counted with a HyperLogLog sketch per line hash, merged by aggregation. Lines
whose estimate lies near the threshold get an exact distinct count. A document keeps its other
lines in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus, staged

SKETCH_BITS = 10
#: Estimates within this share of the threshold are counted exactly: over six standard errors of the sketch.
NEAR = 0.2


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hashes(text):
    return F.transform(_lines(text), lambda x: F.xxhash64(F.trim(x)))


def shared_lines(docs: DataFrame, min_sites: int, site: str = "source") -> DataFrame:
    """Hashes (``line``) of the lines found on at least ``min_sites`` sites. Blank lines and rows
    without a site don't count."""
    lines = (docs.where(F.col(site).isNotNull() & F.col("text").isNotNull())
             .select(F.col(site).alias("site"), F.explode(F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
             .where(F.col("line") != F.xxhash64(F.lit(""))))
    spread = (lines.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
              .where(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("sites").alias("estimate")))
    spread = staged(spread.where(F.col("estimate") >= min_sites * (1 - NEAR)), "line-spread")
    sure = spread.where(F.col("estimate") > min_sites * (1 + NEAR)).select("line")
    near = spread.where(F.col("estimate") <= min_sites * (1 + NEAR)).select("line")
    exact = (lines.join(near, "line").groupBy("line").agg(F.countDistinct("site").alias("sites"))
             .where(F.col("sites") >= min_sites).select("line"))
    return sure.union(exact)


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for every row of ``docs``, without the lines that at least
    ``min_sites`` sites share. A null text stays null. Lines compare without spaces at their ends."""
    shared = staged(shared_lines(docs, min_sites, site), "shared-lines")
    # Rows that repeat an id have the union of their shared lines, which are shared for each of them.
    found = (docs.select("doc_id", F.explode(F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
             .join(shared, "line").groupBy(F.col("doc_id").alias("d_id")).agg(F.collect_set("line").alias("drop")))
    rows = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("d_id")), "left")
    none = F.array().cast("array<bigint>")
    kept = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains(F.coalesce(F.col("drop"), none), F.xxhash64(F.trim(x))))
    text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text"))))
    return rows.select("doc_id", text.alias("text"), n_lines.alias("n_lines"),
                       F.when(F.col("drop").isNull(), 0).otherwise(n_lines - F.size(kept)).alias("n_removed"))


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_shared_lines(read_corpus(spark, tables_dir), min_sites=10)
