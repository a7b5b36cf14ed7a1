"""Mix sources to target weights by capped water-filling.

Sources share a total of words in proportion to their weights. A source stops at ``max_epochs``
times its own size; what it can't use is shared again among the others by weight until none is
above its cap. Each document is then taken a whole number of times: all documents of a source the
same whole number of epochs, and for the remaining fraction the documents with the smallest seeded
hash, up to the hash at which the source's words come nearest to its target.

The cut is found by narrowing a histogram of hashes per source, so no source is sorted or gathered
in one task however large it is. Repeated rows of one id are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.llm.corpus import read_corpus, staged, word_count

LEVELS, LEVEL_BITS = 3, 14
KEY_BITS = LEVELS * LEVEL_BITS


def _key(seed: int):
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - KEY_BITS)


def fill_level(sources: DataFrame, total: float) -> float:
    """The water level: with it, ``least(cap, level * weight)`` adds up to ``total`` (or to all caps,
    if they hold less). Each round sums the source table once; only sums reach the driver."""
    level, clamped = 0.0, -1
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        row = sources.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)).alias("held"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
                          F.count(F.when(full, 1)).alias("n")).first()
        if row.n == clamped or not row.open:
            return level
        clamped, level = row.n, max(level, (total - row.held) / row.open)


def mixing_plan(sized: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, cut``. A document is taken ``epochs``
    times, and once more if its key is below ``cut``.

    ``sized`` has source, size and key of each document, ``weights`` source and weight (sources
    without a row or with a null weight get nothing)."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("w_source"), "weight")
    sources = staged(totals.join(weights, F.col("source").eqNullSafe(F.col("w_source")), "left")
                     .select("source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
                             (F.col("source_size") * float(max_epochs)).alias("cap")), "mix-sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources, share * words)
    plan = (sources.withColumn("target", F.least("cap", F.lit(level) * F.col("weight")))
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .select("source", "source_size", "target", "epochs", F.lit(0).cast("long").alias("prefix"),
                    (F.col("target") - F.col("epochs") * F.col("source_size")).alias("missing")))
    for step in range(1, LEVELS + 1):
        plan = staged(_narrow(sized, plan, KEY_BITS - step * LEVEL_BITS), "mix-cut")
    last = F.col("prefix") + F.when(F.col("missing") * 2 > F.col("bucket_size"), 1).otherwise(0)
    return staged(plan.select("source", "source_size", "target", "epochs", last.alias("cut")), "mix-plan")


def _narrow(sized: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Refine each source's cut by one level: the bucket in which the missing words run out."""
    p = plan.drop("bucket_size").withColumnRenamed("source", "p_source")
    bucket = F.shiftrightunsigned(F.col("key"), shift)
    inside = F.shiftrightunsigned(F.col("key"), shift + LEVEL_BITS) == F.col("prefix")
    sums = (sized.join(p.select("p_source", "prefix"), F.col("source").eqNullSafe(F.col("p_source")) & inside)
            .groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("bucket_size")))
    order = Window.partitionBy("source").orderBy("bucket")
    below = F.coalesce(F.sum("bucket_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = (sums.withColumn("below", below).join(p, F.col("source").eqNullSafe(F.col("p_source")))
              .where(F.col("below") <= F.col("missing")))
    return (joined.groupBy("source", "source_size", "target", "epochs")
            .agg(F.max_by(F.struct("bucket", "below", "bucket_size", "missing"), "bucket").alias("b"))
            .select("source", "source_size", "target", "epochs", F.col("b.bucket").alias("prefix"),
                    (F.col("b.missing") - F.col("b.below")).alias("missing"), F.col("b.bucket_size").alias("bucket_size")))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """A weight per source: the values of ``cycle`` in turn, by code point order of the names, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.array(*map(F.lit, cycle))
    return (docs.select("source").distinct().withColumn("rank", rank)
            .select("source", F.element_at(choice, (F.col("rank") % len(cycle) + 1).cast("int")).alias("weight")))


def taken_times(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times each row is taken."""
    p = plan.withColumnRenamed("source", "p_source")
    copies = (F.col("epochs") + F.when(_key(seed) < F.col("cut"), 1).otherwise(0)).cast("int")
    return docs.drop("source_size", "target", "copies").join(p, docs["source"].eqNullSafe(p["p_source"])).withColumn(
        "copies", copies).drop("p_source", "epochs", "cut")


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs`` repeated as often as the mix takes them, same columns.

    A null text has no words and a null source is a source of its own. An empty table stays empty."""
    sized = staged(docs.select("source", word_count(F.col("text")).alias("size"), _key(seed).alias("key")), "mix-sizes")
    plan = mixing_plan(sized, weights, share, max_epochs).select("source", "epochs", "cut")
    times = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source")
    return (taken_times(times, plan, seed).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def source_mix(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: sources weigh 3, 1 and 2 in turn and share 150% of all
    words, at most two epochs each."""
    docs = read_corpus(spark, tables_dir)
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(seed).alias("key")),
                   "mix-sizes")
    plan = mixing_plan(sized, cyclic_weights(sized), share=1.5, max_epochs=2.0)
    return taken_times(sized.drop("key"), plan, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
