"""Deterministic deduplication.

``dropDuplicates(keys)`` keeps an arbitrary row, so keep-first is a ``row_number`` over the key
with a total order. Spark plans ``row_number() = 1`` with a WindowGroupLimit on both sides of
the shuffle, so each map task already drops the rows it can prove are not first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _order(order: list[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key (nulls equal), the first by ``order``. The order should be total so the
    result does not depend on how the input is split."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*_order(order))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_last(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key, the last by ``order`` (the reverse of an ascending, nulls-first order)."""
    desc = [o.desc_nulls_last() for o in _order(order)]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*desc)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row DISTINCT (nulls equal)."""
    return df.distinct()


def key_audit(df: DataFrame, keys: list[str]) -> DataFrame:
    """Audit computed by Spark in one aggregation: count per key, then total rows and keys."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_kept"),
    ).select(
        "rows_before",
        (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"),
        "rows_kept",
    )


def dedup_with_audit(spark, rows: DataFrame, keys: list[str], order: list[Column | str], out_dir: str,
                     columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage ``rows`` and their first row per key under ``out_dir`` and count both from what was
    written: the audit is exactly the pass that wrote the kept rows (Parquet answers the counts
    from file footers). Each step commits once; a rerun of the same ``out_dir`` reuses committed
    steps. Returns (kept rows, one-row audit)."""
    from rodovia.sources import storage

    staged = spark.read.parquet(storage.write_once(spark, rows, f"{out_dir}/rows"))
    kept = keep_first(staged, keys, order)
    if columns is not None:
        kept = kept.select(*columns)
    kept = spark.read.parquet(storage.write_once(spark, kept, f"{out_dir}/kept"))
    audit_dir = storage.committed_attempt(spark, f"{out_dir}/audit")
    if audit_dir is None:
        before, after = staged.count(), kept.count()
        audit_dir = storage.write_once(spark, spark.createDataFrame(
            [(before, before - after, after)], "rows_before bigint, rows_removed bigint, rows_kept bigint"),
            f"{out_dir}/audit")
    return kept, spark.read.parquet(audit_dir)
