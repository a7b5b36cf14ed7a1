"""Projection and shaping helpers: rename, strict and lenient column lists, unions, previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_rename(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Select ``source`` columns under ``target`` names, in the given order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def project_strict(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the listed columns in order; a missing column is an error (Spark raises on analysis)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in order, add absent ones as typed nulls, drop the rest."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        c = F.col(f"`{src}`").cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def empty_with_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Zero-row table that still carries the schema's columns."""
    return spark.createDataFrame([], schema)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def preview(df: DataFrame, order: list[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by a total order (Spark plans a TakeOrderedAndProject, no full sort)."""
    return df.orderBy(*order).limit(n)


def rename_lower(df: DataFrame) -> DataFrame:
    """Warehouse spelling: every column name in lower case."""
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])
