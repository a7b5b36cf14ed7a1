"""Shared pieces of the plans: reading source tables and scalars computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rodovia.sources.storage import path_exists


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table stored as ``{source_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def optional_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """The source table, or None when it doesn't exist."""
    return source(spark, source_dir, name) if path_exists(spark, f"{source_dir.rstrip('/')}/{name}.parquet") else None


def scalar(df: DataFrame):
    """First column of a one-row aggregate (a single value reaches the driver)."""
    row = df.first()
    return None if row is None else row[0]
