"""Reading the corpus tables and staging intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.sources.storage import new_run_dir

#: A word, as a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back: later steps neither repeat
    its work nor lose it with an executor, and Spark knows its size when it picks a join."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
