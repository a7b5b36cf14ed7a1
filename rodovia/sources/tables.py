"""Table sources and sinks over Parquet folders or JDBC.

A Parquet table managed here is a folder of versions, and a version is a set of load folders,
each written by one Spark job. A load counts once Spark has committed it (its ``_SUCCESS`` file
exists), so readers never see half of a load:

* an append adds one load to the current version; a caller-chosen load id makes it idempotent,
  so a restarted run that already appended adds nothing (each attempt writes its own folder, and
  an uncommitted one left by a stopped attempt is ignored, never deleted);
* a replace writes a new version whose single load becomes current when committed, leaving the
  previous version intact if the build fails.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodovia.sources import storage

_VERSION = re.compile(r"^v\d{17}-[0-9a-f]{8}$")
_LOAD = re.compile(r"^load-[A-Za-z0-9_.=-]+$")
_LOAD_ID = re.compile(r"^[A-Za-z0-9.=-]+$")
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _stamp() -> str:
    """Sorts by time, in UTC so that a clock change can't make an old version the newest."""
    now = time.time()
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime(now))}{int(now * 1000) % 1000:03d}-{uuid.uuid4().hex[:8]}"


def _loads(spark: SparkSession, version: str, prefix: str = "load-") -> Iterator[str]:
    """Committed loads of a version, looked up one by one as they are asked for."""
    for d in storage.list_dirs(spark, version):
        if _LOAD.match(d) and d.startswith(prefix) and storage.path_exists(spark, f"{version}/{d}/_SUCCESS"):
            yield f"{version}/{d}"


def committed_loads(spark: SparkSession, version: str) -> list[str]:
    return list(_loads(spark, version))


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [f"{path}/{v}" for v in storage.list_dirs(spark, path) if _VERSION.match(v)]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest version with a committed load, or None if the table does not exist."""
    return next((v for v in reversed(_versions(spark, path)) if next(_loads(spark, v), None)), None)


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def read_table(spark: SparkSession, path: str, day: str | None = None, day_column: str = "datacorrida") -> DataFrame | None:
    """Whole managed table, or None when it does not exist. ``day`` (YYYY-MM-DD text) keeps only rows
    whose ``day_column`` equals it; the value is compared as data, never pasted into SQL."""
    version = current_version(spark, path)
    if version is None:
        return None
    df = spark.read.parquet(*committed_loads(spark, version))
    if day:
        df = df.where(F.col(day_column) == F.lit(day))
    return df


def _committed_load(spark: SparkSession, version: str, load_id: str) -> str | None:
    return next(_loads(spark, version, f"load-{load_id}__"), None)


def read_load(spark: SparkSession, path: str, load_id: str) -> DataFrame | None:
    """The rows one committed load added to the table's current version, or None."""
    version = current_version(spark, path)
    load = None if version is None else _committed_load(spark, version, load_id)
    return None if load is None else spark.read.parquet(load)


def _match_by_name(batch: DataFrame, target: T.StructType) -> DataFrame:
    """Batch columns reordered and cast to the target's columns, names compared without case."""
    by_lower = {c.lower(): c for c in batch.columns}
    missing = [f.name for f in target.fields if f.name.lower() not in by_lower]
    extra = set(by_lower) - {f.name.lower() for f in target.fields}
    if missing or extra:
        raise ValueError(f"batch does not match the table: missing {missing}, extra {sorted(extra)}")
    return batch.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in target.fields])


def has_load(spark: SparkSession, path: str, load_id: str) -> bool:
    """Whether a load of that id was committed, in this version of the table or an earlier one."""
    return any(_committed_load(spark, v, load_id) for v in _versions(spark, path))


def append_table(spark: SparkSession, batch: DataFrame, path: str, load_id: str | None = None) -> str | None:
    """Append ``batch`` by column name (case ignored) as one load, creating the table with the batch's
    schema when absent. Nothing is compared with existing rows.

    Returns the folder of the new load. With ``load_id``, an already committed load of that id is
    not written again (returns None), also when the table was replaced since."""
    if load_id is not None and not _LOAD_ID.match(load_id):
        raise ValueError(f"load id may hold letters, digits, '.', '=' and '-' only: {load_id!r}")
    version = current_version(spark, path)
    load = f"load-{load_id}__{_stamp()}" if load_id else f"load-{_stamp()}"
    if version is None:
        version = f"{path}/v{_stamp()}"
        out = batch
    else:
        if load_id and has_load(spark, path, load_id):
            return None
        target = spark.read.parquet(next(_loads(spark, version))).schema
        out = _match_by_name(batch, target)
    out.write.mode("errorifexists").parquet(f"{version}/{load}")
    return f"{version}/{load}"


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Publish ``df`` as a new version of the table, its schema taken from ``df``, and return the
    folder of its data. The write job reads the inputs in full before the version becomes
    current, and a failure leaves the previous version current."""
    load = f"{path}/v{_stamp()}/load-{_stamp()}"
    df.write.mode("errorifexists").parquet(load)
    return load


def check_identifier(name: str) -> str:
    """Validate a ``schema.table`` identifier before it reaches a database."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a valid table identifier: {name!r}")
    return name


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read a database table over JDBC, split into ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", check_identifier(table))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
                    custom_schema: str | None = None) -> DataFrame:
    """Run SQL on the source database; ``custom_schema`` overrides result column types
    (for example ``"valor_do_cbk DOUBLE"``)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict | None = None,
               batch_size: int = 10000) -> None:
    """Append to (``mode="append"``, creating if absent) or replace (``"overwrite"``) a database table,
    inserting ``batch_size`` rows per statement."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", check_identifier(table))
              .option("batchsize", batch_size).option("truncate", "false"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
