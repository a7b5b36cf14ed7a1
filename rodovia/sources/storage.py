"""Where jobs keep their staged answers and tables.

Everything a job writes lives under a shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), so a lost executor or a restarted driver finds it again. Paths go
through Hadoop's FileSystem API so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged data: ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private temporary folder (and has its
    checkpoint directory set to it); a cluster session without it is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)  # so that DataFrame.checkpoint() writes there too
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that stage data")
    root = tempfile.mkdtemp(prefix="rodovia-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{work_root(spark)}/{job}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The newest committed attempt folder (``attempt-*`` with ``_SUCCESS``) under ``base``."""
    for d in reversed(list_dirs(spark, base)):
        if d.startswith("attempt-") and path_exists(spark, f"{base}/{d}/_SUCCESS"):
            return f"{base}/{d}"
    return None


def write_once(spark: SparkSession, df, base: str) -> str:
    """Write ``df`` as Parquet under ``base`` unless an earlier attempt of the same step already
    committed there; return the committed folder. Each attempt writes its own new folder, so a
    stopped attempt's partial output is never deleted, only ignored."""
    done = committed_attempt(spark, base)
    if done:
        return done
    path = f"{base}/attempt-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def stage(spark: SparkSession, df, job: str):
    """``df`` written once to a fresh folder and read back, for results that a job uses more than once."""
    return spark.read.parquet(write_once(spark, df, new_run_dir(spark, job)))


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file in one call; on HDFS and object stores it appears whole or not at all."""
    p, fs = _jvm_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
