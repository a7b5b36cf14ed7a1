"""Answers of API calls, kept one by one as they arrive.

A fetch is one Spark job with as many tasks as may call at once. Each task writes its answers down as they arrive
(``journal``), so a stop at any call loses only the calls under way: started again, the fetch calls what has no final
answer yet. Where a stop may lose more, Spark writes the answers when a task ends, as Parquet and by request day if asked.
The log holds failed calls too.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodovia.sources import storage
from rodovia.sources.journal import Journal
from rodovia.sources.lookup import RESULT_FIELDS, LookupPolicy, call_rows, small_batches

#: Puts what a task wrote in place when the task commits; the default waits for the whole job.
COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class LookupsFailed(RuntimeError):
    """Some lookups, in ``missing``, got no answer. The answers of all others are in the log."""

    def __init__(self, missing: DataFrame, count: int):
        super().__init__(f"{count} lookups have no answer yet; start again to call only these")
        self.missing = missing


def _journalled(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).json(folder).where("attempts is not null")


def read_log(spark: SparkSession, log: str, request_fields: list[T.StructField]) -> DataFrame:
    """All logged calls: the request columns, ``http_status, attempts, error, body``. Empty if there is no log."""
    schema = T.StructType([*request_fields, *RESULT_FIELDS])
    rows = None
    if storage.path_exists(spark, f"{log}/tasks"):
        rows = spark.read.schema(schema).parquet(f"{log}/tasks").select(*schema.fieldNames())
    if storage.path_exists(spark, f"{log}/calls"):
        calls = _journalled(spark, f"{log}/calls", schema)
        rows = calls if rows is None else rows.union(calls)
    return spark.createDataFrame([], schema) if rows is None else rows


def _without_answer(requests: DataFrame, answers: DataFrame, request_cols: list[str]) -> DataFrame:
    done = answers.select(*[F.col(c).alias(f"__{c}") for c in request_cols])
    return requests.join(done, [requests[c].eqNullSafe(done[f"__{c}"]) for c in request_cols], "left_anti")


def _final(answers: DataFrame, policy: LookupPolicy) -> DataFrame:
    return answers.where("http_status = 200") if policy.on_error == "raise" else answers


def _dealt(spark: SparkSession, requests: DataFrame, policy: LookupPolicy, request_cols: list[str], day: str | None) -> DataFrame:
    """``requests`` stored with ``__task``, the task that calls each. Days stay together."""
    order = ([day] if day else []) + [F.xxhash64(*request_cols)]
    return storage.stage(spark, requests.repartitionByRange(policy.max_concurrency, *order).withColumn("__task", F.spark_partition_id()),
                         "pending-requests")


def missing_lookups(spark: SparkSession, requests: DataFrame, request_cols: list[str], log: str, policy: LookupPolicy,
                    day: str | None = None) -> DataFrame:
    """The requests without a final answer in ``log``, for ``call_missing``."""
    answers = _final(read_log(spark, log, [requests.schema[c] for c in request_cols]), policy)
    return _dealt(spark, _without_answer(requests, answers, request_cols), policy, request_cols, day)


def call_missing(spark: SparkSession, missing: DataFrame, request_cols: list[str],
                 ready: Callable[[DataFrame], tuple[object, DataFrame]], log: str, policy: LookupPolicy = LookupPolicy(),
                 day: str | None = None, sleep: Callable[[float], None] = time.sleep) -> None:
    """Call each of the ``missing_lookups`` once and log the answers. With ``on_error="raise"``, ``LookupsFailed``
    is raised at the end if any has none; it holds those still missing."""
    if missing.isEmpty():
        return
    transport, rows = ready(missing)
    rows = rows.repartitionById(policy.max_concurrency, F.col("__task"))
    # A failed call is a row like any other: a failing task would be run again, and its calls repeated.
    calling, failed = replace(policy, on_error="reject"), spark.sparkContext.accumulator(0)
    schema = T.StructType([*[missing.schema[c] for c in request_cols], *RESULT_FIELDS])
    if policy.calls_per_commit is None:
        writer = call_rows(rows, request_cols, transport, calling, sleep, failed).write.mode("append").options(**COMMIT_PER_TASK)
        with small_batches(spark):
            (writer.partitionBy(day) if day else writer).parquet(f"{log}/tasks")
    else:
        folder = f"{log}/calls/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        most = policy.max_failures if policy.on_error == "raise" else None
        called = call_rows(rows, request_cols, transport, calling, sleep, failed, Journal(folder, request_cols, policy.calls_per_commit, most))
        with small_batches(spark):
            called.write.format("noop").mode("overwrite").save()
    if policy.on_error == "raise" and failed.value:
        new = read_log(spark, log, schema.fields[:len(request_cols)]) if policy.calls_per_commit is None else _journalled(spark, folder, schema)
        left = _dealt(spark, _without_answer(missing.drop("__task"), _final(new, policy), request_cols), policy, request_cols, day)
        count = left.count()
        if count:
            raise LookupsFailed(left, count)


def fetch_logged(spark: SparkSession, requests: DataFrame, request_cols: list[str],
                 ready: Callable[[DataFrame], tuple[object, DataFrame]], log: str, policy: LookupPolicy = LookupPolicy(),
                 day: str | None = None, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """The final answer of every request, calling only those without one in ``log``.

    ``requests`` are distinct in ``request_cols``; ``ready`` gives the transport for some of them and the rows it
    needs. With ``on_error="reject"`` any outcome of a request's attempts is final. With ``"raise"`` only a 200 is:
    the others are called all the same, then ``LookupsFailed`` is raised, and no answer is handed on before all are
    there. At most ``max_concurrency`` calls run at once. ``day`` names the request column that keeps answers together."""
    call_missing(spark, missing_lookups(spark, requests, request_cols, log, policy, day), request_cols, ready, log, policy, day, sleep)
    return _final(read_log(spark, log, [requests.schema[c] for c in request_cols]), policy)
