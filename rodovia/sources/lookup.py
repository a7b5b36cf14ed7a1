"""Calling the operator APIs from executors.

Requests are rows of a DataFrame. ``fetch`` hash-partitions them into at most
``max_concurrency`` partitions (the cap on concurrent calls), and each task calls the transport
for its rows with bounded attempts, a per-call timeout, a wait after a non-200 answer (never after
the last attempt) and an optional pace between calls. The answers are written to Parquet before
anything decodes them (``answer_log``): Spark re-runs a Python stage for every action, and a staged
answer is never requested again.

A transport is a small picklable object with ``open()`` (one session per task) and
``call(session, request, timeout)`` returning ``(http_status, body_text)`` or raising on a
transport failure. Credentials live in the transport, never in request columns or staged rows.
"""

from __future__ import annotations

import sys
import time
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LookupPolicy:
    """How requests are sent. The defaults are those of the daily ticket job."""

    max_attempts: int = 1
    timeout_s: float = 15.0
    wait_after_non_200_s: float = 240.0
    max_concurrency: int = 4
    min_interval_s: float = 0.0
    requests_per_second: float | None = None  # budget for all partitions together
    on_error: str = "reject"  # "reject": record and go on; "raise": fail the job
    calls_per_commit: int | None = 1  # answers that a stop may lose per partition, where answers are logged; None: all
    max_failures: int | None = None  # lookups without an answer after which a logged fetch makes no more calls

    def __post_init__(self):
        if min(self.max_attempts, self.max_concurrency, self.calls_per_commit or 1) < 1 or self.calls_per_commit == 0:
            raise ValueError("max_attempts, max_concurrency and calls_per_commit must be at least 1")
        if self.on_error not in ("reject", "raise"):
            raise ValueError("on_error must be 'reject' or 'raise'")
        if self.requests_per_second is not None and self.requests_per_second <= 0:
            raise ValueError("requests_per_second must be positive")

    @property
    def interval_per_partition_s(self) -> float:
        """Pause between calls within one partition: the global budget divided among partitions."""
        paced = self.max_concurrency / self.requests_per_second if self.requests_per_second else 0.0
        return max(self.min_interval_s, paced)


def replay_policy(spark: SparkSession, **changes) -> LookupPolicy:
    """For answers that are there already: all cores call, without waits, and a partition commits all at once."""
    return replace(LookupPolicy(max_concurrency=spark.sparkContext.defaultParallelism, wait_after_non_200_s=0.0,
                                calls_per_commit=None), **changes)


class TransportError(Exception):
    """A call that got no HTTP answer (connection refused, timeout, reset). Its text may be unknown: None."""


class StagedAnswers:
    """Transport that answers from answers already attached to the request row.

    Used to re-run ingestion from previously staged raw answers: the caller joins each request
    to its staged answer with Spark, and this transport returns it unchanged (a missing answer
    is a 200 with an empty array). ``replay_policy`` fits it: there is nobody to spare."""

    status_col = "_answer_status"
    body_col = "_answer_body"
    error_col = "_answer_error"
    found_col = "_answer_found"

    def open(self):
        return None

    def call(self, session, request: dict, timeout: float):
        if not request.get(self.found_col):
            return 200, "[]"
        status = request.get(self.status_col)
        if status is None:
            raise TransportError(request.get(self.error_col))
        return int(status), request.get(self.body_col)


class TicketApi:
    """The operator's ticket endpoint: POST ``{host}/api-gateway/integracao/padrao/bilhete/viagem``
    with the all-text JSON body ``{"servico", "data", "empresa"}``."""

    path = "/api-gateway/integracao/padrao/bilhete/viagem"

    def __init__(self, host: str, headers: dict | None = None, auth: tuple | None = None):
        self.host = host.rstrip("/")
        self.headers = dict(headers or {})
        self.auth = auth

    def open(self):
        import requests

        s = requests.Session()
        s.headers.update(self.headers)
        if self.auth:
            s.auth = tuple(self.auth)
        return s

    def call(self, session, request: dict, timeout: float):
        import requests

        try:
            r = session.post(self.host + self.path, data=request["body"], timeout=timeout)
        except requests.RequestException as e:
            raise TransportError(f"{type(e).__name__}: {e}") from e
        return r.status_code, r.text


ROWS_PER_BATCH = 256  # answers handed on at a time


@contextmanager
def small_batches(spark: SparkSession):
    """For the time of a fetch, Spark hands Python so few rows at a time too: replayed requests carry whole answers,
    and a worker would hold thousands of them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, ROWS_PER_BATCH)
    try:
        yield
    finally:
        spark.conf.set(name, before)


RESULT_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
]


def _call_with_policy(transport, session, request: dict, policy: LookupPolicy, sleep: Callable[[float], None]):
    status, body, error, attempts = None, None, None, 0
    for attempt in range(1, policy.max_attempts + 1):
        attempts = attempt
        try:
            status, text = transport.call(session, request, policy.timeout_s)
            error = None
        except Exception as e:  # any failure to get an answer counts as a transport error
            if policy.on_error == "raise":
                raise
            status, body, error = None, None, None if e.args == (None,) else str(e) or type(e).__name__
            continue  # no wait after a transport error
        if status == 200:
            body = text
            break
        body = None
        if attempt < policy.max_attempts:
            sleep(policy.wait_after_non_200_s)
    if policy.on_error == "raise" and status != 200:
        raise RuntimeError(f"lookup failed: status {status} after {attempts} attempts")
    return status, attempts, error, body


def call_rows(requests: DataFrame, request_cols: list[str], transport, policy: LookupPolicy,
              sleep: Callable[[float], None] = time.sleep, unanswered=None, journal=None) -> DataFrame:
    """Call the transport for every row, in the partitions the rows are in: one after the other within a partition.
    ``unanswered`` is an accumulator that counts the requests without a 200. With a ``journal`` (``journal.Journal``)
    the answers go there as they arrive, and the result has no rows."""
    out_schema = T.StructType([requests.schema[c] for c in request_cols] + RESULT_FIELDS)
    interval = policy.interval_per_partition_s

    def run(batches):
        session, last, calls = transport.open(), -float("inf"), journal and journal.open()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = []
                for req in batch.slice(start, ROWS_PER_BATCH).to_pylist():
                    if calls and (calls.has(req) or calls.gives_up()):
                        continue
                    if interval:
                        gap = interval - (time.monotonic() - last)
                        if gap > 0:
                            sleep(gap)
                        last = time.monotonic()
                    status, attempts, error, body = _call_with_policy(transport, session, req, policy, sleep)
                    if unanswered is not None and status != 200:
                        unanswered.add(1)
                    row = {**{c: req[c] for c in request_cols}, "http_status": status, "attempts": attempts,
                           "error": error, "body": body}
                    calls.add(row) if calls else rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema(out_schema))
        if calls:
            calls.close()

    return requests.mapInArrow(run, out_schema)


def fetch(requests: DataFrame, request_cols: list[str], transport, policy: LookupPolicy = LookupPolicy(),
          sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One output row per request row: the request columns plus ``http_status``, ``attempts``,
    ``error`` and ``body``. Lazy: stage the result before any second action, or use ``answer_log.fetch_logged``."""
    partitioned = requests.repartition(policy.max_concurrency, *[F.col(c) for c in request_cols])
    return call_rows(partitioned, request_cols, transport, policy, sleep)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    conv = {
        T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
        T.DateType: pa.date32(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(),
        T.TimestampNTZType: pa.timestamp("us"),
    }
    return pa.schema([pa.field(f.name, conv[type(f.dataType)]) for f in schema.fields])


def request_body(fields: dict) -> F.Column:
    """All-text JSON request body; null values are written as JSON null."""
    return F.to_json(F.struct(*[c.cast("string").alias(k) for k, c in fields.items()]),
                     {"ignoreNullFields": "false"})


# Tasks get this module's functions themselves, so the workers needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
