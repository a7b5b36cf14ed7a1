"""The log of API answers, with transports made up here."""

import datetime as dt
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rodovia.sources import answer_log
from rodovia.sources.answer_log import LookupsFailed, fetch_logged, read_log
from rodovia.sources.journal import Journal, TaskJournal
from rodovia.sources.lookup import LookupPolicy, TransportError

DAY = dt.date(2024, 5, 1)


class Stopped(BaseException):
    """A worker that is killed during a call."""


class Scripted:
    """Answers with the request's own number, unless the row says otherwise."""

    def open(self):
        return None

    def call(self, session, request, timeout):
        if request["plan"] == "stop":
            raise Stopped()
        if request["plan"] == "fail":
            raise TransportError("outage")
        return (200, f"[{request['k']}]") if request["plan"] == "answer" else (429, "")


def run(spark, log, policy, plan, n=12):
    """Fetch ``n`` requests; ``plan`` gives what happens to each by its number."""
    requests = spark.createDataFrame([(i, DAY + dt.timedelta(days=i % 2)) for i in range(n)], "k long, day date")
    planned = F.element_at(F.create_map(*[F.lit(x) for i in range(n) for x in (i, plan.get(i, "answer"))]), F.col("k").cast("int"))
    return {r["k"]: r for r in fetch_logged(spark, requests, ["k", "day"], lambda part: (Scripted(), part.withColumn("plan", planned)),
                                            log, policy, day="day", sleep=lambda s: None).collect()}


def logged(spark, log):
    return sorted(r["k"] for r in read_log(spark, log, spark.createDataFrame([], "k long, day date").schema.fields).collect())


def test_a_stop_loses_no_answer_and_repeats_no_call(spark, tmp_path):
    log, policy = str(tmp_path / "log"), LookupPolicy(max_concurrency=2)
    with pytest.raises(Exception):
        run(spark, log, policy, {7: "stop"})
    before = logged(spark, log)
    assert 7 not in before and len(set(before)) == len(before)
    # What is in the log would stop the run if it were called again.
    rows = run(spark, log, policy, {i: "stop" for i in before} | {3: "refuse"} if 3 not in before else {i: "stop" for i in before})
    assert sorted(rows) == logged(spark, log) == list(range(12))
    assert all(r["body"] == f"[{k}]" for k, r in rows.items() if r["http_status"] == 200)


def test_any_outcome_is_final_when_failures_are_recorded(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = run(spark, log, LookupPolicy(max_attempts=2, calls_per_commit=5), {1: "fail", 2: "refuse"})
    assert (rows[1]["error"], rows[1]["attempts"], rows[2]["http_status"], rows[2]["body"]) == ("outage", 2, 429, None)
    assert run(spark, log, LookupPolicy(), {i: "stop" for i in range(12)}) == rows


def test_no_answer_is_handed_on_before_all_are_there(spark, tmp_path):
    log, policy = str(tmp_path / "log"), LookupPolicy(on_error="raise", calls_per_commit=2)
    with pytest.raises(LookupsFailed, match="2 lookups"):
        run(spark, log, policy, {1: "fail", 2: "refuse"})
    rows = run(spark, log, policy, {i: "stop" for i in range(12) if i not in (1, 2)})
    assert {r["http_status"] for r in rows.values()} == {200} and len(rows) == 12
    assert logged(spark, log) == sorted([*range(12), 1, 2])


def test_a_fetch_gives_up_after_too_many_failures(spark, tmp_path):
    log = str(tmp_path / "log")
    with pytest.raises(LookupsFailed):
        run(spark, log, LookupPolicy(on_error="raise", max_concurrency=2, max_failures=1), {i: "fail" for i in range(12)})
    assert len(logged(spark, log)) < 12


def test_no_requests(spark, tmp_path):
    assert run(spark, str(tmp_path / "log"), LookupPolicy(), {}, n=1) and logged(spark, str(tmp_path / "none")) == []


def test_a_fetch_is_prepared_once_however_many_calls_it_makes(spark, tmp_path):
    prepared = []
    rows = fetch_logged(spark, spark.range(40).select(F.col("id").alias("k")), ["k"],
                        lambda part: prepared.append(1) or (Scripted(), part.withColumn("plan", F.lit("answer"))),
                        str(tmp_path / "log"), LookupPolicy(max_concurrency=2))
    assert rows.count() == 40 and len(prepared) == 1


def test_a_task_that_runs_again_repeats_no_call_written_down(tmp_path):
    def attempt(n):
        return TaskJournal(Journal(str(tmp_path / "calls"), ["k", "day"]), SimpleNamespace(partitionId=lambda: 3, taskAttemptId=lambda: n))

    answer = {"k": 1, "day": DAY, "http_status": 200, "attempts": 1, "error": None, "body": "[1]\n\u2028"}
    first = attempt(10)
    first.add(answer)
    first.out.write(b'{"k": 2, "day": "2024-05-01", "http_st')  # made up: the worker died while it wrote
    again = attempt(11)
    assert again.has({"k": 1, "day": DAY, "more": 0}) and not again.has({"k": 2, "day": DAY})


def test_a_cut_off_line_is_no_answer(spark, tmp_path):
    log = tmp_path / "log"
    assert len(run(spark, str(log), LookupPolicy(max_concurrency=1), {}, n=3)) == 3
    file = next(log.glob("calls/*/*.json"))
    file.write_bytes(file.read_bytes()[:-20])  # as if the worker had died while it wrote
    assert len(logged(spark, str(log))) == 2
    assert len(run(spark, str(log), LookupPolicy(), {}, n=3)) == 3


@pytest.mark.parametrize("per_commit", [1, None])
def test_python_gets_few_requests_at_a_time(spark, tmp_path, monkeypatch, per_commit):
    most = spark.sparkContext.accumulator(0)

    def counting(rows, *_):
        def sizes(batches):
            for batch in batches:
                most.add(batch.num_rows > 256)
                yield pa.record_batch({"k": batch.column("k")})
        return rows.mapInArrow(sizes, "k long")

    monkeypatch.setattr(answer_log, "call_rows", counting)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    answer_log.call_missing(spark, spark.range(5000).select(F.col("id").alias("k"), F.lit(0).alias("__task")), ["k"],
                            lambda part: (None, part), str(tmp_path), LookupPolicy(calls_per_commit=per_commit))
    assert most.value == 0 and spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
