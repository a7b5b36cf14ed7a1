"""The API lookup's attempt policy and the managed tables, with transports and rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rodovia.plans.ingest import TicketRun, ingest_tickets, merge_new_tickets, merge_offers
from rodovia.schemas import TICKET_FIELDS
from rodovia.sources import storage
from rodovia.sources.lookup import LookupPolicy, TransportError, fetch
from rodovia.sources.tables import append_table, read_table, replace_table


class ScriptedTransport:
    """Answers each request with a fixed sequence of outcomes, one per attempt (made up for tests)."""

    def __init__(self, script):
        self.script = script

    def open(self):
        return {}

    def call(self, session, request, timeout):
        n = session.get(request["k"], 0)
        session[request["k"]] = n + 1
        outcome = self.script[request["k"]][min(n, len(self.script[request["k"]]) - 1)]
        if outcome == "raise":
            raise TransportError("connection reset")
        return outcome


def run_fetch(spark, script, policy):
    waits = spark.sparkContext.accumulator(0)
    reqs = spark.createDataFrame([(k,) for k in script], "k string")

    def sleep(seconds, acc=waits):
        acc.add(1)

    rows = {r.k: r for r in fetch(reqs, ["k"], ScriptedTransport(script), policy, sleep=sleep).collect()}
    return rows, waits.value


def test_429_with_one_attempt_gives_no_answer_and_no_wait(spark):
    rows, waits = run_fetch(spark, {"a": [(429, "slow down")]}, LookupPolicy(max_attempts=1))
    assert (rows["a"].http_status, rows["a"].attempts, rows["a"].body) == (429, 1, None)
    assert waits == 0


def test_429_then_200_with_two_attempts_waits_once(spark):
    rows, waits = run_fetch(spark, {"a": [(429, ""), (200, "[]")]}, LookupPolicy(max_attempts=2))
    assert (rows["a"].http_status, rows["a"].attempts, rows["a"].body) == (200, 2, "[]")
    assert waits == 1


def test_transport_error_is_recorded_without_wait(spark):
    rows, waits = run_fetch(spark, {"a": ["raise"], "b": [(200, "[]")]}, LookupPolicy(max_attempts=2))
    assert (rows["a"].http_status, rows["a"].attempts, rows["a"].error) == (None, 2, "connection reset")
    assert rows["b"].attempts == 1 and waits == 0


def test_transport_error_fails_the_job_when_asked(spark):
    with pytest.raises(Exception):
        run_fetch(spark, {"a": ["raise"]}, LookupPolicy(on_error="raise"))


def test_append_by_name_twice_doubles_rows(spark):
    path = storage.new_run_dir(spark, "test-append") + "/t"
    assert read_table(spark, path) is None
    batch = spark.createDataFrame([("x", 1)], "a string, b bigint")
    append_table(spark, batch, path)
    append_table(spark, batch.select("b", "a").withColumnRenamed("a", "A"), path)
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [("x", 1), ("x", 1)]


def test_append_with_load_id_is_idempotent(spark):
    path = storage.new_run_dir(spark, "test-append-id") + "/t"
    batch = spark.createDataFrame([("x", 1)], "a string, b bigint")
    append_table(spark, batch, path)
    assert append_table(spark, batch, path, load_id="day-1") is not None
    assert append_table(spark, batch, path, load_id="day-1") is None
    assert read_table(spark, path).count() == 2


def test_replace_changes_schema_and_failure_keeps_old_table(spark):
    path = storage.new_run_dir(spark, "test-replace") + "/t"
    replace_table(spark, spark.createDataFrame([(1,)], "a int"), path)
    replace_table(spark, spark.createDataFrame([("z", 2.0)], "b string, c double"), path)
    assert read_table(spark, path).columns == ["b", "c"]
    failing = spark.createDataFrame([("oops",)], "x string").select(F.col("x").cast("int").alias("x"))
    with pytest.raises(Exception):
        replace_table(spark, failing, path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [("z", 2.0)]


def test_missing_seed_is_a_clear_error(spark):
    run = TicketRun(state_dir=storage.new_run_dir(spark, "test-seed"), ticket_table="unused")
    with pytest.raises(ValueError, match="does not exist"):
        ingest_tickets(spark, run, None, dt.date(2024, 1, 1), dt.date(2024, 1, 1), None)


def test_empty_seed_gives_empty_batch_with_schema(spark):
    root = storage.new_run_dir(spark, "test-empty-seed")
    run = TicketRun(state_dir=root + "/state", ticket_table=root + "/rota")
    seed = spark.createDataFrame([], "servico string, empresaid bigint, datacorrida string")
    out = ingest_tickets(spark, run, seed, dt.date(2024, 1, 1), dt.date(2024, 1, 1),
                         lambda part: (ScriptedTransport({}), part.withColumn("k", F.lit("x"))))
    assert out.count() == 0 and out.columns == TICKET_FIELDS


def test_merge_inserts_only_unseen_keys_and_treats_stored_nan_as_null(spark):
    cols = [f.lower() for f in TICKET_FIELDS]
    stored_row = {c: "v" for c in cols}
    stored_row.update(documentopassageiro="nan", agenciaid=0, usuarioid=0)
    target = spark.createDataFrame([tuple(stored_row[c] for c in cols)],
                                   ", ".join(f"{c} {'bigint' if c in ('agenciaid', 'usuarioid') else 'string'}" for c in cols))
    same = {f: "v" for f in TICKET_FIELDS}
    same.update(documentoPassageiro=None, agenciaId=1, usuarioId=1)
    other = dict(same, poltrona="2")
    schema = ", ".join(f"{f} {'bigint' if f in ('agenciaId', 'usuarioId') else 'string'}" for f in TICKET_FIELDS)
    batch = spark.createDataFrame([tuple(r[f] for f in TICKET_FIELDS) for r in (same, other)], schema)
    out = merge_new_tickets(batch, target).collect()
    assert [r.poltrona for r in out] == ["2"]


def test_offer_upsert_replaces_rows_of_batch_keys(spark):
    key = "servico string, rutaid bigint, prefixolinha string, marcaid bigint, grupo string, grupoorigemid bigint, " \
          "grupodestinoid bigint, saida string, datacorrida string, poltronastotal int, empresaid bigint, chegada string"
    target = spark.createDataFrame([("1", 1, "L", 1, None, 1, 2, "10:00", "2024-01-01", 50, 1, "16:30", 10.0),
                                    ("1", 1, "L", 1, None, 1, 2, "10:00", "2024-01-01", 50, 1, "16:30", 11.0),
                                    ("2", 1, "L", 1, None, 1, 2, "10:00", "2024-01-01", 50, 1, "16:30", 12.0)],
                                   key + ", preco double")
    batch = spark.createDataFrame([("1", 1, "L", 1, None, 1, 2, "10:00", "2024-01-01", 50, 1, "16:30", 9.0)],
                                  key.replace("rutaid", "rutaId") + ", preco double")
    out = sorted((r.servico, r.preco) for r in merge_offers(batch, target).collect())
    assert out == [("1", 9.0), ("2", 12.0)]
    again = sorted((r.servico, r.preco) for r in merge_offers(batch, merge_offers(batch, target)).collect())
    assert again == out


def test_rate_budget_is_shared_among_partitions(spark):
    policy = LookupPolicy(max_concurrency=4, requests_per_second=2.0)
    assert policy.interval_per_partition_s == 2.0
    script = {k: [(200, "[]")] for k in "abcdef"}
    rows, waits = run_fetch(spark, script, LookupPolicy(max_concurrency=1, requests_per_second=1000.0))
    assert len(rows) == 6 and all(r.http_status == 200 for r in rows.values())
    assert waits >= 1
