"""Answers that aren't quite JSON, and runs and loads that share a folder. All bodies are made up for the tests."""

import datetime as dt
import json

import pytest

from rodovia.operators.decode import call_outcome, decode_offer_answers, decode_ticket_answers, reject_reason
from rodovia.plans.ingest import run_key
from rodovia.schemas import OFFER_SCHEMA
from rodovia.sources.tables import append_table, read_table, replace_table

GOOD = ['[{"empresa":"x"}]', ' [ {"empresa":"x"} ]\n']
BAD = ['[{"empresa":"x"}] trailing', "[{'empresa':'x'}]", '[{"empresa":NaN}]', '[{"empresa":"x"}', '[{"empresa":"x"}],[]',
       '[{"empresa":"x"}]],[[]', '{"empresa":"x"}', '[1,{"empresa":"x"}]', "", None]


def test_decoding_and_reject_reason_agree_on_every_body(spark):
    bodies = [*GOOD, "[]", *BAD]
    answers = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "fetch_id long, http_status int, body string")
    rows = decode_ticket_answers(answers, ["fetch_id"]).collect()
    assert sorted((r.fetch_id, r.pos, r.empresa) for r in rows) == [(0, 1, "x"), (1, 1, "x")]
    verdicts = answers.select("fetch_id", reject_reason(answers.http_status, answers.body).alias("reason"),
                              call_outcome(answers.http_status, answers.body).alias("outcome")).orderBy("fetch_id").collect()
    assert [r.reason for r in verdicts] == [None] * 3 + ["body"] * len(BAD)
    assert [r.outcome for r in verdicts] == ["ok", "ok", "empty"] + ["bad_body"] * len(BAD)


NUMBERS = ["2.50", "1e3", "-0.0", "12345678901.25", "10", "1E-7", "123456789012345678901234567890", "0"]


def test_numbers_come_out_as_sent(spark):
    sent = [f'{{"tarifa": {n} ,"outros":{{"a":[{n},"x {n}"],"b":"\\"{n}"}},"empresa":"{n}, {n}]","cpf":"a\\\\"}}' for n in NUMBERS]
    answers = spark.createDataFrame([(1, 200, f"[{','.join(sent)}]")], "fetch_id long, http_status int, body string")
    rows = decode_ticket_answers(answers, ["fetch_id"]).orderBy("pos").collect()
    assert [r.tarifa for r in rows] == NUMBERS
    assert [r.outros for r in rows] == [f'{{"a":[{n},"x {n}"],"b":"\\"{n}"}}' for n in NUMBERS]
    assert [(r.empresa, r.cpf) for r in rows] == [(f"{n}, {n}]", "a\\") for n in NUMBERS]


@pytest.mark.parametrize("body", ['[{"cpf":01}]', '[{12:"a"}]', '[{"cpf":1.}]', '[{"cpf":+1}]', '[{"cpf":1 2}]', '[{"cpf":- 1}]', '[{"cpf":1'])
def test_wrong_numbers_stay_wrong(spark, body):
    answers = spark.createDataFrame([(1, 200, body)], "fetch_id long, http_status int, body string")
    assert decode_ticket_answers(answers, ["fetch_id"]).collect() == []
    assert answers.select(reject_reason(answers.http_status, answers.body)).first()[0] == "body"


def test_long_answers_are_decoded(spark):
    body = json.dumps([{"empresa": "a\\\" 1,2 " * 20000, "tarifa": i} for i in range(40)])
    answers = spark.createDataFrame([(1, 200, body)], "fetch_id long, http_status int, body string")
    rows = decode_ticket_answers(answers, ["fetch_id"]).orderBy("pos").collect()
    assert [r.tarifa for r in rows] == [str(i) for i in range(40)] and rows[0].empresa == "a\\\" 1,2 " * 20000


def _offers(spark, *bodies):
    answers = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "fetch_id long, body string")
    return decode_offer_answers(answers, ["fetch_id"]).collect()


def _offer(**changed):
    return {f.name: "t" if f.dataType.typeName() == "string" else 1 for f in OFFER_SCHEMA.fields} | changed


def test_offer_numbers(spark):
    row, = _offers(spark, json.dumps([_offer(km=42.0, rutaId=9007199254740993, preco=10.5, empresaId=None)]), "[]", None)
    assert (row.km, row.rutaId, row.preco, row.empresaId) == (42, 9007199254740993, 10.5, None)


@pytest.mark.parametrize("body", ['{"error":"no such route"}', "[{", "[1]", "[null]", json.dumps([_offer()]) + "x",
                                  json.dumps([_offer(preco="free")]), json.dumps([_offer(km=1.5)])])
def test_malformed_offer_answers_fail_the_job(spark, body):
    with pytest.raises(Exception, match="offer"):
        _offers(spark, body)


def test_load_id_survives_a_replace(spark, tmp_path):
    path = str(tmp_path / "table")
    batch = spark.range(2)
    append_table(spark, batch, path, load_id="day-1")
    replace_table(spark, read_table(spark, path), path)
    assert append_table(spark, batch, path, load_id="day-1") is None
    append_table(spark, batch, path, load_id="day-2")
    assert read_table(spark, path).count() == 4


def test_runs_over_different_days_have_different_keys():
    last = dt.date(2024, 6, 1)
    assert run_key(last, last) == "2024-06-02"
    assert run_key(dt.date(2024, 5, 1), last) == "2024-05-01.2024-06-02"
