"""Edge cases of the scalar functions and operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from rodovia.functions.clean import clean_id, nonfinite_to_null, parse_amount, stringify
from rodovia.functions.dates import date_range, relative_day
from rodovia.operators.decode import decode_ticket_answers
from rodovia.operators.dedup import keep_first
from rodovia.operators.shape import conform_columns, project_strict


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_amount_cast_keeps_double_precision(spark):
    r = one_col(spark, [" 1234567.89 ", "12", None, "abc"]).select(parse_amount(F.col("x")).alias("y")).collect()
    assert [x.y for x in r] == [1234567.89, 12.0, None, None]


def test_stringify_keeps_nulls_unless_asked(spark):
    df = spark.createDataFrame([(None, 1)], "a string, b int")
    assert tuple(stringify(df).first()) == (None, "1")
    assert tuple(stringify(df, null_text="nan").first()) == ("nan", "1")


def test_nonfinite_to_null(spark):
    df = one_col(spark, [float("inf"), float("-inf"), float("nan"), 1.5], "double")
    assert [r.x for r in nonfinite_to_null(df).collect()] == [None, None, None, 1.5]


def test_id_cleaning(spark):
    values = ["nan", "NaN", "-inf", "financeiro", None, "12.0", "12.7", "-12.7", "9007199254740993", "42"]
    got = [r.y for r in one_col(spark, values).select(clean_id(F.col("x")).alias("y")).collect()]
    assert got == [0, 0, 0, 0, 0, 12, 12, -12, 9007199254740993, 42]


def test_id_cleaning_fails_on_other_text(spark):
    with pytest.raises(Exception):
        one_col(spark, ["abc"]).select(clean_id(F.col("x"))).collect()


def test_relative_days():
    assert relative_day("2024-01-01", -1) == dt.date(2023, 12, 31)
    assert relative_day("2024-01-01", 1) == dt.date(2024, 1, 2)


@pytest.mark.parametrize("start,end,n", [("2024-02-28", "2024-03-01", 3), ("2024-01-01", "2024-01-01", 1),
                                         ("2024-01-02", "2024-01-01", 0)])
def test_date_range(spark, start, end, n):
    assert date_range(spark, start, end).count() == n


def test_decode_skips_bodies_that_are_not_arrays(spark):
    # Made-up API answers, some deliberately malformed, for the test.
    rows = [(1, 200, "[]"), (2, 200, "oops"), (3, 200, '{"err":1}'), (4, 200, None), (5, 429, '[{"empresa":"x"}]'),
            (6, 200, '[{"empresa":"E1","agenciaId":12.0,"outros":{"a":1},"extra":"z"},{"empresa":" São "}]')]
    df = spark.createDataFrame(rows, "fetch_id bigint, http_status int, body string")
    out = decode_ticket_answers(df, ["fetch_id"]).collect()
    assert [(r.fetch_id, r.pos, r.empresa, r.agenciaId, r.outros) for r in out] == [
        (6, 1, "E1", "12.0", '{"a":1}'), (6, 2, " São ", None, None)]


def test_conform_adds_missing_and_project_strict_rejects_missing(spark):
    df = spark.createDataFrame([("a", "b")], "x string, extra string")
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.LongType())])
    out = conform_columns(df, schema)
    assert out.columns == ["x", "y"] and tuple(out.first()) == ("a", None)
    assert conform_columns(out, schema).collect() == out.collect()
    with pytest.raises(ValueError):
        project_strict(df, ["x", "y"])


def test_keep_first_with_null_keys(spark):
    rows = [(None, "k", 1, "10.00"), (None, "k", 2, "11.00"), ("A", "k", 3, "5"), ("A", "j", 4, "6")]
    df = spark.createDataFrame(rows, "a string, b string, pos int, tarifa string")
    out = {tuple(r) for r in keep_first(df, ["a", "b"], ["pos"]).collect()}
    assert out == {(None, "k", 1, "10.00"), ("A", "k", 3, "5"), ("A", "j", 4, "6")}


def test_offer_decode_fails_when_an_offer_lacks_a_field(spark):
    from rodovia.operators.decode import decode_offer_answers
    from rodovia.schemas import OFFER_FIELDS

    # Made-up availability answers for the test.
    full = "{" + ", ".join(f'"{f}": 1' if f in ("rutaId", "marcaId") else f'"{f}": null' for f in OFFER_FIELDS) + "}"
    ok = spark.createDataFrame([(1, f"[{full}]"), (2, "[]")], "fetch_id bigint, body string")
    rows = decode_offer_answers(ok, ["fetch_id"]).collect()
    assert len(rows) == 1 and rows[0].rutaId == 1 and rows[0].grupo is None
    lacking = full.replace('"grupo": null, ', "")
    bad = spark.createDataFrame([(3, f"[{full}, {lacking}]")], "fetch_id bigint, body string")
    with pytest.raises(Exception, match="lacks one of the 21 offer fields"):
        decode_offer_answers(bad, ["fetch_id"]).collect()
