"""Properties of deduplication and conforming over generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodovia.operators.dedup import keep_first, key_audit
from rodovia.operators.shape import conform_columns

values = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "ã", "nan", ""]))
rows = st.lists(st.tuples(values, values, st.integers(-3, 3)), min_size=0, max_size=40)
SCHEMA = "k1 string, k2 string, v int"


def _with_order(spark, data):
    return spark.createDataFrame([(a, b, v, i) for i, (a, b, v) in enumerate(data)], SCHEMA + ", pos int")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_keep_first_is_split_independent_idempotent_and_first(spark, data):
    df = _with_order(spark, data)
    one = {tuple(r) for r in keep_first(df.repartition(1), ["k1", "k2"], ["pos"]).collect()}
    many = {tuple(r) for r in keep_first(df.repartition(7), ["k1", "k2"], ["pos"]).collect()}
    assert one == many
    again = {tuple(r) for r in keep_first(spark.createDataFrame(list(one), SCHEMA + ", pos int"),
                                          ["k1", "k2"], ["pos"]).collect()}
    assert again == one
    first = {}
    for i, (a, b, v) in enumerate(data):
        first.setdefault((a, b), (a, b, v, i))
    assert one == set(first.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_audit_adds_up(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    a = key_audit(df, ["k1", "k2"]).first()
    assert a.rows_before == len(data)
    assert a.rows_kept == len({(x, y) for x, y, _ in data})
    assert a.rows_before == a.rows_kept + a.rows_removed


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(["k1", "K2", "v", "extra"]), unique=True, min_size=1))
def test_conform_twice_equals_once(spark, present):
    df = spark.createDataFrame([tuple("x" for _ in present)], ", ".join(f"{c} string" for c in present))
    target = T.StructType([T.StructField("k1", T.StringType()), T.StructField("k2", T.StringType()),
                           T.StructField("v", T.IntegerType())])
    once = conform_columns(df.withColumn("v", F.lit("1")) if "v" in present else df, target)
    twice = conform_columns(once, target)
    assert once.columns == ["k1", "k2", "v"]
    assert once.collect() == twice.collect()
