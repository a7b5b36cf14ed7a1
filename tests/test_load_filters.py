"""Filters of keys per load, with made-up tables."""

from pyspark.sql import functions as F

from rodovia.plans.loads import insert_new_tickets
from rodovia.schemas import TICKET_FIELDS
from rodovia.sources.load_filters import loads_that_may_hold
from rodovia.sources.tables import append_table, committed_loads, current_version


def test_only_loads_that_may_hold_a_key_are_named(spark, tmp_path):
    path, hashed = str(tmp_path / "t"), F.xxhash64("id")

    def holding(*ids):
        wanted = spark.createDataFrame([(i,) for i in ids], "id long").select(hashed.alias("key"))
        return [load.split("load-")[1].split("__")[0] for load in loads_that_may_hold(spark, path, wanted, hashed)]

    assert holding(1) == []
    for name, start in (("a", 0), ("b", 1000), ("c", 2000)):
        append_table(spark, spark.range(start, start + 1000), path, name)
    append_table(spark, spark.range(0), path, "none")
    assert holding(5) == ["a"] and holding(1500, 2500, 1501) == ["b", "c"]
    assert holding() == [] and holding(99999) == []
    append_table(spark, spark.range(5, 6), path, "d")
    assert holding(5) == ["a", "d"]


def test_merge_reads_no_loads_without_batch_keys(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rota")

    def batch(*seats):
        rows = [tuple(1 if f in ("agenciaId", "usuarioId") else s if f == "poltrona" else None if f == "numeroBpe" else "t" for f in TICKET_FIELDS)
                for s in seats]
        return spark.createDataFrame(rows, ", ".join(f"{f} {'bigint' if f in ('agenciaId', 'usuarioId') else 'string'}" for f in TICKET_FIELDS))

    assert insert_new_tickets(spark, batch("1", "2"), path).count() == 2
    assert insert_new_tickets(spark, batch("3"), path).count() == 1
    read = []
    from rodovia.plans import loads

    merge = loads.merge_new_tickets
    monkeypatch.setattr(loads, "merge_new_tickets", lambda b, t: read.append(t.inputFiles()) or merge(b, t))
    assert [r["poltrona"] for r in insert_new_tickets(spark, batch("3", "4"), path).collect()] == ["4"]
    assert len({f.rsplit("/", 1)[0] for f in read[0]}) == 1 and len(committed_loads(spark, current_version(spark, path))) == 3
    assert insert_new_tickets(spark, batch("1", "2", "3", "4"), path).count() == 0
