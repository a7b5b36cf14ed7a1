import pytest
from pyspark.sql import functions as F

from rodovia.plans import upkeep
from rodovia.plans.chargebacks import MART_COLUMNS, build_chargeback_mart, ticket_dispute_join
from rodovia.plans.common import source
from tests.conftest import data_dir
from tests.oracle import assert_same, normalise


def test_matches_sql(spark, sf_dir):
    assert assert_same(upkeep.chargeback_mart_upkeep(spark, sf_dir), sf_dir, upkeep.CHARGEBACK_MART_UPKEEP_SQL)


@pytest.fixture(scope="module")
def halves(spark):
    """Tickets and events in three batches; the tickets of an order may come after its events."""
    t, d = source(spark, data_dir("sf0.001"), "tickets_all"), source(spark, data_dir("sf0.001"), "dispute_hooks")
    return [(t.where(F.col("ord_id") % 3 == i), d.where(F.length("hook_id") >= 0).where(F.pmod(F.hash("hook_id"), F.lit(3)) == i)) for i in range(3)]


def rebuilt(halves, n):
    t, d = halves[0]
    for more_t, more_d in halves[1:n]:
        t, d = t.union(more_t), d.union(more_d)
    return normalise([tuple(r) for r in build_chargeback_mart(t, d).collect()])


def test_every_batch_equals_a_rebuild_and_repeats_change_nothing(spark, halves, tmp_path, monkeypatch):
    root = str(tmp_path)
    for n, (t, d) in enumerate(halves, 1):
        day = f"2024-01-0{n}"
        if n == 2:  # the first attempt stops when what arrived is stored but the table isn't written
            with monkeypatch.context() as m:
                m.setattr(upkeep, "mart_rows", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    upkeep.apply_batch(spark, root, day, t, d)
            assert normalise([tuple(r)[:45] for r in upkeep.read_mart(spark, root).collect()]) == rebuilt(halves, 1)
        for _ in range(2):
            upkeep.apply_batch(spark, root, day, t, d)
            got = upkeep.read_mart(spark, root).select(*MART_COLUMNS).collect()
            assert normalise([tuple(r) for r in got]) == rebuilt(halves, n)


def test_only_loads_with_an_order_of_the_batch_are_read(spark, halves, tmp_path, monkeypatch):
    t = halves[0][0].union(halves[1][0]).union(halves[2][0])
    d = halves[0][1].union(halves[1][1]).union(halves[2][1]).join(t.select(F.col("ord_id").alias("order_id")).distinct(), "order_id").select(
        *halves[0][1].columns)
    order = d.agg(F.max("order_id")).first()[0]
    upkeep.apply_batch(spark, str(tmp_path), "2024-01-01", t.where(F.col("ord_id") != order), d.where(F.col("order_id") != order))
    upkeep.apply_batch(spark, str(tmp_path), "2024-01-02", t.where(F.col("ord_id") == order), d.limit(0))
    read = []
    monkeypatch.setattr(upkeep, "ticket_dispute_join", lambda t, d: read.append(t.inputFiles()) or ticket_dispute_join(t, d))
    upkeep.apply_batch(spark, str(tmp_path), "2024-01-03", t.limit(0), d.where(F.col("order_id") == order))
    assert read and all("batch-2024-01-02" in f for f in read[0])
    assert normalise([tuple(r)[:45] for r in upkeep.read_mart(spark, str(tmp_path)).collect()]) == normalise(
        [tuple(r) for r in build_chargeback_mart(t, d).collect()])


def test_stored_tickets_and_filters_are_not_shuffled(spark, halves, tmp_path, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if every table were large
    try:
        plans = []
        monkeypatch.setattr(upkeep, "ticket_dispute_join", lambda t, d: plans.append(ticket_dispute_join(t, d)) or plans[-1])
        for n, (t, d) in enumerate(halves[:2], 1):
            upkeep.apply_batch(spark, str(tmp_path), f"2024-01-0{n}", t, d)
        of_orders = plans[-2]._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in of_orders and "Exchange hashpartitioning" not in of_orders
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
