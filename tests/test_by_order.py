import pytest

from rodovia.plans.by_order import chargeback_mart_by_order, store_by_order
from rodovia.plans.chargebacks import CHARGEBACK_MART_SQL, build_chargeback_mart
from rodovia.plans.common import source
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    assert assert_same(chargeback_mart_by_order(spark, data_dir(scale)), data_dir(scale), CHARGEBACK_MART_SQL)


def test_join_moves_disputes_only(spark, sf_dir, tmp_path):
    hooks = source(spark, sf_dir, "dispute_hooks")
    for part in source(spark, sf_dir, "tickets_all").randomSplit([0.5, 0.5], 1):
        store_by_order(part, "stored_tickets", str(tmp_path / "tickets"), 16)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        mart = build_chargeback_mart(spark.table("stored_tickets"), hooks)
        plan = mart._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.sql("DROP TABLE stored_tickets")
    # The join, and the distinct rows after it, need one exchange: that of the disputes.
    assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(order_id" in plan
