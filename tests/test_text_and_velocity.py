"""Rules checked against plain Python on small invented rows."""

import datetime as dt
import os
import random
import subprocess
import sys

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from rodovia.plans import fraud, ingest, warehouse
from rodovia.sources.lookup import LookupPolicy, fetch


def test_velocity_with_orders_of_several_customers(spark, tmp_path):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.randrange(4), o, start + dt.timedelta(hours=rng.randrange(90), seconds=rng.choice([0, 0, 0, 1, 3599])))
            for o in range(300) for _ in range(rng.randint(1, 3))]
    spark.createDataFrame(rows, "cus_id long, ord_id long, pay_created_at timestamp_ntz").write.parquet(f"{tmp_path}/tickets_all.parquet")
    time = {}
    for _, o, t in rows:
        time[o] = min(t, time.get(o, t))
    want = {}
    for c in {r[0] for r in rows}:
        own = [time[o] for o in {o for k, o, _ in rows if k == c}]
        want[c] = (len(own), max(sum(t <= u < t + dt.timedelta(days=1) for u in own) for t in own))
    got = fraud.customer_velocity(spark, str(tmp_path)).collect()
    assert {r.cus_id: (r.orders, r.max_orders_24h) for r in got} == want


def test_rings_of_any_length(spark):
    chain = [(i, f"card:{j}") for i in range(300) for j in (i, i + 1)]
    got = fraud.rings(spark.createDataFrame(chain, "cus_id long, attr string"))
    assert {(r.ring_id, r["count"]) for r in got.groupBy("ring_id").count().collect()} == {(0, 300)}


def test_absent_seed_table(spark, tmp_path):
    assert warehouse.known_services(spark, str(tmp_path)).collect() == []
    spark.createDataFrame([(dt.date(2024, 1, 1),)], "req_dia date").write.parquet(f"{tmp_path}/ticket_responses.parquet")
    with pytest.raises(ValueError, match="does not exist"):
        ingest.ticket_ingest(spark, str(tmp_path), run_date="2024-01-02")


class Refuses:
    """A transport whose service is always overloaded."""

    def open(self):
        return None

    def call(self, session, request, timeout):
        return 500, "busy"


def test_final_error_status_fails_a_strict_run(spark):
    requests = spark.createDataFrame([("1",)], "route string")
    with pytest.raises(PySparkException, match="status 500"):
        fetch(requests, ["route"], Refuses(), LookupPolicy(on_error="raise"), sleep=lambda s: None).collect()


def test_workers_need_no_installed_package(tmp_path):
    """Run a lookup from another folder; only the driver can import the package."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = f"""
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from rodovia.sources.lookup import LookupPolicy, fetch
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
class Ok:
    def open(self): return None
    def call(self, session, request, timeout): return 200, "[]"
print(fetch(spark.createDataFrame([("1",)], "route string"), ["route"], Ok(), LookupPolicy()).first().body)
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=200)
    assert "[]" in out.stdout, out.stderr[-800:]
