import pytest
from pyspark.sql import functions as F

from rodovia.plans import tickets as tk
from tests.oracle import assert_same, duck

CASES = [
    (tk.ticket_decode, tk.TICKET_DECODE_SQL),
    (tk.ticket_id_cleaning, tk.TICKET_ID_CLEANING_SQL),
    (tk.ticket_dedup, tk.TICKET_DEDUP_SQL),
    (tk.distinct_routes, tk.DISTINCT_ROUTES_SQL),
    (tk.ticket_rejects, tk.TICKET_REJECTS_SQL),
    (tk.api_error_rates, tk.API_ERROR_RATES_SQL),
    (tk.ticket_dedup_audit, tk.TICKET_DEDUP_AUDIT_SQL),
    (tk.ingest_daily_audit, tk.INGEST_DAILY_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


def test_passenger_estimate_within_bound(spark, sf_dir):
    got = {(r.origem, r.destino): r for r in tk.approx_distinct_passengers_by_route(spark, sf_dir).collect()}
    want = duck(sf_dir, tk.APPROX_DISTINCT_PASSENGERS_BY_ROUTE_SQL)
    assert len(got) == len(want)
    for o, d, n, exact in want:
        r = got[(o, d)]
        assert r.tickets == n
        assert abs(r.passengers_approx - exact) <= 0.05 * exact


def test_top_routes_bounds(spark, sf_dir):
    counts = {(o, d): n for o, d, n in duck(sf_dir, f"SELECT origem, destino, COUNT(*) FROM {tk._DECODED_SQL} d GROUP BY ALL")}
    total = sum(counts.values())
    got = {(r.origem, r.destino): r.tickets_approx for r in tk.top_routes_approx(spark, sf_dir).collect()}
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got and abs(got[k] - n) <= 0.1 * n
        if n < 0.005 * total:
            assert k not in got


def test_dedup_is_first_and_stable(spark, sf_dir):
    a = tk.ticket_dedup(spark, sf_dir)
    rows = a.count()
    audit = tk.ticket_dedup_audit(spark, sf_dir).first()
    assert rows == audit.rows_kept
    # Same rows whatever the split of the input, and idempotent on its own output.
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = tk.ticket_dedup(spark, sf_dir)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    again = tk.dedup_tickets(a.withColumn("req_dia", F.lit(None)).withColumn("req_servico", F.lit(None))
                             .withColumn("fetched_at", F.lit(None)))
    assert again.count() == rows
