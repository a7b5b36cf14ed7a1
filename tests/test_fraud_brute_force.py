"""Fraud signals and the risk model checked against plain-Python computations over the same rows."""

import collections
import datetime as dt
import math
import unicodedata

import duckdb
import pytest

from rodovia.plans import chargebacks as cb
from rodovia.plans import fraud as fr
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request):
    """The regular tables and a small copy with nulls, repeated rows and repeated keys."""
    return data_dir(request.param)


def rows(sf_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tickets_all AS SELECT * FROM read_parquet('{sf_dir}/tickets_all.parquet')")
    con.execute(f"CREATE VIEW dispute_hooks AS SELECT * FROM read_parquet('{sf_dir}/dispute_hooks.parquet')")
    return con.execute(sql).fetchall()


def test_velocity_window_against_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    # Made-up order times: a burst across midnight, exact 24-hour edges and a hot key.
    times = {1: [0, 1, 23.99, 24, 47.5, 48], 2: [5], 3: [h * 0.5 for h in range(200)]}
    data = [(k, base + dt.timedelta(hours=h)) for k, hs in times.items() for h in hs]
    events = spark.createDataFrame(data, "k bigint, t timestamp_ntz")
    got = {r.k: r.max_orders_24h for r in fr.max_in_24h(events, ["k"], "t").collect()}
    for k, hs in times.items():
        want = max(sum(1 for o in hs if h <= o < h + 24) for h in hs)
        assert got[k] == want


def test_fraud_rings_against_union_find(spark, sf_dir):
    data = rows(sf_dir, "SELECT cus_id, pay_bin, pay_last_4, pay_holder_phone, cus_email FROM tickets_all")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cus, b, l4, phone, mail in data:
        find(("c", cus))
        keys = []
        if b is not None and l4 is not None:
            keys.append(("card", b, l4))
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if digits:
            keys.append(("phone", digits))
        m = (mail or "").strip().lower()
        if m:
            keys.append(("email", m))
        for k in keys:
            if k in owner:
                parent[find(("c", cus))] = find(owner[k])
            else:
                owner[k] = ("c", cus)
    groups = collections.defaultdict(set)
    for cus, *_ in data:
        groups[find(("c", cus))].add(cus)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    got = {r.cus_id: (r.ring_id, r.ring_size) for r in fr.fraud_ring_components(spark, sf_dir).collect()}
    assert got == want


def _fold(s):
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return " ".join(s.lower().split())


def test_holder_name_mismatch_against_python(spark, sf_dir):
    want = collections.Counter()
    for o, c, h, n in rows(sf_dir, "SELECT ord_id, cus_id, pay_card_holder_name, cus_name FROM tickets_all"):
        if h is not None and n is not None and _fold(h) != _fold(n):
            want[(o, c)] += 1
    got = {(r.ord_id, r.cus_id): r.mismatched_rows for r in fr.holder_name_mismatch(spark, sf_dir).collect()}
    assert got == dict(want)


def test_cpf_validation_against_python(spark, sf_dir):
    def check(cpf):
        if cpf is None:
            return None, False
        d = cpf.replace(".", "").replace("-", "").replace(" ", "")
        if len(d) != 11 or not all("0" <= ch <= "9" for ch in d):
            return None, False
        x = [int(ch) for ch in d]
        d10 = (sum(x[i] * (10 - i) for i in range(9)) * 10 % 11) % 10
        d11 = (sum(x[i] * (11 - i) for i in range(10)) * 10 % 11) % 10
        return d, len(set(d)) > 1 and d10 == x[9] and d11 == x[10]

    want = {(c, cpf): check(cpf) for c, cpf in rows(sf_dir, "SELECT DISTINCT cus_id, cus_cpf FROM tickets_all")}
    got = {(r.cus_id, r.cus_cpf): (r.cpf_digits, r.valid) for r in fr.cpf_validation(spark, sf_dir).collect()}
    assert got == want


def test_daily_spikes_against_python(spark, sf_dir):
    latest = rows(sf_dir, """
      SELECT order_id, CAST(dispute_created_at AS DATE) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY updated_at DESC, delivered_at DESC, hook_id DESC,
    status DESC NULLS LAST, kind DESC NULLS LAST, reason DESC NULLS LAST, amount_disputed DESC NULLS LAST, dispute_created_at DESC NULLS LAST, received_date DESC NULLS LAST, reply_by_date DESC NULLS LAST) rn FROM dispute_hooks WHERE order_id IS NOT NULL)
      WHERE rn = 1""")
    ops = collections.defaultdict(set)
    for o, name in rows(sf_dir, "SELECT DISTINCT ord_id, ope_name FROM tickets_all WHERE ope_name IS NOT NULL"):
        ops[o].add(name)
    days = [d for _, d in latest if d is not None]
    first = min(days)
    counts = collections.Counter()
    for o, d in latest:
        if d is None:
            continue
        for name in ops.get(o, ()):
            counts[(name, d)] += 1
    got = {(r.ope_name, r.day): r for r in cb.dispute_daily_spikes(spark, sf_dir).collect()}
    assert set(got) == set(counts)
    for (name, d), n in counts.items():
        r = got[(name, d)]
        assert r.disputes == n
        if (d - first).days >= 28:
            prev = [counts.get((name, d - dt.timedelta(days=i)), 0) for i in range(1, 29)]
            mean = sum(prev) / 28
            std = math.sqrt(sum((p - mean) ** 2 for p in prev) / 28)
            assert math.isclose(r.baseline_mean, mean, abs_tol=1e-9)
            assert math.isclose(r.baseline_std, std, abs_tol=1e-6)
            assert r.spike == (n > mean + 3 * std)
        else:
            assert r.baseline_mean is None and r.baseline_std is None and r.spike is False
