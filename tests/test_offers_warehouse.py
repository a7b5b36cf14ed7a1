import pytest

from rodovia.plans import offers as of
from rodovia.plans import warehouse as wh
from tests.oracle import assert_same, duck

CASES = [
    (of.offer_decode_strict, of.OFFER_DECODE_STRICT_SQL),
    (of.offer_dedup, of.OFFER_DEDUP_SQL),
    (of.offer_preview, of.OFFER_PREVIEW_SQL),
    (of.current_offers, of.CURRENT_OFFERS_SQL),
    (of.offer_price_changes, of.OFFER_PRICE_CHANGES_SQL),
    (of.seat_occupancy, of.SEAT_OCCUPANCY_SQL),
    (of.empty_route_lookups, of.EMPTY_ROUTE_LOOKUPS_SQL),
    (wh.known_services, wh.KNOWN_SERVICES_SQL),
    (wh.known_services_for_day, wh.KNOWN_SERVICES_FOR_DAY_SQL),
    (wh.shared_service_numbers, wh.SHARED_SERVICE_NUMBERS_SQL),
    (wh.fare_stats_by_route_class, wh.FARE_STATS_BY_ROUTE_CLASS_SQL),
    (wh.ticket_rerun_duplicates, wh.TICKET_RERUN_DUPLICATES_SQL),
    (wh.offer_rerun_duplicates, wh.OFFER_RERUN_DUPLICATES_SQL),
    (wh.ticket_sales_by_route_day, wh.TICKET_SALES_BY_ROUTE_DAY_SQL),
    (wh.ticket_status_mix, wh.TICKET_STATUS_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


def test_history_dedup_one_row_per_key_and_idempotent(spark, sf_dir):
    out = wh.ticket_history_dedup(spark, sf_dir)
    keys = duck(sf_dir, wh.TICKET_HISTORY_DEDUP_KEYS_SQL)
    assert out.count() == len(keys)
    assert sorted(map(tuple, out.select(*wh.STORED_TICKET_KEY).collect()), key=repr) == sorted(keys, key=repr)
    assert wh.compact_tickets(out).count() == out.count()


def test_fare_quantiles_within_rank_bound(spark, sf_dir):
    prices = {}
    for o, d, p in duck(sf_dir, wh.OFFER_FARE_EXACT_SQL):
        prices.setdefault((o, d), []).append(p)
    got = {(r.grupoorigemid, r.grupodestinoid): r for r in wh.offer_fare_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(prices)
    for k, values in prices.items():
        n = len(values)
        assert got[k].n == n
        for q, est in ((0.5, got[k].p50_preco), (0.95, got[k].p95_preco)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
