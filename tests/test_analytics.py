import pytest

from rodovia.plans import chargebacks as cb
from rodovia.plans import disputes as dp
from rodovia.plans import fraud as fr
from tests.oracle import assert_same, duck

CASES = [
    (dp.dispute_latest_state, dp.DISPUTE_LATEST_STATE_SQL),
    (dp.disputes_past_deadline, dp.DISPUTES_PAST_DEADLINE_SQL),
    (dp.dispute_open_days, dp.DISPUTE_OPEN_DAYS_SQL),
    (dp.dispute_redeliveries, dp.DISPUTE_REDELIVERIES_SQL),
    (dp.late_dispute_hooks, dp.LATE_DISPUTE_HOOKS_SQL),
    (dp.chargeback_amount_by_reason_month, dp.CHARGEBACK_AMOUNT_BY_REASON_MONTH_SQL),
    (dp.dispute_outcome_by_reason, dp.DISPUTE_OUTCOME_BY_REASON_SQL),
    (dp.dispute_hooks_validation, dp.DISPUTE_HOOKS_VALIDATION_SQL),
    (cb.chargeback_mart, cb.CHARGEBACK_MART_SQL),
    (cb.chargeback_join, cb.CHARGEBACK_JOIN_SQL),
    (cb.unmatched_disputes, cb.UNMATCHED_DISPUTES_SQL),
    (cb.chargeback_rate_by_operator, cb.CHARGEBACK_RATE_BY_OPERATOR_SQL),
    (cb.chargeback_rate_by_route, cb.CHARGEBACK_RATE_BY_ROUTE_SQL),
    (cb.customer_dispute_history, cb.CUSTOMER_DISPUTE_HISTORY_SQL),
    (cb.top_disputed_customers, cb.TOP_DISPUTED_CUSTOMERS_SQL),
    (fr.interstate_share_by_channel, fr.INTERSTATE_SHARE_BY_CHANNEL_SQL),
    (fr.booking_lead_time_buckets, fr.BOOKING_LEAD_TIME_BUCKETS_SQL),
    (fr.source_duplicate_tickets, fr.SOURCE_DUPLICATE_TICKETS_SQL),
    (fr.shared_tax_ids, fr.SHARED_TAX_IDS_SQL),
    (fr.card_sharing_customers, fr.CARD_SHARING_CUSTOMERS_SQL),
    (fr.customer_velocity, fr.CUSTOMER_VELOCITY_SQL),
    (fr.card_velocity, fr.CARD_VELOCITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


def test_maturity_quantiles_within_rank_bound(spark, sf_dir):
    hours = {}
    for kind, h in duck(sf_dir, cb.DISPUTE_MATURITY_EXACT_SQL):
        hours.setdefault(kind, []).append(h)
    got = {r.kind: r for r in cb.dispute_maturity_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(hours)
    for kind, values in hours.items():
        values.sort()
        n = len(values)
        r = got[kind]
        assert r.n == n
        for q, est in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
