import datetime as dt

import pytest

from rodovia.plans import coverage as cv
from rodovia.plans import disputes as dp
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (cv.ticket_coverage_gaps, cv.TICKET_COVERAGE_GAPS_SQL),
    (cv.route_sales_vs_capacity, cv.ROUTE_SALES_VS_CAPACITY_SQL),
    (dp.dispute_status_periods, dp.DISPUTE_STATUS_PERIODS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    assert assert_same(query(spark, data_dir(scale)), data_dir(scale), sql) > 0


def test_gaps_around_covered_days(spark):
    day = dt.date
    services = spark.createDataFrame([("10", 1), ("20", None), ("30", 3)], "servico string, empresaid bigint")
    answers = spark.createDataFrame([
        ("10", "1", day(2024, 1, 1), 200, "[]"), ("10", "1", day(2024, 1, 1), 500, None),
        ("10", "1", day(2024, 1, 4), 200, '[{"a": 1}]'), ("10", "1", day(2024, 1, 3), 200, "{}"),
        ("10", "2", day(2024, 1, 2), 200, "[]"), ("30", "3", day(2024, 1, 3), 200, "[]"),
    ], "req_servico string, req_empresa string, req_dia date, http_status int, body string")
    got = cv.coverage_gaps(services, answers, day(2024, 1, 1), day(2024, 1, 5))
    assert sorted((r.servico, r.first_day.day, r.last_day.day, r.days) for r in got.collect()) == [
        ("10", 2, 3, 2), ("10", 5, 5, 1), ("20", 1, 5, 5), ("30", 1, 2, 2), ("30", 4, 5, 2)]


def test_only_real_days_count(spark):
    days = ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29\n", "", None]
    rows = spark.createDataFrame([(d,) for d in days], "d string").select(cv.real_day(dp.F.col("d"))).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 2, 29)] + [None] * 5
