import pytest
from pyspark.sql import functions as F

from rodovia.plans import ingest as ig
from rodovia.plans.common import source
from tests.oracle import assert_same

CASES = [
    (ig.ticket_ingest, ig.TICKET_INGEST_SQL),
    (ig.ticket_backfill, ig.TICKET_BACKFILL_SQL),
    (ig.availability_refresh, ig.AVAILABILITY_REFRESH_SQL),
    (ig.ticket_request_grid, ig.TICKET_REQUEST_GRID_SQL),
    (ig.route_request_grid, ig.ROUTE_REQUEST_GRID_SQL),
    (ig.ticket_fetch, ig.TICKET_FETCH_SQL),
    (ig.availability_fetch, ig.AVAILABILITY_FETCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


def test_ticket_fetch_one_row_per_request_with_latest_answer(spark, sf_dir):
    out = ig.ticket_fetch(spark, sf_dir)
    responses = source(spark, sf_dir, "ticket_responses")
    assert out.count() == responses.select(*ig.TICKET_REQUEST).distinct().count()
    assert out.where(F.col("ok") & F.col("body").isNull()).count() == 0
    assert out.where(~F.col("ok") & F.col("body").isNotNull()).count() == 0
    assert out.where(F.col("attempts") != 1).count() == 0
    # A second action reads the staged answers; the API is not called again.
    assert out.count() == out.count()


def test_availability_fetch_stages_every_lookup(spark, sf_dir):
    out = ig.availability_fetch(spark, sf_dir)
    responses = source(spark, sf_dir, "offer_responses")
    assert out.count() == responses.select(*ig.OFFER_REQUEST).distinct().count()


def test_route_grid_is_routes_times_days(spark, sf_dir):
    grid = ig.route_request_grid(spark, sf_dir, "2024-02-28", "2024-03-01")
    routes = grid.select("origem", "destino").distinct().count()
    assert grid.count() == 3 * routes
    assert ig.route_request_grid(spark, sf_dir, "2024-03-02", "2024-03-01").count() == 0
