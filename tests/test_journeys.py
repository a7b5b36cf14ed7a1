import datetime as dt

import pytest

from rodovia.plans.journeys import CHEAPEST_JOURNEYS_SQL, cheapest_journeys, journeys, legs
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    assert assert_same(cheapest_journeys(spark, data_dir(scale)), data_dir(scale), CHEAPEST_JOURNEYS_SQL)


def test_waits_and_ends(spark):
    """Invented offers around the shortest and longest wait."""
    rows = [(1, 2, "2024-05-01 08:00", "2024-05-01 10:00", 10.0, 3), (2, 3, "2024-05-01 10:29", "2024-05-01 11:00", 1.0, 3),
            (2, 3, "2024-05-01 10:30", "2024-05-01 12:00", 5.0, 3), (2, 3, "2024-05-01 16:00", "2024-05-01 17:00", 4.0, 3),
            (2, 3, "2024-05-01 16:01", "2024-05-01 17:00", 1.0, 3), (2, 1, "2024-05-01 11:00", "2024-05-01 12:00", 1.0, 3),
            (1, 3, "2024-05-01 23:50", "2024-05-02 01:00", 14.0, 1), (1, 3, "2024-05-01 07:00", "2024-05-01 09:00", 1.0, 0),
            (1, 3, "2024-02-30 07:00", "2024-05-01 09:00", 1.0, 2), (1, 3, "2024-05-01 09:00", "2024-05-01 09:00", 1.0, 2)]
    offers = spark.createDataFrame(rows, "grupoOrigemId bigint, grupoDestinoId bigint, saida string, chegada string, preco double, "
                                         "poltronasLivres int")
    got = {(r.origem, r.destino): tuple(r)[2:] for r in journeys(legs(offers)).collect()}
    day = dt.date(2024, 5, 1)
    assert got[1, 3] == (day, 14.0, None, 14.0, 2, dt.datetime(2024, 5, 1, 12))
    assert got.keys() == {(1, 2), (2, 3), (2, 1), (1, 3)} and got[2, 3][1:4] == (1.0, None, 1.0)
    none = journeys(legs(offers), dt.timedelta(minutes=29), dt.timedelta(minutes=29)).where("connections > 0").collect()
    assert [(r.preco, r.via) for r in none] == [(11.0, 2)]
