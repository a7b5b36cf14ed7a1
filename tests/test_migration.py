import datetime as dt
from decimal import Decimal

import pytest

from rodovia.plans.migration import AMOUNTS, TICKET_TABLE_MIGRATION_SQL, migrate_tickets, ticket_table_migration
from rodovia.schemas import TICKET_FIELDS, lower_names
from tests.conftest import data_dir
from tests.oracle import assert_same

COLUMNS = lower_names(TICKET_FIELDS)
SCHEMA = ", ".join(f"{c} {'bigint' if c in ('agenciaid', 'usuarioid') else 'string'}" for c in COLUMNS)


def row(**changed):
    """A made-up stored ticket."""
    base = {c: 5 if c in ("agenciaid", "usuarioid") else "t" for c in COLUMNS}
    return tuple((base | {c: "1.5" for c in AMOUNTS} | {"datahoravenda": "2024-02-29 10:00", "datahoraviagem": "nan"} | changed).values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    assert assert_same(ticket_table_migration(spark, data_dir(scale)), data_dir(scale), TICKET_TABLE_MIGRATION_SQL)


GOOD = {
    "datahoravenda": [(" 2024-01-02T03:04:05.5 ", dt.datetime(2024, 1, 2, 3, 4, 5, 500000)), ("2024-01-02 03:04", dt.datetime(2024, 1, 2, 3, 4)),
                      ("None", None), (None, None)],
    "tarifa": [("-0.005", Decimal("-0.01")), ("2.675", Decimal("2.68")), (" 007 ", Decimal(7)), ("9999999999999999.99", Decimal("9999999999999999.99")),
               ("nan", None), ("0." + "3" * 60, Decimal("0.33"))],
    "poltrona": [(" nan", " nan"), ("None", None), ("", "")],
}
BAD = {"datahoravenda": ["2023-02-29 10:00", "2024-01-02", "2024-01-02 24:01", "2024-1-02 10:00", "2024-01-02 10:00:00.1234567", "", "2024-01-02 10:00\n"],
       "tarifa": ["1,5", "+1", ".5", "1.", "1e3", "9999999999999999.995", "٣", "NaN", " ", "\t1"]}


def test_each_value_is_typed_or_quarantined(spark, tmp_path):
    rows = [row(numerobpe=f"{c}{i}", **{c: v}) for c, pairs in GOOD.items() for i, (v, _) in enumerate(pairs)]
    wrong = [row(numerobpe=f"{c}{i}", **{c: v}) for c, values in BAD.items() for i, v in enumerate(values)]
    both = row(tarifa="x", datahoravenda="y")
    typed, quarantine = migrate_tickets(spark.createDataFrame(rows + wrong + [both, both], SCHEMA), str(tmp_path / "t"))
    got = {r["numerobpe"]: r for r in typed.collect()}
    assert {f"{c}{i}": got[f"{c}{i}"][c] for c, pairs in GOOD.items() for i in range(len(pairs))} == {
        f"{c}{i}": v for c, pairs in GOOD.items() for i, (_, v) in enumerate(pairs)}
    assert len(got) == len(rows)
    kept = quarantine.collect()
    assert sorted(tuple(r)[:-1] for r in kept) == sorted(wrong + [both, both])
    assert {r["numerobpe"]: r["faults"] for r in kept} == {f"{c}{i}": [c] for c, v in BAD.items() for i in range(len(v))} | {
        "t": ["datahoravenda", "tarifa"]}


def test_copies_merge_and_empty_table(spark, tmp_path):
    rows = [row(cpf="nan"), row(cpf="None"), row(cpf=None), row(cpf=None, tarifa="1.50")]
    assert migrate_tickets(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))[0].count() == 1
    typed, quarantine = migrate_tickets(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"))
    assert typed.columns == COLUMNS and typed.collect() == quarantine.collect() == []
