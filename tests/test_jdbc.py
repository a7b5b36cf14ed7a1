"""JDBC source and sink against an in-memory embedded Derby database (in-process, no server)."""

import pytest
from pyspark.sql import functions as F

from rodovia.sources.tables import check_identifier, read_jdbc_query, read_jdbc_table, write_jdbc

URL = "jdbc:derby:memory:rodovia_jdbc_test;create=true"
PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
# Derby stores default strings as CLOB, which cannot be filtered; declare VARCHAR columns.
TYPES = {"createTableColumnTypes": "servico VARCHAR(32), datacorrida VARCHAR(10)"}


def test_append_creates_then_appends_and_overwrite_replaces_schema(spark):
    batch = spark.createDataFrame([("1001", "2024-01-01", 1), ("1002", "2024-01-02", 2)],
                                  "servico string, datacorrida string, empresaid int")
    write_jdbc(batch, URL, "APP.OFFERS", "append", {**PROPS, **TYPES})
    write_jdbc(batch.select("empresaid", "datacorrida", "servico"), URL, "APP.OFFERS", "append", {**PROPS, **TYPES})
    back = read_jdbc_table(spark, URL, "APP.OFFERS", PROPS, partition_column="EMPRESAID",
                           lower_bound=1, upper_bound=3, num_partitions=2)
    assert back.count() == 4
    assert back.where(F.col("DATACORRIDA") == "2024-01-01").count() == 2
    write_jdbc(spark.createDataFrame([(1.5,)], "preco double"), URL, "APP.OFFERS", "overwrite", PROPS)
    assert [c.upper() for c in read_jdbc_table(spark, URL, "APP.OFFERS", PROPS).columns] == ["PRECO"]


def test_query_with_type_override(spark):
    hooks = spark.createDataFrame([("1234567.89",), (" 12 ",)], "amount string")
    write_jdbc(hooks, URL, "APP.HOOKS", "overwrite", {**PROPS, "createTableColumnTypes": "amount VARCHAR(32)"})
    out = read_jdbc_query(spark, URL, "SELECT DOUBLE(TRIM(\"amount\")) AS valor FROM APP.HOOKS", PROPS,
                          custom_schema="VALOR DOUBLE")
    assert sorted(r[0] for r in out.collect()) == [12.0, 1234567.89]


def test_identifiers_are_validated():
    assert check_identifier("bi.rota") == "bi.rota"
    with pytest.raises(ValueError):
        check_identifier("bi.rota; DROP TABLE x")
