"""Moving the stored all-text ticket table to a typed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodovia.plans.common import source
from rodovia.schemas import TICKET_FIELDS, TICKET_INTEGER_IDS, lower_names
from rodovia.sources import storage

#: What the old loader wrote for a missing value.
MISSING = ["nan", "None"]
MOMENTS = ["datahoravenda", "datahoraviagem"]
AMOUNTS = ["tarifa", "precobase", "pedagio", "taxaembarque", "porcentagemdesconto"]
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?\z"
AMOUNT = r"^-?[0-9]+(\.[0-9]+)?\z"
AMOUNT_TYPE = T.DecimalType(18, 2)


def _present(column: str) -> Column:
    return F.when(~F.col(column).isin(MISSING), F.col(column))


def _moment(text: Column) -> Column:
    seconds = F.when(F.length(text) == 16, F.lit(":00")).otherwise(F.substr(text, F.lit(17)))
    full = F.concat(F.substr(text, F.lit(1), F.lit(10)), F.lit(" "), F.substr(text, F.lit(12), F.lit(5)), seconds)
    return F.when(text.rlike(MOMENT), full.try_cast("timestamp_ntz"))


def _amount(text: Column) -> Column:
    return F.when(text.rlike(AMOUNT), text.try_cast(AMOUNT_TYPE))


def typed_tickets(stored: DataFrame) -> DataFrame:
    """The 34 columns typed, and ``faults``: names of the columns that hold something unreadable.

    Missing markers become null. Sale and departure times become timestamps without a zone, the five amounts
    decimals rounded to cents (halves away from zero), both without regard to spaces around them. An impossible
    date or time and a number too large are unreadable. Other text and the two ids stay as they are."""
    typed, faults = [], []
    for name in lower_names(TICKET_FIELDS):
        if name in lower_names(TICKET_INTEGER_IDS):
            typed.append(F.col(name))
        elif name in MOMENTS or name in AMOUNTS:
            value = (_moment if name in MOMENTS else _amount)(F.trim(_present(name)))
            typed.append(value.alias(name))
            faults.append(F.when(_present(name).isNotNull() & value.isNull(), F.lit(name)))
        else:
            typed.append(_present(name).alias(name))
    return stored.select(*typed, F.array_compact(F.array(*faults)).alias("faults"), F.struct(*stored.columns).alias("stored"))


def migrate_tickets(stored: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table and the quarantine in one pass and one commit to the new folder ``path``; return both.

    Readable rows that are equal once typed are merged, so copies that spell a missing value differently become one.
    The quarantine keeps every unreadable row as it was stored, with ``faults``. The stored table isn't touched."""
    columns = lower_names(TICKET_FIELDS)
    rows = typed_tickets(stored).withColumn("stored", F.when(F.size("faults") > 0, F.col("stored")))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn("readable", F.size("faults") == 0)
    rows.write.partitionBy("readable").parquet(path)
    written = stored.sparkSession.read.schema(rows.schema).parquet(path)
    bad = written.where("not readable").select("stored", "faults", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return written.where("readable").select(*columns), bad.select("stored.*", "faults")


def ticket_table_migration(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """The typed ticket table made from the stored one."""
    path = path or f"{storage.new_run_dir(spark, 'ticket_table_migration')}/tickets"
    return migrate_tickets(source(spark, source_dir, "ticket_history"), path)[0]


# Reference SQL (DuckDB)
def _typed_sql(name: str) -> str:
    text = f"CASE WHEN {name} NOT IN ('nan', 'None') THEN {name} END"
    if name in MOMENTS:
        return f"CASE WHEN regexp_matches(trim({text}, ' '), '{MOMENT}') THEN TRY_CAST(trim({text}, ' ') AS TIMESTAMP) END"
    return f"CASE WHEN regexp_matches(trim({text}, ' '), '{AMOUNT}') THEN TRY_CAST(trim({text}, ' ') AS DECIMAL(18,2)) END"


def _migration_sql() -> str:
    checked = [*MOMENTS, *AMOUNTS]
    columns = ", ".join(n if n in lower_names(TICKET_INTEGER_IDS) else f"{_typed_sql(n)} AS {n}" if n in checked
                        else f"CASE WHEN {n} NOT IN ('nan', 'None') THEN {n} END AS {n}" for n in lower_names(TICKET_FIELDS))
    readable = " AND ".join(f"({n} IS NULL OR {n} IN ('nan', 'None') OR ({_typed_sql(n)}) IS NOT NULL)" for n in checked)
    return f"SELECT DISTINCT {columns} FROM ticket_history WHERE {readable}"


TICKET_TABLE_MIGRATION_SQL = _migration_sql()
