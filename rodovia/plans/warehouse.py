"""Queries over the warehouse tables the daily jobs append to: stored offers (``route_availability``,
also the seed of known services) and stored tickets (``ticket_history``). Both use lower-case
column names and hold repeats left by reruns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.functions.clean import DECIMAL_TEXT
from rodovia.plans.common import optional_source, scalar, source
from rodovia.schemas import TICKET_KEY, lower_names
from rodovia.sources import storage
from rodovia.sources.tables import replace_table

log = logging.getLogger(__name__)

STORED_TICKET_KEY = lower_names(TICKET_KEY)


def _service_order():
    """A service is queried under the company of its first stored offer by run day, then company
    id, nulls last; as a struct whose ordering puts non-null values first."""
    return F.struct(F.col("datacorrida").isNull(), F.col("datacorrida"),
                    F.col("empresaid").isNull(), F.col("empresaid"))


def services_from(offers: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """One row per stored service number (exact text) with the company id to query it under.

    ``offers`` may be None when the table does not exist: the result is then empty, and a
    warning says so. One ``min_by`` aggregation combined map-side, so a service holding a large
    share of the stored offers is reduced in every task before the shuffle."""
    if offers is None:
        log.warning("stored offers table is absent: no known services")
        return spark.createDataFrame([], "servico string, empresaid bigint")
    return offers.groupBy("servico").agg(F.min_by("empresaid", _service_order()).alias("empresaid"))


def known_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services already known from stored offers, one per service number."""
    return services_from(optional_source(spark, source_dir, "route_availability"), spark)


def known_services_for_day(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Known services among stored offers of one run day (``YYYY-MM-DD`` text, compared as a value);
    an empty day keeps every row. By default the latest stored run day."""
    offers = source(spark, source_dir, "route_availability")
    if day is None:
        day = scalar(offers.agg(F.max("datacorrida")))
    if day:
        offers = offers.where(F.col("datacorrida") == F.lit(day))
    return services_from(offers, spark)


def shared_service_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service numbers stored under more than one company, with the company the requests use."""
    offers = source(spark, source_dir, "route_availability")
    companies = offers.where(F.col("empresaid").isNotNull()).groupBy("servico").agg(
        F.count_distinct("empresaid").alias("companies"),
        F.array_sort(F.collect_set("empresaid")).alias("empresaids"))
    chosen = services_from(offers, spark).withColumnRenamed("empresaid", "chosen")
    return companies.where(F.col("companies") > 1).join(chosen, "servico").select(
        "servico", "companies", "empresaids", "chosen")


def fare_stats_by_route_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price range and average per route and seat class, counting rerun copies once."""
    o = source(spark, source_dir, "route_availability").distinct()
    return o.groupBy("grupoorigemid", "grupodestinoid", "classe").agg(
        F.count(F.lit(1)).alias("offers"), F.count_distinct("servico").alias("services"),
        F.min("preco").alias("min_preco"), F.max("preco").alias("max_preco"), F.avg("preco").alias("avg_preco"))


def offer_fare_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile price per route from stored offers (distinct rows)."""
    o = source(spark, source_dir, "route_availability").distinct().where(F.col("preco").isNotNull())
    q = F.percentile_approx("preco", [0.5, 0.95], accuracy)
    return o.groupBy("grupoorigemid", "grupodestinoid").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "grupoorigemid", "grupodestinoid", "n", F.col("q")[0].alias("p50_preco"), F.col("q")[1].alias("p95_preco"))


def _trip_day():
    return F.try_to_date(F.substring("datahoraviagem", 1, 10), "yyyy-MM-dd")


def compact_tickets(stored: DataFrame) -> DataFrame:
    """One stored row per ticket key, taken whole (any of the copies); texts like 'nan' are values.

    ``dropDuplicates`` plans an aggregation with map-side combining, so rerun copies are removed
    before the shuffle."""
    return stored.dropDuplicates(STORED_TICKET_KEY)


def ticket_history_dedup(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Compact the stored ticket table to one row per ticket key and publish it as the table's new
    version; the old version stays current until the compacted copy is complete."""
    table_path = table_path or f"{storage.work_root(spark)}/tables/ticket_history"
    compacted = compact_tickets(source(spark, source_dir, "ticket_history"))
    return spark.read.parquet(replace_table(spark, compacted, table_path))


def ticket_rerun_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service-days of the stored ticket table loaded more than once, with the surplus rows.

    Two aggregations, each combined map-side (whole rows, then service-days), so a frequent
    service or a run of unparseable trip dates never routes its raw rows to one task."""
    t = source(spark, source_dir, "ticket_history").withColumn("trip_day", _trip_day())
    per_row = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("n"))
    g = per_row.groupBy("servico", "trip_day").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return g.withColumn("extra", F.col("rows") - F.col("distinct_rows")).where(F.col("extra") > 0)


def offer_rerun_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service-days of the stored offers table that reruns appended more than once, with the
    surplus rows: per (servico, datacorrida), rows, distinct whole rows and the extra copies.

    Two aggregations, each combined map-side, like the ticket version."""
    o = source(spark, source_dir, "route_availability")
    per_row = o.groupBy(*o.columns).agg(F.count(F.lit(1)).alias("n"))
    g = per_row.groupBy("servico", "datacorrida").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return g.withColumn("extra", F.col("rows") - F.col("distinct_rows")).where(F.col("extra") > 0)


def ticket_sales_by_route_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, distinct passengers and fare total per route, trip day and status (distinct rows)."""
    t = source(spark, source_dir, "ticket_history").distinct()
    fare = F.when(F.trim("tarifa").rlike(DECIMAL_TEXT), F.trim("tarifa").cast("decimal(38,6)"))
    return t.groupBy("origem", "destino", _trip_day().alias("trip_day"), "status").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct(F.lower(F.trim("nomepassageiro"))).alias("passengers"),
        F.coalesce(F.sum(fare), F.lit(0)).cast("double").alias("fare_total"))


def ticket_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each ticket status per service (distinct rows); shares of a service sum to 1."""
    t = source(spark, source_dir, "ticket_history").distinct()
    c = t.groupBy("servico", "status").agg(F.count(F.lit(1)).alias("tickets"))
    return c.withColumn("share", F.col("tickets") / F.sum("tickets").over(Window.partitionBy("servico")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIRST_SERVICE = """(SELECT servico, empresaid FROM (
  SELECT servico, empresaid, row_number() OVER (PARTITION BY servico ORDER BY datacorrida ASC NULLS LAST,
         empresaid ASC NULLS LAST) AS rn FROM {src}) WHERE rn = 1)"""

KNOWN_SERVICES_SQL = "SELECT * FROM " + _FIRST_SERVICE.format(src="route_availability")

KNOWN_SERVICES_FOR_DAY_SQL = "SELECT * FROM " + _FIRST_SERVICE.format(
    src="(SELECT * FROM route_availability WHERE datacorrida = (SELECT max(datacorrida) FROM route_availability))")

SHARED_SERVICE_NUMBERS_SQL = f"""
SELECT c.servico, companies, empresaids, f.empresaid AS chosen FROM (
  SELECT servico, COUNT(DISTINCT empresaid) AS companies, list_sort(list_distinct(list(empresaid))) AS empresaids
  FROM route_availability WHERE empresaid IS NOT NULL GROUP BY servico HAVING COUNT(DISTINCT empresaid) > 1) c
JOIN {_FIRST_SERVICE.format(src="route_availability")} f ON c.servico = f.servico
"""

FARE_STATS_BY_ROUTE_CLASS_SQL = """
SELECT grupoorigemid, grupodestinoid, classe, COUNT(*) AS offers, COUNT(DISTINCT servico) AS services,
       min(preco) AS min_preco, max(preco) AS max_preco, avg(preco) AS avg_preco
FROM (SELECT DISTINCT * FROM route_availability) GROUP BY ALL
"""

_TRIP_DAY = "TRY_CAST(TRY_STRPTIME(substr(datahoraviagem, 1, 10), '%Y-%m-%d') AS DATE)"

TICKET_RERUN_DUPLICATES_SQL = f"""
SELECT servico, trip_day, rows, distinct_rows, rows - distinct_rows AS extra FROM (
  SELECT servico, trip_day, SUM(n) AS rows, COUNT(*) AS distinct_rows FROM (
    SELECT *, {_TRIP_DAY} AS trip_day, COUNT(*) AS n FROM ticket_history GROUP BY ALL) GROUP BY servico, trip_day)
WHERE rows > distinct_rows
"""

OFFER_RERUN_DUPLICATES_SQL = """
SELECT servico, datacorrida, rows, distinct_rows, rows - distinct_rows AS extra FROM (
  SELECT servico, datacorrida, SUM(n) AS rows, COUNT(*) AS distinct_rows FROM (
    SELECT *, COUNT(*) AS n FROM route_availability GROUP BY ALL) GROUP BY servico, datacorrida)
WHERE rows > distinct_rows
"""

TICKET_SALES_BY_ROUTE_DAY_SQL = f"""
SELECT origem, destino, {_TRIP_DAY} AS trip_day, status, COUNT(*) AS tickets,
       COUNT(DISTINCT lower(trim(nomepassageiro))) AS passengers,
       CAST(COALESCE(SUM(CASE WHEN regexp_full_match(trim(tarifa), '-?[0-9]+(\\.[0-9]+)?')
                              THEN CAST(trim(tarifa) AS DECIMAL(38, 6)) END), 0) AS DOUBLE) AS fare_total
FROM (SELECT DISTINCT * FROM ticket_history) GROUP BY ALL
"""

TICKET_STATUS_MIX_SQL = """
SELECT servico, status, COUNT(*) AS tickets, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY servico) AS share
FROM (SELECT DISTINCT * FROM ticket_history) GROUP BY servico, status
"""

TICKET_HISTORY_DEDUP_KEYS_SQL = f"SELECT DISTINCT {', '.join(STORED_TICKET_KEY)} FROM ticket_history"

OFFER_FARE_EXACT_SQL = """
SELECT grupoorigemid, grupodestinoid, preco FROM (SELECT DISTINCT * FROM route_availability) WHERE preco IS NOT NULL
"""
