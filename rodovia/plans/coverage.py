"""What the two daily feeds cover together: days without a usable ticket answer, and tickets sold
against seats on offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.operators.decode import reject_reason
from rodovia.plans.common import source
from rodovia.plans.offers import decode_offers, latest_offers
from rodovia.plans.tickets import decode_tickets, dedup_tickets
from rodovia.plans.warehouse import services_from


def coverage_gaps(services: DataFrame, responses: DataFrame, first_day, last_day) -> DataFrame:
    """Longest runs of days from ``first_day`` to ``last_day`` on which a service has no usable answer
    under its company.

    A gap lies between two neighbouring covered days, with the days just outside the range standing in
    for covered ones, so no row per service and day is made."""
    usable = reject_reason(F.col("http_status"), F.col("body")).isNull()
    covered = responses.where(usable).select(
        F.col("req_servico").alias("servico"), F.col("req_empresa").alias("empresa"), F.col("req_dia").alias("day")).distinct()
    known = services.withColumn("empresa", F.col("empresaid").cast("string"))
    outside = F.array(F.date_sub(F.lit(first_day), 1), F.date_add(F.lit(last_day), 1))
    edges = services.select("servico", "empresaid", F.explode(outside).alias("day"))
    days = known.join(covered, ["servico", "empresa"]).select("servico", "empresaid", "day").unionByName(edges)
    following = F.lead("day").over(Window.partitionBy("servico").orderBy("day"))
    missing = F.datediff("following", "day") - 1
    return days.withColumn("following", following).where(missing > 0).select(
        "servico", "empresaid", F.date_add("day", 1).alias("first_day"), F.date_sub("following", 1).alias("last_day"),
        missing.cast("bigint").alias("days"))


def ticket_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of days for which a known service has no usable ticket answer, to plan backfills: the
    daily job never repeats a failed call. The range is that of the staged request days."""
    responses = source(spark, source_dir, "ticket_responses")
    services = services_from(source(spark, source_dir, "route_availability"))
    first_day, last_day = responses.agg(F.min("req_dia"), F.max("req_dia")).first()
    if first_day is None:
        services = services.limit(0)
    return coverage_gaps(services, responses, first_day, last_day)


def real_day(text: Column) -> Column:
    """The date of a text of the form YYYY-MM-DD; null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def sales_vs_capacity(tickets: DataFrame, offers: DataFrame) -> DataFrame:
    """Tickets, offers and seats per route and travel day. Rows with a null in their route or without
    a real day are left out."""
    none = F.lit(0).cast("bigint")
    sold = tickets.select("origem", "destino", real_day(F.substring("dataHoraViagem", 1, 10)).alias("day"),
                          F.lit(1).alias("ticket"), F.lit(0).alias("offer"), none.alias("total"), none.alias("free"))
    offered = offers.select(
        F.col("grupoOrigemId").cast("string").alias("origem"), F.col("grupoDestinoId").cast("string").alias("destino"),
        real_day(F.col("dataCorrida")).alias("day"), F.lit(0).alias("ticket"), F.lit(1).alias("offer"),
        F.coalesce("poltronasTotal", none).alias("total"), F.coalesce("poltronasLivres", none).alias("free"))
    return sold.unionByName(offered).dropna(subset=["origem", "destino", "day"]).groupBy("origem", "destino", "day").agg(
        F.sum("ticket").alias("tickets"), F.sum("offer").alias("offers"),
        F.sum("total").alias("seats_total"), F.sum("free").alias("seats_free"))


def route_sales_vs_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets sold against seats on offer per route and travel day, from all staged answers."""
    return sales_vs_capacity(dedup_tickets(decode_tickets(source(spark, source_dir, "ticket_responses"))),
                             latest_offers(decode_offers(source(spark, source_dir, "offer_responses"))))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TICKET_COVERAGE_GAPS_SQL = """
WITH s AS (SELECT servico, empresaid FROM (
  SELECT servico, empresaid, row_number() OVER (PARTITION BY servico ORDER BY datacorrida ASC NULLS LAST,
         empresaid ASC NULLS LAST) AS rn FROM route_availability) WHERE rn = 1),
b AS (SELECT min(req_dia) AS lo, max(req_dia) AS hi FROM ticket_responses),
grid AS (SELECT servico, empresaid, CAST(d AS DATE) AS day
         FROM s, b, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)),
bare AS (SELECT * FROM grid g WHERE NOT EXISTS (
  SELECT 1 FROM ticket_responses r WHERE r.req_servico = g.servico AND r.req_empresa = CAST(g.empresaid AS VARCHAR)
    AND r.req_dia = g.day AND r.http_status = 200
    AND (CASE WHEN json_valid(r.body) THEN json_type(r.body) END) = 'ARRAY')),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY servico ORDER BY day) AS INTEGER) AS run FROM bare)
SELECT servico, empresaid, min(day) AS first_day, max(day) AS last_day, COUNT(*) AS days
FROM runs GROUP BY servico, empresaid, run
"""


def _sales_vs_capacity_sql() -> str:
    from rodovia.plans.offers import CURRENT_OFFERS_SQL
    from rodovia.plans.tickets import TICKET_DEDUP_SQL

    return f"""
WITH t AS (SELECT origem, destino, TRY_CAST(left("dataHoraViagem", 10) AS DATE) AS day, COUNT(*) AS tickets
           FROM ({TICKET_DEDUP_SQL}) WHERE regexp_full_match(left("dataHoraViagem", 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           GROUP BY ALL),
o AS (SELECT CAST("grupoOrigemId" AS VARCHAR) AS origem, CAST("grupoDestinoId" AS VARCHAR) AS destino,
             TRY_CAST("dataCorrida" AS DATE) AS day, COUNT(*) AS offers,
             SUM("poltronasTotal") AS total, SUM("poltronasLivres") AS free
      FROM ({CURRENT_OFFERS_SQL}) WHERE regexp_full_match("dataCorrida", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY ALL)
SELECT origem, destino, day, COALESCE(tickets, 0), COALESCE(offers, 0), CAST(COALESCE(total, 0) AS BIGINT),
       CAST(COALESCE(free, 0) AS BIGINT)
FROM t FULL JOIN o USING (origem, destino, day)
WHERE origem IS NOT NULL AND destino IS NOT NULL AND day IS NOT NULL
"""


ROUTE_SALES_VS_CAPACITY_SQL = _sales_vs_capacity_sql()
