"""Ticket answers: decoding, id cleaning, deduplication, audits, rejects and monitoring.

All of these read the staged ticket API answers (one row per call). Reruns of a request are
separate calls; where a query wants one answer per request it takes the latest by
``fetched_at`` then ``fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.functions.clean import clean_id
from rodovia.operators.decode import call_outcome, decode_ticket_answers, reject_reason
from rodovia.operators.dedup import dedup_with_audit, keep_first, keep_last
from rodovia.plans.common import scalar, source
from rodovia.sources import storage
from rodovia.schemas import TICKET_FIELDS, TICKET_KEY

REQUEST_COLS = ["req_servico", "req_empresa", "req_dia"]
ANSWER_ORDER = ["fetched_at", "fetch_id"]
# Order in which decoded tickets of all staged answers count as "first".
TICKET_ORDER = ["req_dia", "req_servico", "fetched_at", "fetch_id", "pos"]


def latest_answers(responses: DataFrame, request_cols: list[str] = REQUEST_COLS) -> DataFrame:
    """The last staged answer of each request."""
    return keep_last(responses, request_cols, ANSWER_ORDER)


def decode_tickets(responses: DataFrame) -> DataFrame:
    """Request columns, ``fetched_at``, ``pos`` and the 34 fields as text, for every usable answer."""
    keep = ["fetch_id", "req_servico", "req_empresa", "req_dia", "fetched_at"]
    return decode_ticket_answers(responses, keep)


def clean_ticket_ids(tickets: DataFrame) -> DataFrame:
    """``agenciaId`` and ``usuarioId`` to bigint: markers and nulls give 0, integer text stays exact,
    other numbers truncate toward zero, and any other text fails the job."""
    return tickets.withColumn("agenciaId", clean_id(F.col("agenciaId"))).withColumn(
        "usuarioId", clean_id(F.col("usuarioId")))


def dedup_tickets(tickets: DataFrame, order=TICKET_ORDER) -> DataFrame:
    """First ticket of each ten-field key (exact text, nulls equal)."""
    return keep_first(tickets, TICKET_KEY, order)


# ---------------------------------------------------------------- queries over staged answers


def ticket_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One text row per ticket of every staged answer, tagged with its request and position."""
    t = decode_tickets(source(spark, source_dir, "ticket_responses"))
    return t.select("fetch_id", *REQUEST_COLS, "pos", *TICKET_FIELDS)


def ticket_id_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded agency and user ids next to their 64-bit integer values."""
    t = decode_tickets(source(spark, source_dir, "ticket_responses"))
    return t.select(
        "fetch_id", "pos",
        F.col("agenciaId").alias("agencia_text"), F.col("usuarioId").alias("usuario_text"),
        clean_id(F.col("agenciaId")).alias("agenciaId"), clean_id(F.col("usuarioId")).alias("usuarioId"),
    )


def ticket_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """First decoded ticket of each ticket key over all staged answers, in request order."""
    t = clean_ticket_ids(decode_tickets(source(spark, source_dir, "ticket_responses")))
    return dedup_tickets(t).select("fetch_id", "pos", *TICKET_FIELDS)


def ticket_dedup_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows before deduplication, removed as repeats and kept, over all staged answers, counted
    from the same staged pass that writes the kept rows."""
    t = clean_ticket_ids(decode_tickets(source(spark, source_dir, "ticket_responses")))
    out_dir = out_dir or storage.new_run_dir(spark, "ticket_dedup_audit")
    _, audit = dedup_with_audit(spark, t, TICKET_KEY, TICKET_ORDER, out_dir, ["fetch_id", "pos", *TICKET_FIELDS])
    return audit


def ticket_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged calls without a usable answer, with the reason: transport, status or body."""
    r = source(spark, source_dir, "ticket_responses")
    reason = reject_reason(F.col("http_status"), F.col("body"))
    return r.where(reason.isNotNull()).select(
        "fetch_id", *REQUEST_COLS, "http_status", "error", reason.alias("reason"))


def distinct_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct directed (origem, destino) pairs of all decoded tickets; null is a value."""
    t = decode_tickets(source(spark, source_dir, "ticket_responses"))
    return t.select("origem", "destino").distinct()


def api_error_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mix of call outcomes with each outcome's share of the month's calls."""
    r = source(spark, source_dir, "ticket_responses")
    counts = r.groupBy(
        F.trunc(F.col("fetched_at").cast("date"), "month").alias("month"),
        call_outcome(F.col("http_status"), F.col("body")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("calls"))
    from pyspark.sql import Window

    month_total = F.sum("calls").over(Window.partitionBy("month"))
    return counts.select("month", "outcome", "calls", (F.col("calls") / month_total).alias("share"))


def ingest_daily_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request day: requests, failed requests, tickets fetched, removed as repeats and kept,
    from the latest answer of each request."""
    latest = latest_answers(source(spark, source_dir, "ticket_responses"))
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    per_day = latest.groupBy("req_dia").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("failed"),
    )
    per_key = decode_tickets(latest).groupBy("req_dia", *TICKET_KEY).agg(F.count(F.lit(1)).alias("n"))
    tickets = per_key.groupBy("req_dia").agg(
        F.sum("n").cast("bigint").alias("fetched"), F.count(F.lit(1)).alias("kept"))
    j = per_day.join(tickets, "req_dia", "left")
    fetched = F.coalesce(F.col("fetched"), F.lit(0)).cast("bigint")
    kept = F.coalesce(F.col("kept"), F.lit(0)).cast("bigint")
    return j.select("req_dia", "requests", "failed", fetched.alias("fetched"),
                    (fetched - kept).alias("removed"), kept.alias("kept"))


def approx_distinct_passengers_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route: exact ticket count and a HyperLogLog++ estimate of distinct passenger documents
    (relative standard deviation 1%, a fixed-size sketch per route)."""
    t = decode_tickets(source(spark, source_dir, "ticket_responses"))
    return t.groupBy("origem", "destino").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct("documentoPassageiro", 0.01).cast("double").alias("passengers_approx"),
    )


def top_routes_approx(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter routes holding at least ``min_share`` of all decoded tickets.

    Counts are combined map-side per route, so the shuffle carries one row per route and task;
    the reported counts are exact, which satisfies any error bound."""
    t = decode_tickets(source(spark, source_dir, "ticket_responses"))
    counts = storage.stage(spark, t.groupBy("origem", "destino").agg(F.count(F.lit(1)).alias("n")), "route_counts")
    total = scalar(counts.agg(F.sum("n"))) or 0
    return counts.where(F.col("n") >= F.lit(total * min_share)).select(
        "origem", "destino", F.col("n").cast("double").alias("tickets_approx"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Decoded tickets of every usable answer, as a DuckDB table expression.
_DECODED_SQL = """
(SELECT r.fetch_id, r.req_servico, r.req_empresa, r.req_dia, r.fetched_at, u.pos,
{fields}
 FROM ticket_responses r,
 LATERAL (SELECT unnest(json_extract(r.body, '$[*]')) AS e,
                 unnest(range(1, CAST(json_array_length(r.body) AS BIGINT) + 1)) AS pos) u
 WHERE r.http_status = 200 AND (CASE WHEN json_valid(r.body) THEN json_type(r.body) END) = 'ARRAY'
   AND json_type(u.e) = 'OBJECT')
""".format(fields=",\n".join(f"  json_extract_string(u.e, '$.{f}') AS \"{f}\"" for f in TICKET_FIELDS))

_KEY_SQL = ", ".join(f'"{k}"' for k in TICKET_KEY)
_FIELDS_SQL = ", ".join(f'"{f}"' for f in TICKET_FIELDS)

TICKET_DECODE_SQL = f"""
SELECT fetch_id, req_servico, req_empresa, req_dia, CAST(pos AS BIGINT) AS pos, {_FIELDS_SQL}
FROM {_DECODED_SQL} d
"""

DISTINCT_ROUTES_SQL = f"SELECT DISTINCT origem, destino FROM {_DECODED_SQL} d"

TICKET_REJECTS_SQL = """
SELECT fetch_id, req_servico, req_empresa, req_dia, http_status, error,
       CASE WHEN http_status IS NULL THEN 'transport'
            WHEN http_status <> 200 THEN 'status'
            ELSE 'body' END AS reason
FROM ticket_responses
WHERE http_status IS NULL OR http_status <> 200 OR body IS NULL
   OR (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'ARRAY'
"""

API_ERROR_RATES_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month,
         CASE WHEN http_status IS NULL THEN 'transport_error'
              WHEN http_status = 429 THEN 'throttled'
              WHEN http_status <> 200 THEN 'server_error'
              WHEN body IS NULL OR (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
              WHEN json_array_length(body) = 0 THEN 'empty'
              ELSE 'ok' END AS outcome
  FROM ticket_responses)
SELECT month, outcome, COUNT(*) AS calls,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month) AS share
FROM c GROUP BY month, outcome
"""

TICKET_DEDUP_AUDIT_SQL = f"""
WITH d AS {_DECODED_SQL}
SELECT CAST(COUNT(*) AS BIGINT) AS rows_before,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {_KEY_SQL} FROM d)) AS BIGINT) AS rows_removed,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT {_KEY_SQL} FROM d)) AS BIGINT) AS rows_kept
FROM d
"""

INGEST_DAILY_AUDIT_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY req_servico, req_empresa, req_dia
                                              ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM ticket_responses) WHERE rn = 1),
req AS (SELECT req_dia, COUNT(*) AS requests,
               SUM(CASE WHEN http_status = 200 THEN 0 ELSE 1 END) AS failed
        FROM latest GROUP BY req_dia),
d AS {_DECODED_SQL.replace('FROM ticket_responses r', 'FROM latest r')},
t AS (SELECT req_dia, COUNT(*) AS fetched, COUNT(DISTINCT ({_KEY_SQL})) AS kept FROM d GROUP BY req_dia)
SELECT req.req_dia, CAST(requests AS BIGINT) AS requests, CAST(failed AS BIGINT) AS failed,
       CAST(COALESCE(fetched, 0) AS BIGINT) AS fetched,
       CAST(COALESCE(fetched, 0) - COALESCE(kept, 0) AS BIGINT) AS removed,
       CAST(COALESCE(kept, 0) AS BIGINT) AS kept
FROM req LEFT JOIN t ON req.req_dia = t.req_dia
"""

APPROX_DISTINCT_PASSENGERS_BY_ROUTE_SQL = f"""
SELECT origem, destino, COUNT(*) AS tickets,
       CAST(COUNT(DISTINCT "documentoPassageiro") AS DOUBLE) AS passengers_approx
FROM {_DECODED_SQL} d GROUP BY origem, destino
"""

# Agency/user id cleaning in DuckDB: markers and nulls give 0, integer text exact, other numbers truncated.
CLEAN_ID_SQL = ("CASE WHEN {c} IS NULL OR {c} LIKE '%inf%' OR {c} LIKE '%NaN%' OR {c} LIKE '%nan%' THEN 0 "
                "WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN CAST(trim({c}) AS BIGINT) "
                "ELSE CAST(trunc(CAST(trim({c}) AS DOUBLE)) AS BIGINT) END")

_CLEAN_FIELDS_SQL = ", ".join(
    CLEAN_ID_SQL.format(c=f'"{f}"') + f' AS "{f}"' if f in ("agenciaId", "usuarioId") else f'"{f}"'
    for f in TICKET_FIELDS)

TICKET_ID_CLEANING_SQL = f"""
SELECT fetch_id, CAST(pos AS BIGINT) AS pos, "agenciaId" AS agencia_text, "usuarioId" AS usuario_text,
       {CLEAN_ID_SQL.format(c='"agenciaId"')} AS "agenciaId", {CLEAN_ID_SQL.format(c='"usuarioId"')} AS "usuarioId"
FROM {_DECODED_SQL} d
"""

TICKET_DEDUP_SQL = f"""
SELECT fetch_id, CAST(pos AS BIGINT) AS pos, {_CLEAN_FIELDS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}
                               ORDER BY req_dia, req_servico, fetched_at, fetch_id, pos) AS rn
  FROM {_DECODED_SQL} d) WHERE rn = 1
"""
