"""The daily API jobs: ticket ingestion and the seat-availability refresh.

Each run has two kinds of Spark job. Fetch jobs build the requests, call the API from executors
and keep each raw answer as it arrives in a log under the run's state folder (``sources.answer_log``).
Load jobs read the staged answers back, decode, clean and deduplicate them entirely in the JVM,
and append the result to the warehouse table. Because answers are staged before decoding, later
actions and restarts never call the API again for a request whose answer is already staged.

State folder of a ticket run (``{state}/tickets/run_date=D``; a backfill's D also names its first day):

* ``services`` — the services known when the run started;
* ``answers`` — the log of answers;
* ``dedup/rows`` — every decoded ticket with ids cleaned, ``dedup/kept`` — the deduplicated
  tickets of the run, ``dedup/audit`` — rows before, removed and kept (counted from those two
  writes), ``rejects`` — failed requests;
* the run's append to the ticket table uses the load id ``tickets-D``, so a restarted run that
  already appended adds nothing.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.functions.clean import clean_id
from rodovia.functions.dates import as_date, day_sequence, relative_day
from rodovia.operators.decode import reject_reason
from rodovia.operators.dedup import dedup_with_audit, keep_last
from rodovia.operators.shape import preview, rename_lower
from rodovia.plans.common import optional_source, scalar, source
from rodovia.plans.offers import decode_offers, dedup_offers
from rodovia.plans.tickets import decode_tickets
from rodovia.plans.warehouse import services_from
from rodovia.schemas import OFFER_FIELDS, OFFER_KEY, TICKET_FIELDS, TICKET_KEY, lower_names
from rodovia.sources import storage
from rodovia.sources.answer_log import LookupsFailed, call_missing, fetch_logged, missing_lookups, read_log
from rodovia.sources.lookup import LookupPolicy, StagedAnswers, fetch, replay_policy, request_body, small_batches
from rodovia.sources.tables import append_table

log = logging.getLogger(__name__)

TICKET_REQUEST = ["req_servico", "req_empresa", "req_dia"]
OFFER_REQUEST = ["operator", "req_origem", "req_destino", "req_dia"]
DEFAULT_OPERATOR = "operadora"


# ---------------------------------------------------------------- request grids


def _days_literal(start, end):
    return day_sequence(F.lit(as_date(start)), F.lit(as_date(end)))


def ticket_request_grid_from(services: DataFrame, start, end) -> DataFrame:
    """Every known service for every day from ``start`` to ``end`` (none if reversed), with the
    all-text JSON request body. Days are generated per service row, so no join is planned."""
    grid = services.select("servico", F.col("empresaid").cast("string").alias("empresa"),
                           F.explode(_days_literal(start, end)).alias("dia"))
    body = request_body({"servico": F.col("servico"), "data": F.date_format("dia", "yyyy-MM-dd"),
                         "empresa": F.col("empresa")})
    return grid.withColumn("body", body)


def route_request_grid_from(routes: DataFrame, start, end, operator: str = DEFAULT_OPERATOR) -> DataFrame:
    """Every route for every day from ``start`` to ``end``, with the operator whose credentials the
    lookup uses."""
    return routes.select(F.lit(operator).alias("operator"), "origem", "destino",
                         F.explode(_days_literal(start, end)).alias("dia"))


def ticket_request_grid(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Ticket API requests for every known service and every day of a range (by default the span
    of stored run days)."""
    offers = source(spark, source_dir, "route_availability")
    if start is None or end is None:
        lo, hi = offers.agg(F.min("datacorrida"), F.max("datacorrida")).first()
        start, end = start or lo, end or hi
    return ticket_request_grid_from(services_from(offers, spark), start, end)


def route_request_grid(spark: SparkSession, source_dir: str, start=None, end=None,
                       operator: str = DEFAULT_OPERATOR) -> DataFrame:
    """Availability lookups for every route seen in the decoded tickets and every day of a range
    (by default the span of staged ticket request days)."""
    responses = source(spark, source_dir, "ticket_responses")
    if start is None or end is None:
        lo, hi = responses.agg(F.min("req_dia"), F.max("req_dia")).first()
        start, end = start or lo, end or hi
    routes = decode_tickets(responses).select("origem", "destino").distinct()
    return route_request_grid_from(routes, start, end, operator)


# ---------------------------------------------------------------- staged answers as the API


def attach_staged_answers(requests: DataFrame, staged: DataFrame, request_cols: list[str],
                          staged_cols: list[str], fields: dict[str, str]) -> DataFrame:
    """Join each request to the latest staged answer of the same request (by ``fetched_at`` then
    ``fetch_id``), for the ``StagedAnswers`` transport. Requests without one get none."""
    latest = keep_last(staged, staged_cols, ["fetched_at", "fetch_id"]).select(
        *[F.col(s).alias(f"__k{i}") for i, s in enumerate(staged_cols)],
        F.lit(True).alias(StagedAnswers.found_col),
        *[F.col(src).alias(dst) for dst, src in fields.items()])
    cond = [requests[r] == latest[f"__k{i}"] for i, r in enumerate(request_cols)]
    return requests.join(latest, cond, "left").drop(*[f"__k{i}" for i in range(len(staged_cols))])


def staged_ticket_api(requests: DataFrame, ticket_responses: DataFrame) -> DataFrame:
    """Requests ready for ``StagedAnswers``: a request's answer is its latest staged call."""
    return attach_staged_answers(requests, ticket_responses, TICKET_REQUEST, TICKET_REQUEST, {
        StagedAnswers.status_col: "http_status", StagedAnswers.body_col: "body",
        StagedAnswers.error_col: "error"})


def staged_offer_api(requests: DataFrame, offer_responses: DataFrame, match_operator: bool = False) -> DataFrame:
    """Lookups ready for ``StagedAnswers``: a lookup's answer is the latest staged body for the same
    route and day (and operator, if asked)."""
    return _offer_join(requests, offer_responses, OFFER_REQUEST if match_operator else OFFER_REQUEST[1:])


def _offer_join(requests: DataFrame, offer_responses: DataFrame, cols: list[str]) -> DataFrame:
    latest = keep_last(offer_responses, cols, ["fetched_at", "fetch_id"]).select(
        *[F.col(c).alias(f"__k{i}") for i, c in enumerate(cols)],
        F.lit(True).alias(StagedAnswers.found_col),
        F.lit(200).alias(StagedAnswers.status_col),
        F.col("body").alias(StagedAnswers.body_col),
        F.lit(None).cast("string").alias(StagedAnswers.error_col))
    cond = [requests[c] == latest[f"__k{i}"] for i, c in enumerate(cols)]
    return requests.join(latest, cond, "left").drop(*[f"__k{i}" for i in range(len(cols))])


# ---------------------------------------------------------------- fetch stages


def stage_answers(spark: SparkSession, fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched answers in one commit and read them back: later actions reuse the staged rows
    instead of calling the API again, and a committed stage is never fetched twice."""
    with small_batches(spark):
        return spark.read.parquet(storage.write_once(spark, fetched, path))


def ticket_fetch(spark: SparkSession, source_dir: str, max_attempts: int = 1, out_dir: str | None = None) -> DataFrame:
    """Call the ticket API once per distinct staged request (answered by its latest staged call)
    and stage each request's final answer, status, attempt count and error."""
    out_dir = out_dir or storage.new_run_dir(spark, "ticket_fetch")
    responses = source(spark, source_dir, "ticket_responses")
    answers = fetch_logged(spark, responses.select(*TICKET_REQUEST).distinct(), TICKET_REQUEST,
                           staged_ticket_transport(responses), f"{out_dir}/answers",
                           replay_policy(spark, max_attempts=max_attempts), day="req_dia")
    return answers.withColumn("ok", F.coalesce(F.col("http_status") == 200, F.lit(False)))


def availability_fetch(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Call the availability lookup once per distinct staged (operator, origin, destination, day)
    and stage each answer unchanged; any lookup error fails the job and stages nothing."""
    out_dir = out_dir or storage.new_run_dir(spark, "availability_fetch")
    responses = source(spark, source_dir, "offer_responses")
    requests = responses.select(*OFFER_REQUEST).distinct()
    ready = _offer_join(requests, responses, OFFER_REQUEST)
    fetched = fetch(ready, OFFER_REQUEST, StagedAnswers(), replay_policy(spark, on_error="raise"))
    return stage_answers(spark, fetched, f"{out_dir}/answers").select(*OFFER_REQUEST, "body")


# ---------------------------------------------------------------- ticket ingestion


@dataclass
class TicketRun:
    """Where one ticket run keeps its state and writes its output."""

    state_dir: str
    ticket_table: str
    policy: LookupPolicy = field(default_factory=LookupPolicy)

    def day_dir(self, key) -> str:
        return f"{self.state_dir}/tickets/run_date={key}"


def run_key(start, end) -> str:
    """Names a run by its request days: the run date for a single day, for more also the first day. So
    a backfill and a daily run that end on the same day don't take each other's answers."""
    start, run_date = as_date(start), relative_day(end, 1)
    return str(run_date) if relative_day(start, 1) == run_date else f"{start}.{run_date}"


def ticket_load_id(key) -> str:
    """Load id of a ticket run's append: one per run, so a restarted run appends once."""
    return f"tickets-{key}"


def load_tickets(spark: SparkSession, run: TicketRun, key: str, answers: DataFrame) -> DataFrame:
    """Decode, clean and deduplicate staged answers, stage the batch with its audit and rejects,
    and append it to the ticket table once."""
    day_dir = run.day_dir(key)
    reason = reject_reason(F.col("http_status"), F.col("body"))
    storage.write_once(spark, answers.where(reason.isNotNull()).select(
        *TICKET_REQUEST, "http_status", "attempts", "error", reason.alias("reason")), f"{day_dir}/rejects")
    decoded = (decode_tickets(answers.withColumn("fetch_id", F.lit(None).cast("bigint"))
                              .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz")))
               .withColumn("agenciaId", clean_id(F.col("agenciaId")))
               .withColumn("usuarioId", clean_id(F.col("usuarioId"))))
    staged_batch, audit = dedup_with_audit(spark, decoded, TICKET_KEY, ["req_dia", "req_servico", "pos"],
                                           f"{day_dir}/dedup", TICKET_FIELDS)
    a = audit.first()
    log.info("tickets: %d fetched, %d removed as repeats, %d kept", a.rows_before, a.rows_removed, a.rows_kept)
    append_table(spark, staged_batch, run.ticket_table, load_id=ticket_load_id(key))
    return staged_batch


def ingest_tickets(spark: SparkSession, run: TicketRun, seed: DataFrame | None, start, end, api_ready) -> DataFrame:
    """Ticket ingestion for the request days from ``start`` to ``end`` (one day for the daily job,
    many for a backfill, none if reversed), keyed in its state folder by ``run_key``.
    Repeats are removed once over all days."""
    if seed is None:
        raise ValueError("the stored offers table (seed of known services) does not exist; "
                         "load it before the first ticket run")
    key = run_key(start, end)
    # Kept with the run: started again, it asks for the same services whatever the offers table holds by then.
    services = spark.read.parquet(storage.write_once(spark, services_from(seed), f"{run.day_dir(key)}/services"))
    grid = ticket_request_grid_from(services, start, end).select(
        F.col("servico").alias("req_servico"), F.col("empresa").alias("req_empresa"),
        F.col("dia").alias("req_dia"), "body")
    answers = fetch_logged(spark, grid, TICKET_REQUEST, api_ready, f"{run.day_dir(key)}/answers", run.policy, day="req_dia")
    return load_tickets(spark, run, key, answers)


def staged_ticket_transport(ticket_responses: DataFrame, start=None, end=None):
    """``api_ready`` for runs that replay staged ticket answers instead of calling the API. With
    ``start`` and ``end``, only answers for those request days are read (the filter reaches the
    Parquet scan), so a daily run does not scan the whole history of staged answers."""
    if start is not None and end is not None:
        ticket_responses = ticket_responses.where(
            F.col("req_dia").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return lambda part: (StagedAnswers(), staged_ticket_api(part, ticket_responses))


def default_run_date(spark: SparkSession, source_dir: str):
    """The day after the latest staged ticket request day: the run that would load it."""
    return relative_day(scalar(source(spark, source_dir, "ticket_responses").agg(F.max("req_dia"))), 1)


def default_refresh_date(spark: SparkSession, source_dir: str):
    """The latest run date D whose inputs are both staged: ticket answers for D - 1 and offer
    answers for D + 1. Falls back to the ticket default when no day has both."""
    t = source(spark, source_dir, "ticket_responses").select(F.date_add("req_dia", 1).alias("d")).distinct()
    o = source(spark, source_dir, "offer_responses").select(F.date_sub("req_dia", 1).alias("d")).distinct()
    d = scalar(t.join(o, "d").agg(F.max("d")))
    return d or default_run_date(spark, source_dir)


def _run(spark: SparkSession, name: str) -> TicketRun:
    root = storage.new_run_dir(spark, name)
    return TicketRun(state_dir=f"{root}/state", ticket_table=f"{root}/tables/rota", policy=replay_policy(spark))


def ticket_ingest(spark: SparkSession, source_dir: str, run_date=None, run: TicketRun | None = None) -> DataFrame:
    """Daily job: yesterday's tickets of every known service, decoded, conformed to 34 columns, ids
    cleaned, repeats dropped, appended to the ticket table. Returns the appended batch."""
    run_date = as_date(run_date) if run_date else default_run_date(spark, source_dir)
    run = run or _run(spark, "ticket_ingest")
    seed = optional_source(spark, source_dir, "route_availability")
    yesterday = relative_day(run_date, -1)
    api = staged_ticket_transport(source(spark, source_dir, "ticket_responses"), yesterday, yesterday)
    return ingest_tickets(spark, run, seed, yesterday, yesterday, api)


def ticket_backfill(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Tickets for every request day from ``start`` to ``end`` in one run, repeats removed across
    the whole period, appended once. Defaults to the whole span of staged request days."""
    responses = source(spark, source_dir, "ticket_responses")
    if start is None or end is None:
        lo, hi = responses.agg(F.min("req_dia"), F.max("req_dia")).first()
        start, end = start or lo, end or hi
    start, end = as_date(start), as_date(end)
    run = _run(spark, "ticket_backfill")
    seed = optional_source(spark, source_dir, "route_availability")
    return ingest_tickets(spark, run, seed, start, end, staged_ticket_transport(responses, start, end))


# ---------------------------------------------------------------- availability refresh


def refresh_availability(spark: SparkSession, tickets: DataFrame, run_date, lookup_ready, offers_table: str,
                         out_dir: str, operator: str = DEFAULT_OPERATOR, policy: LookupPolicy = LookupPolicy()) -> DataFrame:
    """Tomorrow's offers for every route of the run's tickets: log each lookup's answer, decode strictly once
    all have one, show (log and stage) the first five offers, keep the first of each offer and append to the
    offers table."""
    day = relative_day(run_date, 1)
    routes = tickets.select("origem", "destino").distinct()
    lookups = route_request_grid_from(routes, day, day, operator).select(
        "operator", F.col("origem").alias("req_origem"), F.col("destino").alias("req_destino"),
        F.col("dia").alias("req_dia"))
    answers = fetch_logged(spark, lookups, OFFER_REQUEST, lookup_ready, f"{out_dir}/offer_answers", replace(policy, on_error="raise"))
    offers = decode_offers(answers.withColumn("fetch_id", F.lit(None).cast("bigint"))
                           .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz")))
    shown = spark.read.parquet(storage.write_once(
        spark, preview(offers, ["req_origem", "req_destino", "pos"]).select(*OFFER_FIELDS), f"{out_dir}/offer_preview"))
    for row in shown.collect():
        log.info("offer preview: %s", row)
    batch = dedup_offers(offers, ["req_origem", "req_destino", "pos"]).select(*OFFER_FIELDS)
    staged = spark.read.parquet(storage.write_once(spark, batch, f"{out_dir}/offers_batch"))
    append_table(spark, staged, offers_table, load_id=f"offers-{day.isoformat()}")
    return staged


def availability_refresh(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Daily job: ticket ingestion for the run date first (its append committed), then tomorrow's
    offers for every route seen in its tickets, appended to the offers table."""
    run_date = as_date(run_date) if run_date else default_refresh_date(spark, source_dir)
    run = _run(spark, "availability_refresh")
    tickets = ticket_ingest(spark, source_dir, run_date, run)
    day = relative_day(run_date, 1)
    offer_responses = source(spark, source_dir, "offer_responses").where(F.col("req_dia") == F.lit(day))
    root = run.state_dir.rsplit("/", 1)[0]
    return refresh_availability(
        spark, tickets, run_date, lambda lookups: (StagedAnswers(), staged_offer_api(lookups, offer_responses)),
        f"{root}/tables/route_availability", f"{run.day_dir(run_date)}/availability", policy=run.policy)


def finish_lookups(spark: SparkSession, lookups: DataFrame, lookup_ready, log_dir: str,
                   policy: LookupPolicy = LookupPolicy(), max_runs: int | None = 100, wait_s: float = 0.0) -> DataFrame:
    """Availability lookups that an outage broke off, run again until every one has an answer.

    Each run calls only the lookups without one and ends in an error if a call failed; after ``wait_s`` the next
    run starts, ``max_runs`` at most (None: as many as it takes). Returns each lookup with ``calls``, made over all
    runs, and its ``body``."""
    policy, runs = replace(policy, on_error="raise"), 0
    missing = missing_lookups(spark, lookups, OFFER_REQUEST, log_dir, policy)
    while True:
        try:
            call_missing(spark, missing, OFFER_REQUEST, lookup_ready, log_dir, policy)
            break
        except LookupsFailed as e:
            runs += 1
            if runs == max_runs:
                raise
            log.warning("availability lookups: %s", e)
            missing = e.missing
            time.sleep(wait_s)
    answered = F.col("http_status") == 200
    return read_log(spark, log_dir, [lookups.schema[c] for c in OFFER_REQUEST]).groupBy(*OFFER_REQUEST).agg(
        F.sum("attempts").cast("int").alias("calls"), F.max(F.when(answered, F.col("body"))).alias("body"))


# ---------------------------------------------------------------- loads into existing tables


def stored_text(column: str) -> Column:
    """A text column of the stored ticket table, in which 'nan' and 'None' stand for null."""
    return F.when(~F.col(column).isin("nan", "None"), F.col(column))


def merge_new_tickets(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch tickets whose ten-field key is in no target row (names matched without case; a stored
    'nan' or 'None' counts as null, nulls equal nulls). A left anti join on null-safe keys."""
    stored = target.select(*[stored_text(k).alias(f"__{k}") for k in TICKET_KEY]).distinct()
    cond = [batch[k].eqNullSafe(stored[f"__{k}"]) for k in TICKET_KEY]
    return batch.join(stored, cond, "left_anti")


def merge_offers(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Upsert: target rows whose offer key is not in the batch (kept with their repeats), plus every
    batch row, under the target's column names."""
    key = lower_names(OFFER_KEY)
    b = rename_lower(batch)
    keys = b.select(*[F.col(k).alias(f"__{k}") for k in key]).distinct()
    kept = target.join(keys, [target[k].eqNullSafe(keys[f"__{k}"]) for k in key], "left_anti")
    return kept.unionByName(b.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIRST_SERVICE = """(SELECT servico, empresaid FROM (
  SELECT servico, empresaid, row_number() OVER (PARTITION BY servico ORDER BY datacorrida ASC NULLS LAST,
         empresaid ASC NULLS LAST) AS rn FROM route_availability) WHERE rn = 1)"""

TICKET_REQUEST_GRID_SQL = f"""
WITH s AS {_FIRST_SERVICE},
b AS (SELECT CAST(min(datacorrida) AS DATE) AS lo, CAST(max(datacorrida) AS DATE) AS hi FROM route_availability)
SELECT servico, CAST(empresaid AS VARCHAR) AS empresa, CAST(d AS DATE) AS dia,
       json_object('servico', servico, 'data', strftime(d, '%Y-%m-%d'), 'empresa', CAST(empresaid AS VARCHAR)) AS body
FROM s, b, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)
"""

def _ingest_sql(first_day: str, last_day: str) -> str:
    from rodovia.plans.tickets import _CLEAN_FIELDS_SQL as cols
    from rodovia.plans.tickets import _DECODED_SQL

    key = ", ".join(f'"{k}"' for k in TICKET_KEY)
    decoded = _DECODED_SQL.replace("FROM ticket_responses r", "FROM ans r")
    return f"""
WITH b AS (SELECT {first_day} AS lo, {last_day} AS hi FROM ticket_responses),
s AS {_FIRST_SERVICE},
req AS (SELECT DISTINCT servico AS req_servico, CAST(empresaid AS VARCHAR) AS req_empresa, CAST(d AS DATE) AS req_dia
        FROM s, (SELECT * FROM b LIMIT 1) b2, LATERAL unnest(generate_series(b2.lo, b2.hi, INTERVAL 1 DAY)) AS t(d)),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY req_servico, req_empresa, req_dia
           ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM ticket_responses) WHERE rn = 1),
ans AS (SELECT l.* FROM req JOIN latest l ON req.req_servico = l.req_servico AND req.req_empresa = l.req_empresa
        AND req.req_dia = l.req_dia
        WHERE l.http_status = 200 AND (CASE WHEN json_valid(l.body) THEN json_type(l.body) END) = 'ARRAY'),
d AS {decoded}
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY req_dia, req_servico, pos) AS k FROM d) WHERE k = 1
"""


TICKET_INGEST_SQL = _ingest_sql("max(req_dia)", "max(req_dia)")
TICKET_BACKFILL_SQL = _ingest_sql("min(req_dia)", "max(req_dia)")


def _availability_refresh_sql() -> str:
    from rodovia.plans.offers import DECODED_OFFERS_SQL, _Q

    run_day = ("(SELECT max(d) FROM (SELECT req_dia + 1 AS d FROM ticket_responses "
               "INTERSECT SELECT req_dia - 1 AS d FROM offer_responses))")
    tickets = _ingest_sql(f"{run_day} - 1", f"{run_day} - 1")
    decoded = DECODED_OFFERS_SQL.replace("FROM offer_responses r", "FROM ans r")
    return f"""
WITH kept AS ({tickets}),
routes AS (SELECT DISTINCT origem, destino FROM kept),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY req_origem, req_destino, req_dia
           ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM offer_responses) WHERE rn = 1),
ans AS (SELECT l.* FROM routes r JOIN latest l ON l.req_origem = r.origem AND l.req_destino = r.destino
        AND l.req_dia = {run_day} + 1),
o AS {decoded}
SELECT {_Q(OFFER_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_Q(OFFER_KEY)} ORDER BY req_origem, req_destino, pos) AS k FROM o)
WHERE k = 1
"""


AVAILABILITY_REFRESH_SQL = _availability_refresh_sql()


def _route_request_grid_sql() -> str:
    from rodovia.plans.tickets import _DECODED_SQL

    return f"""
WITH b AS (SELECT min(req_dia) AS lo, max(req_dia) AS hi FROM ticket_responses),
r AS (SELECT DISTINCT origem, destino FROM {_DECODED_SQL} d)
SELECT 'operadora' AS operator, origem, destino, CAST(d AS DATE) AS dia
FROM r, b, LATERAL unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS t(d)
"""


ROUTE_REQUEST_GRID_SQL = _route_request_grid_sql()

TICKET_FETCH_SQL = """
SELECT req_servico, req_empresa, req_dia, http_status, 1 AS attempts,
       CASE WHEN http_status IS NULL THEN error END AS error,
       CASE WHEN http_status = 200 THEN body END AS body, COALESCE(http_status = 200, false) AS ok
FROM (SELECT *, row_number() OVER (PARTITION BY req_servico, req_empresa, req_dia
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM ticket_responses)
WHERE rn = 1
"""

AVAILABILITY_FETCH_SQL = """
SELECT operator, req_origem, req_destino, req_dia, body
FROM (SELECT *, row_number() OVER (PARTITION BY operator, req_origem, req_destino, req_dia
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM offer_responses)
WHERE rn = 1
"""
