"""The daily jobs run after run: each day's requests depend on the offers that earlier days appended."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rodovia.functions.dates import as_date, relative_day, today_in_business_tz
from rodovia.plans.ingest import TicketRun, ingest_tickets, refresh_availability
from rodovia.sources.lookup import LookupPolicy
from rodovia.sources.tables import read_table

log = logging.getLogger(__name__)

OK, TICKETS_FAILED, OFFERS_FAILED = "ok", "tickets_failed", "offers_failed"
RUN_SCHEMA = "run_date date, status string, services bigint, tickets bigint, routes bigint, offers bigint"


@dataclass
class DailyJobs:
    """Tables and APIs of the daily jobs. Each API takes the day that is asked for and gives what
    ``answer_log.fetch_logged`` calls with: a function from request rows to a transport and its rows."""

    state_dir: str
    ticket_table: str
    offers_table: str
    ticket_api: Callable[[dt.date], Callable]
    offer_api: Callable[[dt.date], Callable]
    policy: LookupPolicy = field(default_factory=LookupPolicy)


def run_day(spark: SparkSession, jobs: DailyJobs, run_date) -> tuple:
    """One day's tickets, then the offers for their routes. An error ends the run: what it hits appends nothing,
    what was appended before stays. Started again, a run repeats neither answered calls nor appends.

    The offers table is read as it stands now: its loads are listed once, and later ones don't count."""
    run_date = as_date(run_date)
    offers = read_table(spark, jobs.offers_table)
    if offers is None:
        raise ValueError(f"the offers table {jobs.offers_table} does not exist; load it before the first run")
    services = offers.select("servico").distinct().count()
    run = TicketRun(jobs.state_dir, jobs.ticket_table, jobs.policy)
    yesterday, tomorrow = relative_day(run_date, -1), relative_day(run_date, 1)
    try:
        batch = ingest_tickets(spark, run, offers, yesterday, yesterday, jobs.ticket_api(yesterday))
        tickets, routes = batch.count(), batch.select("origem", "destino").distinct().count()
    except Exception:
        log.exception("run of %s: no tickets loaded", run_date)
        return run_date, TICKETS_FAILED, services, 0, 0, 0
    try:
        added = refresh_availability(spark, batch, run_date, jobs.offer_api(tomorrow), jobs.offers_table,
                                     f"{run.day_dir(run_date)}/availability", policy=jobs.policy).count()
    except Exception:
        log.exception("run of %s: no offers loaded", run_date)
        return run_date, OFFERS_FAILED, services, tickets, routes, 0
    return run_date, OK, services, tickets, routes, added


def run_days(spark: SparkSession, jobs: DailyJobs, start=None, end=None) -> DataFrame:
    """The daily jobs for each date from ``start`` to ``end``, in order, and how each run ended; none if reversed.
    With one date only that day runs, without any today's in the business's time zone."""
    first = as_date(start or end or today_in_business_tz())
    days = (as_date(end) - first).days + 1 if end else 1
    rows = [run_day(spark, jobs, relative_day(first, i)) for i in range(days)]
    return spark.createDataFrame(rows, RUN_SCHEMA)
