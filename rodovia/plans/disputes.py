"""Payment-dispute webhook events: current state per dispute, deadlines, lateness and validation.

Each non-null ``order_id`` is one dispute. Events arrive out of order and may be redelivered, so
the current state is the event with the greatest ``updated_at``, then ``delivered_at``, then
``hook_id``; delivery order never matters. Copies that tie on all three but differ elsewhere (a
redelivery missing its receipt date, say) are ordered by their remaining fields, non-null values
first, so the choice is the same on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.functions.clean import DECIMAL_TEXT, parse_amount
from rodovia.plans.common import scalar, source
from rodovia.sources import storage
from rodovia.sources.tables import replace_table

EVENT_ORDER = ["updated_at", "delivered_at", "hook_id"]
# Tie-breakers after the event order; struct ordering puts nulls lowest, so non-null values win.
TIE_BREAK = ["amount_disputed", "dispute_created_at", "kind", "status", "reason", "received_date", "reply_by_date"]
STATE_COLUMNS = ["hook_id", "status", "kind", "reason", "amount_disputed", "dispute_created_at",
                 "received_date", "reply_by_date", "updated_at", "delivered_at"]


def latest_events(hooks: DataFrame) -> DataFrame:
    """One row per dispute: ``order_id``, the latest event's fields and ``events`` (distinct hook ids).

    A single aggregation with one shuffle by ``order_id``: ``max_by`` over the event order is
    combined map-side, and the hook ids of a dispute (a handful of events, redeliveries repeating
    the same id) are kept as a set, so no second shuffle by (order_id, hook_id) is needed."""
    order = F.struct(*[F.col(c) for c in EVENT_ORDER + TIE_BREAK])
    latest = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS]), order)
    return (
        hooks.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest.alias("e"), F.size(F.collect_set("hook_id")).cast("bigint").alias("events"))
        .select("order_id", *[F.col("e").getField(c).alias(c) for c in STATE_COLUMNS], "events")
    )


def dispute_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each dispute, whatever order its events were delivered in."""
    s = latest_events(source(spark, source_dir, "dispute_hooks"))
    return s.select("order_id", "hook_id", "status", "kind", "reason",
                    parse_amount(F.col("amount_disputed")).alias("amount"),
                    "received_date", "reply_by_date", "updated_at", "events")


def disputes_past_deadline(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Disputes still open or under review whose reply deadline is before ``as_of``.

    ``as_of`` defaults to the last delivery time in the events, the moment the data describes."""
    hooks = source(spark, source_dir, "dispute_hooks")
    if as_of is None:
        as_of = scalar(hooks.agg(F.max("delivered_at")))
    at = F.lit(as_of).cast("timestamp_ntz")
    s = latest_events(hooks)
    overdue = F.floor(F.timestamp_diff("MICROSECOND", F.col("reply_by_date"), at) / F.lit(86_400_000_000))
    return s.where(F.col("status").isin("open", "under_review") & F.col("reply_by_date").isNotNull()
                   & (F.col("reply_by_date") < at)).select(
        "order_id", "status", "reply_by_date", overdue.cast("int").alias("overdue_days"))


def dispute_open_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per dispute and calendar day from its receipt to its reply deadline, both included."""
    s = latest_events(source(spark, source_dir, "dispute_hooks"))
    start, end = F.to_date("received_date"), F.to_date("reply_by_date")
    days = F.when(start <= end, F.sequence(start, end))
    return s.select("order_id", F.explode(days).alias("day"))


def dispute_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hook ids delivered more than once, with delivery counts and the first and last delivery."""
    h = source(spark, source_dir, "dispute_hooks")
    return (h.groupBy("hook_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("delivered_at").alias("distinct_deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    ).where(F.col("deliveries") > 1))


def _micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), c)


def late_dispute_hooks(spark: SparkSession, source_dir: str, max_delay_us: int = 86_400_000_000) -> DataFrame:
    """Events delivered more than ``max_delay_us`` after their update, or after a newer event of the
    same dispute was already delivered (out of order).

    Out of order is a range window per dispute: the earliest delivery among events with a strictly
    greater ``updated_at``; no pairs of events are formed. Events without an order id cannot be
    out of order and stay out of the window, so they never pile up in one partition."""
    h = source(spark, source_dir, "dispute_hooks")
    w = (Window.partitionBy("order_id").orderBy(_micros(F.col("updated_at")))
         .rangeBetween(1, Window.unboundedFollowing))
    newer_first_delivery = F.min("delivered_at").over(w)
    delay = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("delivered_at"))
    cols = ["hook_id", "order_id", "updated_at", "delivered_at", delay.alias("delay_us")]
    keyed = h.where(F.col("order_id").isNotNull()).select(
        *cols, F.coalesce(newer_first_delivery < F.col("delivered_at"), F.lit(False)).alias("out_of_order"))
    unkeyed = h.where(F.col("order_id").isNull()).select(*cols, F.lit(False).alias("out_of_order"))
    flagged = keyed.unionByName(unkeyed)
    return flagged.where((F.col("delay_us") > F.lit(max_delay_us)) | F.col("out_of_order"))


def chargeback_amount_by_reason_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disputes, disputed amount and losses per reason and month of the dispute's creation."""
    s = latest_events(source(spark, source_dir, "dispute_hooks"))
    return s.groupBy("reason", F.trunc(F.to_date("dispute_created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("disputes"),
        F.coalesce(F.sum(parse_amount(F.col("amount_disputed"))), F.lit(0.0)).alias("amount_total"),
        F.count(F.when(F.col("status") == "lost", 1)).alias("lost"),
    )


def dispute_outcome_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won and lost settled disputes and the loss rate per reason."""
    s = latest_events(source(spark, source_dir, "dispute_hooks")).where(F.col("status").isin("won", "lost"))
    agg = s.groupBy("reason").agg(
        F.count(F.when(F.col("status") == "won", 1)).alias("won"),
        F.count(F.when(F.col("status") == "lost", 1)).alias("lost"))
    return agg.withColumn("loss_rate", F.col("lost") / (F.col("won") + F.col("lost")))


def validate_hooks(hooks: DataFrame) -> DataFrame:
    """Every event with ``valid`` and the first failing rule: 'no_order', 'bad_amount' or
    'duplicate' (an exact copy of another row; one copy of each stays valid)."""
    copies = Window.partitionBy(*[F.col(c) for c in hooks.columns]).orderBy(F.lit(1))
    amount_ok = F.coalesce(F.trim(F.col("amount_disputed")).rlike(DECIMAL_TEXT), F.lit(False))
    reason = (F.when(F.col("order_id").isNull(), F.lit("no_order"))
              .when(~amount_ok, F.lit("bad_amount"))
              .when(F.row_number().over(copies) > 1, F.lit("duplicate")))
    return hooks.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def dispute_hooks_validation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate events, writing usable rows to a clean table and the rest, with their reason, to a
    quarantine table. Returns one row per event: hook_id, delivered_at, valid, reason."""
    out_dir = out_dir or storage.new_run_dir(spark, "dispute_hooks_validation")
    checked_path = replace_table(spark, validate_hooks(source(spark, source_dir, "dispute_hooks")),
                                 f"{out_dir}/checked")
    checked = spark.read.parquet(checked_path)
    replace_table(spark, checked.where("valid").drop("valid", "reason"), f"{out_dir}/dispute_hooks_clean")
    replace_table(spark, checked.where("NOT valid").drop("valid"), f"{out_dir}/dispute_hooks_quarantine")
    return checked.select("hook_id", "delivered_at", "valid", "reason")


def status_periods(hooks: DataFrame) -> DataFrame:
    """Per dispute, its unbroken periods of one status in order of ``updated_at``, the last one open.

    Events updated at the same moment count as their greatest one, as for the latest state. An event
    delivered late takes its place by ``updated_at``."""
    winner = F.max_by("status", F.struct(*[F.col(c) for c in EVENT_ORDER[1:] + TIE_BREAK]))
    moments = hooks.where(F.col("order_id").isNotNull()).groupBy("order_id", "updated_at").agg(winner.alias("status"))
    w = Window.partitionBy("order_id").orderBy("updated_at")
    starts = moments.withColumn("before", F.lag("status").over(w)).where(~F.col("status").eqNullSafe(F.col("before")))
    return starts.select("order_id", "status", F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(w).alias("valid_to"))


def dispute_status_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of each dispute's status, to see how long it was open or under review."""
    return status_periods(source(spark, source_dir, "dispute_hooks"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_EVENTS_SQL = """
(SELECT * FROM (
   SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, delivered_at DESC, hook_id DESC,
    amount_disputed DESC NULLS LAST, dispute_created_at DESC NULLS LAST, kind DESC NULLS LAST,
    status DESC NULLS LAST, reason DESC NULLS LAST, received_date DESC NULLS LAST, reply_by_date DESC NULLS LAST) AS rn,
          COUNT(DISTINCT hook_id) OVER (PARTITION BY order_id) AS events
   FROM dispute_hooks WHERE order_id IS NOT NULL) WHERE rn = 1)
"""

_AMOUNT_SQL = ("CASE WHEN regexp_full_match(trim(amount_disputed), '-?[0-9]+(\\.[0-9]+)?') "
               "THEN CAST(trim(amount_disputed) AS DOUBLE) END")

DISPUTE_LATEST_STATE_SQL = f"""
SELECT order_id, hook_id, status, kind, reason, {_AMOUNT_SQL} AS amount,
       received_date, reply_by_date, updated_at, events
FROM {LATEST_EVENTS_SQL} s
"""

DISPUTES_PAST_DEADLINE_SQL = f"""
WITH a AS (SELECT max(delivered_at) AS as_of FROM dispute_hooks)
SELECT order_id, status, reply_by_date,
       CAST(floor(date_diff('microsecond', reply_by_date, as_of) / 86400000000) AS INTEGER) AS overdue_days
FROM {LATEST_EVENTS_SQL} s, a
WHERE status IN ('open', 'under_review') AND reply_by_date IS NOT NULL AND reply_by_date < as_of
"""

DISPUTE_OPEN_DAYS_SQL = f"""
SELECT order_id, CAST(d AS DATE) AS day
FROM {LATEST_EVENTS_SQL} s,
     LATERAL unnest(generate_series(CAST(received_date AS DATE), CAST(reply_by_date AS DATE), INTERVAL 1 DAY)) AS t(d)
WHERE received_date IS NOT NULL AND reply_by_date IS NOT NULL
  AND CAST(received_date AS DATE) <= CAST(reply_by_date AS DATE)
"""

DISPUTE_REDELIVERIES_SQL = """
SELECT hook_id, COUNT(*) AS deliveries, COUNT(DISTINCT delivered_at) AS distinct_deliveries,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM dispute_hooks GROUP BY hook_id HAVING COUNT(*) > 1
"""

LATE_DISPUTE_HOOKS_SQL = """
SELECT h.hook_id, h.order_id, h.updated_at, h.delivered_at,
       date_diff('microsecond', h.updated_at, h.delivered_at) AS delay_us,
       (h.order_id IS NOT NULL AND EXISTS (
          SELECT 1 FROM dispute_hooks o WHERE o.order_id = h.order_id
            AND o.updated_at > h.updated_at AND o.delivered_at < h.delivered_at)) AS out_of_order
FROM dispute_hooks h
WHERE date_diff('microsecond', h.updated_at, h.delivered_at) > 86400000000
   OR (h.order_id IS NOT NULL AND EXISTS (
          SELECT 1 FROM dispute_hooks o WHERE o.order_id = h.order_id
            AND o.updated_at > h.updated_at AND o.delivered_at < h.delivered_at))
"""

CHARGEBACK_AMOUNT_BY_REASON_MONTH_SQL = f"""
SELECT reason, CAST(date_trunc('month', dispute_created_at) AS DATE) AS month, COUNT(*) AS disputes,
       COALESCE(SUM({_AMOUNT_SQL}), 0) AS amount_total,
       COUNT(*) FILTER (WHERE status = 'lost') AS lost
FROM {LATEST_EVENTS_SQL} s GROUP BY ALL
"""

DISPUTE_OUTCOME_BY_REASON_SQL = f"""
SELECT reason, COUNT(*) FILTER (WHERE status = 'won') AS won, COUNT(*) FILTER (WHERE status = 'lost') AS lost,
       COUNT(*) FILTER (WHERE status = 'lost') / COUNT(*) AS loss_rate
FROM {LATEST_EVENTS_SQL} s WHERE status IN ('won', 'lost') GROUP BY reason
"""

DISPUTE_HOOKS_VALIDATION_SQL = """
SELECT hook_id, delivered_at, reason IS NULL AS valid, reason FROM (
  SELECT hook_id, delivered_at,
         CASE WHEN order_id IS NULL THEN 'no_order'
              WHEN amount_disputed IS NULL
                   OR NOT regexp_full_match(trim(amount_disputed), '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_amount'
              WHEN row_number() OVER (PARTITION BY hook_id, order_id, amount_disputed, dispute_created_at, kind,
                   status, reason, received_date, reply_by_date, updated_at, delivered_at) > 1 THEN 'duplicate'
         END AS reason
  FROM dispute_hooks)
"""

DISPUTE_STATUS_PERIODS_SQL = """
WITH moments AS (
  SELECT order_id, updated_at, status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY delivered_at DESC, hook_id DESC,
      amount_disputed DESC NULLS LAST, dispute_created_at DESC NULLS LAST, kind DESC NULLS LAST,
      status DESC NULLS LAST, reason DESC NULLS LAST, received_date DESC NULLS LAST, reply_by_date DESC NULLS LAST) AS rn
    FROM dispute_hooks WHERE order_id IS NOT NULL) WHERE rn = 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at)
          - row_number() OVER (PARTITION BY order_id, status ORDER BY updated_at) AS island FROM moments),
periods AS (SELECT order_id, status, min(updated_at) AS valid_from FROM numbered GROUP BY order_id, status, island)
SELECT order_id, status, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
FROM periods
"""
