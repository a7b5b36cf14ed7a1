"""Keeping the anti-fraud table current as tickets and dispute events arrive in batches.

What arrived is kept in two tables, a load per batch. A batch touches the orders of its events, and those of its
tickets that have events. Only ticket loads that may hold one of these orders are read, and only rows of these orders
are shuffled, so the work follows the batch and not the history. Nothing that arrived ever leaves the table, so a batch
only adds rows, as one load named after it: readers see all of them or none, and a batch that is applied again, or
was stopped at any point, adds each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.functions.dates import as_date
from rodovia.plans.chargebacks import CHARGEBACK_MART_SQL, HOOK_COLUMNS, MART_COLUMNS, mart_rows, ticket_dispute_join
from rodovia.plans.common import source
from rodovia.sources import storage
from rodovia.sources.load_filters import loads_that_may_hold, stored_keys
from rodovia.sources.tables import append_table, has_load, read_load, read_table


def apply_batch(spark: SparkSession, root: str, batch, tickets: DataFrame, disputes: DataFrame) -> None:
    """Add what the batch named by the date ``batch`` brings to the tables under ``root``.

    Each row of ``{root}/mart`` has ``added_in``, the date of the batch that first completed it. A row is new if no
    pair of a ticket and an event that were both there before gives it; so copies that arrive later add nothing.
    Batches are applied in order."""
    batch = as_date(batch)
    load_id = f"batch-{batch}"
    if has_load(spark, f"{root}/mart", load_id):
        return
    for name, rows in (("tickets", tickets), ("disputes", disputes)):
        append_table(spark, rows.withColumn("arrived_in", F.lit(batch)), f"{root}/{name}", load_id)
    is_new, was_there = F.col("arrived_in") == F.lit(batch), F.col("arrived_in") < F.lit(batch)
    events = read_table(spark, f"{root}/disputes")
    new_orders = read_load(spark, f"{root}/tickets", load_id).select(F.col("ord_id").alias("order_id")).distinct()
    touched = stored_keys(events.where(is_new).select("order_id").union(events.join(new_orders, "order_id", "left_semi").select("order_id"))
                          .where("order_id is not null"))
    loads = loads_that_may_hold(spark, f"{root}/tickets", touched.select(F.xxhash64("order_id").alias("key")), F.xxhash64("ord_id"))
    stored = spark.read.parquet(*loads) if loads else read_load(spark, f"{root}/tickets", load_id)
    of_orders = ticket_dispute_join(stored, touched).drop("order_id").withColumn("ticket_was_there", was_there)
    pairs = ticket_dispute_join(of_orders, events.select(*HOOK_COLUMNS, was_there.alias("event_was_there")).join(touched, "order_id", "left_semi"))
    known = F.col("event_was_there") & F.col("ticket_was_there")
    added = mart_rows(pairs, known.alias("known")).groupBy(*MART_COLUMNS).agg(F.max("known").alias("known")).where("not known")
    append_table(spark, added.select(*MART_COLUMNS, F.lit(batch).alias("added_in")), f"{root}/mart", load_id)


def read_mart(spark: SparkSession, root: str) -> DataFrame | None:
    """The anti-fraud table with ``added_in``, or None before the first batch."""
    mart = read_table(spark, f"{root}/mart")
    return None if mart is None else mart.select(*MART_COLUMNS, "added_in")


def chargeback_mart_upkeep(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The anti-fraud table after monthly batches: tickets arrive in the month they were paid, events in the month
    they were delivered."""
    root = root or storage.new_run_dir(spark, "chargeback_mart_upkeep")
    tickets, disputes = source(spark, source_dir, "tickets_all"), source(spark, source_dir, "dispute_hooks")
    months = tickets.select(F.trunc("pay_created_at", "month").alias("month")).union(
        disputes.select(F.trunc("delivered_at", "month"))).where("month is not null").distinct().orderBy("month").collect()

    def during(rows: DataFrame, moment: str, month) -> DataFrame:
        start = F.lit(month).cast("timestamp_ntz")
        return rows.where((F.col(moment) >= start) & (F.col(moment) < F.add_months(F.lit(month), 1).cast("timestamp_ntz")))

    for (month,) in months:
        apply_batch(spark, root, month, during(tickets, "pay_created_at", month), during(disputes, "delivered_at", month))
    return read_mart(spark, root)


# Reference SQL (DuckDB)
CHARGEBACK_MART_UPKEEP_SQL = CHARGEBACK_MART_SQL.replace("SELECT DISTINCT", "SELECT").replace("AS ultima_atualizacao", """AS ultima_atualizacao,
  CAST(min(greatest(date_trunc('month', pay_created_at), date_trunc('month', delivered_at))) AS DATE) AS added_in""") + "GROUP BY ALL"
