"""Evidence for answering disputes before their deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.plans.common import source
from rodovia.plans.disputes import latest_events
from rodovia.plans.order_history import CARD, paid_orders
from rodovia.sources import storage

UNDECIDED = ["open", "under_review"]
TRIP = ["seat_name", "ori_name", "des_name", "res_departure_at"]


def reply_evidence(tickets: DataFrame, hooks: DataFrame) -> DataFrame:
    """One row per undecided dispute of a known order: the trips it bought, and the same customer's earlier
    orders on the same card that were never disputed (an empty list if the order has no whole card)."""
    spark = tickets.sparkSession
    orders = storage.stage(spark, paid_orders(tickets), "paid_orders")
    undecided = latest_events(hooks).where(F.col("status").isin(*UNDECIDED)).select("order_id", "reason", "reply_by_date")
    cases = storage.stage(spark, undecided.join(orders, "order_id"), "undecided_disputes")
    trips = (tickets.join(cases.select("order_id"), F.col("ord_id") == F.col("order_id")).groupBy("order_id")
             .agg(F.sort_array(F.collect_set(F.struct(*TRIP))).alias("seats")))
    undisputed = (orders.where(F.col("pay_bin").isNotNull()).join(hooks.select("order_id"), "order_id", "left_anti")
                  .select(F.col("order_id").alias("earlier_id"), F.col("us").alias("earlier_us"), "cus_id", *CARD))
    earlier = (cases.join(undisputed, ["cus_id", *CARD]).where(F.col("earlier_us") < F.col("us")).groupBy("order_id")
               .agg(F.sort_array(F.collect_list("earlier_id")).alias("earlier_orders")))
    return cases.join(trips, "order_id").join(earlier, "order_id", "left").select(
        "order_id", "reason", "reply_by_date", "seats",
        F.coalesce("earlier_orders", F.array().cast("array<bigint>")).alias("earlier_orders"))


def dispute_reply_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to send to the payment provider for each dispute still open or under review."""
    return reply_evidence(source(spark, source_dir, "tickets_all"), source(spark, source_dir, "dispute_hooks"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DISPUTE_REPLY_EVIDENCE_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, delivered_at DESC, hook_id DESC,
      amount_disputed DESC NULLS LAST, dispute_created_at DESC NULLS LAST, kind DESC NULLS LAST, status DESC NULLS LAST,
      reason DESC NULLS LAST, received_date DESC NULLS LAST, reply_by_date DESC NULLS LAST) AS rn
    FROM dispute_hooks WHERE order_id IS NOT NULL) WHERE rn = 1),
card AS (SELECT ord_id, min((pay_bin, pay_last_4)) AS card FROM tickets_all
         WHERE pay_bin IS NOT NULL AND pay_last_4 IS NOT NULL GROUP BY ord_id),
o AS (SELECT t.ord_id AS id, min(pay_created_at) AS paid, min(cus_id) AS cus, any_value(c.card) AS card
      FROM tickets_all t LEFT JOIN card c ON c.ord_id = t.ord_id GROUP BY t.ord_id)
SELECT l.order_id, l.reason, l.reply_by_date,
  (SELECT list(s) FROM (SELECT DISTINCT seat_name, ori_name, des_name, res_departure_at FROM tickets_all t
                        WHERE t.ord_id = l.order_id ORDER BY ALL NULLS FIRST) s),
  coalesce((SELECT list(e.id ORDER BY e.id) FROM o e WHERE e.cus = o.cus AND e.card = o.card AND e.paid < o.paid
            AND NOT EXISTS (SELECT 1 FROM dispute_hooks h WHERE h.order_id = e.id)), [])
FROM latest l JOIN o ON o.id = l.order_id WHERE l.status IN ('open', 'under_review')
"""
