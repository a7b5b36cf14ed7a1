"""Alerts on disputed orders that still have a trip ahead, from the webhook stream.

The state keeps, per dispute, the time of its first event and of the first and last micro-batch that held one.
A dispute is judged in its first micro-batch only, against the tickets stored by then; later events, redeliveries
and copies change nothing. Each micro-batch appends its alerts as one load named after the batch id, so a restart
neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rodovia.schemas import DISPUTE_HOOK_SCHEMA
from rodovia.sources.tables import append_table
from rodovia.streaming.tickets import state_on_disk


def new_disputes(events: DataFrame) -> DataFrame:
    """Streaming, for update mode: ``order_id, alerted_at`` of each dispute when its first event arrives."""
    seen = events.where("order_id is not null").withColumn("batch_time", F.current_timestamp()).groupBy("order_id")
    return (seen.agg(F.min("delivered_at").alias("alerted_at"), F.min("batch_time").alias("first"), F.max("batch_time").alias("last"))
            .where("first = last").select("order_id", "alerted_at"))


def open_seats(disputes: DataFrame, tickets: DataFrame) -> DataFrame:
    """For each dispute whose order has seats that leave after ``alerted_at``: the next departure and the number of
    these seats, exact copies of a ticket row counted once."""
    ahead = tickets.join(disputes, (F.col("ord_id") == F.col("order_id")) & (F.col("res_departure_at") > F.col("alerted_at")))
    return ahead.distinct().groupBy("order_id", "alerted_at").agg(
        F.min("res_departure_at").alias("next_departure_at"), F.count("*").alias("seats"))


def start_alert_stream(spark: SparkSession, events_dir: str, tickets: Callable[[], DataFrame], alerts_path: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet event files that land in ``events_dir`` in order of delivery.

    ``tickets`` gives the stored tickets and is asked again for every micro-batch. Only the range of order ids in
    the batch is read: new disputes are about recent orders, so a table written in order skips the older files."""
    events = spark.readStream.schema(DISPUTE_HOOK_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(events_dir)

    def alert(batch: DataFrame, batch_id: int) -> None:
        disputes = batch.persist()
        try:
            low, high = disputes.agg(F.min("order_id"), F.max("order_id")).first()
            stored = tickets().where(F.col("ord_id").between(low, high) if low is not None else F.lit(False))
            append_table(spark, open_seats(disputes, stored), alerts_path, load_id=f"batch-{batch_id}")
        finally:
            disputes.unpersist()

    writer = new_disputes(events).writeStream.outputMode("update").foreachBatch(alert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


# Reference SQL (DuckDB)
PRE_DEPARTURE_ALERTS_SQL = """
WITH first_events AS (SELECT order_id, min(delivered_at) AS alerted_at FROM dispute_hooks WHERE order_id IS NOT NULL GROUP BY order_id),
seats AS (SELECT DISTINCT * FROM tickets_all)
SELECT order_id, alerted_at, min(res_departure_at) AS next_departure_at, count(*) AS seats
FROM first_events JOIN seats ON ord_id = order_id WHERE res_departure_at > alerted_at GROUP BY order_id, alerted_at
"""
