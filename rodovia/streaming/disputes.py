"""Keeping a dispute-state table current from the webhook stream.

A streaming aggregation per ``order_id`` keeps, in Spark's state store, the latest event (by
``updated_at``, ``delivered_at``, ``hook_id``) and the set of hook ids seen, so a late event older
than the stored state changes nothing but the count, a redelivery is counted once, and no event is
dropped for lateness. Each micro-batch emits only the disputes it changed (update mode), each as
its complete current state, and appends them to a changelog table as one load named after the
batch id: the write per batch is proportional to the changes, not to the table, and a replayed
batch finds its load committed and skips it. The current state is the newest changelog row of each
dispute (``current_state``); ``compact_state`` rewrites the changelog to one row per dispute.
The checkpoint holds the state and the progress, so a restart neither loses nor double-counts
events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rodovia.functions.clean import parse_amount
from rodovia.plans.disputes import EVENT_ORDER, TIE_BREAK
from rodovia.schemas import DISPUTE_HOOK_SCHEMA
from rodovia.operators.dedup import keep_last
from rodovia.sources.tables import append_table, read_table, replace_table

STATE_FIELDS = ["hook_id", "status", "kind", "reason", "amount_disputed", "received_date",
                "reply_by_date", "updated_at"]


def dispute_state_updates(events: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation: latest event and distinct hook ids per dispute."""
    order = F.struct(*EVENT_ORDER, *TIE_BREAK)
    return (events.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max_by(F.struct(*STATE_FIELDS), order).alias("e"),
        F.collect_set("hook_id").alias("hooks"))
        .select("order_id", *[F.col("e").getField(c).alias(c) for c in STATE_FIELDS],
                F.size("hooks").cast("bigint").alias("events")))


def as_state_rows(updates: DataFrame) -> DataFrame:
    return updates.select("order_id", "hook_id", "status", "kind", "reason",
                          parse_amount(F.col("amount_disputed")).alias("amount"),
                          "received_date", "reply_by_date", "updated_at", "events")


def current_state(changelog: DataFrame) -> DataFrame:
    """One row per dispute: its newest changelog row (by micro-batch id)."""
    return keep_last(changelog, ["order_id"], ["batch_id"]).drop("batch_id")


def read_state(spark: SparkSession, changelog_path: str) -> DataFrame | None:
    changelog = read_table(spark, changelog_path)
    return None if changelog is None else current_state(changelog)


def compact_state(spark: SparkSession, changelog_path: str) -> None:
    """Rewrite the changelog as one row per dispute (a new version; readers see old or new)."""
    changelog = read_table(spark, changelog_path)
    if changelog is not None:
        replace_table(spark, keep_last(changelog, ["order_id"], ["batch_id"]), changelog_path)


def start_dispute_stream(spark: SparkSession, events_dir: str, changelog_path: str, checkpoint: str,
                         max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet event files landing in ``events_dir`` (oldest first)."""
    events = (spark.readStream.schema(DISPUTE_HOOK_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(events_dir))

    def append_changes(changed: DataFrame, batch_id: int) -> None:
        rows = as_state_rows(changed).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        append_table(spark, rows, changelog_path, load_id=f"batch-{batch_id}")

    writer = (dispute_state_updates(events).writeStream.outputMode("update")
              .foreachBatch(append_changes).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
