"""Loading batches into existing warehouse tables: plain append, idempotent insert of new tickets,
and upsert of offers. Each write is one commit (one load or one new version of the table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.plans.ingest import merge_new_tickets, merge_offers, stored_text
from rodovia.schemas import TICKET_FIELDS, TICKET_KEY
from rodovia.sources.load_filters import loads_that_may_hold
from rodovia.sources.tables import append_table, read_table, replace_table


def append_tickets(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Append a batch by column name (case ignored), creating the table if absent; repeats are kept.
    Returns the table as read back after the append, with the table's column names."""
    append_table(spark, batch, table_path)
    return read_table(spark, table_path)


def insert_new_tickets(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Insert only batch tickets whose ten-field key is not yet in the table, in one commit, and
    return the inserted rows. Running the same batch again inserts nothing; stored rows are
    never changed.

    Of the stored loads only those are read that may hold a key of the batch (``load_filters``). The lookup is a
    left anti join on null-safe key equality: Spark shuffles both sides by key (or broadcasts the target keys when
    AQE finds them small), so no key is collected."""
    wanted = batch.select(F.xxhash64(*TICKET_KEY).alias("key"))
    loads = loads_that_may_hold(spark, table_path, wanted, F.xxhash64(*[stored_text(k.lower()) for k in TICKET_KEY]))
    new = merge_new_tickets(batch, spark.read.parquet(*loads)) if loads else batch
    load = append_table(spark, new, table_path)
    return spark.read.parquet(load).select(*[F.col(f).alias(f) for f in TICKET_FIELDS])


def upsert_offers(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Replace the stored rows of every offer key present in the batch with the batch's rows,
    publishing the merged table as a new version; readers see the old or the new table, never a
    half-merged one."""
    target = read_table(spark, table_path)
    merged = batch if target is None else merge_offers(batch, target)
    return spark.read.parquet(replace_table(spark, merged, table_path))
