"""Tickets stored by order id, so that joins with disputes leave them where they are.

The ticket table is by far the larger side of every dispute join. Stored in buckets of order ids, each sorted, a
join shuffles the disputes only, and tickets are read in the order that it needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rodovia.plans.chargebacks import build_chargeback_mart
from rodovia.plans.common import source
from rodovia.sources import storage
from rodovia.sources.tables import check_identifier, replace_table


def store_by_order(tickets: DataFrame, table: str, path: str, buckets: int) -> None:
    """Append ``tickets`` to the catalog table ``table``, whose files lie under ``path``, in ``buckets`` buckets.

    Spark leaves the tickets in place if there are at least as many buckets as ``spark.sql.shuffle.partitions``.
    Every append adds a file per bucket; later ones name the same path and number."""
    (tickets.repartition(buckets, "ord_id").write.mode("append").format("parquet").option("path", path)
     .bucketBy(buckets, "ord_id").sortBy("ord_id").saveAsTable(check_identifier(table)))


def chargeback_mart_by_order(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """The anti-fraud table rebuilt from tickets stored by order id: the same rows as ``chargeback_mart``."""
    root = storage.new_run_dir(spark, "chargeback_mart_by_order")
    table = f"tickets_by_order_{uuid.uuid4().hex[:12]}"
    store_by_order(source(spark, source_dir, "tickets_all"), table, f"{root}/tickets", int(spark.conf.get("spark.sql.shuffle.partitions")))
    try:
        mart = build_chargeback_mart(spark.table(table), source(spark, source_dir, "dispute_hooks"))
        return spark.read.parquet(replace_table(spark, mart, table_path or f"{root}/base_main"))
    finally:
        spark.sql(f"DROP TABLE {table}")  # the entry in the catalog that this run made; the files stay
