"""Fraud signals over the ticket/payment source: shared cards and tax ids, name mismatches, tax-id
checks, purchase velocity and rings of linked customers.

The source is dirty: about 1.5% of rows repeat, and one agency account holds about a tenth of all
rows. Every per-customer computation here is therefore either a map-side-combined aggregation or
is split by day, so a hot customer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.functions.chargeback import INTRASTATE, trip_type
from rodovia.functions.text import cpf_digits, cpf_is_valid, cpf_stripped, fold_name
from rodovia.operators.components import connected_components
from rodovia.plans.common import source
from rodovia.sources import storage
from rodovia.sources.tables import replace_table

DAY_US = 86_400_000_000
HOUR_US = DAY_US // 24
# Lead-time buckets: label and upper bound in hours (exclusive); the last bucket is open-ended.
LEAD_BUCKETS = [("0-6h", 6), ("6-24h", 24), ("1-7d", 24 * 7), ("7-30d", 24 * 30)]


def _card_ok() -> Column:
    return F.col("pay_bin").isNotNull() & F.col("pay_last_4").isNotNull()


def interstate_share_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats sold within one state versus between states, per sales channel (distinct rows)."""
    t = source(spark, source_dir, "tickets_all").distinct()
    is_intra = trip_type(F.col("ori_state"), F.col("des_state")) == INTRASTATE
    return t.groupBy("channel").agg(
        F.count(F.lit(1)).alias("seats"), F.count(F.when(is_intra, 1)).alias("estadual")
    ).withColumn("estadual_share", F.col("estadual") / F.col("seats"))


def booking_lead_time_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats per channel and booking lead-time bucket (departure minus payment, distinct rows)."""
    t = source(spark, source_dir, "tickets_all").distinct()
    lead = F.timestamp_diff("MICROSECOND", F.col("pay_created_at"), F.col("res_departure_at"))
    bucket = F.when(lead.isNull(), F.lit("unknown")).when(lead < 0, F.lit("negative"))
    for label, hours in LEAD_BUCKETS:
        bucket = bucket.when(lead < F.lit(hours * 3_600_000_000), F.lit(label))
    bucket = bucket.otherwise(F.lit("30d+"))
    return t.groupBy("channel", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("seats"))


def source_duplicate_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose rows repeat exactly in the ticket source.

    Two aggregations, each combined map-side: whole rows first (repeats collapse before the
    shuffle), then per order. No raw row is routed by a single key, so a hot key cannot pile up
    in one task."""
    t = source(spark, source_dir, "tickets_all")
    per_row = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("n"))
    per_order = per_row.groupBy("ord_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_order.where(F.col("rows") > F.col("distinct_rows"))


def holder_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders paid with a card whose holder name differs from the customer's, ignoring case,
    accents and spacing."""
    t = source(spark, source_dir, "tickets_all")
    holder, customer = F.col("pay_card_holder_name"), F.col("cus_name")
    mismatch = holder.isNotNull() & customer.isNotNull() & (fold_name(holder) != fold_name(customer))
    return t.where(mismatch).groupBy("ord_id", "cus_id").agg(F.count(F.lit(1)).alias("mismatched_rows"))


def validate_cpfs(tickets: DataFrame) -> DataFrame:
    pairs = tickets.select("cus_id", "cus_cpf").distinct()
    digits = cpf_digits(F.col("cus_cpf"))
    return pairs.select("cus_id", "cus_cpf", digits.alias("cpf_digits"), cpf_is_valid(digits).alias("valid"))


def cpf_validation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check each customer's tax id (shape, repeated digits, check digits) and send customers with
    an invalid id to a review table."""
    out_dir = out_dir or storage.new_run_dir(spark, "cpf_validation")
    checked = spark.read.parquet(replace_table(spark, validate_cpfs(source(spark, source_dir, "tickets_all")),
                                               f"{out_dir}/checked"))
    replace_table(spark, checked.where(~F.col("valid")), f"{out_dir}/cpf_review")
    return checked


def shared_tax_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax ids used by at least two customer accounts, placeholders included."""
    t = source(spark, source_dir, "tickets_all").select(cpf_stripped(F.col("cus_cpf")).alias("cpf_digits"), "cus_id", "ord_id")
    agg = t.where(F.col("cpf_digits").isNotNull()).groupBy("cpf_digits").agg(
        F.count_distinct("cus_id").alias("customers"), F.count_distinct("ord_id").alias("orders"))
    return agg.where(F.col("customers") >= 2)


def card_sharing_customers(spark: SparkSession, source_dir: str, min_customers: int = 3) -> DataFrame:
    """Cards (first six and last four digits) used by at least ``min_customers`` customers."""
    t = source(spark, source_dir, "tickets_all").where(_card_ok())
    agg = t.groupBy("pay_bin", "pay_last_4").agg(
        F.count_distinct("cus_id").alias("customers"), F.count_distinct("ord_id").alias("orders"))
    return agg.where(F.col("customers") >= min_customers)


def order_times(tickets: DataFrame) -> DataFrame:
    """Each order's payment time: the earliest of all its rows."""
    return tickets.groupBy("ord_id").agg(F.min("pay_created_at").alias("paid_at"))


def max_in_24h(events: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Per key: ``events`` (its row count) and ``max_orders_24h``, the most events within any span of
    24 hours (the end not included).

    A running sum adds each event at its time and takes it off 24 hours later. Every hour of a key is
    summed on its own, starting from the counts of the 24 hours before, so the cost grows with the
    number of events however many one key has."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time_col))
    e = events.select(*keys, micros.alias("us"))
    hour = F.floor(F.col("us") / HOUR_US).alias("hour")
    hourly = e.groupBy(*keys, hour).agg(F.count(F.lit(1)).alias("own"))
    before = F.sum("own").over(Window.partitionBy(*keys).orderBy("hour").rangeBetween(-24, -1))
    start = hourly.select(*[F.col(k).alias(f"start_{k}") for k in keys], F.col("hour").alias("start_hour"),
                          F.coalesce(before, F.lit(0)).alias("start"))
    steps = e.select(*keys, "us", F.lit(1).alias("step")).unionByName(
        e.select(*keys, (F.col("us") + DAY_US).alias("us"), F.lit(-1).alias("step")))
    running = F.sum("step").over(Window.partitionBy(*keys, "hour").orderBy("us", "step")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = steps.withColumn("hour", hour).withColumn("sum", running).where(F.col("step") == 1)
    same = [F.col(k).eqNullSafe(F.col(f"start_{k}")) for k in keys] + [F.col("hour").eqNullSafe(F.col("start_hour"))]
    return summed.join(start, same).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), F.max(F.col("start") + F.col("sum")).alias("max_orders_24h"))


def customer_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, and the most orders paid within any 24-hour span."""
    t = source(spark, source_dir, "tickets_all")
    orders = t.select("cus_id", "ord_id").distinct().join(order_times(t), "ord_id")
    return max_in_24h(orders, ["cus_id"], "paid_at").select("cus_id", F.col("events").alias("orders"), "max_orders_24h")


def card_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per card: orders, customers and the most orders paid within any 24-hour span."""
    t = source(spark, source_dir, "tickets_all").where(_card_ok())
    card = ["pay_bin", "pay_last_4"]
    orders = t.groupBy(*card, "ord_id").agg(F.min("pay_created_at").alias("paid_at"))
    customers = t.groupBy(*card).agg(F.count_distinct("cus_id").alias("customers"))
    return max_in_24h(orders, card, "paid_at").join(customers, card).select(
        *card, F.col("events").alias("orders"), "customers", "max_orders_24h")


def customer_links(tickets: DataFrame) -> DataFrame:
    """(customer, shared attribute) pairs: card, holder phone digits, normalised e-mail."""
    card = F.when(_card_ok(), F.concat(F.lit("card:"), F.col("pay_bin"), F.lit("/"), F.col("pay_last_4")))
    digits = F.regexp_replace(F.col("pay_holder_phone"), r"[^0-9]", "")
    phone = F.when(F.length(digits) > 0, F.concat(F.lit("phone:"), digits))
    mail = F.lower(F.trim(F.col("cus_email")))
    email = F.when(F.length(mail) > 0, F.concat(F.lit("email:"), mail))
    attrs = tickets.select("cus_id", F.explode(F.array(card, phone, email)).alias("attr"))
    return attrs.where(F.col("attr").isNotNull()).distinct()


def rings(links: DataFrame) -> DataFrame:
    """``cus_id, ring_id`` for customers linked over shared attributes, to any depth; ``ring_id`` is the
    smallest customer id of the ring."""
    root = storage.new_run_dir(links.sparkSession, "fraud-rings")
    links.write.parquet(f"{root}/links")
    links = links.sparkSession.read.parquet(f"{root}/links")
    # Written out first: a join of two plain tables lets Spark split an attribute that very many share.
    links.groupBy("attr").agg(F.min("cus_id").alias("first_id")).write.parquet(f"{root}/first")
    first = links.sparkSession.read.parquet(f"{root}/first")
    return connected_components(links.join(first, "attr").select("cus_id", "first_id")).toDF("cus_id", "ring_id")


def fraud_ring_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers linked through shared cards, holder phones or e-mails, grouped into rings of at
    least two; ``ring_id`` is the smallest customer id of the ring."""
    labels = rings(customer_links(source(spark, source_dir, "tickets_all")))
    sizes = labels.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"))
    return labels.join(sizes, "ring_id").where(F.col("ring_size") >= 2).select("cus_id", "ring_id", "ring_size")


# ---------------------------------------------------------------- reference SQL (DuckDB)

INTERSTATE_SHARE_BY_CHANNEL_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets_all)
SELECT channel, COUNT(*) AS seats, COUNT(*) FILTER (WHERE ori_state LIKE des_state) AS estadual,
       (COUNT(*) FILTER (WHERE ori_state LIKE des_state)) / COUNT(*) AS estadual_share
FROM t GROUP BY channel
"""

BOOKING_LEAD_TIME_BUCKETS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets_all),
l AS (SELECT channel, date_diff('microsecond', pay_created_at, res_departure_at) AS us FROM t)
SELECT channel, CASE WHEN us IS NULL THEN 'unknown' WHEN us < 0 THEN 'negative'
  WHEN us < 6 * 3600000000 THEN '0-6h' WHEN us < 24 * 3600000000 THEN '6-24h'
  WHEN us < 168 * 3600000000 THEN '1-7d' WHEN us < 720 * 3600000000 THEN '7-30d' ELSE '30d+' END AS bucket,
  COUNT(*) AS seats
FROM l GROUP BY ALL
"""

SOURCE_DUPLICATE_TICKETS_SQL = """
SELECT ord_id, rows, distinct_rows FROM (
  SELECT ord_id, SUM(n) AS rows, COUNT(*) AS distinct_rows
  FROM (SELECT *, COUNT(*) AS n FROM tickets_all GROUP BY ALL) GROUP BY ord_id)
WHERE rows > distinct_rows
"""

SHARED_TAX_IDS_SQL = """
WITH t AS (SELECT regexp_replace(cus_cpf, '[.\\- ]', '', 'g') AS cpf_digits, cus_id, ord_id FROM tickets_all)
SELECT cpf_digits, COUNT(DISTINCT cus_id) AS customers, COUNT(DISTINCT ord_id) AS orders
FROM t WHERE cpf_digits IS NOT NULL AND cpf_digits <> '' GROUP BY cpf_digits HAVING COUNT(DISTINCT cus_id) >= 2
"""

CARD_SHARING_CUSTOMERS_SQL = """
SELECT pay_bin, pay_last_4, COUNT(DISTINCT cus_id) AS customers, COUNT(DISTINCT ord_id) AS orders
FROM tickets_all WHERE pay_bin IS NOT NULL AND pay_last_4 IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT cus_id) >= 3
"""

_VELOCITY = """
o AS ({orders}),
v AS (SELECT {keys}, (SELECT COUNT(*) FROM o o2 WHERE {join} AND o2.t >= o.t
                      AND o2.t < o.t + INTERVAL 24 HOUR) AS n FROM o)
"""

CUSTOMER_VELOCITY_SQL = "WITH " + _VELOCITY.format(keys="cus_id", join="o2.cus_id = o.cus_id", orders="""
  SELECT DISTINCT cus_id, ord_id, t FROM tickets_all
  JOIN (SELECT ord_id, min(pay_created_at) AS t FROM tickets_all GROUP BY ord_id) USING (ord_id)""") + """
SELECT cus_id, (SELECT COUNT(*) FROM o o3 WHERE o3.cus_id = v.cus_id) AS orders, max(n) AS max_orders_24h
FROM v GROUP BY cus_id
"""

CARD_VELOCITY_SQL = "WITH " + _VELOCITY.format(
    keys="pay_bin, pay_last_4", orders="""
  SELECT pay_bin, pay_last_4, ord_id, min(pay_created_at) AS t FROM tickets_all
  WHERE pay_bin IS NOT NULL AND pay_last_4 IS NOT NULL GROUP BY ALL""",
    join="o2.pay_bin = o.pay_bin AND o2.pay_last_4 = o.pay_last_4") + """,
c AS (SELECT pay_bin, pay_last_4, COUNT(DISTINCT ord_id) AS orders, COUNT(DISTINCT cus_id) AS customers
      FROM tickets_all WHERE pay_bin IS NOT NULL AND pay_last_4 IS NOT NULL GROUP BY ALL)
SELECT c.pay_bin, c.pay_last_4, orders, customers, max(n) AS max_orders_24h
FROM c JOIN v ON c.pay_bin = v.pay_bin AND c.pay_last_4 = v.pay_last_4 GROUP BY ALL
"""
