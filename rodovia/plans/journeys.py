"""Cheapest ways between places, direct or with one change of bus, from the seats on offer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.operators.history import micros
from rodovia.plans.common import source
from rodovia.plans.offers import CURRENT_OFFERS_SQL, decode_offers, latest_offers
from rodovia.sources import storage

MIN_WAIT, MAX_WAIT = dt.timedelta(minutes=30), dt.timedelta(hours=6)


def minute(text: Column) -> Column:
    """A time written as ``YYYY-MM-DD HH:MM``; null for any other text and for times that don't exist."""
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d\z"), F.concat(text, F.lit(":00")).try_cast("timestamp_ntz"))


def legs(offers: DataFrame) -> DataFrame:
    """Offers with free seats, a price, both places and real times; those alike but for their price are one
    row with their number ``n`` and lowest price."""
    times = offers.where((F.col("poltronasLivres") > 0) & F.col("preco").isNotNull()).select(
        F.col("grupoOrigemId").cast("bigint").alias("origem"), F.col("grupoDestinoId").cast("bigint").alias("destino"),
        minute(F.col("saida")).alias("leaves"), minute(F.col("chegada")).alias("arrives"), "preco")
    return (times.where("origem IS NOT NULL AND destino IS NOT NULL AND arrives > leaves")
            .groupBy("origem", "destino", "leaves", "arrives").agg(F.min("preco").alias("preco"), F.count("*").alias("n")))


def journeys(legs: DataFrame, min_wait: dt.timedelta = MIN_WAIT, max_wait: dt.timedelta = MAX_WAIT) -> DataFrame:
    """The best of all journeys of one or two legs per first place, last place and day of departure.

    Legs meet by place and by slots of time as long as the longest wait, so a busy place is spread over many
    keys. Of equally cheap journeys a direct one wins, then the change at the smallest place id."""
    low, high = (int(w / dt.timedelta(microseconds=1)) for w in (min_wait, max_wait))
    slot = max(high, 1)
    day = F.to_date("leaves").alias("day")
    first = (legs.groupBy("origem", "destino", day, "arrives").agg(F.min("preco").alias("preco"), F.sum("n").alias("n"))
             .withColumn("at", micros(F.col("arrives"))).drop("arrives")
             .withColumn("slot", F.explode(F.sequence(F.floor((F.col("at") + low) / slot), F.floor((F.col("at") + high) / slot)))))
    second = (legs.groupBy(F.col("origem").alias("via"), F.col("destino").alias("last"), "leaves")
              .agg(F.min("preco").alias("then"), F.sum("n").alias("m"), F.min("arrives").alias("arrives"))
              .withColumn("leaves", micros(F.col("leaves"))).withColumn("second_slot", F.floor(F.col("leaves") / slot)))
    meets = (F.col("destino") == F.col("via")) & (F.col("slot") == F.col("second_slot"))
    changed = first.join(second, meets).where(
        (F.col("leaves") - F.col("at")).between(low, high) & (F.col("origem") != F.col("last"))).select(
        "origem", F.col("last").alias("destino"), "day", (F.col("preco") + F.col("then")).alias("preco"), "via", "arrives",
        (F.col("n") * F.col("m")).alias("changes"))
    direct = legs.where("origem != destino").select(
        "origem", "destino", day, "preco", F.lit(None).cast("bigint").alias("via"), "arrives", F.lit(0).cast("bigint").alias("changes"))
    best = F.min(F.struct("preco", "via"))
    return direct.unionByName(changed).groupBy("origem", "destino", "day").agg(
        best.alias("best"), F.min(F.when(F.col("via").isNull(), F.col("preco"))).alias("direct_preco"),
        F.sum("changes").alias("connections"), F.min("arrives").alias("first_arrival")).select(
        "origem", "destino", "day", "best.preco", "best.via", "direct_preco", "connections", "first_arrival")


def cheapest_journeys(spark: SparkSession, source_dir: str, min_wait: dt.timedelta = MIN_WAIT,
                      max_wait: dt.timedelta = MAX_WAIT) -> DataFrame:
    """Cheapest way between any two places on each day, from the latest state of every offer."""
    offers = latest_offers(decode_offers(source(spark, source_dir, "offer_responses")))
    return journeys(storage.stage(spark, legs(offers), "journey_legs"), min_wait, max_wait)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHEAPEST_JOURNEYS_SQL = f"""
WITH o AS (SELECT "grupoOrigemId" AS a, "grupoDestinoId" AS b, try_strptime(saida, '%Y-%m-%d %H:%M') AS s,
                  try_strptime(chegada, '%Y-%m-%d %H:%M') AS c, preco AS p
           FROM ({CURRENT_OFFERS_SQL}) WHERE "poltronasLivres" > 0 AND preco IS NOT NULL),
l AS (SELECT * FROM o WHERE a IS NOT NULL AND b IS NOT NULL AND c > s),
j AS (SELECT a, b, CAST(s AS DATE) AS day, p, NULL AS via, c FROM l WHERE a <> b
      UNION ALL
      SELECT x.a, y.b, CAST(x.s AS DATE), x.p + y.p, x.b, y.c FROM l x JOIN l y ON x.b = y.a AND x.a <> y.b
        AND y.s >= x.c + INTERVAL 30 MINUTE AND y.s <= x.c + INTERVAL 6 HOUR)
SELECT a, b, day, min(p), nullif(arg_min(coalesce(via, -1), (p, coalesce(via, -1))), -1) AS via, min(p) FILTER (via IS NULL), count(via), min(c)
FROM j GROUP BY a, b, day
"""
