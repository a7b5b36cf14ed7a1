"""Seat-offer answers of the availability lookup: strict decoding, first/last observation per offer,
price changes, occupancy and empty lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.operators.decode import decode_offer_answers
from rodovia.operators.dedup import keep_first, keep_last
from rodovia.operators.shape import preview
from rodovia.plans.common import source
from rodovia.schemas import OFFER_FIELDS, OFFER_KEY, OFFER_KEY_COLUMNS, OFFER_SCHEMA

LOOKUP_COLS = ["operator", "req_origem", "req_destino", "req_dia"]
# Order in which decoded offers of all staged answers count as "first".
OFFER_ORDER = ["req_origem", "req_destino", "req_dia", "fetched_at", "fetch_id", "pos"]
# Order of observations of one offer over time.
OBSERVATION_ORDER = ["fetched_at", "fetch_id", "pos"]


def decode_offers(responses: DataFrame) -> DataFrame:
    """Typed offers of every answer with their request, fetch time and position; fails the job when
    an element lacks one of the 21 fields."""
    keep = ["fetch_id", "req_origem", "req_destino", "req_dia", "fetched_at"]
    return decode_offer_answers(responses, keep)


def dedup_offers(offers: DataFrame, order=OFFER_ORDER) -> DataFrame:
    """First offer of each twelve-field key (exact values, nulls equal)."""
    return keep_first(offers, OFFER_KEY, order)


def latest_offers(offers: DataFrame) -> DataFrame:
    """Last observation of each offer."""
    return keep_last(offers, OFFER_KEY, OBSERVATION_ORDER)


def offer_decode_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed offer rows with exactly the 21 offer fields, tagged with request and position."""
    o = decode_offers(source(spark, source_dir, "offer_responses"))
    return o.select("fetch_id", "req_origem", "req_destino", "req_dia", "pos", *OFFER_FIELDS)


def offer_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """First decoded offer of each offer key over all staged answers."""
    o = decode_offers(source(spark, source_dir, "offer_responses"))
    return dedup_offers(o).select("fetch_id", "pos", *OFFER_FIELDS)


def offer_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` decoded offers before deduplication, the daily job's visual check."""
    o = decode_offers(source(spark, source_dir, "offer_responses"))
    return preview(o, OFFER_ORDER, n).select("fetch_id", "pos", *OFFER_FIELDS)


def current_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest known free seats and price of every offer."""
    o = latest_offers(decode_offers(source(spark, source_dir, "offer_responses")))
    return o.select(*OFFER_KEY_COLUMNS, "poltronasLivres", "preco", "precoOriginal", "fetched_at")


def offer_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation whose price differs from the offer's previous observation."""
    o = decode_offers(source(spark, source_dir, "offer_responses"))
    w = Window.partitionBy(*OFFER_KEY).orderBy(*OBSERVATION_ORDER)
    prev = F.lag("preco").over(w)
    seq = F.row_number().over(w)
    x = o.select(*OFFER_KEY_COLUMNS, "fetch_id", "pos", prev.alias("previous_preco"), "preco", seq.alias("seq"))
    changed = (F.col("seq") > 1) & ~F.col("previous_preco").eqNullSafe(F.col("preco"))
    return x.where(changed).drop("seq")


def seat_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers, seats and occupancy per service and run day, from each offer's latest state."""
    o = latest_offers(decode_offers(source(spark, source_dir, "offer_responses")))
    agg = o.groupBy("servico", "dataCorrida").agg(
        F.count(F.lit(1)).alias("offers"),
        F.sum("poltronasTotal").cast("bigint").alias("seats_total"),
        F.sum("poltronasLivres").cast("bigint").alias("seats_free"))
    occ = F.when(F.col("seats_total") != 0, 1 - F.col("seats_free") / F.col("seats_total"))
    return agg.withColumn("occupancy", occ)


def empty_route_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route: lookups (latest answer of each) and how many returned no offers at all."""
    r = keep_last(source(spark, source_dir, "offer_responses"), LOOKUP_COLS, ["fetched_at", "fetch_id"])
    return r.groupBy("req_origem", "req_destino").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.json_array_length("body") == 0, 1)).alias("empty"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TYPES = {f.name: f.dataType.simpleString() for f in OFFER_SCHEMA.fields}
_DUCK_TYPE = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def _field_sql(name: str) -> str:
    t = _DUCK_TYPE[_TYPES[name]]
    if t == "VARCHAR":
        return f"json_extract_string(u.e, '$.{name}') AS \"{name}\""
    return f"CAST(json_extract(u.e, '$.{name}') AS {t}) AS \"{name}\""


DECODED_OFFERS_SQL = """
(SELECT r.fetch_id, r.req_origem, r.req_destino, r.req_dia, r.fetched_at, CAST(u.pos AS BIGINT) AS pos,
{fields}
 FROM offer_responses r,
 LATERAL (SELECT unnest(json_extract(r.body, '$[*]')) AS e,
                 unnest(range(1, CAST(json_array_length(r.body) AS BIGINT) + 1)) AS pos) u)
""".format(fields=",\n".join(_field_sql(f) for f in OFFER_FIELDS))



def _Q(cols: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in cols)


OFFER_DECODE_STRICT_SQL = f"""
SELECT fetch_id, req_origem, req_destino, req_dia, pos, {_Q(OFFER_FIELDS)} FROM {DECODED_OFFERS_SQL} d
"""

OFFER_DEDUP_SQL = f"""
SELECT fetch_id, pos, {_Q(OFFER_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_Q(OFFER_KEY)}
                               ORDER BY req_origem, req_destino, req_dia, fetched_at, fetch_id, pos) AS rn
  FROM {DECODED_OFFERS_SQL} d) WHERE rn = 1
"""

OFFER_PREVIEW_SQL = f"""
SELECT fetch_id, pos, {_Q(OFFER_FIELDS)} FROM {DECODED_OFFERS_SQL} d
ORDER BY req_origem, req_destino, req_dia, fetched_at, fetch_id, pos LIMIT 5
"""

CURRENT_OFFERS_SQL = f"""
SELECT {_Q(OFFER_KEY_COLUMNS)}, "poltronasLivres", preco, "precoOriginal", fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {_Q(OFFER_KEY)} ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
  FROM {DECODED_OFFERS_SQL} d) WHERE rn = 1
"""

OFFER_PRICE_CHANGES_SQL = f"""
SELECT {_Q(OFFER_KEY_COLUMNS)}, fetch_id, pos, previous_preco, preco FROM (
  SELECT *, lag(preco) OVER w AS previous_preco, row_number() OVER w AS seq
  FROM {DECODED_OFFERS_SQL} d
  WINDOW w AS (PARTITION BY {_Q(OFFER_KEY)} ORDER BY fetched_at, fetch_id, pos))
WHERE seq > 1 AND previous_preco IS DISTINCT FROM preco
"""

SEAT_OCCUPANCY_SQL = f"""
SELECT servico, "dataCorrida", COUNT(*) AS offers, CAST(SUM("poltronasTotal") AS BIGINT) AS seats_total,
       CAST(SUM("poltronasLivres") AS BIGINT) AS seats_free,
       CASE WHEN SUM("poltronasTotal") <> 0 THEN 1 - SUM("poltronasLivres") / SUM("poltronasTotal") END AS occupancy
FROM ({CURRENT_OFFERS_SQL}) c GROUP BY ALL
"""

EMPTY_ROUTE_LOOKUPS_SQL = """
SELECT req_origem, req_destino, COUNT(*) AS lookups, COUNT(*) FILTER (WHERE json_array_length(body) = 0) AS empty
FROM (SELECT *, row_number() OVER (PARTITION BY operator, req_origem, req_destino, req_dia
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM offer_responses)
WHERE rn = 1 GROUP BY ALL
"""
