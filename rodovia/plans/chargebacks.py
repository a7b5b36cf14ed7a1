"""The anti-fraud table and the analyses of tickets joined to their payment disputes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.functions.chargeback import nanos_between, route_label, trip_status, trip_type
from rodovia.functions.clean import cast_amount, parse_amount
from rodovia.operators.dedup import distinct_rows
from rodovia.plans.common import scalar, source
from rodovia.plans.disputes import latest_events
from rodovia.sources import storage
from rodovia.sources.tables import replace_table

# Output name of each copied column of the anti-fraud table (ticket columns, then dispute columns).
MART_COPIES = {
    "id_da_venda": "ord_id", "id_da_konduto": "ord_public_id", "data_de_pagamento": "pay_created_at",
    "data_do_cadastro": "cus_created_at", "id_do_cliente": "cus_id", "nome_do_cliente": "cus_name",
    "documento_do_cliente": "cus_cpf", "email_do_cliente": "cus_email",
    "data_de_nascimento_do_cliente": "cus_birthdate", "nome_do_passageiro": "seat_name",
    "plataforma_de_venda": "sales_platform_group", "cms_nome_do_grupo": "cms_name", "operadora": "ope_name",
    "canal": "channel", "estado_de_origem": "ori_state", "origem": "ori_name", "estado_de_destino": "des_state",
    "destino": "des_name", "data_da_viagem": "res_departure_at", "id_de_pagamento": "gateway_id",
    "meio_de_pagamento": "gateway_payment", "metodo_de_pagamento": "pay_payment_method",
    "bandeira": "pay_card_type", "banco": "pay_issuing_bank", "seis_digitos_cartao": "pay_bin",
    "quatro_digitos_cartao": "pay_last_4", "titular_do_cartao": "pay_card_holder_name",
    "data_de_nasc_do_titular_do_cartao": "pay_holder_birthdate",
    "telefone_do_titular_do_cartao": "pay_holder_phone", "qtd_de_parcelas": "pay_installments",
    "data_da_disputa": "dispute_created_at", "tipo_de_disputa": "kind", "status_da_disputa": "status",
    "motivo_da_disputa": "reason", "data_de_recebimento_da_disputa": "received_date",
    "disputar_ate": "reply_by_date", "ultima_atualizacao": "updated_at",
}

# The 45 columns of the anti-fraud table, in order.
MART_COLUMNS = [
    "id_da_venda", "id_da_konduto", "data_de_pagamento", "valor_do_cbk", "data_do_cadastro", "id_do_cliente",
    "nome_do_cliente", "documento_do_cliente", "email_do_cliente", "data_de_nascimento_do_cliente",
    "idade_titular", "nome_do_passageiro", "plataforma_de_venda", "cms_nome_do_grupo", "operadora", "canal",
    "estado_de_origem", "origem", "estado_de_destino", "destino", "rota", "data_da_viagem", "id_de_pagamento",
    "meio_de_pagamento", "metodo_de_pagamento", "bandeira", "banco", "seis_digitos_cartao",
    "quatro_digitos_cartao", "titular_do_cartao", "data_de_nasc_do_titular_do_cartao",
    "telefone_do_titular_do_cartao", "qtd_de_parcelas", "tipo_de_viagem", "antecipacao", "data_da_disputa",
    "tipo_de_disputa", "status_da_disputa", "motivo_da_disputa", "data_de_recebimento_da_disputa",
    "disputar_ate", "prazo_de_disputa", "maturacao_de_cbk", "status_da_viagem", "ultima_atualizacao",
]


def ticket_dispute_join(tickets: DataFrame, hooks: DataFrame) -> DataFrame:
    """Inner equi-join of ticket rows with dispute events of the same order; repeats multiply and
    null ids never match."""
    return tickets.join(hooks, tickets["ord_id"] == hooks["order_id"], "inner")


HOOK_COLUMNS = ["order_id", "amount_disputed", "dispute_created_at", "kind", "status", "reason",
                "received_date", "reply_by_date", "updated_at"]


def build_chargeback_mart(tickets: DataFrame, hooks: DataFrame) -> DataFrame:
    """The 45-column anti-fraud table: join, project, derive, whole-row DISTINCT.

    Only the 9 dispute columns the table uses are read, so redeliveries that differ only in
    delivery time collapse. The join output is hash-partitioned by order id, which already
    satisfies the DISTINCT's distribution when the join is a shuffle join."""
    return distinct_rows(mart_rows(ticket_dispute_join(tickets, hooks.select(*HOOK_COLUMNS))))


def mart_rows(pairs: DataFrame, *more: Column) -> DataFrame:
    """The 45 columns of each pair of a ticket row and a dispute event, then ``more``."""
    derived = {
        "valor_do_cbk": cast_amount(F.col("amount_disputed")),
        "idade_titular": nanos_between(F.col("cus_birthdate"), F.col("pay_created_at")),
        "rota": route_label(F.col("ori_name"), F.col("des_name")),
        "tipo_de_viagem": trip_type(F.col("ori_state"), F.col("des_state")),
        "antecipacao": nanos_between(F.col("res_departure_at"), F.col("pay_created_at")),
        "prazo_de_disputa": nanos_between(F.col("reply_by_date"), F.col("received_date")),
        "maturacao_de_cbk": nanos_between(F.col("received_date"), F.col("pay_created_at")),
        "status_da_viagem": trip_status(F.col("res_departure_at"), F.col("received_date")),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(MART_COPIES[c]).alias(c) for c in MART_COLUMNS]
    return pairs.select(*cols, *more)


def chargeback_mart(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Rebuild the anti-fraud table ``base_main`` and return it as published.

    The new version is written in full (both sources read by the write job) before it becomes the
    current one, so a failed build leaves the previous table intact."""
    table_path = table_path or f"{storage.work_root(spark)}/tables/base_main"
    hooks = source(spark, source_dir, "dispute_hooks")
    tickets = source(spark, source_dir, "tickets_all")
    mart = build_chargeback_mart(tickets, hooks)
    return spark.read.parquet(replace_table(spark, mart, table_path))


def chargeback_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ticket row paired with every dispute event of its order (a multiset)."""
    h = source(spark, source_dir, "dispute_hooks").select("order_id", "hook_id", "status", "updated_at", "delivered_at")
    t = source(spark, source_dir, "tickets_all").select("ord_id", "cus_id", "seat_name", "pay_created_at")
    return ticket_dispute_join(t, h).select("ord_id", "cus_id", "seat_name", "pay_created_at",
                                            "hook_id", "status", "updated_at", "delivered_at")


def unmatched_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispute events the anti-fraud table drops: null order id, or an order the ticket source lacks."""
    t = source(spark, source_dir, "tickets_all").select(F.col("ord_id").alias("order_id"))
    h = source(spark, source_dir, "dispute_hooks").select("hook_id", "order_id", "status", "updated_at", "delivered_at")
    return h.join(t, "order_id", "left_anti").select("hook_id", "order_id", "status", "updated_at", "delivered_at")


def orders_with_groups(tickets: DataFrame, group_col, name: str) -> DataFrame:
    """Distinct (group, order) pairs, hash-partitioned by order id: each order's few group values
    are gathered per order (a null group kept as a value), so the join with disputes on order id
    needs no second shuffle of the order set."""
    per_order = tickets.groupBy("ord_id").agg(F.collect_set(F.struct(group_col.alias(name))).alias("__g"))
    return per_order.select("ord_id", F.explode("__g").alias("__g")).select(F.col("__g").getField(name).alias(name), "ord_id")


def _dispute_rates(spark: SparkSession, source_dir: str, group_col, name: str) -> DataFrame:
    tickets = source(spark, source_dir, "tickets_all")
    groups = orders_with_groups(tickets, group_col, name)
    disputes = latest_events(source(spark, source_dir, "dispute_hooks")).select(
        F.col("order_id").alias("ord_id"), F.col("status").alias("latest_status"))
    j = groups.join(disputes, "ord_id", "left")
    agg = j.groupBy(name).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("latest_status").alias("disputed"),
        F.count(F.when(F.col("latest_status") == "lost", 1)).alias("lost"))
    return agg.select(name, "orders", "disputed", "lost",
                      (F.col("disputed") / F.col("orders")).alias("dispute_rate"),
                      F.when(F.col("disputed") > 0, F.col("lost") / F.col("disputed")).alias("loss_rate"))


def chargeback_rate_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispute and loss rates of orders per bus operator."""
    return _dispute_rates(spark, source_dir, F.col("ope_name"), "ope_name")


def chargeback_rate_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispute and loss rates of orders per route label."""
    return _dispute_rates(spark, source_dir, route_label(F.col("ori_name"), F.col("des_name")), "rota")


def customer_dispute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, disputed and lost orders, disputed amount, first and last dispute."""
    orders = orders_with_groups(source(spark, source_dir, "tickets_all"), F.col("cus_id"), "cus_id")
    disputes = latest_events(source(spark, source_dir, "dispute_hooks")).select(
        F.col("order_id").alias("ord_id"), "status", "dispute_created_at",
        parse_amount(F.col("amount_disputed")).alias("amount"), F.lit(True).alias("has_dispute"))
    j = orders.join(disputes, "ord_id", "left")
    return j.groupBy("cus_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("has_dispute").alias("disputed"),
        F.count(F.when(F.col("status") == "lost", 1)).alias("lost"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("disputed_amount"),
        F.min("dispute_created_at").alias("first_dispute_at"),
        F.max("dispute_created_at").alias("last_dispute_at"))


def top_disputed_customers(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` customers by disputed amount (ties by customer id), with disputed-order counts."""
    hooks = source(spark, source_dir, "dispute_hooks")
    orders = orders_with_groups(source(spark, source_dir, "tickets_all"),
                                F.col("cus_id"), "cus_id")
    disputes = latest_events(hooks).select(
        F.col("order_id").alias("ord_id"), parse_amount(F.col("amount_disputed")).alias("amount"))
    per_customer = orders.join(disputes, "ord_id", "inner").groupBy("cus_id").agg(
        F.count(F.lit(1)).alias("disputed_orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("disputed_amount"))
    top_rows = per_customer.orderBy(F.col("disputed_amount").desc(), F.col("cus_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("disputed_amount").desc(), F.col("cus_id").asc()))
    return top_rows.select(rank.cast("int").alias("rank"), "cus_id", "disputed_orders", "disputed_amount")


def dispute_maturity_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours from payment to dispute receipt, per kind.

    ``percentile_approx`` keeps a fixed-size summary per kind, merged across tasks; ``accuracy``
    10,000 bounds the rank error to 0.01% of n."""
    hooks = source(spark, source_dir, "dispute_hooks")
    paid = source(spark, source_dir, "tickets_all").groupBy(
        "ord_id").agg(F.min("pay_created_at").alias("paid_at"))
    d = latest_events(hooks)
    j = d.join(paid, d["order_id"] == paid["ord_id"], "inner")
    hours = F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("received_date")) / F.lit(3_600_000_000.0)
    h = j.select("kind", hours.alias("hours")).where(F.col("hours").isNotNull())
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return h.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "kind", "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def dispute_daily_spikes(spark: SparkSession, source_dir: str, days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Operator-days whose new disputes exceed the trailing ``days``-day mean by ``sigmas`` standard
    deviations (population statistics, days without disputes counting as 0).

    Only operator-days with disputes are materialised: a range window over the previous ``days``
    dates sums counts and squares, and the missing dates contribute zeros to both."""
    hooks = source(spark, source_dir, "dispute_hooks")
    d = storage.stage(spark, latest_events(hooks).select(
        F.col("order_id").alias("ord_id"), F.to_date("dispute_created_at").alias("day")), "dispute_days")
    tickets = source(spark, source_dir, "tickets_all")
    ops = orders_with_groups(tickets.where(F.col("ope_name").isNotNull()), F.col("ope_name"), "ope_name")
    per_day = d.join(ops, "ord_id").where(F.col("day").isNotNull()).groupBy("ope_name", "day").agg(
        F.count(F.lit(1)).alias("disputes"))
    first_day = scalar(d.agg(F.min("day")))
    dayno = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("ope_name").orderBy(dayno).rangeBetween(-days, -1)
    s1 = F.coalesce(F.sum("disputes").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("disputes") * F.col("disputes")).over(w), F.lit(0)).cast("double")
    stats = per_day.select("ope_name", "day", "disputes", (s1 / days).alias("m"),
                           (s2 / days).alias("m2"))
    has_base = F.lit(first_day is not None) & (F.datediff(F.col("day"), F.lit(first_day)) >= days)
    std = F.sqrt(F.greatest(F.col("m2") - F.col("m") * F.col("m"), F.lit(0.0)))
    return stats.select(
        "ope_name", "day", "disputes",
        F.when(has_base, F.col("m")).alias("baseline_mean"),
        F.when(has_base, std).alias("baseline_std"),
        F.coalesce(has_base & (F.col("disputes") > F.col("m") + sigmas * std), F.lit(False)).alias("spike"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NANOS = "date_diff('microsecond', CAST({b} AS TIMESTAMP), CAST({a} AS TIMESTAMP)) * 1000"

CHARGEBACK_MART_SQL = """
SELECT DISTINCT ord_id AS id_da_venda, ord_public_id AS id_da_konduto, pay_created_at AS data_de_pagamento,
  TRY_CAST(trim(amount_disputed) AS DOUBLE) AS valor_do_cbk, cus_created_at AS data_do_cadastro,
  cus_id AS id_do_cliente, cus_name AS nome_do_cliente, cus_cpf AS documento_do_cliente,
  cus_email AS email_do_cliente, cus_birthdate AS data_de_nascimento_do_cliente,
  {idade} AS idade_titular, seat_name AS nome_do_passageiro, sales_platform_group AS plataforma_de_venda,
  cms_name AS cms_nome_do_grupo, ope_name AS operadora, channel AS canal, ori_state AS estado_de_origem,
  ori_name AS origem, des_state AS estado_de_destino, des_name AS destino, ori_name || ' - ' || des_name AS rota,
  res_departure_at AS data_da_viagem, gateway_id AS id_de_pagamento, gateway_payment AS meio_de_pagamento,
  pay_payment_method AS metodo_de_pagamento, pay_card_type AS bandeira, pay_issuing_bank AS banco,
  pay_bin AS seis_digitos_cartao, pay_last_4 AS quatro_digitos_cartao, pay_card_holder_name AS titular_do_cartao,
  pay_holder_birthdate AS data_de_nasc_do_titular_do_cartao, pay_holder_phone AS telefone_do_titular_do_cartao,
  pay_installments AS qtd_de_parcelas,
  CASE WHEN ori_state LIKE des_state THEN 'estadual' ELSE 'interestadual' END AS tipo_de_viagem,
  {antecipacao} AS antecipacao, dispute_created_at AS data_da_disputa, kind AS tipo_de_disputa,
  status AS status_da_disputa, reason AS motivo_da_disputa, received_date AS data_de_recebimento_da_disputa,
  reply_by_date AS disputar_ate, {prazo} AS prazo_de_disputa, {maturacao} AS maturacao_de_cbk,
  CASE WHEN res_departure_at > received_date THEN 'nao finalizada' ELSE 'finalizada' END AS status_da_viagem,
  updated_at AS ultima_atualizacao
FROM tickets_all t JOIN dispute_hooks d ON t.ord_id = d.order_id
""".format(
    idade=_NANOS.format(a="cus_birthdate", b="pay_created_at"),
    antecipacao=_NANOS.format(a="res_departure_at", b="pay_created_at"),
    prazo=_NANOS.format(a="reply_by_date", b="received_date"),
    maturacao=_NANOS.format(a="received_date", b="pay_created_at"),
)

CHARGEBACK_JOIN_SQL = """
SELECT t.ord_id, t.cus_id, t.seat_name, t.pay_created_at, d.hook_id, d.status, d.updated_at, d.delivered_at
FROM tickets_all t JOIN dispute_hooks d ON t.ord_id = d.order_id
"""

UNMATCHED_DISPUTES_SQL = """
SELECT hook_id, order_id, status, updated_at, delivered_at FROM dispute_hooks d
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM tickets_all t WHERE t.ord_id = d.order_id)
"""

_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
    ORDER BY updated_at DESC, delivered_at DESC, hook_id DESC,
    amount_disputed DESC NULLS LAST, dispute_created_at DESC NULLS LAST, kind DESC NULLS LAST,
    status DESC NULLS LAST, reason DESC NULLS LAST, received_date DESC NULLS LAST, reply_by_date DESC NULLS LAST) AS rn FROM dispute_hooks WHERE order_id IS NOT NULL)
    WHERE rn = 1)"""
_AMOUNT = ("CASE WHEN regexp_full_match(trim(amount_disputed), '-?[0-9]+(\\.[0-9]+)?') "
           "THEN CAST(trim(amount_disputed) AS DOUBLE) END")


def _rates_sql(group_expr: str, name: str) -> str:
    return f"""
WITH g AS (SELECT DISTINCT {group_expr} AS {name}, ord_id FROM tickets_all),
l AS {_LATEST}
SELECT {name}, COUNT(*) AS orders, COUNT(l.order_id) AS disputed,
       COUNT(*) FILTER (WHERE l.status = 'lost') AS lost,
       COUNT(l.order_id) / COUNT(*) AS dispute_rate,
       CASE WHEN COUNT(l.order_id) > 0 THEN (COUNT(*) FILTER (WHERE l.status = 'lost')) / COUNT(l.order_id) END AS loss_rate
FROM g LEFT JOIN l ON g.ord_id = l.order_id GROUP BY {name}
"""


CHARGEBACK_RATE_BY_OPERATOR_SQL = _rates_sql("ope_name", "ope_name")
CHARGEBACK_RATE_BY_ROUTE_SQL = _rates_sql("ori_name || ' - ' || des_name", "rota")

CUSTOMER_DISPUTE_HISTORY_SQL = f"""
WITH o AS (SELECT DISTINCT cus_id, ord_id FROM tickets_all), l AS {_LATEST}
SELECT cus_id, COUNT(*) AS orders, COUNT(l.order_id) AS disputed,
       COUNT(*) FILTER (WHERE l.status = 'lost') AS lost,
       COALESCE(SUM({_AMOUNT}), 0) AS disputed_amount,
       min(l.dispute_created_at) AS first_dispute_at, max(l.dispute_created_at) AS last_dispute_at
FROM o LEFT JOIN l ON o.ord_id = l.order_id GROUP BY cus_id
"""

TOP_DISPUTED_CUSTOMERS_SQL = f"""
WITH o AS (SELECT DISTINCT cus_id, ord_id FROM tickets_all), l AS {_LATEST},
c AS (SELECT cus_id, COUNT(*) AS disputed_orders, COALESCE(SUM({_AMOUNT}), 0) AS disputed_amount
      FROM o JOIN l ON o.ord_id = l.order_id GROUP BY cus_id)
SELECT CAST(row_number() OVER (ORDER BY disputed_amount DESC, cus_id) AS INTEGER) AS rank,
       cus_id, disputed_orders, disputed_amount
FROM c ORDER BY disputed_amount DESC, cus_id LIMIT 20
"""

DISPUTE_MATURITY_EXACT_SQL = f"""
WITH p AS (SELECT ord_id, min(pay_created_at) AS paid_at FROM tickets_all GROUP BY ord_id), l AS {_LATEST}
SELECT kind, date_diff('microsecond', paid_at, received_date) / 3600000000.0 AS hours
FROM l JOIN p ON l.order_id = p.ord_id WHERE received_date IS NOT NULL
"""
