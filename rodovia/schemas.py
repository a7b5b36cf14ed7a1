"""Declared schemas, field lists and deduplication keys.

Every schema is declared here; nothing in the library infers a schema from data.
Field names follow the operator APIs exactly (JSON matching is case-sensitive),
while warehouse tables store the same names in lower case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 ticket fields returned by the ticket API, in the order they are stored.
TICKET_FIELDS = [
    "transacaoId", "transacaoIdOriginal", "categoriaId", "empresa",
    "nomePassageiro", "documentoPassageiro", "documento2Passageiro",
    "tipoDocumentoPassageiro", "tipoDocumento2Passageiro", "cpf",
    "dataHoraVenda", "dataHoraViagem", "rutaId", "numeroImpresso",
    "numeroSistema", "origem", "destino", "servico", "status", "tarifa",
    "precoBase", "pedagio", "taxaEmbarque", "outros", "agenciaId",
    "usuarioId", "estacaoId", "poltrona", "tipoVenda", "prefixo",
    "motivoDesconto", "numeroBpe", "porcentagemDesconto", "telefone",
]

# The two ticket ids stored as 64-bit integers; every other ticket field is text.
TICKET_INTEGER_IDS = ["agenciaId", "usuarioId"]

# Ten fields that identify one sold ticket.
TICKET_KEY = [
    "empresa", "nomePassageiro", "documentoPassageiro", "dataHoraVenda",
    "origem", "destino", "servico", "status", "poltrona", "numeroBpe",
]

# Raw decode schema: every field as text, exactly as sent.
TICKET_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TICKET_FIELDS])

# Loaded ticket schema: ids as bigint, the rest text.
TICKET_SCHEMA = T.StructType([
    T.StructField(f, T.LongType() if f in TICKET_INTEGER_IDS else T.StringType())
    for f in TICKET_FIELDS
])

# The 21 offer fields returned by the availability lookup, in the order they are stored, with their types.
OFFER_SCHEMA = T.StructType([
    T.StructField("servico", T.StringType()),
    T.StructField("rutaId", T.LongType()),
    T.StructField("prefixoLinha", T.StringType()),
    T.StructField("marcaId", T.LongType()),
    T.StructField("grupo", T.StringType()),
    T.StructField("grupoOrigemId", T.LongType()),
    T.StructField("grupoDestinoId", T.LongType()),
    T.StructField("saida", T.StringType()),
    T.StructField("chegada", T.StringType()),
    T.StructField("dataCorrida", T.StringType()),
    T.StructField("dataSaida", T.StringType()),
    T.StructField("poltronasLivres", T.IntegerType()),
    T.StructField("poltronasTotal", T.IntegerType()),
    T.StructField("preco", T.DoubleType()),
    T.StructField("precoOriginal", T.DoubleType()),
    T.StructField("classe", T.StringType()),
    T.StructField("empresa", T.StringType()),
    T.StructField("empresaId", T.LongType()),
    T.StructField("km", T.IntegerType()),
    T.StructField("cnpj", T.StringType()),
    T.StructField("modalidadeBpe", T.StringType()),
])
OFFER_FIELDS = OFFER_SCHEMA.fieldNames()

# Twelve fields that identify one offer; price and free seats are not part of it.
OFFER_KEY = [
    "servico", "rutaId", "prefixoLinha", "marcaId", "grupo", "grupoOrigemId",
    "grupoDestinoId", "saida", "dataCorrida", "poltronasTotal", "empresaId", "chegada",
]

# The offer key's fields in the order they appear in an offer (how identity columns are listed).
OFFER_KEY_COLUMNS = [f for f in OFFER_FIELDS if f in OFFER_KEY]

# Staged ticket API answers: one row per call.
TICKET_RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("operator", T.StringType()),
    T.StructField("req_servico", T.StringType()),
    T.StructField("req_empresa", T.StringType()),
    T.StructField("req_dia", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Staged availability answers: one row per lookup.
OFFER_RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("operator", T.StringType()),
    T.StructField("req_origem", T.StringType()),
    T.StructField("req_destino", T.StringType()),
    T.StructField("req_dia", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# Payment-dispute webhook events.
DISPUTE_HOOK_SCHEMA = T.StructType([
    T.StructField("hook_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("amount_disputed", T.StringType()),
    T.StructField("dispute_created_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("received_date", T.TimestampNTZType()),
    T.StructField("reply_by_date", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])


def lower_names(names: list[str]) -> list[str]:
    """Warehouse spelling of API field names: the warehouse folds identifiers to lower case."""
    return [n.lower() for n in names]
