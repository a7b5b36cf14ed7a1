"""The anti-fraud table without personal data, for everyone who may query the warehouse."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.functions.chargeback import nanos_between
from rodovia.plans.chargebacks import build_chargeback_mart
from rodovia.plans.common import source
from rodovia.sources import storage
from rodovia.sources.tables import replace_table

PSEUDONYMS = ["nome_do_cliente", "documento_do_cliente", "email_do_cliente", "nome_do_passageiro", "titular_do_cartao",
              "telefone_do_titular_do_cartao", "quatro_digitos_cartao"]
BIRTH_DATES = ["data_de_nascimento_do_cliente", "data_de_nasc_do_titular_do_cartao"]


def pseudonymiser(key: bytes):
    """A function of text columns: equal texts get equal pseudonyms, null stays null.

    A pseudonym is a keyed digest (HMAC-SHA-256), so without the key not even trying every tax id finds the
    text. The key travels inside the function: as a literal it would show in query plans and event logs."""

    @F.pandas_udf("string")
    def pseudonym(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else hmac.new(key, t.encode(), hashlib.sha256).hexdigest())

    return pseudonym


def without_personal_data(mart: DataFrame, key: bytes) -> DataFrame:
    """The rows of the anti-fraud table with pseudonyms, and birth dates cut to 1 January of their year.

    The customer's age is computed again from the cut date. Rows that become equal all stay."""
    if not key:
        raise ValueError("an empty key would let anyone recompute the pseudonyms")
    pseudonym = pseudonymiser(key)
    changed = {c: pseudonym(F.col(c)) for c in PSEUDONYMS} | {c: F.trunc(c, "year") for c in BIRTH_DATES}
    changed["idade_titular"] = nanos_between(F.trunc("data_de_nascimento_do_cliente", "year"), F.col("data_de_pagamento"))
    return mart.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in mart.columns])


def chargeback_mart_public(spark: SparkSession, source_dir: str, key: str | bytes | None = None,
                           table_path: str | None = None) -> DataFrame:
    """Publish the anti-fraud table without personal data; the old copy is replaced once the new one is complete.

    ``key`` is the secret behind the pseudonyms; keep it to get the same ones in every run. Without it, a run
    draws a key of its own and forgets it."""
    key = key.encode() if isinstance(key, str) else secrets.token_bytes(32) if key is None else key
    mart = build_chargeback_mart(source(spark, source_dir, "tickets_all"), source(spark, source_dir, "dispute_hooks"))
    path = table_path or f"{storage.work_root(spark)}/tables/base_main_public"
    return spark.read.parquet(replace_table(spark, without_personal_data(mart, key), path))
