"""Tables for readers outside the lake: a star schema for dashboards and a pseudonymous Silver release."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.text import account_type_key, category_key, python_category_key
from cardlake.model import ACCOUNT_TYPES, CATEGORIES
from cardlake.operators import lookups
from cardlake.session import join_path, run_dir
from cardlake.sources import files
from cardlake.sources.tables import read_tables

TABLES = ("movimento", "cartao", "conta", "associado")
PROFILE = ["age_band", "account_type", "opened_year"]


def star_schema_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the dimensions and the fact table of card spending under ``target`` and returns the fact table.

    The fact table has every transaction, also those without a known card, account
    or holder; a key without a row in its dimension is null. Dimensions are the
    members, accounts and cards as they are, the categories, and all days from the
    first to the last."""
    target = target or run_dir(spark, "star_schema_build")
    t = read_tables(spark, root, *TABLES)
    for name, source in (("member", "associado"), ("account", "conta"), ("card", "cartao")):
        files.parquet_snapshot(t[source], join_path(target, name))

    keys = lambda name, key: t[name].where("id is not null").select(F.col("id").alias(key)).distinct()
    one_each = t["cartao"].where("id is not null").groupBy("id").agg(F.min(F.struct("id_conta", "id_associado")).alias("of"))
    links = (
        one_each.select("id", F.col("of.id_conta").alias("_conta"), F.col("of.id_associado").alias("_associado"))
        .join(keys("conta", "id_conta"), F.col("_conta") == F.col("id_conta"), "left")
        .join(keys("associado", "id_associado"), F.col("_associado") == F.col("id_associado"), "left")
        .select(F.col("id").alias("known_card"), "id_conta", "id_associado")
    )
    fact = t["movimento"].join(links, F.col("id_cartao") == F.col("known_card"), "left").select(
        F.col("id").alias("id_movimento"),
        F.to_date("data_movimento").alias("day"),
        category_key(F.col("des_transacao")).alias("category"),
        F.col("known_card").alias("id_cartao"),
        "id_conta",
        "id_associado",
        "vlr_transacao",
    )
    path = join_path(target, "transaction")
    files.parquet_snapshot(fact, path)
    fact = files.parquet_scan(spark, path)
    files.parquet_snapshot(fact.where("category is not null").select("category").distinct(), join_path(target, "category"))
    days = fact.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    files.parquet_snapshot(days.select(F.explode(F.sequence("first", "last")).alias("day")), join_path(target, "day"))
    return fact


def token(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a value's text: equal for equal values, and out of reach without ``key``.

    Constants of built-in functions show in query plans and in the logs that keep these, so the
    key goes to the tasks inside a Python function. Use it on one row per person or card."""

    @F.pandas_udf("string")
    def keyed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed(value.cast("string"))


def silver_pseudonymous_release(
    spark: SparkSession, root: str, target: str | None = None, key: bytes | None = None, least_holders: int = 10
) -> DataFrame:
    """Writes Silver without personal data for sharing outside and returns it.

    Holders and cards become tokens under the secret ``key``; without one a new key
    is drawn and forgotten, so that two releases cannot be linked. Profiles (age
    band, account type, year of opening) shared by fewer than ``least_holders``
    holders are hidden. Free text is reduced to the known categories."""
    key = key or secrets.token_bytes(32)
    t = read_tables(spark, root, *TABLES)
    known = lambda text, values: F.when(text.isin(*values), text)
    cards = lookups.card_profile(t["cartao"], t["conta"], t["associado"]).select(
        "id_cartao",
        "id_associado",
        (F.floor(F.col("idade") / 10) * 10).cast("int").alias("age_band"),
        known(account_type_key(F.col("tipo")), ACCOUNT_TYPES).alias("account_type"),
        F.year("data_criacao").alias("opened_year"),
    )
    used = cards.join(t["movimento"].select("id_cartao").distinct(), "id_cartao", "left_semi")
    common = used.groupBy(*PROFILE).agg(F.countDistinct("id_associado").alias("holders")).where(F.col("holders") >= least_holders)
    common = common.select(*(F.col(c).alias(f"common_{c}") for c in PROFILE), F.lit(True).alias("common"))
    same = [F.col(c).eqNullSafe(F.col(f"common_{c}")) for c in PROFILE]
    tokens = cards.join(common, same, "left").select(
        "id_cartao",
        token(F.concat(F.lit("holder "), "id_associado"), key).alias("holder_token"),
        token(F.concat(F.lit("card "), "id_cartao"), key).alias("card_token"),
        *(F.when(F.col("common"), F.col(c)).alias(c) for c in PROFILE),
    )
    released = t["movimento"].join(tokens, "id_cartao").select(
        "holder_token",
        "card_token",
        *PROFILE,
        known(category_key(F.col("des_transacao")), [python_category_key(c) for c in CATEGORIES]).alias("category"),
        F.trunc(F.to_date("data_movimento"), "month").alias("month"),
        "vlr_transacao",
    )
    path = join_path(target or run_dir(spark, "silver_pseudonymous_release"), "silver")
    files.parquet_snapshot(released, path)
    return files.parquet_scan(spark, path)


STAR_SCHEMA_BUILD_SQL = """
SELECT m.id AS id_movimento, CAST(m.data_movimento AS DATE) AS day,
       lower(strip_accents(regexp_replace(m.des_transacao, '^\\s+|\\s+$', '', 'g'))) AS category,
       c.id AS id_cartao, t.id AS id_conta, a.id AS id_associado, m.vlr_transacao
FROM movimento m LEFT JOIN cartao c ON m.id_cartao = c.id
LEFT JOIN conta t ON c.id_conta = t.id LEFT JOIN associado a ON c.id_associado = a.id
"""
