"""Repeatable synthetic members, accounts, cards and transactions, as Spark jobs.

Every value is a column expression of hash draws keyed by the row's own key
(member, account or card id, and the draw index), so a table of any size is
generated in parallel and is the same under any partitioning. Ids are dense,
assigned in key order with the bucketed numbering of ``operators.ids``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.draws import draw_choice, draw_int
from cardlake.functions.text import strip_accents
from cardlake.functions.timecols import MICROS_PER_DAY
from cardlake.model import ACCOUNT_TYPES, AMOUNT, CATEGORIES, MAX_AGE, MIN_AGE
from cardlake.operators.ids import assign_identity, id_block
from cardlake.operators.transforms import printed_name

# Common Brazilian first names and surnames used for synthetic members.
FIRST_NAMES = (
    "Ana", "Maria", "João", "José", "Antônio", "Francisca", "Carlos", "Paulo", "Pedro", "Lucas",
    "Luís", "Marcos", "Gabriel", "Rafael", "Fernanda", "Juliana", "Mariana", "Patrícia", "Aline", "Sandra",
    "Conceição", "Beatriz", "Letícia", "Vitória", "Júlio", "Sérgio", "André", "Felipe", "Camila", "Bruna",
)
LAST_NAMES = (
    "Silva", "Santos", "Oliveira", "Souza", "Rodrigues", "Ferreira", "Alves", "Pereira", "Lima", "Gomes",
    "Costa", "Ribeiro", "Martins", "Carvalho", "Almeida", "Lopes", "Soares", "Fernandes", "Vieira", "Barbosa",
    "Rocha", "Dias", "Nascimento", "Andrade", "Moreira", "Nunes", "Marques", "Machado", "Mendes", "Araújo",
)
EMAIL_DOMAINS = ("example.com", "example.org", "example.net")

ACCOUNT_SPAN_DAYS = 1095
TRANSACTION_SPAN_DAYS = 365
MIN_CENTS, MAX_CENTS = 1_000, 150_000
MIN_TXNS, MAX_TXNS = 3, 8
CARD_NUMBER_LIMIT = 10**16


def _as_of(as_of: dt.datetime) -> Column:
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _before(as_of: dt.datetime, seed: int, name: str, days: int, *keys: Column) -> Column:
    """A time in the ``days`` days up to ``as_of``, both ends included."""
    back = draw_int(seed, name, *keys, low=0, high=days * MICROS_PER_DAY)
    return F.timestamp_add("MICROSECOND", -back, _as_of(as_of))


def generate_members(spark: SparkSession, n: int = 100, seed: int = 0, first_id: int = 1) -> DataFrame:
    """``n`` members with ids first_id.. , a first and last name, an age from
    18 to 75 and an e-mail unrelated to uniqueness."""
    k = F.col("id")
    base = spark.range(first_id, first_id + n)
    first = draw_choice(seed, "nome", FIRST_NAMES, k)
    last = draw_choice(seed, "sobrenome", LAST_NAMES, k)
    email = F.concat(
        F.lower(strip_accents(first)),
        F.lit("."),
        draw_int(seed, "email", k, low=1, high=9999).cast("string"),
        F.lit("@"),
        draw_choice(seed, "domain", EMAIL_DOMAINS, k),
    )
    return base.select(
        k.alias("id"),
        first.alias("nome"),
        last.alias("sobrenome"),
        draw_int(seed, "idade", k, low=MIN_AGE, high=MAX_AGE).cast("int").alias("idade"),
        email.alias("email"),
    )


def generate_accounts(
    members: DataFrame, as_of: dt.datetime, seed: int = 0, first_id: int = 1
) -> DataFrame:
    """One account per member, in ascending member id order, ids from first_id."""
    m = F.col("id_associado")
    rows = members.select(F.col("id").alias("id_associado")).select(
        m,
        draw_choice(seed, "tipo", ACCOUNT_TYPES, m).alias("tipo"),
        _before(as_of, seed, "data_criacao", ACCOUNT_SPAN_DAYS, m).alias("data_criacao"),
    )
    numbered = assign_identity(rows, [m], [id_block(m)], start=first_id, name="id")
    return numbered.select("id", "tipo", "data_criacao", "id_associado")


def generate_cards(
    accounts: DataFrame, members: DataFrame, seed: int = 0, first_id: int = 1
) -> DataFrame:
    """One card per account, in ascending account id order, carrying the
    owner's printed name and both references."""
    a = accounts.select(F.col("id").alias("id_conta"), "id_associado")
    owners = members.select(F.col("id").alias("id_associado"), "nome", "sobrenome")
    c = F.col("id_conta")
    rows = a.join(owners, "id_associado", "left").select(
        c,
        "id_associado",
        draw_int(seed, "num_cartao", c, low=0, high=CARD_NUMBER_LIMIT - 1).alias("num_cartao"),
        printed_name(F.col("nome"), F.col("sobrenome")).alias("nom_impresso"),
    )
    numbered = assign_identity(rows, [c], [id_block(c)], start=first_id, name="id")
    return numbered.select("id", "num_cartao", "nom_impresso", "id_conta", "id_associado")


def generate_transactions(
    cards: DataFrame, as_of: dt.datetime, seed: int = 0, first_id: int = 1
) -> DataFrame:
    """3 to 8 transactions per card: amounts 10.00 to 1500.00 drawn as whole
    cents, one of five categories, dated in the 365 days up to ``as_of``.
    Ids run densely by card id, then draw order. They follow from the number of draws
    of the cards before, so only cards are shuffled and ordered, never transactions.
    A card id that occurs on several rows gets as many copies of its transactions."""
    card = F.col("id_cartao")
    draws = draw_int(seed, "count", card, low=MIN_TXNS, high=MAX_TXNS)
    per_card = cards.groupBy(F.col("id").alias("id_cartao")).agg(F.count(F.lit(1)).alias("copies")).withColumn("n", draws * F.col("copies"))
    firsts = assign_identity(per_card, [card], [id_block(card)], start=first_id, name="first", size=F.col("n"))
    places = firsts.select(card, "first", "copies", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("place"))
    rows = places.select(card, (F.col("first") + F.col("place")).alias("id"), F.expr("place div copies + 1").alias("draw"))
    d = F.col("draw")
    return rows.select(
        "id",
        (draw_int(seed, "cents", card, d, low=MIN_CENTS, high=MAX_CENTS) / 100).cast(AMOUNT).alias("vlr_transacao"),
        draw_choice(seed, "des_transacao", CATEGORIES, card, d).alias("des_transacao"),
        _before(as_of, seed, "data_movimento", TRANSACTION_SPAN_DAYS, card, d).alias("data_movimento"),
        card,
    )
