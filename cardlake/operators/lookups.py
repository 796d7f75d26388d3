"""Lookup joins of the card model and the checks built on them.

The Silver build follows references from a transaction to its card, the
card's account and the card's holder (the card's member, not the account's
owner). All three are many-to-one lookups into tables with unique ids, so
the join order is free: the dimensions are joined first into one card
profile row per card, and the transactions, the largest table, are shuffled
once, on ``id_cartao``, instead of once per lookup. A hot card whose
transactions fill one shuffle partition is split by adaptive execution's
skew-join handling; the profile side stays one row per card.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.render import as_text
from cardlake.model import SILVER_COLUMNS, SPECS
from cardlake.session import stored


def lookup_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner many-to-one equi-join on ``key``; null and unknown keys drop the row."""
    return left.join(right, key, "inner")


def join_card(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions with their card (``cards`` keyed by ``id_cartao``)."""
    return lookup_join(transactions, cards, "id_cartao")


def join_account(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows with the card's account (``accounts`` keyed by ``id_conta``)."""
    return lookup_join(df, accounts, "id_conta")


def join_holder(df: DataFrame, members: DataFrame) -> DataFrame:
    """Rows with the card's holder (``members`` keyed by ``id_associado``)."""
    return lookup_join(df, members, "id_associado")


def _cards(cards: DataFrame) -> DataFrame:
    return cards.select(
        F.col("id").alias("id_cartao"), "num_cartao", "nom_impresso", "id_conta", "id_associado"
    )


def _accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("id_conta"), "tipo", "data_criacao")


def _members(members: DataFrame) -> DataFrame:
    return members.select(F.col("id").alias("id_associado"), "nome", "sobrenome", "idade")


def card_profile(cards: DataFrame, accounts: DataFrame, members: DataFrame) -> DataFrame:
    """One row per card that has a known account and a known holder."""
    return join_holder(join_account(_cards(cards), _accounts(accounts)), _members(members))


def card_holders(cards: DataFrame, members: DataFrame) -> DataFrame:
    """``id_cartao -> id_associado`` for cards whose holder exists."""
    c = cards.select(F.col("id").alias("id_cartao"), "id_associado")
    return c.join(members.select(F.col("id").alias("id_associado")), "id_associado")


def flat_transactions(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, members: DataFrame
) -> DataFrame:
    """Typed flat rows: one per transaction with its card, account and holder."""
    t = transactions.select("id_cartao", "vlr_transacao", "des_transacao", "data_movimento")
    return join_card(t, card_profile(cards, accounts, members))


def silver_flat(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, members: DataFrame
) -> DataFrame:
    """The Silver table: ten text columns per joined transaction, twins kept."""
    return silver_flat_from_flat(flat_transactions(transactions, cards, accounts, members))


def silver_flat_from_flat(flat: DataFrame) -> DataFrame:
    """The ten Silver text columns from typed flat rows."""
    return flat.select(*[as_text(F.col(src)).alias(dst) for dst, _, src in SILVER_COLUMNS])


def silver_flat_distinct(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, members: DataFrame
) -> DataFrame:
    """The Silver table with rows equal in all ten strings kept once.

    Seven of the ten columns belong to the card. One card stands for all cards that agree in
    them, so rows are equal if that card, amount, category and time are: repeated rows go by
    these narrow columns, and only what is left is joined with the card's columns. The text
    rendering of each column is one-to-one, so typed values are compared and rendered after.

    A repeated card id may have several profiles; their number beside the id tells them apart.
    """
    about = [src for _, table, src in SILVER_COLUMNS if table != "movimento"]
    measures = [src for _, table, src in SILVER_COLUMNS if table == "movimento"]
    of_id, alike = Window.partitionBy("id_cartao"), Window.partitionBy(*about)
    profiles = (
        card_profile(cards, accounts, members)
        .select("id_cartao", F.row_number().over(of_id.orderBy(*about)).alias("nth"), F.count(F.lit(1)).over(of_id).alias("n"), *about)
        .withColumn("first", F.min(F.struct("id_cartao", "nth")).over(alike))
    )
    stands_for_itself = F.col("first") == F.struct("id_cartao", "nth")
    # Most cards stand for themselves, so this table is usually small.
    others = stored(
        profiles.where((F.col("n") > 1) | ~stands_for_itself).select("id_cartao", F.col("first.id_cartao").alias("card"), F.col("first.nth").alias("nth")),
        "equal-cards",
    )
    rows = transactions.select("id_cartao", *measures).join(others, "id_cartao", "left").select(
        F.coalesce("card", "id_cartao").alias("id_cartao"), F.coalesce("nth", F.lit(1)).alias("nth"), *measures
    )
    kept = rows.where(F.col("id_cartao").isNotNull()).distinct()
    return silver_flat_from_flat(kept.join(profiles.where(stands_for_itself).select("id_cartao", "nth", *about), ["id_cartao", "nth"]))


def silver_first_rows(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, members: DataFrame, n: int
) -> DataFrame:
    """The first ``n`` Silver rows in the order of all ten columns, nulls first.

    That order starts with the holder's name, surname and age. The ``n`` smallest holders
    by these, among cards with transactions, have at least ``n`` rows, so only transactions
    of their cards are looked up and sorted."""
    used = transactions.select("id_cartao").distinct()
    profiles = card_profile(cards, accounts, members).join(used, "id_cartao", "left_semi")
    holder = [as_text(F.col(src)).alias(dst) for dst, table, src in SILVER_COLUMNS if table == "associado"]
    names = [dst for dst, table, _ in SILVER_COLUMNS if table == "associado"]
    ranked = profiles.select("*", *holder)
    smallest = ranked.select(*names).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in names]).limit(n)
    same = reduce(lambda a, b: a & b, [ranked[c].eqNullSafe(smallest[c]) for c in names])
    few = stored(ranked.join(smallest, same, "left_semi").drop(*names), "first-cards")
    rows = silver_flat_from_flat(join_card(transactions.select("id_cartao", "vlr_transacao", "des_transacao", "data_movimento"), few))
    return rows.orderBy(*[F.col(dst).asc_nulls_first() for dst, _, _ in SILVER_COLUMNS]).limit(n)


# Reasons a transaction does not reach Silver, in the order they are checked.
DROP_REASONS = (
    "null_card",
    "unknown_card",
    "null_account",
    "unknown_account",
    "null_holder",
    "unknown_holder",
)


def card_links(cards: DataFrame, accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Per card: its references and whether each one resolves (left joins)."""
    c = cards.select(F.col("id").alias("id_cartao"), "id_conta", "id_associado")
    a = accounts.select(F.col("id").alias("id_conta"), F.lit(True).alias("account_found"))
    m = members.select(F.col("id").alias("id_associado"), F.lit(True).alias("holder_found"))
    return (
        c.join(a, "id_conta", "left")
        .join(m, "id_associado", "left")
        .select(
            "id_cartao",
            "id_conta",
            "id_associado",
            F.lit(True).alias("card_found"),
            F.coalesce("account_found", F.lit(False)).alias("account_found"),
            F.coalesce("holder_found", F.lit(False)).alias("holder_found"),
        )
    )


def classify_transactions(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, members: DataFrame
) -> DataFrame:
    """Every transaction with ``reason``: null when it reaches Silver, else the
    first failing lookup in DROP_REASONS order. One shuffle of the transactions."""
    links = card_links(cards, accounts, members)
    t = transactions.join(links, "id_cartao", "left")
    card_found = F.coalesce(F.col("card_found"), F.lit(False))
    reason = (
        F.when(F.col("id_cartao").isNull(), "null_card")
        .when(~card_found, "unknown_card")
        .when(F.col("id_conta").isNull(), "null_account")
        .when(~F.col("account_found"), "unknown_account")
        .when(F.col("id_associado").isNull(), "null_holder")
        .when(~F.col("holder_found"), "unknown_holder")
    )
    return t.withColumn("reason", reason)


def join_loss_report(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, members: DataFrame
) -> DataFrame:
    """Transactions kept after each lookup of the Silver build, counted per card before the lookups."""
    per_card = transactions.groupBy("id_cartao").agg(F.count(F.lit(1)).alias("n"))
    c = classify_transactions(per_card, cards, accounts, members)
    count = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0))
    ok_card = F.col("reason").isNull() | ~F.col("reason").isin("null_card", "unknown_card")
    ok_account = ok_card & (
        F.col("reason").isNull() | F.col("reason").isin("null_holder", "unknown_holder")
    )
    ok_holder = F.col("reason").isNull()
    counts = c.agg(
        count(F.lit(True)).alias("transactions"),
        count(ok_card).alias("with_card"),
        count(ok_account).alias("with_account"),
        count(ok_holder).alias("with_holder"),
    )
    stages = ["transactions", "with_card", "with_account", "with_holder"]
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("stage"),
                        F.lit(i + 1).alias("stage_order"),
                        F.col(s).alias("rows"),
                        (F.col(stages[i - 1]) - F.col(s) if i else F.lit(0).cast("bigint")).alias(
                            "lost"
                        ),
                    )
                    for i, s in enumerate(stages)
                ]
            )
        )
    )
    return rows


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent id."""
    parts = []
    for name in ("conta", "cartao", "movimento"):
        spec = SPECS[name]
        child = tables[name]
        for ref in spec.references:
            missing = orphans(child, ref.column, tables[ref.parent])
            parts.append(
                missing.select(
                    F.lit(name).alias("child_table"),
                    F.lit(ref.column).alias("fk_column"),
                    F.col("id").alias("child_id"),
                    F.col(ref.column).alias("missing_id"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_ids(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """The distinct non-null values of ``fk``, as ``missing_id``, that match no ``parent.pk``; a stored table.

    Rows are reduced to distinct references within each task before anything is shuffled."""
    referred = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("missing_id")).distinct()
    return stored(referred.join(parent, F.col("missing_id") == parent[pk], "left_anti"), "missing-ids")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """Rows of ``child`` whose non-null ``fk`` matches no ``parent.pk``.

    The missing ids are found first. They are usually few, so the rows that hold one are
    picked out of ``child`` without a shuffle."""
    return child.join(missing_ids(child, fk, parent, pk), F.col(fk) == F.col("missing_id"), "left_semi")
