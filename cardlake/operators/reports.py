"""Spend reports over card transactions.

Two rules keep these cheap and skew-proof at any size:

* Aggregate transactions before joining. Reports per holder, account or age
  band first reduce transactions to one row per card (or per card and raw
  description) with a partial, map-side-combined aggregate; only that reduced
  table is joined to cards, accounts and members. A card that carries a third
  of all transactions becomes a single row before any shuffle of it.
* Normalize after reducing. Category keys (trim, accents, case) are computed
  on the distinct raw descriptions that survive the first aggregate, not on
  every transaction, and the groups are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.draws import draw_unit
from cardlake.functions.text import account_type_key, category_key, trim_ws
from cardlake.model import TOTAL
from cardlake.operators.lookups import card_holders

CATEGORY_COLUMNS = ("supermercado", "restaurante", "farmacia", "combustivel", "online")


def month_of(c: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(c), "MM")


def as_total(c: Column) -> Column:
    return c.cast(TOTAL)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is null or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def per_card(transactions: DataFrame, *extra: str | Column) -> DataFrame:
    """Transactions reduced to one row per card (and ``extra`` keys): rows,
    non-null amounts, their sum, and first and last time."""
    return transactions.where(F.col("id_cartao").isNotNull()).groupBy("id_cartao", *extra).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("vlr_transacao").alias("n_amounts"),
        F.sum("vlr_transacao").alias("total"),
        F.min("data_movimento").alias("first_at"),
        F.max("data_movimento").alias("last_at"),
    )


def with_category(df: DataFrame, raw: str = "des_transacao") -> DataFrame:
    """Adds ``category`` to rows already reduced per raw description."""
    return df.withColumn("category", category_key(F.col(raw)))


def spend_by_category_month(transactions: DataFrame) -> DataFrame:
    reduced = (
        transactions.where(F.col("data_movimento").isNotNull())
        .groupBy(month_of(F.col("data_movimento")).alias("month"), "des_transacao")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("vlr_transacao").alias("n_amounts"),
            F.sum("vlr_transacao").alias("total"),
        )
    )
    merged = with_category(reduced).groupBy("month", "category").agg(
        F.sum("n").alias("transactions"),
        as_total(F.sum("total")).alias("total"),
        F.sum("n_amounts").alias("n_amounts"),
    )
    return merged.select(
        "month",
        "category",
        "transactions",
        "total",
        ratio(F.col("total"), F.col("n_amounts")).alias("average"),
    )


def spend_by_member(transactions: DataFrame, cards: DataFrame, members: DataFrame) -> DataFrame:
    cards_per_holder = card_holders(cards, members)
    per_holder = (
        per_card(transactions)
        .join(cards_per_holder, "id_cartao")
        .groupBy("id_associado")
        .agg(
            F.sum("n").alias("transactions"),
            as_total(F.sum("total")).alias("total"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    names = members.select(F.col("id").alias("id_associado"), "nome", "sobrenome")
    return per_holder.join(names, "id_associado").select(
        "id_associado", "nome", "sobrenome", "transactions", "total", "first_at", "last_at"
    )


def spend_by_account_type(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    card_accounts = cards.select(F.col("id").alias("id_cartao"), "id_conta").join(
        accounts.select(F.col("id").alias("id_conta"), account_type_key(F.col("tipo")).alias("tipo")),
        "id_conta",
    )
    return (
        per_card(transactions)
        .join(card_accounts, "id_cartao")
        .groupBy("tipo")
        .agg(
            F.countDistinct("id_conta").alias("accounts"),
            F.sum("n").alias("transactions"),
            as_total(F.sum("total")).alias("total"),
        )
    )


def spend_by_age_band(transactions: DataFrame, cards: DataFrame, members: DataFrame) -> DataFrame:
    holders = cards.select(F.col("id").alias("id_cartao"), "id_associado").join(
        members.select(
            F.col("id").alias("id_associado"),
            (F.floor(F.col("idade") / 10) * 10).cast("int").alias("age_band"),
        ),
        "id_associado",
    )
    return (
        per_card(transactions)
        .join(holders, "id_cartao")
        .groupBy("age_band")
        .agg(
            F.countDistinct("id_associado").alias("members"),
            F.sum("n").alias("transactions"),
            as_total(F.sum("total")).alias("total"),
            F.sum("n_amounts").alias("n_amounts"),
        )
        .select(
            "age_band",
            "members",
            "transactions",
            "total",
            ratio(F.col("total"), F.col("n_amounts")).alias("average"),
        )
    )


def monthly_spend_per_card(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(F.col("id_cartao").isNotNull() & F.col("data_movimento").isNotNull())
        .groupBy("id_cartao", month_of(F.col("data_movimento")).alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), as_total(F.sum("vlr_transacao")).alias("total"))
    )


def _holder_category_totals(
    transactions: DataFrame, cards: DataFrame, members: DataFrame
) -> DataFrame:
    reduced = per_card(transactions, "des_transacao")
    return with_category(reduced).join(card_holders(cards, members), "id_cartao")


def category_pivot_per_member(
    transactions: DataFrame, cards: DataFrame, members: DataFrame
) -> DataFrame:
    rows = _holder_category_totals(transactions, cards, members)
    zero = F.lit(0).cast(TOTAL)

    def total_where(cond: Column) -> Column:
        return F.coalesce(as_total(F.sum(F.when(cond, F.col("total")))), zero)

    named = F.col("category").isin(*CATEGORY_COLUMNS)
    return rows.groupBy("id_associado").agg(
        *[total_where(F.col("category") == c).alias(c) for c in CATEGORY_COLUMNS],
        total_where(~named | F.col("category").isNull()).alias("other"),
        F.coalesce(as_total(F.sum("total")), zero).alias("total"),
    )


def category_share_per_member(
    transactions: DataFrame, cards: DataFrame, members: DataFrame
) -> DataFrame:
    amounts = transactions.where(F.col("vlr_transacao").isNotNull())
    rows = _holder_category_totals(amounts, cards, members)
    per = rows.groupBy("id_associado", "category").agg(as_total(F.sum("total")).alias("total"))
    holder_total = F.sum("total").over(Window.partitionBy("id_associado"))
    return per.select(
        "id_associado", "category", "total", ratio(F.col("total"), holder_total).alias("share")
    )


def _with_grand_total(levels: DataFrame, rows: DataFrame) -> DataFrame:
    """Replaces the total row of grouped ``levels`` by one that is there even without any rows."""
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("transactions"), as_total(F.sum("total")).alias("total"))
    return levels.where("level != 'total'").unionByName(
        total.withColumn("level", F.lit("total")), allowMissingColumns=True
    )


def spend_rollup(transactions: DataFrame, cards: DataFrame, accounts: DataFrame) -> DataFrame:
    card_accounts = cards.select(F.col("id").alias("id_cartao"), "id_conta").join(
        accounts.select(F.col("id").alias("id_conta"), account_type_key(F.col("tipo")).alias("tipo")),
        "id_conta",
    )
    rows = with_category(per_card(transactions, "des_transacao")).join(card_accounts, "id_cartao")
    g = (
        rows.rollup("tipo", "category")
        .agg(
            F.sum("n").alias("transactions"),
            as_total(F.sum("total")).alias("total"),
            F.grouping_id().alias("gid"),
        )
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "tipo").otherwise("total")
    return _with_grand_total(g.select(level.alias("level"), "tipo", "category", "transactions", "total"), rows)


def spend_cube(transactions: DataFrame) -> DataFrame:
    reduced = (
        transactions.where(F.col("data_movimento").isNotNull())
        .groupBy("des_transacao", month_of(F.col("data_movimento")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("vlr_transacao").alias("total"))
    )
    g = (
        with_category(reduced)
        .cube("category", "month")
        .agg(
            F.sum("n").alias("transactions"),
            as_total(F.sum("total")).alias("total"),
            F.grouping_id().alias("gid"),
        )
    )
    level = (
        F.when(F.col("gid") == 0, "detail")
        .when(F.col("gid") == 1, "category")
        .when(F.col("gid") == 2, "month")
        .otherwise("total")
    )
    return _with_grand_total(g.select(level.alias("level"), "category", "month", "transactions", "total"), reduced)


def holder_totals(transactions: DataFrame, cards: DataFrame, members: DataFrame) -> DataFrame:
    return (
        per_card(transactions)
        .join(card_holders(cards, members), "id_cartao")
        .groupBy("id_associado")
        .agg(as_total(F.sum("total")).alias("total"), F.sum("n").alias("transactions"))
    )


def top_members_by_spend(
    transactions: DataFrame, cards: DataFrame, members: DataFrame, k: int = 100
) -> DataFrame:
    """The ``k`` holders with the highest spend; each task keeps only its best
    ``k`` before one small merge."""
    ranked = (
        holder_totals(transactions, cards, members)
        .where(F.col("total").isNotNull())
        .orderBy(F.col("total").desc(), F.col("id_associado").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("total").desc(), F.col("id_associado").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "id_associado", "total", "transactions"
    )


def top_transactions_per_card(transactions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest transactions of every card.

    Each task keeps only its best ``k`` rows of a card before the shuffle, so a
    hot card sends no more than ``k`` rows from each.
    """
    rows = transactions.where(F.col("id_cartao").isNotNull() & F.col("vlr_transacao").isNotNull())
    best = Window.partitionBy("id_cartao").orderBy(F.col("vlr_transacao").desc(), F.col("id").asc())
    return rows.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select(
        "id_cartao", "rank", "id", "vlr_transacao", "data_movimento"
    )


def hot_card_report(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest cards and their share of all transactions."""
    all_rows = transactions.select(F.count(F.lit(1))).scalar()
    counts = transactions.where(F.col("id_cartao").isNotNull()).groupBy("id_cartao").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    top = counts.orderBy(F.col("transactions").desc(), F.col("id_cartao").asc()).limit(k)
    w = Window.orderBy(F.col("transactions").desc(), F.col("id_cartao").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id_cartao",
        "transactions",
        (F.col("transactions") / all_rows).cast("double").alias("share"),
    )


def monthly_active_cards(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(F.col("data_movimento").isNotNull())
        .groupBy(month_of(F.col("data_movimento")).alias("month"))
        .agg(
            F.countDistinct("id_cartao").alias("active_cards"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def member_cohort_retention(
    transactions: DataFrame, cards: DataFrame, members: DataFrame
) -> DataFrame:
    card_months = (
        transactions.where(F.col("data_movimento").isNotNull() & F.col("id_cartao").isNotNull())
        .select("id_cartao", month_of(F.col("data_movimento")).alias("month"))
        .distinct()
    )
    holder_months = (
        card_months.join(card_holders(cards, members), "id_cartao")
        .select("id_associado", "month")
        .distinct()
    )
    cohorts = holder_months.groupBy("id_associado").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        holder_months.join(cohorts, "id_associado")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_members", "cohort_size"
    )


def month_over_month_member_spend(
    transactions: DataFrame, cards: DataFrame, members: DataFrame
) -> DataFrame:
    rows = transactions.where(
        F.col("data_movimento").isNotNull() & F.col("vlr_transacao").isNotNull()
    )
    monthly = (
        per_card(rows, month_of(F.col("data_movimento")).alias("month"))
        .join(card_holders(cards, members), "id_cartao")
        .groupBy("id_associado", "month")
        .agg(as_total(F.sum("total")).alias("total"))
    )
    w = Window.partitionBy("id_associado").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("total").over(w))
    out = monthly.withColumn("prev_total", prev_total)
    change = F.when(
        F.col("prev_total") != 0,
        (F.col("total") - F.col("prev_total")).cast("double") / F.col("prev_total").cast("double") * 100,
    )
    return out.select("id_associado", "month", "total", "prev_total", change.alias("change_pct"))


def daily_spend_gapfilled(transactions: DataFrame) -> DataFrame:
    """Daily count and spend with every date between the first and last present.

    The calendar is generated from the daily aggregate's bounds: its size
    depends on the time span, not on the number of transactions.
    """
    daily = (
        transactions.where(F.col("data_movimento").isNotNull())
        .groupBy(F.to_date("data_movimento").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("vlr_transacao").alias("s"))
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(as_total(F.col("s")), F.lit(0).cast(TOTAL)).alias("total"),
    )


def median_amount_per_category(transactions: DataFrame) -> DataFrame:
    """Exact lower median per category from a value histogram.

    Amounts are counted per (category, amount), a table bounded by the number
    of distinct amounts rather than by rows; the running count over that
    histogram finds the amount at position ceil(n / 2).
    """
    reduced = (
        transactions.where(F.col("vlr_transacao").isNotNull())
        .groupBy("des_transacao", "vlr_transacao")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    hist = with_category(reduced).groupBy("category", "vlr_transacao").agg(F.sum("c").alias("c"))
    by_cat = Window.partitionBy("category")
    running = Window.partitionBy("category").orderBy("vlr_transacao").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    h = hist.select(
        "category",
        "vlr_transacao",
        F.sum("c").over(by_cat).alias("amounts"),
        F.sum("c").over(running).alias("cum"),
        "c",
    )
    target = F.ceil(F.col("amounts") / 2)
    return h.where((F.col("cum") >= target) & (F.col("cum") - F.col("c") < target)).select(
        "category", "amounts", F.col("vlr_transacao").alias("median")
    )


def approx_amount_quantiles_per_category(
    transactions: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles per category (mergeable
    quantile sketches; rank error at most n / accuracy)."""
    rows = transactions.where(F.col("vlr_transacao").isNotNull()).select(
        category_key(F.col("des_transacao")).alias("category"),
        F.col("vlr_transacao").cast("double").alias("v"),
    )
    q = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("amounts"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "category",
        "amounts",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_cards_per_day(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per day."""
    return (
        transactions.where(F.col("data_movimento").isNotNull() & F.col("id_cartao").isNotNull())
        .groupBy(F.to_date("data_movimento").alias("day"))
        .agg(F.approx_count_distinct("id_cartao", rsd).cast("double").alias("cards_estimate"))
    )


def heavy_hitter_cards(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cards carrying at least ``min_share`` of the transactions with a card.

    Per-card counts are combined map-side before the shuffle, so exact counts
    cost one small aggregate; the reported counts carry no estimation error.
    """
    rows = transactions.where(F.col("id_cartao").isNotNull())
    n = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("id_cartao").agg(F.count(F.lit(1)).alias("c"))
    return counts.where(F.col("c") >= n * F.lit(min_share)).select(
        "id_cartao", F.col("c").cast("double").alias("transactions_estimate")
    )


def stratified_sample_by_category(
    transactions: DataFrame, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Bernoulli sample at ``fraction`` within every category; whether a row
    is kept depends only on the seed and its id, never on partitioning."""
    kept = transactions.where(draw_unit(seed, "sample", F.col("id")) < fraction)
    return kept.withColumn("category", category_key(F.col("des_transacao")))


def twin_transactions(transactions: DataFrame) -> DataFrame:
    keys = ["id_cartao", "vlr_transacao", "des_transacao", "data_movimento"]
    g = transactions.groupBy(*keys).agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return g.where(F.col("copies") >= 2).select("first_id", *keys, "copies", "ids")


def shared_card_numbers(cards: DataFrame) -> DataFrame:
    g = (
        cards.where(F.col("num_cartao").isNotNull())
        .groupBy("num_cartao")
        .agg(F.count(F.lit(1)).alias("cards"), F.array_sort(F.collect_list("id")).alias("card_ids"))
    )
    return g.where(F.col("cards") >= 2)


def shared_emails(members: DataFrame) -> DataFrame:
    g = (
        members.where(F.col("email").isNotNull())
        .groupBy(F.lower(trim_ws(F.col("email"))).alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("members"), F.array_sort(F.collect_list("id")).alias("member_ids")
        )
    )
    return g.where(F.col("members") >= 2)


def category_variants(transactions: DataFrame) -> DataFrame:
    counts = transactions.groupBy("des_transacao").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        "des_transacao", category_key(F.col("des_transacao")).alias("category"), "row_count"
    )


def transactions_before_account_opening(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    card_accounts = cards.select(F.col("id").alias("id_cartao"), "id_conta").join(
        accounts.select(F.col("id").alias("id_conta"), "data_criacao"), "id_conta"
    )
    t = transactions.select("id", "id_cartao", "data_movimento")
    j = t.join(card_accounts, "id_cartao")
    early = j.where(F.col("data_movimento") < F.col("data_criacao"))
    return early.select(
        "id",
        "id_cartao",
        "id_conta",
        "data_movimento",
        "data_criacao",
        F.datediff(F.to_date("data_criacao"), F.to_date("data_movimento")).alias("days_before"),
    )


def holder_owner_mismatch(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    c = cards.select("id", "id_conta", F.col("id_associado").alias("holder_id"))
    a = accounts.select(F.col("id").alias("id_conta"), F.col("id_associado").alias("owner_id"))
    mism = c.join(a, "id_conta").where(
        F.col("holder_id").isNotNull()
        & F.col("owner_id").isNotNull()
        & (F.col("holder_id") != F.col("owner_id"))
    )
    spend = per_card(transactions).select(
        F.col("id_cartao").alias("id"), F.col("n"), F.col("total").alias("spent")
    )
    return mism.join(spend, "id", "left").select(
        "id",
        "id_conta",
        "holder_id",
        "owner_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(as_total(F.col("spent")), F.lit(0).cast(TOTAL)).alias("total"),
    )


def members_without_transactions(
    transactions: DataFrame, cards: DataFrame, members: DataFrame
) -> DataFrame:
    used_cards = transactions.where(F.col("id_cartao").isNotNull()).select("id_cartao").distinct()
    holders = cards.select(F.col("id").alias("id_cartao"), F.col("id_associado").alias("id"))
    active = holders.join(used_cards, "id_cartao", "left_semi").select("id").distinct()
    holding = holders.where(F.col("id").isNotNull()).select("id").distinct().withColumn(
        "holds_card", F.lit(True)
    )
    idle = members.select("id", "nome", "sobrenome").join(active, "id", "left_anti")
    return idle.join(holding, "id", "left").select(
        "id", "nome", "sobrenome", F.coalesce("holds_card", F.lit(False)).alias("holds_card")
    )


def member_product_counts(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, members: DataFrame
) -> DataFrame:
    owned = accounts.where(F.col("id_associado").isNotNull()).groupBy(
        F.col("id_associado").alias("id")
    ).agg(F.count(F.lit(1)).alias("accounts"))
    card_spend = per_card(transactions).select(
        F.col("id_cartao").alias("card_id"), "n", "total"
    )
    held = (
        cards.where(F.col("id_associado").isNotNull())
        .select(F.col("id").alias("card_id"), F.col("id_associado").alias("id"))
        .join(card_spend, "card_id", "left")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.sum("n").alias("transactions"),
            F.sum("total").alias("total"),
        )
    )
    out = members.select("id").join(owned, "id", "left").join(held, "id", "left")
    return out.select(
        "id",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(as_total(F.col("total")), F.lit(0).cast(TOTAL)).alias("total"),
    )


def dormant_cards(transactions: DataFrame, cards: DataFrame, days: int = 90) -> DataFrame:
    """Cards with no transaction in the ``days`` days up to the latest
    transaction time in the data (never-used cards included).

    Transactions are reduced to one last-use time per card before the join.
    """
    as_of = transactions.select(F.max("data_movimento")).scalar()
    last = transactions.where(F.col("id_cartao").isNotNull()).groupBy("id_cartao").agg(
        F.max("data_movimento").alias("last_used_at")
    )
    c = cards.select("id", "id_conta", "id_associado")
    j = c.join(last, c["id"] == last["id_cartao"], "left").drop("id_cartao")
    threshold = F.timestamp_add("DAY", F.lit(-days), as_of)
    dormant = j.where(F.col("last_used_at").isNull() | (F.col("last_used_at") <= threshold))
    return dormant.select(
        "id",
        "id_conta",
        "id_associado",
        "last_used_at",
        F.datediff(F.to_date(as_of), F.to_date("last_used_at")).alias("days_since_last_use"),
    )


def unmatched_reversals(transactions: DataFrame) -> DataFrame:
    """Reversals (negative amounts) with no earlier purchase of the same
    absolute amount on the same card: a refund without a visible sale.

    A reversal is matched exactly when the earliest purchase of its card and
    amount comes before it, so one aggregate per (card, amount) answers it;
    no purchase is ever paired with a reversal row by row.
    """
    purchases = (
        transactions.where(
            (F.col("vlr_transacao") > 0) & F.col("id_cartao").isNotNull() & F.col("data_movimento").isNotNull()
        )
        .groupBy("id_cartao", F.col("vlr_transacao").alias("_amount"))
        .agg(F.min("data_movimento").alias("_first_purchase"))
    )
    reversals = transactions.where(F.col("vlr_transacao") < 0).withColumn("_amount", -F.col("vlr_transacao"))
    j = reversals.join(purchases, ["id_cartao", "_amount"], "left")
    matched = F.col("_first_purchase").isNotNull() & (F.col("_first_purchase") < F.col("data_movimento"))
    return j.where(~F.coalesce(matched, F.lit(False))).select("id", "id_cartao", "vlr_transacao", "data_movimento")


def card_activation_delay(transactions: DataFrame, cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per used card on a known account: its first purchase time, the account's
    opening time and the whole days between their dates (negative when the
    first purchase predates the opening). Reversals are no purchases. Transactions
    are reduced to one first-use time per card before the join."""
    purchases = transactions.where(F.col("id_cartao").isNotNull() & (F.col("vlr_transacao") > 0))
    first = purchases.groupBy("id_cartao").agg(F.min("data_movimento").alias("first_used_at"))
    c = cards.select(F.col("id"), F.col("id_conta"))
    a = accounts.select(F.col("id").alias("id_conta"), "data_criacao")
    j = c.join(a, "id_conta").join(first, F.col("id") == F.col("id_cartao")).where(
        F.col("first_used_at").isNotNull() & F.col("data_criacao").isNotNull()
    )
    return j.select(
        "id",
        "id_conta",
        "data_criacao",
        "first_used_at",
        F.datediff(F.to_date("first_used_at"), F.to_date("data_criacao")).alias("days_to_first_use"),
    )
