"""Report jobs over the source tables: spend, activity, rankings, sketches.

Each job takes ``(spark, root)`` and returns a DataFrame. The ``*_SQL``
constants state the same results as plain SQL over the source tables, for
checks on small data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import reports as r
from cardlake.sources.tables import read_table, read_tables


def _t(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movimento")


def spend_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count, total and average per normalized category."""
    return r.spend_by_category_month(_t(spark, root))


def spend_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Per card holder: transactions, total, first and last purchase."""
    t = read_tables(spark, root, "movimento", "cartao", "associado")
    return r.spend_by_member(t["movimento"], t["cartao"], t["associado"])


def spend_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, transactions and spend per normalized account type."""
    t = read_tables(spark, root, "movimento", "cartao", "conta")
    return r.spend_by_account_type(t["movimento"], t["cartao"], t["conta"])


def spend_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Spenders, transactions and spend per ten-year age band of the holder."""
    t = read_tables(spark, root, "movimento", "cartao", "associado")
    return r.spend_by_age_band(t["movimento"], t["cartao"], t["associado"])


def monthly_spend_per_card(spark: SparkSession, root: str) -> DataFrame:
    """Per card and month: transactions and spend."""
    return r.monthly_spend_per_card(_t(spark, root))


def category_pivot_per_member(spark: SparkSession, root: str) -> DataFrame:
    """One row per holder with spend per category in columns."""
    t = read_tables(spark, root, "movimento", "cartao", "associado")
    return r.category_pivot_per_member(t["movimento"], t["cartao"], t["associado"])


def category_share_per_member(spark: SparkSession, root: str) -> DataFrame:
    """Per holder and category: spend and its share of the holder's spend."""
    t = read_tables(spark, root, "movimento", "cartao", "associado")
    return r.category_share_per_member(t["movimento"], t["cartao"], t["associado"])


def spend_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Spend by account type and category with subtotals and a grand total."""
    t = read_tables(spark, root, "movimento", "cartao", "conta")
    return r.spend_rollup(t["movimento"], t["cartao"], t["conta"])


def spend_cube(spark: SparkSession, root: str) -> DataFrame:
    """Spend by category and month with every subtotal."""
    return r.spend_cube(_t(spark, root))


def top_members_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The 100 holders with the highest spend."""
    t = read_tables(spark, root, "movimento", "cartao", "associado")
    return r.top_members_by_spend(t["movimento"], t["cartao"], t["associado"])


def top_transactions_per_card(spark: SparkSession, root: str) -> DataFrame:
    """The three largest purchases of every card."""
    return r.top_transactions_per_card(_t(spark, root))


def hot_card_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest cards and their share of all transactions."""
    return r.hot_card_report(_t(spark, root))


def monthly_active_cards(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cards and transactions per month."""
    return r.monthly_active_cards(_t(spark, root))


def member_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Holders active k months after their first purchase month."""
    t = read_tables(spark, root, "movimento", "cartao", "associado")
    return r.member_cohort_retention(t["movimento"], t["cartao"], t["associado"])


def month_over_month_member_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's monthly spend against the month before."""
    t = read_tables(spark, root, "movimento", "cartao", "associado")
    return r.month_over_month_member_spend(t["movimento"], t["cartao"], t["associado"])


def daily_spend_gapfilled(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and spend with zero-filled days."""
    return r.daily_spend_gapfilled(_t(spark, root))


def median_amount_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median amount per category."""
    return r.median_amount_per_category(_t(spark, root))


def approx_amount_quantiles_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per category."""
    return r.approx_amount_quantiles_per_category(_t(spark, root))


def approx_distinct_cards_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cards per day."""
    return r.approx_distinct_cards_per_day(_t(spark, root))


def approx_heavy_hitter_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards carrying at least 1% of the transactions with a card."""
    return r.heavy_hitter_cards(_t(spark, root))


def stratified_sample_by_category(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 1% sample of transactions within each category."""
    return r.stratified_sample_by_category(_t(spark, root))


def twin_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Possible double charges: equal card, amount, category and time."""
    return r.twin_transactions(_t(spark, root))


def shared_card_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Card numbers carried by more than one card."""
    return r.shared_card_numbers(read_table(spark, root, "cartao"))


def shared_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses, ignoring case and blanks, used by several members."""
    return r.shared_emails(read_table(spark, root, "associado"))


def category_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every raw description with its normalized category and row count."""
    return r.category_variants(_t(spark, root))


def transactions_before_account_opening(spark: SparkSession, root: str) -> DataFrame:
    """Transactions dated before their card's account was opened."""
    t = read_tables(spark, root, "movimento", "cartao", "conta")
    return r.transactions_before_account_opening(t["movimento"], t["cartao"], t["conta"])


def holder_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose holder does not own the card's account, with their spend."""
    t = read_tables(spark, root, "movimento", "cartao", "conta")
    return r.holder_owner_mismatch(t["movimento"], t["cartao"], t["conta"])


def members_without_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Members who hold no card with any transaction."""
    t = read_tables(spark, root, "movimento", "cartao", "associado")
    return r.members_without_transactions(t["movimento"], t["cartao"], t["associado"])


def member_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per member: accounts owned, cards held, their transactions and spend."""
    t = read_tables(spark, root, "movimento", "cartao", "conta", "associado")
    return r.member_product_counts(t["movimento"], t["cartao"], t["conta"], t["associado"])


def dormant_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards unused in the 90 days up to the latest transaction, for retention and fraud review."""
    t = read_tables(spark, root, "movimento", "cartao")
    return r.dormant_cards(t["movimento"], t["cartao"])


def unmatched_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Reversals with no earlier purchase of the same amount on the same card."""
    return r.unmatched_reversals(_t(spark, root))


def card_activation_delay(spark: SparkSession, root: str) -> DataFrame:
    """Days from each account's opening to its card's first purchase."""
    t = read_tables(spark, root, "movimento", "cartao", "conta")
    return r.card_activation_delay(t["movimento"], t["cartao"], t["conta"])


# Normalized category and account type, as SQL over the raw text.
CATEGORY_SQL = "lower(strip_accents(regexp_replace(des_transacao, '^\\s+|\\s+$', '', 'g')))"
TIPO_SQL = "upper(strip_accents(regexp_replace(tipo, '^\\s+|\\s+$', '', 'g')))"
MONTH_SQL = "CAST(date_trunc('month', data_movimento) AS DATE)"

SPEND_BY_CATEGORY_MONTH_SQL = f"""
SELECT {MONTH_SQL} AS month, {CATEGORY_SQL} AS category, count(*) AS transactions,
       CAST(sum(vlr_transacao) AS DECIMAL(20,2)) AS total,
       CAST(sum(vlr_transacao) AS DOUBLE) / nullif(count(vlr_transacao), 0) AS average
FROM movimento WHERE data_movimento IS NOT NULL GROUP BY 1, 2
"""

SPEND_BY_MEMBER_SQL = """
SELECT a.id AS id_associado, a.nome, a.sobrenome, count(*) AS transactions,
       CAST(sum(m.vlr_transacao) AS DECIMAL(20,2)) AS total,
       min(m.data_movimento) AS first_at, max(m.data_movimento) AS last_at
FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN associado a ON c.id_associado = a.id
GROUP BY a.id, a.nome, a.sobrenome
"""

SPEND_BY_ACCOUNT_TYPE_SQL = f"""
SELECT {TIPO_SQL} AS tipo, count(DISTINCT t.id) AS accounts, count(*) AS transactions,
       CAST(sum(m.vlr_transacao) AS DECIMAL(20,2)) AS total
FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN conta t ON c.id_conta = t.id
GROUP BY 1
"""

SPEND_BY_AGE_BAND_SQL = """
SELECT CAST(floor(a.idade / 10) * 10 AS INTEGER) AS age_band, count(DISTINCT a.id) AS members,
       count(*) AS transactions, CAST(sum(m.vlr_transacao) AS DECIMAL(20,2)) AS total,
       CAST(sum(m.vlr_transacao) AS DOUBLE) / nullif(count(m.vlr_transacao), 0) AS average
FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN associado a ON c.id_associado = a.id
GROUP BY 1
"""

MONTHLY_SPEND_PER_CARD_SQL = f"""
SELECT id_cartao, {MONTH_SQL} AS month, count(*) AS transactions,
       CAST(sum(vlr_transacao) AS DECIMAL(20,2)) AS total
FROM movimento WHERE id_cartao IS NOT NULL AND data_movimento IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_PIVOT_PER_MEMBER_SQL = f"""
WITH x AS (
  SELECT c.id_associado, {CATEGORY_SQL} AS category, m.vlr_transacao AS v
  FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN associado a ON c.id_associado = a.id
)
SELECT id_associado,
  CAST(coalesce(sum(v) FILTER (WHERE category = 'supermercado'), 0) AS DECIMAL(20,2)) AS supermercado,
  CAST(coalesce(sum(v) FILTER (WHERE category = 'restaurante'), 0) AS DECIMAL(20,2)) AS restaurante,
  CAST(coalesce(sum(v) FILTER (WHERE category = 'farmacia'), 0) AS DECIMAL(20,2)) AS farmacia,
  CAST(coalesce(sum(v) FILTER (WHERE category = 'combustivel'), 0) AS DECIMAL(20,2)) AS combustivel,
  CAST(coalesce(sum(v) FILTER (WHERE category = 'online'), 0) AS DECIMAL(20,2)) AS online,
  CAST(coalesce(sum(v) FILTER (WHERE category IS NULL OR category NOT IN
      ('supermercado', 'restaurante', 'farmacia', 'combustivel', 'online')), 0) AS DECIMAL(20,2)) AS other,
  CAST(coalesce(sum(v), 0) AS DECIMAL(20,2)) AS total
FROM x GROUP BY id_associado
"""

CATEGORY_SHARE_PER_MEMBER_SQL = f"""
WITH x AS (
  SELECT c.id_associado, {CATEGORY_SQL} AS category, CAST(sum(m.vlr_transacao) AS DECIMAL(20,2)) AS total
  FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN associado a ON c.id_associado = a.id
  WHERE m.vlr_transacao IS NOT NULL GROUP BY 1, 2
)
SELECT id_associado, category, total,
       CASE WHEN sum(total) OVER (PARTITION BY id_associado) = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY id_associado) AS DOUBLE) END
         AS share
FROM x
"""

SPEND_ROLLUP_SQL = f"""
WITH x AS (
  SELECT {TIPO_SQL} AS tipo, {CATEGORY_SQL} AS category, m.vlr_transacao AS v
  FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN conta t ON c.id_conta = t.id
)
SELECT CASE grouping(tipo, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'tipo' ELSE 'total' END AS level,
       tipo, category, count(*) AS transactions, CAST(sum(v) AS DECIMAL(20,2)) AS total
FROM x GROUP BY ROLLUP (tipo, category)
"""

SPEND_CUBE_SQL = f"""
WITH x AS (
  SELECT {CATEGORY_SQL} AS category, {MONTH_SQL} AS month, vlr_transacao AS v
  FROM movimento WHERE data_movimento IS NOT NULL
)
SELECT CASE grouping(category, month) WHEN 0 THEN 'detail' WHEN 1 THEN 'category'
            WHEN 2 THEN 'month' ELSE 'total' END AS level,
       category, month, count(*) AS transactions, CAST(sum(v) AS DECIMAL(20,2)) AS total
FROM x GROUP BY CUBE (category, month)
"""

TOP_MEMBERS_BY_SPEND_SQL = """
WITH h AS (
  SELECT c.id_associado, CAST(sum(m.vlr_transacao) AS DECIMAL(20,2)) AS total, count(*) AS transactions
  FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN associado a ON c.id_associado = a.id
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, id_associado) AS INTEGER) AS rank,
       id_associado, total, transactions
FROM h WHERE total IS NOT NULL
ORDER BY total DESC, id_associado LIMIT 100
"""

TOP_TRANSACTIONS_PER_CARD_SQL = """
SELECT id_cartao, rank, id, vlr_transacao, data_movimento FROM (
  SELECT id_cartao, CAST(row_number() OVER (PARTITION BY id_cartao ORDER BY vlr_transacao DESC, id)
         AS INTEGER) AS rank, id, vlr_transacao, data_movimento
  FROM movimento WHERE id_cartao IS NOT NULL AND vlr_transacao IS NOT NULL
) WHERE rank <= 3
"""

HOT_CARD_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, id_cartao) AS INTEGER) AS rank, id_cartao,
       n AS transactions, CAST(n AS DOUBLE) / (SELECT count(*) FROM movimento) AS share
FROM (SELECT id_cartao, count(*) AS n FROM movimento WHERE id_cartao IS NOT NULL GROUP BY 1)
ORDER BY n DESC, id_cartao LIMIT 10
"""

MONTHLY_ACTIVE_CARDS_SQL = f"""
SELECT {MONTH_SQL} AS month, count(DISTINCT id_cartao) AS active_cards, count(*) AS transactions
FROM movimento WHERE data_movimento IS NOT NULL GROUP BY 1
"""

MEMBER_COHORT_RETENTION_SQL = f"""
WITH hm AS (
  SELECT DISTINCT c.id_associado, {MONTH_SQL} AS month
  FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN associado a ON c.id_associado = a.id
  WHERE m.data_movimento IS NOT NULL
), co AS (SELECT id_associado, min(month) AS cohort_month FROM hm GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_month,
       CAST(date_diff('month', co.cohort_month, hm.month) AS INTEGER) AS month_offset,
       count(*) AS active_members, any_value(sz.cohort_size) AS cohort_size
FROM hm JOIN co USING (id_associado) JOIN sz USING (cohort_month)
GROUP BY 1, 2
"""

MONTH_OVER_MONTH_MEMBER_SPEND_SQL = f"""
WITH x AS (
  SELECT c.id_associado, {MONTH_SQL} AS month, CAST(sum(m.vlr_transacao) AS DECIMAL(20,2)) AS total
  FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN associado a ON c.id_associado = a.id
  WHERE m.data_movimento IS NOT NULL AND m.vlr_transacao IS NOT NULL GROUP BY 1, 2
)
SELECT x.id_associado, x.month, x.total, p.total AS prev_total,
       CASE WHEN p.total IS NULL OR p.total = 0 THEN NULL
            ELSE CAST(x.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) * 100 END AS change_pct
FROM x LEFT JOIN x p ON p.id_associado = x.id_associado
  AND p.month = CAST(x.month - INTERVAL 1 MONTH AS DATE)
"""

DAILY_SPEND_GAPFILLED_SQL = """
WITH d AS (
  SELECT CAST(data_movimento AS DATE) AS day, count(*) AS n, sum(vlr_transacao) AS s
  FROM movimento WHERE data_movimento IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
)
SELECT cal.day, coalesce(d.n, 0) AS transactions, CAST(coalesce(d.s, 0) AS DECIMAL(20,2)) AS total
FROM cal LEFT JOIN d USING (day)
"""

MEDIAN_AMOUNT_PER_CATEGORY_SQL = f"""
WITH x AS (
  SELECT {CATEGORY_SQL} AS category, vlr_transacao AS v,
         row_number() OVER (PARTITION BY {CATEGORY_SQL} ORDER BY vlr_transacao) AS pos,
         count(*) OVER (PARTITION BY {CATEGORY_SQL}) AS n
  FROM movimento WHERE vlr_transacao IS NOT NULL
)
SELECT category, n AS amounts, v AS median FROM x WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
"""

APPROX_DISTINCT_CARDS_PER_DAY_SQL = """
SELECT CAST(data_movimento AS DATE) AS day, CAST(count(DISTINCT id_cartao) AS DOUBLE) AS cards_estimate
FROM movimento WHERE data_movimento IS NOT NULL AND id_cartao IS NOT NULL GROUP BY 1
"""

APPROX_HEAVY_HITTER_CARDS_SQL = """
SELECT id_cartao, CAST(count(*) AS DOUBLE) AS transactions_estimate
FROM movimento WHERE id_cartao IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM movimento WHERE id_cartao IS NOT NULL)
"""

TWIN_TRANSACTIONS_SQL = """
SELECT min(id) AS first_id, id_cartao, vlr_transacao, des_transacao, data_movimento,
       count(*) AS copies, list_sort(list(id)) AS ids
FROM movimento GROUP BY id_cartao, vlr_transacao, des_transacao, data_movimento
HAVING count(*) >= 2
"""

SHARED_CARD_NUMBERS_SQL = """
SELECT num_cartao, count(*) AS cards, list_sort(list(id)) AS card_ids
FROM cartao WHERE num_cartao IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

SHARED_EMAILS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, count(*) AS members,
       list_sort(list(id)) AS member_ids
FROM associado WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

CATEGORY_VARIANTS_SQL = f"""
SELECT des_transacao, {CATEGORY_SQL} AS category, count(*) AS row_count
FROM movimento GROUP BY des_transacao
"""

TRANSACTIONS_BEFORE_ACCOUNT_OPENING_SQL = """
SELECT m.id, m.id_cartao, c.id_conta, m.data_movimento, t.data_criacao,
       CAST(date_diff('day', CAST(m.data_movimento AS DATE), CAST(t.data_criacao AS DATE)) AS INTEGER)
         AS days_before
FROM movimento m JOIN cartao c ON m.id_cartao = c.id JOIN conta t ON c.id_conta = t.id
WHERE m.data_movimento < t.data_criacao
"""

HOLDER_OWNER_MISMATCH_SQL = """
SELECT c.id, c.id_conta, c.id_associado AS holder_id, t.id_associado AS owner_id,
       (SELECT count(*) FROM movimento m WHERE m.id_cartao = c.id) AS transactions,
       CAST(coalesce((SELECT sum(vlr_transacao) FROM movimento m WHERE m.id_cartao = c.id), 0)
            AS DECIMAL(20,2)) AS total
FROM cartao c JOIN conta t ON c.id_conta = t.id
WHERE c.id_associado IS NOT NULL AND t.id_associado IS NOT NULL AND c.id_associado <> t.id_associado
"""

MEMBERS_WITHOUT_TRANSACTIONS_SQL = """
SELECT a.id, a.nome, a.sobrenome,
       EXISTS (SELECT 1 FROM cartao c WHERE c.id_associado = a.id) AS holds_card
FROM associado a
WHERE NOT EXISTS (
  SELECT 1 FROM cartao c JOIN movimento m ON m.id_cartao = c.id WHERE c.id_associado = a.id
)
"""

MEMBER_PRODUCT_COUNTS_SQL = """
SELECT a.id,
  (SELECT count(*) FROM conta t WHERE t.id_associado = a.id) AS accounts,
  (SELECT count(*) FROM cartao c WHERE c.id_associado = a.id) AS cards,
  (SELECT count(*) FROM cartao c JOIN movimento m ON m.id_cartao = c.id WHERE c.id_associado = a.id)
    AS transactions,
  CAST(coalesce((SELECT sum(m.vlr_transacao) FROM cartao c JOIN movimento m ON m.id_cartao = c.id
                 WHERE c.id_associado = a.id), 0) AS DECIMAL(20,2)) AS total
FROM associado a
"""

DORMANT_CARDS_SQL = """
WITH m AS (SELECT max(data_movimento) AS as_of FROM movimento),
last AS (SELECT id_cartao, max(data_movimento) AS last_used_at FROM movimento
         WHERE id_cartao IS NOT NULL GROUP BY 1)
SELECT c.id, c.id_conta, c.id_associado, l.last_used_at,
       CAST(date_diff('day', CAST(l.last_used_at AS DATE), CAST(m.as_of AS DATE)) AS INTEGER)
         AS days_since_last_use
FROM cartao c LEFT JOIN last l ON l.id_cartao = c.id, m
WHERE l.last_used_at IS NULL OR l.last_used_at <= m.as_of - INTERVAL 90 DAY
"""

UNMATCHED_REVERSALS_SQL = """
WITH p AS (
  SELECT id_cartao, vlr_transacao AS amount, min(data_movimento) AS first_purchase FROM movimento
  WHERE vlr_transacao > 0 AND id_cartao IS NOT NULL AND data_movimento IS NOT NULL GROUP BY 1, 2
)
SELECT r.id, r.id_cartao, r.vlr_transacao, r.data_movimento
FROM movimento r LEFT JOIN p ON p.id_cartao = r.id_cartao AND p.amount = -r.vlr_transacao
WHERE r.vlr_transacao < 0
  AND NOT coalesce(p.first_purchase < r.data_movimento, FALSE)
"""

CARD_ACTIVATION_DELAY_SQL = """
WITH f AS (SELECT id_cartao, min(data_movimento) AS first_used_at FROM movimento
           WHERE id_cartao IS NOT NULL AND vlr_transacao > 0 GROUP BY 1)
SELECT c.id, c.id_conta, t.data_criacao, f.first_used_at,
       CAST(date_diff('day', CAST(t.data_criacao AS DATE), CAST(f.first_used_at AS DATE)) AS INTEGER)
         AS days_to_first_use
FROM cartao c JOIN conta t ON c.id_conta = t.id JOIN f ON f.id_cartao = c.id
WHERE f.first_used_at IS NOT NULL AND t.data_criacao IS NOT NULL
"""
