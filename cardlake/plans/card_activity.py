"""Per-card activity jobs: running totals, gaps, rolling spend, sessions,
bursts and amount outliers, all parallel even for a hot card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import card_windows as cw
from cardlake.sources.tables import read_table


def _t(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movimento")


def card_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase's position in its card's history and the running spend."""
    return cw.card_running_total(_t(spark, root))


def time_between_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the same card's previous purchase."""
    return cw.time_between_transactions(_t(spark, root))


def rolling_7day_spend_per_card(spark: SparkSession, root: str) -> DataFrame:
    """The card's purchases and spend in the seven days up to each purchase."""
    return cw.rolling_7day_spend_per_card(_t(spark, root))


def card_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Purchase sessions per card, split by more than 30 idle minutes."""
    return cw.card_sessions(_t(spark, root))


def velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Cards with five or more purchases within some sixty minutes."""
    return cw.velocity_alerts(_t(spark, root))


def amount_outliers_per_card(spark: SparkSession, root: str) -> DataFrame:
    """Purchases beyond three standard deviations of their card's mean amount."""
    return cw.amount_outliers_per_card(_t(spark, root))


_ROWS = "(SELECT * FROM movimento WHERE id_cartao IS NOT NULL AND data_movimento IS NOT NULL)"

CARD_RUNNING_TOTAL_SQL = f"""
SELECT id, id_cartao, data_movimento, vlr_transacao,
       row_number() OVER w AS txn_number,
       CAST(sum(vlr_transacao) OVER w AS DECIMAL(20,2)) AS running_total
FROM {_ROWS}
WINDOW w AS (PARTITION BY id_cartao ORDER BY data_movimento, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TIME_BETWEEN_TRANSACTIONS_SQL = f"""
SELECT id, id_cartao, lag(id) OVER w AS prev_id,
       CAST(date_diff('microsecond', lag(data_movimento) OVER w, data_movimento) AS DOUBLE) / 1000000
         AS gap_seconds
FROM {_ROWS}
WINDOW w AS (PARTITION BY id_cartao ORDER BY data_movimento, id)
"""

ROLLING_7DAY_SPEND_PER_CARD_SQL = f"""
SELECT t.id, t.id_cartao, t.data_movimento, count(*) AS count_7d,
       CAST(sum(u.vlr_transacao) AS DECIMAL(20,2)) AS total_7d
FROM {_ROWS} t JOIN {_ROWS} u ON u.id_cartao = t.id_cartao
 AND u.data_movimento <= t.data_movimento
 AND u.data_movimento > t.data_movimento - INTERVAL 604800 SECOND
GROUP BY t.id, t.id_cartao, t.data_movimento
"""

CARD_SESSIONS_SQL = f"""
WITH g AS (
  SELECT *, CASE WHEN lag(data_movimento) OVER w IS NULL
                   OR date_diff('microsecond', lag(data_movimento) OVER w, data_movimento) > 1800000000
                 THEN 1 ELSE 0 END AS s
  FROM {_ROWS} WINDOW w AS (PARTITION BY id_cartao ORDER BY data_movimento, id)
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY id_cartao ORDER BY data_movimento, id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g
)
SELECT id_cartao, CAST(session_no AS INTEGER) AS session_no, min(data_movimento) AS session_start,
       max(data_movimento) AS session_end, count(*) AS transactions,
       CAST(sum(vlr_transacao) AS DECIMAL(20,2)) AS total
FROM n GROUP BY 1, 2
"""

VELOCITY_ALERTS_SQL = f"""
WITH b AS (
  SELECT t.id_cartao, t.id, t.data_movimento, count(*) AS burst
  FROM {_ROWS} t JOIN {_ROWS} u ON u.id_cartao = t.id_cartao
   AND u.data_movimento >= t.data_movimento AND u.data_movimento < t.data_movimento + INTERVAL 60 MINUTE
  GROUP BY t.id_cartao, t.id, t.data_movimento
)
SELECT id_cartao, max(burst) AS max_burst, min(data_movimento) FILTER (WHERE burst >= 5) AS first_alert_at,
       count(*) FILTER (WHERE burst >= 5) AS alert_count
FROM b GROUP BY id_cartao HAVING max(burst) >= 5
"""

AMOUNT_OUTLIERS_PER_CARD_SQL = """
WITH r AS (
  SELECT id, id_cartao, vlr_transacao, CAST(vlr_transacao * 100 AS HUGEINT) AS c
  FROM movimento WHERE id_cartao IS NOT NULL AND vlr_transacao IS NOT NULL
), s AS (
  SELECT id_cartao, count(*) AS n, CAST(sum(vlr_transacao) AS DOUBLE) / count(*) AS mean,
         sqrt(CAST(count(*) * sum(c * c) - sum(c) * sum(c) AS DOUBLE)
              / (CAST(count(*) AS DOUBLE) * CAST(count(*) AS DOUBLE))) / 100.0 AS stddev
  FROM r GROUP BY id_cartao
)
SELECT r.id, r.id_cartao, r.vlr_transacao, s.mean, s.stddev,
       (CAST(r.vlr_transacao AS DOUBLE) - s.mean) / s.stddev AS z
FROM r JOIN s USING (id_cartao)
WHERE s.n >= 10 AND s.stddev > 0 AND abs((CAST(r.vlr_transacao AS DOUBLE) - s.mean) / s.stddev) > 3
"""
