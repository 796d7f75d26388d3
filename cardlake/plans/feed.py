"""Batch jobs over the transaction change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.model import MOVIMENTO
from cardlake.operators import changes, lookups
from cardlake.session import join_path, run_dir
from cardlake.sources import files
from cardlake.sources.tables import read_table, read_tables


def _events(spark: SparkSession, root: str) -> DataFrame:
    return changes.feed_events(read_table(spark, root, "movimento_log"))


def current_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with the whole feed applied (not written)."""
    return changes.apply_feed(read_table(spark, root, "movimento"), read_table(spark, root, "movimento_log"))


def movimento_cdc_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Applies the feed to the snapshot, replaces ``<target>/movimento`` with the result and reads it back."""
    out = join_path(target or run_dir(spark, "movimento_cdc_merge"), "movimento")
    files.parquet_snapshot(current_transactions(spark, root), out)
    return files.parquet_scan(spark, out, MOVIMENTO.schema)


def movimento_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes every version of each transaction with its validity interval to ``<target>/movimento_history``."""
    hist = changes.movimento_history(read_table(spark, root, "movimento"), _events(spark, root))
    out = join_path(target or run_dir(spark, "movimento_history"), "movimento_history")
    files.parquet_snapshot(hist, out)
    return files.parquet_scan(spark, out)


def silver_after_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the current transactions to ``<target>/movimento`` and the Silver table over them to ``<target>/silver``."""
    target = target or run_dir(spark, "silver_after_feed")
    current = movimento_cdc_merge(spark, root, target)
    t = read_tables(spark, root, "cartao", "conta", "associado")
    out = join_path(target, "silver")
    files.parquet_snapshot(lookups.silver_flat(current, t["cartao"], t["conta"], t["associado"]), out)
    return files.parquet_scan(spark, out)


def feed_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events and touched transactions per capture day and operation."""
    return changes.feed_change_summary(_events(spark, root))


def late_capture_share(spark: SparkSession, root: str) -> DataFrame:
    """Per capture day, the share of inserts captured more than a day late."""
    return changes.late_capture_share(_events(spark, root))


def restated_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """How late purchases, corrections and deletions in the feed alter each month's reported spend."""
    return changes.restated_monthly_spend(read_table(spark, root, "movimento"), read_table(spark, root, "movimento_log"))


def duplicate_feed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once, and whether the copies are identical."""
    return changes.duplicate_feed_events(read_table(spark, root, "movimento_log"))


def late_feed_events(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and updates captured more than a day after the purchase."""
    return changes.late_feed_events(_events(spark, root))


def append_with_new_ids(spark: SparkSession, root: str) -> DataFrame:
    """Appends the feed's inserts to a copy of the transaction table with new
    ids after its largest id; returns the appended rows."""
    base = run_dir(spark, "append_with_new_ids")
    table = join_path(base, "movimento")
    files.parquet_snapshot(read_table(spark, root, "movimento"), table)
    current = files.parquet_scan(spark, table, MOVIMENTO.schema)
    batch = changes.append_inserts_with_new_ids(current, _events(spark, root))
    batch_path = join_path(base, "appended")
    files.parquet_snapshot(batch, batch_path)
    appended = files.parquet_scan(spark, batch_path)
    appended.selectExpr("new_id AS id", *changes.VALUE_COLUMNS).write.mode("append").parquet(table)
    return appended


def feed_orphan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Updates and deletes of transactions that were deleted before or never existed."""
    return changes.orphan_changes(read_table(spark, root, "movimento"), _events(spark, root))


_EVENTS = "(SELECT DISTINCT ON (seq) * FROM movimento_log)"

MOVIMENTO_CDC_MERGE_SQL = f"""
WITH e AS {_EVENTS},
last AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id, vlr_transacao, des_transacao, data_movimento, id_cartao FROM movimento
WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, vlr_transacao, des_transacao, data_movimento, id_cartao FROM last WHERE op <> 'D'
"""

MOVIMENTO_HISTORY_SQL = f"""
WITH e AS {_EVENTS},
s AS (
  SELECT id, NULL::BIGINT AS seq, 'S' AS op, vlr_transacao, des_transacao, data_movimento, id_cartao,
         NULL::TIMESTAMP AS capturado_em FROM movimento
  UNION ALL
  SELECT id, seq, op, vlr_transacao, des_transacao, data_movimento, id_cartao, capturado_em FROM e
), v AS (
  SELECT *, lead(capturado_em) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS valid_to FROM s
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS INTEGER) AS version,
       capturado_em AS valid_from, valid_to, valid_to IS NULL AS is_current,
       vlr_transacao, des_transacao, data_movimento, id_cartao
FROM v WHERE op <> 'D'
"""

SILVER_AFTER_FEED_SQL = f"""
WITH cur AS ({MOVIMENTO_CDC_MERGE_SQL})
SELECT CAST(a.nome AS VARCHAR) AS nome_associado, CAST(a.sobrenome AS VARCHAR) AS sobrenome_associado,
       CAST(a.idade AS VARCHAR) AS idade_associado, CAST(m.vlr_transacao AS VARCHAR) AS vlr_transacao_movimento,
       CAST(m.des_transacao AS VARCHAR) AS des_transacao_movimento,
       CAST(m.data_movimento AS VARCHAR) AS data_movimento, CAST(c.num_cartao AS VARCHAR) AS numero_cartao,
       CAST(c.nom_impresso AS VARCHAR) AS nome_impresso_cartao, CAST(t.tipo AS VARCHAR) AS tipo_conta,
       CAST(t.data_criacao AS VARCHAR) AS data_criacao_conta
FROM cur m JOIN cartao c ON m.id_cartao = c.id JOIN conta t ON c.id_conta = t.id
JOIN associado a ON c.id_associado = a.id
"""

FEED_CHANGE_SUMMARY_SQL = f"""
SELECT CAST(capturado_em AS DATE) AS day, op, count(*) AS events, count(DISTINCT id) AS ids
FROM {_EVENTS} GROUP BY 1, 2
"""

LATE_CAPTURE_SHARE_SQL = f"""
WITH i AS (
  SELECT capturado_em, date_diff('microsecond', data_movimento, capturado_em) AS lag
  FROM {_EVENTS} WHERE op = 'I' AND data_movimento IS NOT NULL
)
SELECT CAST(capturado_em AS DATE) AS day, count(*) AS inserts,
       count(*) FILTER (WHERE lag > 86400000000) AS late,
       CAST(count(*) FILTER (WHERE lag > 86400000000) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS late_share,
       CAST(max(lag) AS DOUBLE) / 3600000000 AS max_lag_hours
FROM i GROUP BY 1
"""

DUPLICATE_FEED_EVENTS_SQL = """
SELECT seq, count(*) AS copies,
       count(DISTINCT (op, id, vlr_transacao, des_transacao, data_movimento, id_cartao, capturado_em)) = 1
         AS identical
FROM movimento_log GROUP BY seq HAVING count(*) >= 2
"""

LATE_FEED_EVENTS_SQL = f"""
SELECT seq, op, id, data_movimento, capturado_em,
       CAST(date_diff('microsecond', data_movimento, capturado_em) AS DOUBLE) / 3600000000 AS lag_hours
FROM {_EVENTS}
WHERE op IN ('I', 'U') AND data_movimento IS NOT NULL
  AND date_diff('microsecond', data_movimento, capturado_em) > 86400000000
"""

APPEND_WITH_NEW_IDS_SQL = f"""
SELECT (SELECT max(id) FROM movimento) + row_number() OVER (ORDER BY seq) AS new_id, seq,
       id AS source_id, vlr_transacao, des_transacao, data_movimento, id_cartao
FROM {_EVENTS} WHERE op = 'I'
"""

FEED_ORPHAN_CHANGES_SQL = f"""
SELECT seq, op, id, capturado_em FROM {_EVENTS} e
WHERE op IN ('U', 'D') AND coalesce(
  (SELECT max_by(p.op, p.seq) = 'D' FROM {_EVENTS} p WHERE p.id = e.id AND p.seq < e.seq AND p.op IN ('I', 'D')),
  id NOT IN (SELECT id FROM movimento WHERE id IS NOT NULL))
"""

_PER_MONTH = """SELECT id, CAST(date_trunc('month', data_movimento) AS DATE) AS month, sum(coalesce(vlr_transacao, 0)) AS total
  FROM {} WHERE data_movimento IS NOT NULL GROUP BY ALL"""

RESTATED_MONTHLY_SPEND_SQL = f"""
WITH cur AS ({MOVIMENTO_CDC_MERGE_SQL}), r AS ({_PER_MONTH.format("movimento")}), c AS ({_PER_MONTH.format("cur")})
SELECT coalesce(r.month, c.month) AS month, coalesce(sum(r.total), 0) AS reported_total,
       coalesce(sum(c.total) FILTER (WHERE r.month IS NULL), 0) AS added,
       coalesce(sum(r.total) FILTER (WHERE c.month IS NULL), 0) AS removed,
       coalesce(sum(c.total - r.total), 0) AS corrected, coalesce(sum(c.total), 0) AS current_total
FROM r FULL JOIN c ON r.id IS NOT DISTINCT FROM c.id AND r.month = c.month GROUP BY 1
"""
