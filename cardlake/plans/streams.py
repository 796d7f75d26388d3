"""Streaming jobs over the change feed, run to the end of the available feed.

Each job streams ``<root>/movimento_log`` with an available-now trigger into
``folder``, with its checkpoint beside the data, and returns the final table.
Called again with the same folder, it resumes from the checkpoint and
processes only new feed files. Without one it starts in a fresh folder under
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.model import MOVIMENTO_LOG
from cardlake.plans import feed
from cardlake.session import join_path, run_dir
from cardlake.sources import files
from cardlake.sources.tables import read_table, read_tables, table_path
from cardlake.streaming import feed as sf
from cardlake.streaming import latest


def _feed(root: str) -> str:
    return table_path(root, "movimento_log")


def feed_stream_to_bronze(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streams the feed into an append-only Bronze change table, once per event."""
    base = folder or run_dir(spark, "feed_stream_to_bronze")
    bronze = join_path(base, "movimento_log")
    sf.ingest_feed_to_bronze(spark, _feed(root), bronze, join_path(base, "_checkpoint"))
    return sf.read_bronze_changes(spark, bronze).select(*MOVIMENTO_LOG.columns)


def movimento_upsert_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streams upserts and deletes into the current transaction table."""
    base = folder or run_dir(spark, "movimento_upsert_stream")
    store = join_path(base, "store")
    sf.upsert_changes(spark, _feed(root), store, join_path(base, "_checkpoint"))
    current = sf.current_transactions(spark, read_table(spark, root, "movimento"), store)
    out = join_path(base, "movimento")
    files.parquet_snapshot(current, out)
    return files.parquet_scan(spark, out)


def stream_daily_category_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streams inserted purchases into daily totals per category."""
    base = folder or run_dir(spark, "stream_daily_category_totals")
    store = join_path(base, "store")
    sf.stream_daily_category_partials(spark, _feed(root), store, join_path(base, "_checkpoint"))
    return sf.daily_category_totals(spark, store)


def stream_card_velocity_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streams inserted purchases into ten-minute windows and writes alerts."""
    base = folder or run_dir(spark, "stream_card_velocity_alerts")
    store = join_path(base, "store")
    sf.stream_velocity_partials(spark, _feed(root), store, join_path(base, "_checkpoint"))
    alerts = join_path(base, "alerts")
    files.parquet_snapshot(sf.velocity_window_alerts(spark, store), alerts)
    return files.parquet_scan(spark, alerts)


def stream_card_spend_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streams the feed into per-card counts and spend, retracting changed rows."""
    base = folder or run_dir(spark, "stream_card_spend_totals")
    store = join_path(base, "store")
    snapshot = read_table(spark, root, "movimento")
    sf.stream_card_spend(spark, snapshot, _feed(root), store, join_path(base, "_checkpoint"))
    return sf.card_spend_totals(spark, snapshot, store)


def card_spend_by_holder_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streams the feed into counts and spend per card holder, looking up each changed transaction's holder."""
    base = folder or run_dir(spark, "card_spend_by_holder_stream")
    t = read_tables(spark, root, "movimento", "cartao")
    store = join_path(base, "changes")
    latest.stream_holder_changes(spark, t["cartao"], _feed(root), store, join_path(base, "_checkpoint"))
    return latest.spend_by_holder(spark, t["movimento"], t["cartao"], store)


def silver_incremental_after_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Keeps a written Silver table current by rebuilding only the rows of transactions that a batch of the feed touches."""
    base = folder or run_dir(spark, "silver_incremental_after_feed")
    t = read_tables(spark, root, "movimento", "cartao", "conta", "associado")
    silver = join_path(base, "silver")
    latest.start_silver(spark, *t.values(), silver)
    latest.stream_silver(spark, t["cartao"], t["conta"], t["associado"], _feed(root), silver, join_path(base, "_checkpoint"))
    return latest.read_silver(spark, silver)


_EVENTS = "(SELECT DISTINCT ON (seq) * FROM movimento_log)"
_CATEGORY = "lower(strip_accents(regexp_replace(des_transacao, '^\\s+|\\s+$', '', 'g')))"

FEED_STREAM_TO_BRONZE_SQL = f"""
SELECT seq, op, id, vlr_transacao, des_transacao, data_movimento, id_cartao, capturado_em FROM {_EVENTS}
"""

STREAM_DAILY_CATEGORY_TOTALS_SQL = f"""
SELECT CAST(data_movimento AS DATE) AS day, {_CATEGORY} AS category, count(*) AS transactions,
       CAST(sum(vlr_transacao) AS DECIMAL(20,2)) AS total
FROM {_EVENTS} WHERE op = 'I' AND data_movimento IS NOT NULL GROUP BY 1, 2
"""

STREAM_CARD_VELOCITY_ALERTS_SQL = f"""
SELECT id_cartao, time_bucket(INTERVAL 10 MINUTE, data_movimento, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, data_movimento, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS window_end,
       count(*) AS transactions
FROM {_EVENTS} WHERE op = 'I' AND id_cartao IS NOT NULL AND data_movimento IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""

MOVIMENTO_UPSERT_STREAM_SQL = feed.MOVIMENTO_CDC_MERGE_SQL

STREAM_CARD_SPEND_TOTALS_SQL = f"""
SELECT id_cartao, count(*) AS transactions, CAST(sum(vlr_transacao) AS DECIMAL(20,2)) AS total
FROM ({feed.MOVIMENTO_CDC_MERGE_SQL}) m WHERE id_cartao IS NOT NULL GROUP BY 1
"""

CARD_SPEND_BY_HOLDER_STREAM_SQL = f"""
SELECT c.id_associado, count(*) AS transactions, CAST(sum(m.vlr_transacao) AS DECIMAL(20,2)) AS total
FROM ({feed.MOVIMENTO_CDC_MERGE_SQL}) m JOIN cartao c ON c.id = m.id_cartao
WHERE c.id_associado IS NOT NULL GROUP BY 1
"""

SILVER_INCREMENTAL_AFTER_FEED_SQL = f"""
WITH last AS (SELECT id, max(seq) AS last_seq FROM movimento_log GROUP BY id)
SELECT m.id AS id_movimento, last.last_seq, CAST(a.nome AS VARCHAR) AS nome_associado,
       CAST(a.sobrenome AS VARCHAR) AS sobrenome_associado, CAST(a.idade AS VARCHAR) AS idade_associado,
       CAST(m.vlr_transacao AS VARCHAR) AS vlr_transacao_movimento, m.des_transacao AS des_transacao_movimento,
       CAST(m.data_movimento AS VARCHAR) AS data_movimento, CAST(c.num_cartao AS VARCHAR) AS numero_cartao,
       c.nom_impresso AS nome_impresso_cartao, t.tipo AS tipo_conta, CAST(t.data_criacao AS VARCHAR) AS data_criacao_conta
FROM ({feed.MOVIMENTO_CDC_MERGE_SQL}) m LEFT JOIN last ON last.id = m.id
JOIN cartao c ON m.id_cartao = c.id JOIN conta t ON c.id_conta = t.id JOIN associado a ON c.id_associado = a.id
"""
