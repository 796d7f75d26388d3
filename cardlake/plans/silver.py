"""Silver jobs: the flat all-text transaction table, its variants and exports.

Each job takes ``(spark, root)``, where ``root`` holds the source tables, and
returns a DataFrame. Export jobs replace the folder ``target``, or write into a
fresh one under the session's shared folder, and return the rows read back from
the written file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.model import SILVER_NAMES, SILVER_SCHEMA
from cardlake.operators import lookups
from cardlake.session import join_path, run_dir
from cardlake.sources import files
from cardlake.sources.tables import read_tables

SOURCES = ("movimento", "cartao", "conta", "associado")


def _silver_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    t = read_tables(spark, root, *SOURCES)
    return t["movimento"], t["cartao"], t["conta"], t["associado"]


def silver_flat(spark: SparkSession, root: str) -> DataFrame:
    """One text row per transaction with its holder, card and account."""
    return lookups.silver_flat(*_silver_inputs(spark, root))


def silver_flat_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The Silver table with rows equal in all ten strings kept once."""
    return lookups.silver_flat_distinct(*_silver_inputs(spark, root))


def silver_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` Silver rows ordered by all ten columns, nulls first."""
    return lookups.silver_first_rows(*_silver_inputs(spark, root), n)


def export_silver(
    spark: SparkSession, silver: DataFrame, path: str, lossless: bool = False
) -> DataFrame:
    """Writes one CSV file with a header into ``path`` (replaced whole) and
    returns the rows read back with the same dialect."""
    files.csv_export(silver, path, single_file=True, lossless=lossless)
    found = files.data_files(spark, path, ".csv")
    if len(found) != 1:
        raise RuntimeError(f"expected one CSV data file in {path}, found {found}")
    return files.read_csv_export(spark, path, SILVER_SCHEMA, lossless=lossless)


def silver_csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Exports the Silver table in Spark's default CSV dialect and reads it back."""
    out = target or join_path(run_dir(spark, "silver_csv_export"), "silver")
    return export_silver(spark, silver_flat(spark, root), out)


def silver_distinct_csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Exports the deduplicated Silver table as one CSV file and reads it back."""
    out = target or join_path(run_dir(spark, "silver_distinct_csv_export"), "silver")
    return export_silver(spark, silver_flat_distinct(spark, root), out)


def silver_lossless_csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Exports the Silver table in the lossless dialect and reads it back."""
    out = target or join_path(run_dir(spark, "silver_lossless_csv_export"), "silver")
    return export_silver(spark, silver_flat(spark, root), out, lossless=True)


def join_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions kept at each lookup of the Silver build."""
    return lookups.join_loss_report(*_silver_inputs(spark, root))


def write_silver_with_quarantine(
    spark: SparkSession,
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    silver_path: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Writes the Silver table and the quarantine of every dropped transaction.

    Silver is the usual inner-join build; the quarantine is the left-join
    classification's dropped rows. Both are deterministic over the same
    inputs, so every transaction lands in exactly one of them, and each
    shuffles the transactions once without materializing them in between.
    """
    silver = lookups.silver_flat(transactions, cards, accounts, members)
    classified = lookups.classify_transactions(transactions, cards, accounts, members)
    quarantine = classified.where(F.col("reason").isNotNull()).select("id", "id_cartao", "reason")
    files.parquet_snapshot(silver, silver_path)
    files.parquet_snapshot(quarantine, quarantine_path)
    return files.parquet_scan(spark, silver_path), files.parquet_scan(spark, quarantine_path)


def silver_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes Silver plus a quarantine with reasons; returns the quarantine."""
    base = run_dir(spark, "silver_with_quarantine")
    _, quarantine = write_silver_with_quarantine(
        spark,
        *_silver_inputs(spark, root),
        join_path(base, "silver"),
        join_path(base, "quarantine"),
    )
    return quarantine


# Reference SQL of the flat Silver table over the source tables, for checks.
SILVER_FLAT_SQL = """
SELECT CAST(a.nome AS VARCHAR) AS nome_associado,
       CAST(a.sobrenome AS VARCHAR) AS sobrenome_associado,
       CAST(a.idade AS VARCHAR) AS idade_associado,
       CAST(m.vlr_transacao AS VARCHAR) AS vlr_transacao_movimento,
       CAST(m.des_transacao AS VARCHAR) AS des_transacao_movimento,
       CAST(m.data_movimento AS VARCHAR) AS data_movimento,
       CAST(c.num_cartao AS VARCHAR) AS numero_cartao,
       CAST(c.nom_impresso AS VARCHAR) AS nome_impresso_cartao,
       CAST(t.tipo AS VARCHAR) AS tipo_conta,
       CAST(t.data_criacao AS VARCHAR) AS data_criacao_conta
FROM movimento m
JOIN cartao c ON m.id_cartao = c.id
JOIN conta t ON c.id_conta = t.id
JOIN associado a ON c.id_associado = a.id
"""

SILVER_FLAT_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({SILVER_FLAT_SQL}) s"

SILVER_PREVIEW_SQL = f"""
SELECT * FROM ({SILVER_FLAT_SQL}) s
ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in SILVER_NAMES)}
LIMIT 5
"""

_TRIMMED = ", ".join(
    f"NULLIF(regexp_replace({c}, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g'), '') AS {c}"
    for c in SILVER_NAMES
)

# Rows read back from the default-dialect export: trimmed, empty as null.
SILVER_CSV_EXPORT_SQL = f"SELECT {_TRIMMED} FROM ({SILVER_FLAT_SQL}) s"
SILVER_DISTINCT_CSV_EXPORT_SQL = f"SELECT {_TRIMMED} FROM ({SILVER_FLAT_DISTINCT_SQL}) s"
SILVER_LOSSLESS_CSV_EXPORT_SQL = SILVER_FLAT_SQL

JOIN_LOSS_REPORT_SQL = """
WITH s AS (
  SELECT count(*) AS transactions,
         count(c.id) AS with_card,
         count(CASE WHEN c.id IS NOT NULL AND t.id IS NOT NULL THEN 1 END) AS with_account,
         count(CASE WHEN c.id IS NOT NULL AND t.id IS NOT NULL AND a.id IS NOT NULL THEN 1 END)
           AS with_holder
  FROM movimento m
  LEFT JOIN cartao c ON m.id_cartao = c.id
  LEFT JOIN conta t ON c.id_conta = t.id
  LEFT JOIN associado a ON c.id_associado = a.id
)
SELECT 'transactions' AS stage, 1 AS stage_order, transactions AS "rows", 0 AS lost FROM s
UNION ALL SELECT 'with_card', 2, with_card, transactions - with_card FROM s
UNION ALL SELECT 'with_account', 3, with_account, with_card - with_account FROM s
UNION ALL SELECT 'with_holder', 4, with_holder, with_account - with_holder FROM s
"""

SILVER_WITH_QUARANTINE_SQL = """
SELECT m.id, m.id_cartao,
       CASE WHEN m.id_cartao IS NULL THEN 'null_card'
            WHEN c.id IS NULL THEN 'unknown_card'
            WHEN c.id_conta IS NULL THEN 'null_account'
            WHEN t.id IS NULL THEN 'unknown_account'
            WHEN c.id_associado IS NULL THEN 'null_holder'
            ELSE 'unknown_holder' END AS reason
FROM movimento m
LEFT JOIN cartao c ON m.id_cartao = c.id
LEFT JOIN conta t ON c.id_conta = t.id
LEFT JOIN associado a ON c.id_associado = a.id
WHERE c.id IS NULL OR t.id IS NULL OR a.id IS NULL
"""
