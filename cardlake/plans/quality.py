"""Quality jobs: keys, references, types, text and profiles of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.model import SPECS
from cardlake.operators import lookups, quality
from cardlake.session import join_path, run_dir
from cardlake.sources import files
from cardlake.sources.tables import read_table, read_tables, table_path

SOURCES = ("associado", "conta", "cartao", "movimento")


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated ids in the four source tables."""
    return quality.all_primary_key_violations(read_tables(spark, root, *SOURCES))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    return lookups.foreign_key_violations(read_tables(spark, root, *SOURCES))


def conform_types(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows and columns that break a declared width or numeric range.

    Tables are read in their stored types, which may be wider than declared.
    Accepted rows go to ``<target>/accepted`` in the declared types and the others
    to ``<target>/quarantine``, whole and with their violations, one table each."""
    target = target or run_dir(spark, "conform_types")
    quarantine = {}
    for name in SOURCES:
        accepted, rejected = quality.conform_types(spark.read.parquet(table_path(root, name)), SPECS[name])
        files.parquet_snapshot(accepted, join_path(target, "accepted", name))
        path = join_path(target, "quarantine", name)
        files.parquet_snapshot(rejected, path)
        quarantine[name] = files.parquet_scan(spark, path)
    return quality.type_violations(quarantine)


def member_age_violations(spark: SparkSession, root: str) -> DataFrame:
    """Members whose age is missing or outside 18 to 75."""
    return quality.member_age_violations(read_table(spark, root, "associado"))


def member_text_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Member names and e-mails with stray blanks, non-NFC text, excess length or upper case."""
    return quality.member_text_anomalies(read_table(spark, root, "associado"))


def printed_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose printed name no longer matches the holder's name."""
    t = read_tables(spark, root, "cartao", "associado")
    return quality.printed_name_mismatches(t["cartao"], t["associado"])


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Key, reference and limit violation counts per source table."""
    return quality.quality_scorecard(read_tables(spark, root, *SOURCES))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, distinct values and range of every column of the five tables."""
    return quality.all_column_profiles(read_tables(spark, root, *SOURCES, "movimento_log"))


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS copies FROM {t} GROUP BY id "
    f"HAVING id IS NULL OR count(*) > 1"
    for t in SOURCES
)

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS child_table, '{ref.column}' AS fk_column, c.id AS child_id, c.{ref.column} AS missing_id "
    f"FROM {t} c WHERE c.{ref.column} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE p.id = c.{ref.column})"
    for t in ("conta", "cartao", "movimento")
    for ref in SPECS[t].references
)

_LIMIT_SQL = []
for _t in SOURCES:
    for _c, _w in SPECS[_t].widths.items():
        _LIMIT_SQL.append(
            f"SELECT '{_t}' AS table_name, id, '{_c}' AS column_name, 'too_long' AS reason, "
            f"CAST(length({_c}) AS INTEGER) AS length FROM {_t} WHERE length({_c}) > {_w}"
        )
_LIMIT_SQL.append(
    "SELECT 'movimento', id, 'vlr_transacao', 'out_of_range', CAST(NULL AS INTEGER) FROM movimento "
    "WHERE vlr_transacao < -99999999.99 OR vlr_transacao > 99999999.99"
)
CONFORM_TYPES_SQL = " UNION ALL ".join(_LIMIT_SQL)

MEMBER_AGE_VIOLATIONS_SQL = """
SELECT id, idade, CASE WHEN idade IS NULL THEN 'missing' WHEN idade < 18 THEN 'too_young'
                       ELSE 'too_old' END AS problem
FROM associado WHERE idade IS NULL OR idade < 18 OR idade > 75
"""

_TEXT_SQL = []
for _c, _w in (("nome", 100), ("sobrenome", 100), ("email", 200)):
    _TEXT_SQL += [
        f"SELECT id, '{_c}' AS column_name, 'blank_edges' AS problem, {_c} AS value FROM associado "
        f"WHERE regexp_matches({_c}, '^\\s|\\s$')",
        f"SELECT id, '{_c}', 'not_nfc', {_c} FROM associado WHERE {_c} <> nfc_normalize({_c})",
        f"SELECT id, '{_c}', 'too_long', {_c} FROM associado WHERE length({_c}) > {_w}",
    ]
_TEXT_SQL.append("SELECT id, 'email', 'email_case', email FROM associado WHERE email <> lower(email)")
MEMBER_TEXT_ANOMALIES_SQL = " UNION ALL ".join(_TEXT_SQL)

PRINTED_NAME_MISMATCHES_SQL = """
SELECT c.id, c.id_associado, c.nom_impresso,
       nfc_normalize(upper(regexp_replace(a.nome, '^\\s+|\\s+$', '', 'g') || ' ' ||
                           regexp_replace(a.sobrenome, '^\\s+|\\s+$', '', 'g'))) AS expected_name
FROM cartao c JOIN associado a ON c.id_associado = a.id
WHERE c.nom_impresso IS NOT NULL AND a.nome IS NOT NULL AND a.sobrenome IS NOT NULL
  AND nfc_normalize(regexp_replace(c.nom_impresso, '^\\s+|\\s+$', '', 'g')) <>
      nfc_normalize(upper(regexp_replace(a.nome, '^\\s+|\\s+$', '', 'g') || ' ' ||
                          regexp_replace(a.sobrenome, '^\\s+|\\s+$', '', 'g')))
"""


def _scorecard_sql(t: str) -> str:
    fk = " OR ".join(
        f"(x.{r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.id = x.{r.column}))"
        for r in SPECS[t].references
    ) or "FALSE"
    lim = " OR ".join(f"coalesce(length(x.{c}) > {w}, FALSE)" for c, w in SPECS[t].widths.items())
    return (
        f"SELECT '{t}' AS table_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE kb) AS key_violations, count(*) FILTER (WHERE fb) AS fk_violations, "
        f"count(*) FILTER (WHERE lb) AS limit_violations, "
        f"count(*) FILTER (WHERE NOT kb AND NOT fb AND NOT lb) AS clean_rows FROM ("
        f"SELECT (x.id IS NULL OR (SELECT count(*) FROM {t} y WHERE y.id = x.id) > 1) AS kb, "
        f"({fk}) AS fb, ({lim}) AS lb FROM {t} x)"
    )


QUALITY_SCORECARD_SQL = " UNION ALL ".join(_scorecard_sql(t) for t in SOURCES)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM {s.name}"
    for s in (SPECS[n] for n in (*SOURCES, "movimento_log"))
    for c in s.columns
)
