"""Surrogate-key jobs: dense row numbers and compacted ids with rewritten references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.model import SPECS
from cardlake.operators import ids
from cardlake.session import join_path, run_dir
from cardlake.sources import files
from cardlake.sources.tables import read_table, read_tables

SOURCES = ("associado", "conta", "cartao", "movimento")


def transaction_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free sequence number per transaction in time order, ties by id."""
    return ids.transaction_row_numbers(read_table(spark, root, "movimento"))


def compact_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Renumbers every table's ids 1..N and rewrites each reference through
    its parent's mapping. Returns (renumbered tables, mappings)."""
    numbered = {n: ids.renumber_rows(tables[n]) for n in SOURCES}
    mappings = {n: t.select(F.col("_old_id").alias("old_id"), F.col("id").alias("new_id")) for n, t in numbered.items()}
    out = {}
    for n in SOURCES:
        df = numbered[n].drop("_old_id")
        for ref in SPECS[n].references:
            df = ids.remap(df, ref.column, mappings[ref.parent])
        out[n] = df
    return out, mappings


def compact_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes the four renumbered tables and returns the id mappings."""
    base = run_dir(spark, "compact_ids")
    tables, mappings = compact_tables(read_tables(spark, root, *SOURCES))
    for n, df in tables.items():
        files.parquet_snapshot(df, join_path(base, n))
    parts = [m.select(F.lit(n).alias("table_name"), "old_id", "new_id") for n, m in mappings.items()]
    mapping = reduce(lambda a, b: a.unionByName(b), parts)
    files.parquet_snapshot(mapping, join_path(base, "id_mapping"))
    return files.parquet_scan(spark, join_path(base, "id_mapping"))


TRANSACTION_ROW_NUMBERS_SQL = """
SELECT id, row_number() OVER (ORDER BY data_movimento ASC NULLS FIRST, id) AS row_no FROM movimento
"""

COMPACT_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, id AS old_id, row_number() OVER (ORDER BY id) AS new_id FROM {n}"
    for n in SOURCES
)
