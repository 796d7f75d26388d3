"""Bronze jobs: full snapshots of the source tables into Parquet.

Each table is read with its declared schema and written whole into
``<bronze_root>/<table>``, replacing the previous copy. Writes commit through
Spark's output protocol, and Bronze reads require the ``_SUCCESS`` marker, so
a stopped run leaves no table that a reader would take as complete, and the
next run replaces it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.model import SOURCE_TABLES
from cardlake.operators.quality import row_counts
from cardlake.operators.reports import month_of
from cardlake.operators.transforms import INGESTION_COLUMN, stamp_ingestion
from cardlake.session import join_path, run_dir
from cardlake.sources import files
from cardlake.sources.tables import read_table

SOURCES = tuple(s.name for s in SOURCE_TABLES)


def bronze_ingest(
    sources: dict[str, DataFrame], bronze_root: str, stamp: bool = True, at: dt.datetime | None = None
) -> dict[str, str]:
    """Writes every table to ``<bronze_root>/<name>``, parents first; with
    ``stamp`` each gets ``dt_ingestao``, one value per table write."""
    paths = {}
    for name, df in sources.items():
        out = stamp_ingestion(df, at) if stamp else df
        path = join_path(bronze_root, name)
        files.parquet_snapshot(out, path)
        paths[name] = path
    return paths


def read_bronze(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    return files.parquet_scan(spark, join_path(bronze_root, name))


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in SOURCES}


def snapshot_report(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Per Bronze table: rows and distinct ingestion stamps, read back."""
    parts = [
        read_bronze(spark, bronze_root, n).agg(
            F.lit(n).alias("table_name"),
            F.count(F.lit(1)).alias("rows_written"),
            F.countDistinct(INGESTION_COLUMN).alias("distinct_stamps"),
        )
        for n in SOURCES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def bronze_snapshot(spark: SparkSession, root: str, bronze_root: str | None = None) -> DataFrame:
    """Snapshots the four tables with ``dt_ingestao`` and reports what was written."""
    bronze_root = bronze_root or join_path(run_dir(spark, "bronze_snapshot"), "bronze")
    bronze_ingest(_sources(spark, root), bronze_root, stamp=True)
    return snapshot_report(spark, bronze_root)


def bronze_snapshot_unstamped(spark: SparkSession, root: str, bronze_root: str | None = None) -> DataFrame:
    """Snapshots the four tables unchanged (no ingestion column)."""
    bronze_root = bronze_root or join_path(run_dir(spark, "bronze_snapshot_unstamped"), "bronze")
    bronze_ingest(_sources(spark, root), bronze_root, stamp=False)
    parts = []
    for n in SOURCES:
        df = read_bronze(spark, bronze_root, n)
        parts.append(
            df.agg(
                F.lit(n).alias("table_name"),
                F.count(F.lit(1)).alias("rows_written"),
                F.lit(len(df.columns)).cast("int").alias("columns_written"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def bronze_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots the four tables and counts the rows of each Bronze table."""
    bronze_root = join_path(run_dir(spark, "bronze_row_counts"), "bronze")
    bronze_ingest(_sources(spark, root), bronze_root, stamp=False)
    return row_counts({n: read_bronze(spark, bronze_root, n) for n in SOURCES})


def bronze_partitioned_by_month(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the stamped transaction Bronze table partitioned by purchase
    month (null dates in their own partition) and counts rows per partition."""
    path = path or join_path(run_dir(spark, "bronze_partitioned_by_month"), "movimento")
    t = stamp_ingestion(read_table(spark, root, "movimento")).withColumn("month", month_of(F.col("data_movimento")))
    files.parquet_snapshot(t, path, partition_by=["month"])
    back = files.parquet_scan(spark, path, t.schema)  # an empty table has no file to take a schema from
    return back.groupBy(F.col("month").cast("date").alias("month")).agg(F.count(F.lit(1)).alias("row_count"))


BRONZE_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_written, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END "
    f"AS distinct_stamps FROM {n}"
    for n in SOURCES
)

BRONZE_SNAPSHOT_UNSTAMPED_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, count(*) AS rows_written, {len(s.columns)} AS columns_written "
    f"FROM {s.name}"
    for s in SOURCE_TABLES
)

BRONZE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in SOURCES
)

BRONZE_PARTITIONED_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', data_movimento) AS DATE) AS month, count(*) AS row_count
FROM movimento GROUP BY 1
"""
