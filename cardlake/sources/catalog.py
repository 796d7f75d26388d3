"""Source tables as catalog tables: database and typed tables created if missing.

The DDL is derived from the table specs, so a created table has exactly the declared
column names, types and text widths. Spark refuses to write longer texts into such a
table, as the source database does. Tables that already exist are left as they are,
definition and rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.model import SOURCE_TABLES, TableSpec


def table_ddl(spec: TableSpec, database: str) -> str:
    def kind(name: str, declared: str) -> str:
        return f"VARCHAR({spec.widths[name]})" if name in spec.widths else declared.upper()

    cols = ", ".join(f"`{f.name}` {kind(f.name, f.dataType.simpleString())}" for f in spec.schema.fields)
    return f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({cols}) USING parquet"


def ensure_catalog_tables(
    spark: SparkSession, database: str, specs: tuple[TableSpec, ...] = SOURCE_TABLES
) -> list[str]:
    """Creates the database and each missing table; returns the tables created."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for spec in specs:
        if not spark.catalog.tableExists(f"`{database}`.`{spec.name}`"):
            spark.sql(table_ddl(spec, database))
            created.append(spec.name)
    return created


def set_up_source_tables(
    spark: SparkSession, database: str, specs: tuple[TableSpec, ...] = SOURCE_TABLES
) -> DataFrame:
    """Ensures the source tables and describes what is there afterwards.

    Returns one row per column: ``table_name``, ``position`` (from 1), ``column_name``,
    ``type`` (text for every kind of string), ``max_length`` (null if unlimited or no
    text), ``created`` (whether this call created the table) and the table's ``row_count``."""
    created = ensure_catalog_tables(spark, database, specs)
    columns, counts = [], None
    for spec in specs:
        table = f"`{database}`.`{spec.name}`"
        declared = spark.sql(f"DESCRIBE TABLE {table}").limit(len(spark.table(table).columns)).collect()
        for i, column in enumerate(declared, 1):
            text = re.fullmatch(r"string|(?:var)?char\((\d+)\)", column["data_type"])
            kind = "text" if text else column["data_type"].replace("timestamp_ntz", "timestamp")
            width = int(text[1]) if text and text[1] else None
            columns.append((spec.name, i, column["col_name"], kind, width, spec.name in created))
        count = spark.table(table).agg(F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = count if counts is None else counts.unionByName(count)
    described = spark.createDataFrame(
        columns, "table_name string, position int, column_name string, type string, max_length int, created boolean"
    )
    return described.join(counts, "table_name")
