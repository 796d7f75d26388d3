"""Reading the source tables with their declared schemas.

A root folder holds one Parquet table per name: ``<root>/<name>.parquet`` (a
file or a folder) or ``<root>/<name>``. Reading with the declared schema keeps
the column types fixed whatever the files say, so a type drift in a file
fails loudly instead of changing results; only the declared columns are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardlake.model import SPECS, TableSpec
from cardlake.session import join_path


def table_path(root: str, name: str) -> str:
    if "://" not in root:
        for candidate in (os.path.join(root, f"{name}.parquet"), os.path.join(root, name)):
            if os.path.exists(candidate):
                return candidate
        return os.path.join(root, f"{name}.parquet")
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table by name, with its declared column types and order."""
    spec: TableSpec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
