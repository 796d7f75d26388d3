"""Relational source tables over JDBC: full scans and batched appends.

The database belongs to the caller: these functions take a JDBC URL and
connection properties and never start or administer a server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.model import SOURCE_TABLES, TableSpec


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    props: dict[str, str],
    split: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Reads every row and column of ``table``; business times load without
    zone. ``split = (column, lower, upper, partitions)`` reads in parallel
    ranges of a numeric column (the bounds set the stride, they filter nothing)."""
    reader = spark.read.option("preferTimestampNTZ", "true")
    if split is None:
        return reader.jdbc(url, table, properties=props)
    column, lower, upper, parts = split
    return reader.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=parts, properties=props
    )


def within_widths(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Rows whose text fits every declared width, and the rest."""
    fits = F.lit(True)
    for col, width in spec.widths.items():
        fits = fits & (F.col(col).isNull() | (F.length(F.col(col)) <= width))
    return df.where(fits), df.where(~fits)


def jdbc_append(df: DataFrame, url: str, table: str, props: dict[str, str], batch_size: int = 10_000) -> None:
    """Appends rows in batches, one connection per partition."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=props)


def load_source_batch(
    tables: dict[str, DataFrame], url: str, props: dict[str, str], batch_size: int = 10_000
) -> dict[str, DataFrame]:
    """Appends members, accounts, cards and transactions in that order (parents
    before children), keeping their ids; rows with text wider than declared
    are set aside and returned per table."""
    rejected = {}
    for spec in SOURCE_TABLES:
        ok, bad = within_widths(tables[spec.name], spec)
        jdbc_append(ok.select(*spec.columns), url, spec.name, props, batch_size)
        rejected[spec.name] = bad
    return rejected
