"""Column-level transforms: stamping, key renames, projection, text casts,
deduplication, previews, printed names and money rounding.

All are single projections or one aggregate, so Catalyst collapses stacked
renames and casts into one codegen'd projection and pushes column pruning to
the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.render import as_text
from cardlake.model import AMOUNT

INGESTION_COLUMN = "dt_ingestao"


def stamp_ingestion(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Appends ``dt_ingestao``: one value for the whole write.

    ``current_timestamp()`` is folded to a single literal per query, so every
    row of one table write carries the same stamp; ``at`` fixes it instead.
    """
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(INGESTION_COLUMN, stamp)


def qualify_key(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Renames the primary key ``id`` to ``id_<table>`` so it matches its foreign keys."""
    if key not in df.columns:
        raise ValueError(f"{table} has no column {key!r}")
    target = f"id_{table}"
    if target in df.columns:
        raise ValueError(f"{table} already has a column {target!r}")
    return df.withColumnRenamed(key, target)


def project_columns(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Keeps and renames columns in a fixed order: ``[(output, source), ...]``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping])


def stringify(df: DataFrame) -> DataFrame:
    """Casts every column to text, keeping names and nulls."""
    return df.select(*[as_text(F.col(c)).alias(c) for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of rows equal in every column; nulls compare equal.

    Planned as a partial and a final hash aggregate, so copies collapse
    before the shuffle.
    """
    return df.dropDuplicates()


def preview(df: DataFrame, n: int = 5, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-n (each task
    keeps only its best ``n`` before one small final merge)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*order_by).limit(n)


def printed_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space and upper-cased, accents kept.

    A null part is left out together with its space; both null gives null.
    """
    joined = F.concat_ws(" ", first, last)
    return F.when(first.isNull() & last.isNull(), F.lit(None)).otherwise(F.upper(joined))


def round_money(c: Column) -> Column:
    """Rounds an amount to cents (half to even) and stores it as decimal(10,2)."""
    return F.bround(c, 2).cast(AMOUNT)
