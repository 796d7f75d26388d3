"""Bounded, repeatable samples of documents to train models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(of: int, name: str = "doc_id") -> Column:
    """CRC-32 of an id's text modulo ``of``: a split into parts that never changes."""
    return F.crc32(F.encode(F.col(name).cast("string"), "UTF-8")) % of


def sample(rows: DataFrame, bound: int, seed: int = 29) -> DataFrame:
    """At most ``bound`` rows in the order of a seeded hash of ``doc_id``; keep other columns narrow."""
    return rows.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(bound)


def uniform(name: str, seed: int = 29) -> Column:
    """A repeatable number from 0 to below 1 for each value of a column."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), name), 11) / F.lit(2.0**53)


def sample_evenly(rows: DataFrame, bound: int, group: str) -> DataFrame:
    """At most ``bound`` rows, about as many of each of a few groups; small groups come whole.

    A row's number times the size of its group is its expected place within the group."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("group_size"))
    placed = rows.join(F.broadcast(sizes), group)
    return placed.orderBy(uniform("doc_id") * F.col("group_size"), "doc_id").limit(bound).select(*rows.columns)


def with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds ``text`` to sampled rows. The sample is bounded, so each task gets all of it and no text is shuffled."""
    return docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")
