"""Repeatable random draws as column expressions.

Each draw is a 64-bit hash of the seed, a draw name and a row key, so a value
depends only on what identifies the row: the same seed gives the same table
under any partitioning or task retry, and a different seed a different one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def draw_hash(seed: int, name: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(name), *keys)


def draw_int(seed: int, name: str, *keys: Column, low: int, high: int) -> Column:
    """An integer uniform on [low, high] (inclusive)."""
    span = high - low + 1
    return (F.lit(low) + F.pmod(draw_hash(seed, name, *keys), F.lit(span))).cast("long")


def draw_unit(seed: int, name: str, *keys: Column) -> Column:
    """A double uniform on [0, 1)."""
    return F.pmod(draw_hash(seed, name, *keys), F.lit(_MANTISSA)).cast("double") / float(_MANTISSA)


def draw_choice(seed: int, name: str, options: tuple[str, ...], *keys: Column) -> Column:
    """One of ``options``, each equally likely."""
    idx = draw_int(seed, name, *keys, low=1, high=len(options))
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx.cast("int"))
