"""Rendering typed values as text, the Silver and profile output contract.

Spark's cast to string already gives the contract's forms: integers as plain
digits (card numbers in full, never through a double), decimals with their
scale ('-0.05', '10.50'), and timestamps without zone as
'YYYY-MM-DD HH:MM:SS' plus the fraction without trailing zeros when it is not
zero. Keeping it a cast keeps it inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column


def as_text(c: Column) -> Column:
    return c.cast("string")
