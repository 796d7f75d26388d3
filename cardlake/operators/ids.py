"""Dense surrogate ids without a single-partition window.

A global ``row_number()`` sorts every row in one task, and
``monotonically_increasing_id`` leaves gaps that depend on partitioning.
Instead, rows are cut into buckets by an order-preserving function of the
leading sort key; each bucket is numbered on its own (in parallel), and a
bucket's offset is the running total of the counts of the buckets before it.
These totals are taken in two steps, over sections of buckets and within each,
so only one row per section, some 250 million dense ids, is ordered as a whole.
The result is the same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.timecols import MICROS_PER_MINUTE, epoch_bucket, floor_div

ID_BLOCK = 1 << 16


def assign_identity(
    df: DataFrame,
    order_by: list[Column],
    bucket: list[Column],
    start: int | Column = 1,
    name: str = "row_no",
    size: Column | None = None,
) -> DataFrame:
    """Adds ``name``: start, start + 1, ... over all rows in ``order_by`` order.

    ``bucket`` must be a non-decreasing function of ``order_by`` (compared as a tuple, nulls
    first) made of whole numbers, e.g. the minute of the leading timestamp or a block of ids.
    With ``size``, each row takes that many numbers and gets the first of them.
    """
    keys = [f"_b{i}" for i in range(len(bucket))]
    d = df.withColumns({k: F.coalesce(b.cast("long"), F.lit(_NULL)) for k, b in zip(keys, bucket)})
    if size is not None:
        d = d.withColumn("_size", size)
    total = F.count(F.lit(1)) if size is None else F.sum("_size")
    offsets = _totals_before(d.groupBy(*keys).agg(total.alias("_n")), keys)
    local = Window.partitionBy(*keys).orderBy(*order_by)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(local) - 1 if size is None else F.coalesce(F.sum("_size").over(before), F.lit(0))
    numbered = d.withColumn("_place", place).join(offsets, keys)
    first = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (first + F.col("_off") + F.col("_place")).cast("long")).drop(
        *keys, "_place", "_off", "_size"
    )


# Stands for a null bucket, as nulls sort first: blocks and minutes never reach it.
_NULL = -(2**52)
# Buckets whose counts are added up before they are ordered as a whole.
_SECTION = 4096


def _totals_before(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``_off``, the sum of ``_n`` over all buckets before each one.

    Buckets are summed by sections, and only sections are ordered in one task: one row
    for up to 4,096 buckets."""
    section = [*keys[:-1], "_section"]
    counts = counts.withColumn("_section", floor_div(F.col(keys[-1]), _SECTION))
    sections = counts.groupBy(*section).agg(F.sum("_n").alias("_n"))
    earlier = Window.orderBy(*section).rowsBetween(Window.unboundedPreceding, -1)
    sections = sections.select(*section, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*section).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .join(sections, section)
        .select(*keys, (F.col("_earlier") + F.col("_inside")).alias("_off"))
    )


def id_block(c: Column) -> Column:
    """Order-preserving bucket for a long key: blocks of 65,536 consecutive values."""
    return floor_div(c, ID_BLOCK)


def time_then_id_buckets(ts: str, key: str) -> list[Column]:
    """Buckets for ordering by (ts nulls first, key): null times first, cut by
    key blocks; then one bucket per minute."""
    t = F.col(ts)
    return [
        F.when(t.isNull(), 0).otherwise(1),
        F.when(t.isNull(), id_block(F.col(key))).otherwise(epoch_bucket(t, MICROS_PER_MINUTE)),
    ]


def transaction_row_numbers(transactions: DataFrame) -> DataFrame:
    """Dense 1..N by (data_movimento nulls first, id)."""
    order = [F.col("data_movimento").asc_nulls_first(), F.col("id").asc()]
    out = assign_identity(
        transactions.select("id", "data_movimento"), order, time_then_id_buckets("data_movimento", "id")
    )
    return out.select("id", "row_no")


def append_batch(
    existing: DataFrame,
    batch: DataFrame,
    order_by: list[Column],
    bucket: list[Column],
    existing_key: str = "id",
    name: str = "id",
) -> DataFrame:
    """The batch with ids ``name`` continuing densely after the largest
    existing id (from 1 when the table is empty), in ``order_by`` order."""
    start = F.coalesce(existing.select(F.max(existing_key)).scalar(), F.lit(0)) + 1
    return assign_identity(batch, order_by, bucket, start=start, name=name)


def renumber_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """Every row with ``key`` replaced by its position 1..N in ascending key
    order, and the old value kept as ``_old_<key>``."""
    old = f"_old_{key}"
    moved = df.withColumnRenamed(key, old)
    out = assign_identity(moved, [F.col(old)], [id_block(F.col(old))], name=key)
    return out.select(key, *[c for c in df.columns if c != key], old)


def remap(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replaces ``column`` through ``(old_id, new_id)``; null or unknown becomes null.

    An old id that occurs more than once maps to its smallest new id, so a
    repeated parent key never multiplies child rows.
    """
    one = mapping.groupBy("old_id").agg(F.min("new_id").alias("new_id"))
    m = one.select(F.col("old_id").alias(f"_old_{column}"), F.col("new_id").alias(f"_new_{column}"))
    j = df.join(m, F.col(column) == F.col(f"_old_{column}"), "left")
    return j.select(*[F.col(f"_new_{c}").alias(c) if c == column else F.col(c) for c in df.columns])


def propagate_keys(child: DataFrame, parent: DataFrame, on: str, fk: str, key: str = "id") -> DataFrame:
    """Gives each child row the id its parent got: ``parent`` holds the
    parent's natural key ``on`` and its assigned ``key``; the child's
    ``on`` column is replaced by ``fk`` holding that id (null when unmatched)."""
    p = parent.select(F.col(on).alias(f"_{on}"), F.col(key).alias(fk))
    j = child.join(p, child[on] == p[f"_{on}"], "left")
    return j.drop(on, f"_{on}")
