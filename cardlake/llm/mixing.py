"""Mixing sources to target weights, with DataFrame functions only.

Every document gets a hash-random key. Within its source, documents are taken in
the order of their keys until the source's budget of words is used up; a budget
above the source's size repeats it. The running word counts are found in
parallel: keys fall into equal ranges, ranges are summed per source, and only
the rows within one range are ordered against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.texts import WORD, whole_text
from cardlake.session import shared_dir


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Adds ``target`` words to each row of ``sources(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide
    ``share`` times the words of all. No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight. With sources in the order in
    which they reach their limit, the level at which the rest is shared out
    follows from running sums, without repeated passes.
    """
    ranked = sources.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    limited = ranked.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * F.lit(float(most))
    )
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    return (
        limited.withColumn("level", level)
        .withColumn("common", F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), "rank", "level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("common.level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    ranges: int = 4096,
) -> DataFrame:
    """How often, and how many words of, each document a mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``size`` in words (0 for null
    texts), ``source_size`` and ``target`` of its source (null is a source too),
    ``taken`` words, repeats counted, and ``copies``, the number of whole copies
    that come closest to that. The ``taken`` words of a source add up to its target,
    rounded. Rows with equal ids lie side by side in the order, by size. The same
    seed gives the same mix; an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select(
        "doc_id",
        "source",
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
        key.alias("key"),
        F.pmod(F.shiftrightunsigned(key, 32), F.lit(ranges)).alias("range"),
    ).checkpoint()

    parts = sized.groupBy("source", "range").agg(F.sum("size").alias("part_size"))
    sources = source_targets(
        parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, most
    )
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("part_size").over(in_order), F.lit(0)))
    starts = starts.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source")).select(
        F.col("p.source").alias("of"), F.col("range").alias("at"), "start", "source_size", "target"
    )

    rows = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    placed = sized.withColumn(
        "before", F.coalesce(F.sum("size").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).join(starts, F.expr("source <=> of and range = at"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0)
    rest = F.greatest(
        F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - F.col("start") - F.col("before"))
    )
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + rest).alias("taken"),
        (epochs + F.when((F.col("size") > 0) & (rest * 2 >= F.col("size")), 1).otherwise(0)).cast("int").alias("copies"),
    )
