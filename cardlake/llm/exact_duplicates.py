"""Exact deduplication by distributed most-significant-digit radix partitioning.

Texts are split by successive runs of bytes, most significant first. Documents
that agree so far form a group; a group leaves as soon as it holds one document
or its bytes are used up, so only true copies are read to their end and texts
are compared themselves, never their digests. The first digit starts with the
length in bytes, which already parts most texts; later digits grow, so even very
long texts need few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.texts import WHITE_SPACE, whole_text
from cardlake.session import join_path, run_dir


def exact_duplicates(docs: DataFrame, first_digit: int = 64, growth: int = 64) -> DataFrame:
    """Groups documents whose texts are equal without white space.

    ``docs`` needs an integral ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document of
    its group with the most code points, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space. Null texts
    count as empty and equal each other. Of repeated rows of one document one is
    kept. An empty table gives no rows.

    Each round counts groups by their next digit (combined before the shuffle, so
    a hot group is one row per task) and joins the groups of two or more back.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-duplicates")
    body = F.encode(F.regexp_replace(whole_text(), WHITE_SPACE, ""), "UTF-8")
    rows = docs.select(
        "doc_id",
        F.char_length(whole_text()).alias("chars"),
        body.alias("rest"),
        F.lit(0).cast("long").alias("part"),
    ).select("doc_id", "chars", F.sha2("rest", 256).alias("text_sha256"), F.octet_length("rest").alias("left"), "rest", "part")

    rounds, width = [], first_digit
    while True:
        digit = F.substring("rest", 1, width)
        groups = join_path(folder, f"groups-{len(rounds)}")
        rows.groupBy("part", "left", digit.alias("digit")).count().where("count > 1").select(
            "part", "left", "digit", F.monotonically_increasing_id().alias("next")
        ).write.parquet(groups)

        more = F.col("next").isNotNull() & (F.col("left") > width)
        path = join_path(folder, f"rows-{len(rounds)}")
        # Merging shuffles every text once at any size, and lets Spark split a hot group.
        found = spark.read.parquet(groups).hint("merge")
        rows.withColumn("digit", digit).join(found, ["part", "left", "digit"], "left").select(
            "doc_id",
            "chars",
            "text_sha256",
            F.monotonically_increasing_id().alias("row"),
            F.when(more, F.col("left") - width).alias("left"),
            F.when(more, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            F.col("next").alias("part"),
            more.alias("open"),
        ).write.partitionBy("open").parquet(path)
        written = spark.read.schema(
            "doc_id long, chars int, text_sha256 string, row long, left int, rest binary, part long, open boolean"
        ).parquet(path)
        rounds.append(
            written.where("not open").select(
                "doc_id", "chars", "text_sha256", F.struct(F.lit(len(rounds)).alias("round"), "row").alias("row"),
                F.struct(F.lit(len(rounds)).alias("round"), "part").alias("group"), F.col("part").isNull().alias("single"),
            )
        )
        rows = written.where("open").select("doc_id", "chars", "text_sha256", "left", "rest", "part")
        if rows.isEmpty():
            break
        width *= growth

    finished = rounds[0]
    for other in rounds[1:]:
        finished = finished.unionByName(other)
    copies = finished.where("not single")
    best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("order"), "row", "doc_id"))
    # The hash beside the key makes Spark shuffle for the join itself, so that it can split a hot group.
    groups = copies.groupBy("group").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.withColumn("spread", F.xxhash64("group"))
    return (
        copies.withColumn("spread", F.xxhash64("group"))
        .join(groups, ["group", "spread"])
        .select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("best.row")).alias("kept"),
            "text_sha256",
        )
        .unionByName(
            finished.where("single").select(
                "doc_id",
                F.col("doc_id").alias("keep_id"),
                F.lit(1).cast("long").alias("group_size"),
                F.lit(True).alias("kept"),
                "text_sha256",
            )
        )
    )
