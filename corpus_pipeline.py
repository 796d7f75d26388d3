"""The corpus pipeline: from raw documents to token ids for training.

Bad documents go, then exact and near copies; what stays is mixed by source and
encoded. Every stage takes ``(spark, docs, root)`` and works on all that the stage
before it kept; its result is written and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import bpe, exact_duplicates, jobs, mixing, near_duplicates, quality_trees
from cardlake.llm.texts import read
from cardlake.session import join_path, run_dir


def accept_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on the tables in ``root``, rejects."""
    scored = quality_trees.score(docs, jobs.quality_model(spark, root))
    return _without(docs, scored.select("doc_id", (F.col("score") >= jobs.ACCEPTED).alias("kept")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of the documents that are equal up to white space, and repeated rows of one document once."""
    return _without(docs, exact_duplicates.exact_duplicates(docs).select("doc_id", "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group linked by at least 80% common five-word shingles."""
    return _without(docs, near_duplicates.near_duplicates(docs).select("doc_id", "kept"))


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drops documents by ``verdicts(doc_id, kept)``, one per row of ``docs``.

    If only some rows of an id are kept, it stays with each of its texts once. Rows
    without an id cannot be told apart and stay.
    """
    counts = verdicts.groupBy("doc_id").agg(F.count_if("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    judged = _stored(counts.where("kept < rows and doc_id is not null"))
    repeated = docs.join(judged.where("kept > 0").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(judged.select("doc_id"), "doc_id", "left_anti").unionByName(repeated)


def _stored(ids: DataFrame) -> DataFrame:
    """Writes decisions and reads them again: by their size Spark chooses whether it has to shuffle texts to join them."""
    path = join_path(run_dir(ids.sparkSession, "decisions"), "ids")
    ids.write.parquet(path)
    return ids.sparkSession.read.parquet(path)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes documents by source weight, some twice and some not at all.

    Rows that share an id, or have none, are all taken as often as the most taken of them."""
    taken = mixing.mix(docs).groupBy(F.col("doc_id").alias("id of it")).agg(F.max("copies").alias("copies of it"))
    repeated = docs.join(taken.where("`copies of it` > 0"), F.expr("doc_id <=> `id of it`"))
    return repeated.withColumn("copies of it", F.explode(F.sequence(F.lit(1), "copies of it"))).select(
        *(F.col(f"`{name}`") for name in docs.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, one row per copy in the mix."""
    return bpe.encode(docs, jobs.tokenizer_definition()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", accept_quality),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("mixing sources", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the documents in ``root`` and returns what the last one wrote."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{i}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
