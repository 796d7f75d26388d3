"""Corpus jobs over the tables in a folder: ``documents``, ``pages`` and ``labels``.

Each takes ``(spark, root)``, applies one operator to the whole table with its
production parameters and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (
    bpe,
    exact_duplicates,
    html_templates,
    language,
    line_quality_rules,
    mixing,
    near_duplicates,
    personal_data,
    quality_trees,
    repeated_passages,
    token_alignment,
    vector_codes,
    warc,
)
from cardlake.llm.samples import remainder
from cardlake.llm.texts import read
from cardlake.session import join_path, run_dir

# Documents with at least this quality score are accepted.
ACCEPTED = 0.3


def deduplicated_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages as WARC files, repeated payloads as revisits, and reports the records read back."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).drop("payload", "url").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes every document with a byte-level BPE vocabulary and decodes it again, as digests of ids and text."""
    definition = tokenizer_definition(tokenizer)
    encoded = bpe.encode(read(spark, root, "documents"), definition)
    return bpe.decode(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mixes all documents by source weights 5, 2 and 1 to one and a half times their words."""
    return mixing.mix(read(spark, root, "documents")).drop("copies")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Finds documents equal up to white space and the one of each group that stays."""
    return exact_duplicates.exact_duplicates(read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicts every document's language, learnt from three quarters of the documents; the rest is marked as held out."""
    docs = read(spark, root, "documents")
    held_out = remainder(4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document's quality, learnt from the labels of four fifths of the documents; the rest is marked as held out."""
    docs = read(spark, root, "documents")
    return quality_trees.score(docs, quality_model(spark, root)).select(
        "doc_id",
        (remainder(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, root: str) -> quality_trees.BoostedTrees:
    labels = read(spark, root, "labels").where(remainder(5) != 0)
    return quality_trees.train(read(spark, root, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Applies the quality rules and the line field, learnt from the labels of four fifths of the documents, to every document."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").where(remainder(5) != 0)
    field = line_quality_rules.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return line_quality_rules.judge(docs, field).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links documents that share at least 85% of their three-word shingles and keeps the first of each group."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), width=3, percent=85)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Extracts the main text of every page by the template of its host."""
    return html_templates.extract(read(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def passages_kept_once(spark: SparkSession, root: str) -> DataFrame:
    """Removes from every document what it shares with an earlier one over 13 words or more, and reports a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """Aligns the tokens of a byte-level BPE and a sentencepiece tokenizer over every document, with the counts of their links.

    The files come by default from the folder that TOKENIZER_DIR names."""
    definition = tokenizer_definition(tokenizer)
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = token_alignment.align(read(spark, root, "documents"), definition, model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    path = join_path(run_dir(spark, "aligned-tokens"), "links")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links").write.parquet(path)
    return token_alignment.rate_links(spark.read.parquet(path), definition, model).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Codes every embedding by four codebooks of 256 entries, with its error, that of its label and a digest of the codebooks."""
    coded, books = vector_codes.compress(read(spark, root, "embeddings"))
    path = join_path(run_dir(spark, "vector-codes"), "codes")
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.ravel().tolist()))
    return coded.join(errors, F.expr("label <=> of")).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Finds personal data in every document: counts and a digest of what the fixed rules find, and the places of all spans."""
    found = personal_data.find(read(spark, root, "documents"))
    order = F.array(*map(F.lit, personal_data.KINDS))
    sortable = lambda s: F.struct(F.array_position(order, s["kind"]).alias("order"), s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))
    everything = F.array_sort(F.transform(F.concat("rule_spans", "field_spans"), sortable))
    kinds = F.transform("rule_spans", lambda s: s["kind"])
    count = lambda kind: F.size(F.filter(kinds, lambda k: k == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(_places("rule_spans"), 256).alias("base_sha256"),
        _places(everything).alias("spans"),
    )


def _places(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
