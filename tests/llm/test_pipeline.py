"""The stages of the corpus pipeline on small odd tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

PROSE = " ".join(f"word{i} and{i % 7} more{i % 11}" for i in range(120))
OTHER = " ".join(f"thing{i} or{i % 5} less{i % 13}" for i in range(120))
# An extra column has the name of one that operators add.
SCHEMA = "doc_id long, text string, source string, kept string"


def _ids(df):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in df.collect())


def _known(*ids):
    return [(i is None, i or 0) for i in ids]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "extra") for i, t, s in rows], SCHEMA)


def test_copies_go_and_repeated_rows_stay_once(spark, sf001):
    rows = [(1, PROSE, "a"), (2, PROSE.replace(" ", "\n"), "a"), (3, None, "a"), (4, "", None), (5, OTHER, "b"), (5, OTHER, "b"),
            (6, PROSE, "b"), (6, OTHER + " own end", "b"), (None, "no id", "b")]
    docs = _docs(spark, rows)
    # Document 6 has a copy of 1 and a text of its own, so it stays with both.
    exact = corpus_pipeline.drop_exact_copies(spark, docs, sf001)
    assert _ids(exact) == _known(1, 3, 5, 6, 6, None)
    assert exact.columns == docs.columns
    near = corpus_pipeline.drop_near_copies(spark, _docs(spark, [*rows[:1], (7, PROSE + " end", "a"), *rows[2:6], rows[8]]), sf001)
    assert _ids(near) == _known(1, 3, 4, 5, 5, None)


def test_mix_multiplies_no_repeated_rows(spark, sf001):
    docs = _docs(spark, [(1, "a b c", "a"), (1, "a b c", "a"), (None, "d e f", "a"), (None, "d e f", "a"), (2, None, None)])
    mixed = corpus_pipeline.mix_sources(spark, docs, sf001)
    counts = {i: sum(r["doc_id"] == i for r in mixed.collect()) for i in (1, 2, None)}
    assert counts[1] in (2, 4) and counts[None] in (2, 4) and counts[2] == 0
    assert mixed.columns == docs.columns


@pytest.mark.parametrize("stage", [function for _, function in corpus_pipeline.STAGES])
def test_empty_tables_stay_empty(spark, sf001, stage):
    assert stage(spark, _docs(spark, [(1, "a", "a")]).limit(0), sf001).collect() == []


def test_whole_run_encodes_documents_of_the_table(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "ids", "n_tokens"} <= set(rows.columns)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert 0 < rows.count() and rows.join(docs, "doc_id", "left_anti").isEmpty()
