"""Removal of repeated passages against a plain version, on small rows that repeat words, texts and ids."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from cardlake.llm import jobs, repeated_passages

SCHEMA = "doc_id long, text string, bucket int, mark string"


def _plain(texts: list[tuple[int | None, str | None]], width: int) -> list[tuple]:
    rows = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t in texts]
    first: dict[tuple, float] = {}
    for i, words in rows:
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            first[window] = min(i, first.get(window, i))
    found = []
    for (i, words), (doc_id, _) in zip(rows, texts):
        gone = {k + j for k in range(len(words) - width + 1) if first[tuple(words[k : k + width])] < i for j in range(width)}
        found.append((doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(found, key=str)


def _texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(7)
    passages = [" ".join(draw.choices("abcdefgh", k=draw.randint(3, 30))) for _ in range(12)]
    texts = [(i, " \n".join(draw.choices(passages, k=draw.randint(1, 6)))) for i in draw.sample(range(1000), 150)]
    texts += [(2000 + i, f"own{i} words{i} " + passages[0] + " and a long passage that very many documents hold " * 2 + f" é{i}") for i in range(80)]
    return texts + [(3000, None), (3001, ""), (3002, " \t"), (3003, "one"), (None, passages[1] * 3), (None, passages[2]), (5, passages[3]), (5, passages[4]), (5, passages[4])]


@pytest.mark.parametrize("width", [1, 2, 5, 13])
@pytest.mark.parametrize("limits", [{}, {"bucket_words": 50, "limit": 3}])
def test_equal_to_comparing_all_windows(spark, width, limits):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA).repartition(4)
    rows = repeated_passages.remove_repeated_passages(docs, width, **limits).collect()
    assert sorted(map(tuple, rows), key=str) == _plain(texts, width)


def test_an_empty_table_gives_no_rows(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    hashes = repeated_passages.window_hashes
    tried = []

    def colliding(words: np.ndarray, width: int) -> np.ndarray:
        tried.append(width)
        return hashes(words, width) if len(tried) > 1 else np.zeros(len(words) - width + 1, np.uint64)

    monkeypatch.setattr(repeated_passages, "window_hashes", colliding)
    run, first, stop = repeated_passages.repeats(b"a b c d a b x b c".split(), np.array([4, 2, 3]), np.array([1, 2, 3]), 2)
    assert (run.tolist(), first.tolist(), stop.tolist()) == ([1, 2], [0, 1], [2, 3])
    assert len(tried) == 2


def test_job_over_a_table(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    expected = [(i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in _plain([tuple(r) for r in docs], 13)]
    assert sorted(map(tuple, jobs.passages_kept_once(spark, sf0001).collect())) == sorted(expected)
    assert any(gone for _, _, gone, _ in expected)
