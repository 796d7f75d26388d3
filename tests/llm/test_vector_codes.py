"""Vector codes against plain k-means, on small rows with nulls, repeats and odd lengths."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from cardlake.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(kept: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int) -> tuple[dict[int, tuple[str, int]], list]:
    """Codes and errors by comparing every part with every entry."""
    kept = sorted(kept)
    points = np.floor(np.array([v for _, v in kept], np.float32) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(points, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            far = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            chosen = far.argmin(axis=1)
            for k in set(chosen.tolist()) if turn < rounds else ():
                book[k] = part[chosen == k].sum(axis=0) // (chosen == k).sum()
        codes.append(chosen)
        errors = errors + far.min(axis=1)
        books.append(book)
    return {i: ("".join(f"{c:02x}" for c in row), int(e)) for (i, _), row, e in zip(kept, zip(*codes), errors)}, books


@pytest.mark.parametrize("entries", [1, 7, 256])
def test_codes_equal_plain_k_means(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "BLOCK", 150)
    monkeypatch.setattr(vector_codes, "LEAF", 5)
    draw = np.random.default_rng(entries)
    centres = draw.normal(0, 1, (12, 8))
    vectors = (centres[draw.integers(0, 12, 700)] + draw.normal(0, 0.05, (700, 8))).astype(np.float32)
    vectors[300:500] = vectors[3]  # one very common vector
    rows = [(i * 3 + 1, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(0, None, 1, "x"), (2, [1.0] * 7 + [None], 1, "x"), (5, [float("nan")] * 8, 1, "x"), (8, [float("-inf")] + [0.0] * 7, 2, "x")]
    found, books = vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), entries=entries)
    expected, expected_books = _plain([r[:2] for r in rows], 4, entries, 4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()} == expected
    assert np.array_equal(books, expected_books)


def test_clustered_points_are_taken_as_whole_balls():
    draw = np.random.default_rng(5)
    centres = draw.integers(-4000, 4000, (20, 6))
    points = centres[draw.integers(0, 20, 3000)] + draw.integers(-3, 4, (3000, 6))
    tree = vector_codes.build_tree(points)
    balls, _, others, _ = vector_codes.owners(tree, centres.astype(float))
    assert tree.size[balls].sum() + len(others) == 3000
    assert len(others) == 0 and len(balls) < 100


def test_empty_tables_short_vectors_and_repeated_rows(spark):
    found, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert found.collect() == [] and books.size == 0
    rows = [(1, [0.5, 0.25], 1, ""), (1, [0.5, 0.25], 1, ""), (None, [], None, ""), (2, [1e30, 0.0, 1.0, 1.0, 2.0], 1, "")]
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (4, 4, 2)
    # Ids 1, 1, 2 and null in this order; the two equal rows share the first entry.
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in found.collect()) == [
        (0, "03000000", 0), (1, "00000000", 0), (1, "00000000", 0), (2, "02020200", 0),
    ]


def test_job_over_a_table(spark, sf0001):
    rows = jobs.compressed_vectors(spark, sf0001).collect()
    table = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).collect()
    expected, books = _plain([(r["vec_id"], r["embedding"]) for r in table], 4, 256, 4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == expected
    numbers = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    assert {r["codebooks_sha256"] for r in rows} == {hashlib.sha256(numbers.encode()).hexdigest()}
    label = {r["vec_id"]: r["label"] for r in table}
    total = {x: sum(expected[i][1] for i in label if label[i] == x) for x in set(label.values())}
    assert all(r["label_error"] == total[label[r["vec_id"]]] for r in rows)
