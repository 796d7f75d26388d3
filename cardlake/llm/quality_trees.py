"""A quality classifier: histogram gradient-boosted trees over document statistics.

Statistics are cut into at most 32 bins at quantiles, so growing a tree only sums
gradients per bin. Trees are complete and flattened into arrays: all documents of
a batch walk down all trees at once, one array lookup per level.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.samples import sample, with_texts
from cardlake.llm.texts import map_column

# Groups of ASCII characters whose shares of a text are statistics.
CHARACTERS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:?", b"!",
    b"|", b"#*$%&<>=_~^\\", b"\"'()[]{}", b"-+/@",
)
_GROUPS = np.zeros((256, len(CHARACTERS)))
for _i, _group in enumerate(CHARACTERS):
    _GROUPS[list(_group), _i] = 1


def statistics(text: str | None) -> list[float]:
    """What the trees look at: shares of character groups, word, line and repetition statistics of a whole text."""
    raw = (text or "").encode()
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _GROUPS / max(1, len(raw))
    words = raw.lower().split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [
        *shares.tolist(),
        math.log1p(len(words)),
        len(raw) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        pairs / n,
        math.log1p(len(lines)),
        n / max(1, len(lines)),
        1 - len(set(lines)) / max(1, len(lines)),
    ]


class BoostedTrees:
    """Binary classifier for rows of statistics, trained with logistic loss."""

    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 32, smoothing: float = 2.0):
        self.trees, self.depth, self.rate, self.bins, self.smoothing = trees, depth, rate, bins, smoothing

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Rows of ``x`` with labels 0 or 1 in ``y``; without rows every score is 0.5."""
        inner = 2**self.depth - 1
        self.column = np.zeros((self.trees, inner), np.int64)
        self.above = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        share = (y.sum() + 1) / (len(y) + 2)
        self.start = math.log(share / (1 - share))
        if len(y) == 0:
            return self
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
        flat = binned + np.arange(x.shape[1]) * self.bins
        total = np.full(len(y), self.start)
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first = 2**level - 1
                for k in range(first, 2 * first + 1):
                    rows = node == k
                    if not rows.any():
                        continue
                    column, edge = self._split(flat[rows], gradient[rows], weight[rows], x.shape[1])
                    if column is not None and edge < len(edges[column]):
                        self.column[t, k], self.above[t, k] = column, edges[column][edge]
                node = 2 * node + 1 + (x[np.arange(len(x)), self.column[t, node]] > self.above[t, node])
            leaf = node - inner
            sums = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
            self.leaf[t] = self.rate * sums[0] / (sums[1] + self.smoothing)
            total += self.leaf[t, leaf]
        return self

    def _split(self, flat: np.ndarray, gradient: np.ndarray, weight: np.ndarray, columns: int) -> tuple[int | None, int]:
        """The column and bin edge whose two sides fit best, from sums of gradients per bin."""
        size = columns * self.bins
        g, h = (
            np.bincount(flat.ravel(), np.repeat(v, columns), size).reshape(columns, self.bins).cumsum(axis=1)
            for v in (gradient, weight)
        )
        gain = g**2 / (h + self.smoothing) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smoothing)
        gain -= g[:, -1:] ** 2 / (h[:, -1:] + self.smoothing)
        column, edge = np.unravel_index(gain.argmax(), gain.shape)
        return (int(column), int(edge)) if gain[column, edge] > 1e-9 else (None, 0)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        tree, row = np.arange(self.trees), np.arange(len(x))[:, None]
        node = np.zeros((len(x), self.trees), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.column[tree, node]] > self.above[tree, node])
        total = self.start + self.leaf[tree, node - self.column.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> BoostedTrees:
    """Learns from at most ``max_documents`` rows of ``labels(doc_id, label)`` with a label of 0 or 1 and their whole texts."""
    rows = sample(labels.where("label in (0, 1)").select("doc_id", "label"), max_documents)
    found = map_column(with_texts(rows, docs).select("doc_id", "label", "text"), lambda: lambda t: (statistics(t),), "x array<double>")
    data = sorted((r["doc_id"], r["label"], r["x"]) for r in found.collect())
    x = np.array([r[2] for r in data], dtype=float).reshape(len(data), len(statistics("")))
    return BoostedTrees().fit(x, np.array([r[1] for r in data], dtype=float))


def score(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs(doc_id, text)``.

    Only the text is read, and all of it. Null texts score as empty ones. Repeated
    rows stay, an empty table gives no rows.
    """
    described = map_column(docs.select("doc_id", "text"), lambda: lambda t: (statistics(t),), "x array<double>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return described.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
