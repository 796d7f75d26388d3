"""Removal of passages that repeat across documents.

A passage repeats if a window of consecutive words also stands in a document with a
smaller id. All windows of all texts are compared, but they don't travel one by one:
each window has a minimiser, the least hash among its short word sequences, and
consecutive windows that share it travel as one packed string to the bucket of that
minimiser. Equal windows have equal minimisers, so they always meet, and sorting a
bucket's windows counts them exactly.

Windows of a minimiser that is very common (a passage in a third of all documents has
some) go to buckets by their own hash instead, and a task sends each of them only as
long as it has not sent it for a smaller document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.texts import WordHashes, groups, map_batches, map_column, slices, whole_text, window_hashes, write_and_release
from cardlake.session import join_path, run_dir

# Words in the sequences among which a minimiser is chosen.
GRAM = 3
# Counters for how often minimisers occur; those of a full counter are common.
COUNTERS = 1 << 22
# Stands for a missing id.
NO_ID = 2**63 - 1


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


class _Slice:
    """The words of some documents, and the minimisers of their windows.

    ``at`` holds the words at which windows start, ``least`` their minimisers,
    ``row`` the document of each window and ``start`` its first word there."""

    def __init__(self, texts: list[str | None], width: int, hashes: WordHashes):
        parts = [(text or "").encode().split() for text in texts]
        counts = np.array([len(p) for p in parts])
        self.words = [word for part in parts for word in part]
        self.hashes = hashes.of(self.words)
        first = np.cumsum(counts) - counts
        windows = np.maximum(counts - width + 1, 0)
        self.row = np.repeat(np.arange(len(parts)), windows)
        self.start = np.arange(len(self.row)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.at = self.start + first[self.row]
        gram = min(GRAM, width)
        self.least = _least(window_hashes(self.hashes, gram), width - gram + 1)[self.at] if len(self.at) else self.hashes[:0]


def _first_of_runs(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where runs of windows with one key and consecutive places start."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1)
    return np.flatnonzero(new)


def _batches_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, _Slice]]:
    hashes = WordHashes()
    for batch in batches:
        for start, stop in slices(batch.column(-1), 4_000_000):
            part = batch.slice(start, stop - start)
            yield part, _Slice(part.column(-1).to_pylist(), width, hashes)


def _counter(minimisers: np.ndarray) -> np.ndarray:
    return (minimisers % np.uint64(COUNTERS)).astype(np.int64)


def _common_minimisers(docs: DataFrame, width: int, limit: int | None, folder: str) -> tuple[np.ndarray, int]:
    """Which counters of minimisers are full, and the number of words in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _batches_of(batches, width):
            runs = _first_of_runs(part.least, part.at + part.row)
            counter, times = np.unique(_counter(part.least[runs]), return_counts=True)
            often = times > 1  # most minimisers are seen once; leaving these out hides one run per slice at most
            counter, times = [*counter[often], -1, -2], [*times[often], len(part.words), len(runs)]
            yield pa.RecordBatch.from_arrays([pa.array(counter, pa.int64()), pa.array(times, pa.int64())], ["counter", "times"])

    path = join_path(folder, "minimisers")
    counts = map_batches(docs.select("text"), count, "counter long, times long")
    counts.groupBy("counter").agg(F.sum("times").alias("times")).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    total = {r["counter"]: r["times"] for r in counted.where("counter < 0").collect()}
    limit = limit or min(1_000_000, max(1000, total.get(-2, 0) // 50_000))
    full = counted.where((F.col("counter") >= 0) & (F.col("times") >= limit)).select("counter").toArrow()
    common = np.zeros(COUNTERS, bool)
    common[full.column(0).to_numpy()] = True
    return np.packbits(common), total.get(-1, 0)


_PACKED = "bucket int, docs array<bigint>, marks array<bigint>, starts array<int>, counts array<int>, size int, words binary"


def remove_repeated_passages(docs: DataFrame, width: int = 13, bucket_words: int = 1_000_000, limit: int | None = None) -> DataFrame:
    """Removes words covered by a window of ``width`` words that also starts in a document with a smaller id.

    ``docs`` needs an integral ``doc_id`` and ``text``; other columns are ignored. Windows
    are judged on the given texts, not on what is left of them. Returns one row per row of
    ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay joined
    by one space. Null and empty texts have no words; texts shorter than a window stay whole.
    A missing id counts as larger than all others. Rows of one id never make each other
    repeat. An empty table gives no rows.

    ``bucket_words`` is about the number of words that a task compares at once, and
    ``limit`` the number of runs from which a minimiser is common; neither changes the result.
    """
    folder = run_dir(docs.sparkSession, "repeated-passages")
    mark = F.crc32(F.encode(whole_text(), "UTF-8")).alias("mark")
    docs = docs.select(F.col("doc_id").cast("long"), mark, "text")
    common, n_words = _common_minimisers(docs, width, limit, folder)
    buckets = 1 + 3 * n_words // bucket_words

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.unpackbits(common).astype(bool)
        sent: dict[bytes, int] = {}
        for batch, part in _batches_of(batches, width):
            docs = pc.fill_null(batch.column(0), NO_ID).to_numpy()[part.row]
            marks = batch.column(1).to_numpy()[part.row]
            keys, repeated = part.least, []
            often = np.flatnonzero(full[_counter(keys)])
            if len(often):
                keys = keys.copy()
                keys[often] = window_hashes(part.hashes, width)[part.at[often]]
                for i, at, doc in zip(often.tolist(), part.at[often].tolist(), docs[often].tolist()):
                    window = b" ".join(part.words[at : at + width])
                    if sent.get(window, doc) < doc:
                        repeated.append(i)
                    else:
                        sent[window] = doc
                if len(sent) > 200_000:
                    sent.clear()
            if repeated:
                # Known to repeat: these need no comparison and travel without words.
                none = np.zeros(len(repeated), np.int32)
                row = [int(docs[repeated[0]] % buckets), docs[repeated], marks[repeated], part.start[repeated], none, 0, None]
                yield _batch([row], _PACKED_NAMES)
            open_ = np.ones(len(keys), bool)
            open_[repeated] = False
            open_ = np.flatnonzero(open_)
            if len(open_):
                yield _batch(_packed(part, keys[open_], open_, docs, marks, buckets, width), _PACKED_NAMES)

    ordered = map_batches(docs, pack, _PACKED).repartition("bucket").sortWithinPartitions("bucket")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, docs, marks, starts, counts, sizes, words in groups(batches, 1):
            docs, marks, starts, counts = (x.flatten().to_numpy() for x in (docs, marks, starts, counts))
            packed = [pa.decompress(w, size, "zstd", asbytes=True) for w, size in zip(words.to_pylist(), sizes.to_pylist()) if size]
            run, first, stop = repeats(b" ".join(packed).split(), counts, docs, width)
            known = np.flatnonzero(counts == 0)
            first, stop = np.concatenate([first, 0 * known]), np.concatenate([stop, 0 * known + width])
            run = np.concatenate([run, known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[run]), pa.array(marks[run]), pa.array(starts[run] + first), pa.array(starts[run] + stop)],
                ["id", "of", "first", "stop"],
            )

    path = join_path(folder, "passages")
    found = map_batches(ordered, compare, "id long, of long, first long, stop long")
    by_text = found.groupBy("id", "of").agg(F.collect_list("first").alias("first"), F.collect_list("stop").alias("stop"))
    passages = write_and_release(by_text, path)

    def remove(first: np.ndarray | None, stop: np.ndarray | None, text: str | None) -> tuple:
        words = (text or "").encode().split()
        if first is None:
            return len(words), 0, b" ".join(words).decode()
        change = np.bincount(first, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
        return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()

    known = docs.join(passages, (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("id")) & (F.col("mark") == F.col("of")), "left")
    return map_column(
        known.select("doc_id", "first", "stop", "text"), lambda: remove, "n_words long, n_removed long, text string", inputs=3
    )


def _packed(part: _Slice, keys: np.ndarray, open_: np.ndarray, docs: np.ndarray, marks: np.ndarray, buckets: int, width: int) -> list[list]:
    """One row per bucket with the runs of consecutive windows that go there."""
    runs = _first_of_runs(keys, (part.at + part.row)[open_])
    length = np.diff(np.append(runs, len(open_))) + width - 1  # in words
    bucket = (keys[runs] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, length, chosen = bucket[order], length[order], open_[runs[order]]
    flat = b" ".join(part.words)
    places = np.zeros(len(part.words) + 1, np.int64)
    places[1:] = np.cumsum(np.fromiter(map(len, part.words), np.int64, len(part.words)) + 1)
    text = [flat[a:b] for a, b in zip(places[part.at[chosen]].tolist(), (places[part.at[chosen] + length] - 1).tolist())]
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(order)]
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        words = b" ".join(text[a:b])
        here = chosen[a:b]
        packed = pa.compress(words, "zstd", asbytes=True)
        rows.append([int(bucket[a]), docs[here], marks[here], part.start[here], length[a:b], len(words), packed])
    return rows


_PACKED_NAMES = [field.split()[0] for field in _PACKED.split(", ")]
_PACKED_TYPES = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.binary()]


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _PACKED_TYPES)], names)


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def repeats(words: list[bytes], counts: np.ndarray, docs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Finds the windows of some runs of words that also stand in a run of a smaller document.

    Run ``i`` has ``counts[i]`` words and belongs to ``docs[i]``. Returns passages of
    consecutive repeated windows: their run, first word in it and the word after their end."""
    numbers = np.fromiter(map(_Numbers().__getitem__, words), np.uint64, len(words))
    windows = np.maximum(counts.astype(np.int64) - width + 1, 0)
    run = np.repeat(np.arange(len(counts)), windows)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = inside + (np.cumsum(counts, dtype=np.int64) - counts)[run]
    if len(at) == 0:
        return run, run, run
    seen = numbers
    while True:
        keys = window_hashes(seen, width)[at]
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        a, b = at[order[1:]][same], at[order[:-1]][same]
        if all(np.array_equal(numbers[a + k], numbers[b + k]) for k in range(width)):
            break
        seen = seen * np.uint64(3) + np.uint64(1)  # different windows with one hash: take other hashes
    groups_ = np.flatnonzero(np.append(True, ~same))
    least = np.repeat(np.minimum.reduceat(docs[run[order]], groups_), np.diff(np.append(groups_, len(at))))
    repeated = np.zeros(len(at), bool)
    repeated[order] = docs[run[order]] > least
    found = np.flatnonzero(repeated)
    first = _first_of_runs(run[found], at[found])
    last = np.append(first, len(found))[1:] - 1
    return run[found[first]], inside[found[first]], inside[found[last]] + width
