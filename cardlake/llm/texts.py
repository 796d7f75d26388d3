"""Helpers shared by the text operators: reading tables and running Python over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.sources.tables import table_path

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def whole_text(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def map_column(
    df: DataFrame, make: Callable[[], Callable[..., Iterable]], fields: str, inputs: int = 1
) -> DataFrame:
    """Adds columns computed in Python from the last ``inputs`` columns of ``df``, which are dropped.

    The last column holds texts or arrays of numbers. ``make()`` runs once per task
    and returns the function that turns its values (None for null) into a tuple of
    ``fields``. Rows stream through in slices of about one million characters or
    numbers, so memory follows the longest value, not the number of rows.
    """
    kept = df.columns[:-inputs]
    schema = ", ".join([f"`{n}` {t}" for n, t in df.dtypes[:-inputs]] + [fields])
    out = StructType.fromDDL(schema)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            values = batch.columns[len(kept) :]
            for start, stop in slices(values[-1]):
                rows = list(map(function, *(_python(v.slice(start, stop - start)) for v in values)))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(start, stop - start).cast(arrow.field(i).type) for i in range(len(kept))]
                    + [pa.array(c, arrow.field(len(kept) + i).type) for i, c in enumerate(columns)],
                    schema=arrow,
                )

    return map_batches(df, run, out)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` with batches of a few megabytes, whatever the length of the texts.

    Each running task holds a batch in Spark and in its Python worker, at Spark's default of up
    to 64 MB. The lower limit is a setting of the session and stays. Workers wait for later
    tasks, so each one gives back the memory of its batches when a task ends."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def write_and_release(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again, with the files of its shuffles removed once it is written.

    By default Spark keeps these until the driver collects garbage, so they would take up disk
    beside those of the next steps."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf = df.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.parquet(path)


def slices(values: pa.Array, budget: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Cuts an array into runs of at least one row and about ``budget`` bytes or numbers."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    start = size = 0
    lengths = pc.fill_null(length(values), 0).to_pylist()
    for i, n in enumerate(lengths):
        if i > start and size + n > budget:
            yield start, i
            start, size = i, 0
        size += n
    if len(lengths) > start:
        yield start, len(lengths)


def _python(values: pa.Array) -> Iterable:
    if not pa.types.is_list(values.type):
        return values.to_pylist()
    numbers, offsets = values.values.to_numpy(), values.offsets.to_pylist()
    known = values.is_valid().to_pylist()
    return (numbers[a:b] if ok else None for a, b, ok in zip(offsets, offsets[1:], known))


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[pa.Array]]:
    """The columns of each run of rows that agree in the first ``keys`` columns; rows must come sorted by them."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        change = np.zeros(max(0, batch.num_rows - 1), bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            key = tuple(c[start] for c in columns)
            if waiting and key != last:
                yield _columns(waiting)
                waiting = []
            waiting.append(batch.slice(start, stop - start))
            last = key
    if waiting:
        yield _columns(waiting)


def _columns(parts: list[pa.RecordBatch]) -> list[pa.Array]:
    if len(parts) == 1:
        return parts[0].columns
    return [pa.concat_arrays([p.column(i) for p in parts]) for i in range(parts[0].num_columns)]


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to a bound."""

    def __init__(self, bound: int = 50_000):
        super().__init__()
        self.bound = bound

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= self.bound:
            self.clear()
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    total = first * np.uint64(0x9E3779B97F4A7C15) + second
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per window of ``width`` word hashes, order included."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    if width == 1:
        return words
    first = window_hashes(words, width - width // 2)
    second = first if width % 2 == 0 else window_hashes(words, width // 2)
    count = len(words) - width + 1
    return _joined(first[:count], second[len(second) - count :])
