"""File sinks and scans: Parquet snapshots and CSV exports.

Writes replace their target folder whole through Spark's overwrite mode and
its commit protocol: data files become visible only when the job commits and
``_SUCCESS`` is written last, so a reader that requires the marker never sees
a half-finished write, and a rerun after a failure replaces everything.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.session import stored

SUCCESS_MARKER = "_SUCCESS"
# Most bytes that one task copies when files are joined.
PIECE_BYTES = 128 << 20

# CSV dialect that keeps every value: nulls as \N, empty strings as "",
# surrounding blanks kept, inner quotes doubled, line breaks inside quotes.
LOSSLESS_CSV = {
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def parquet_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces the table folder at ``path`` with a full Parquet copy of ``df``
    (all partitions, whatever the session's partition overwrite mode).

    A partitioned write is first rebalanced on its partition columns, so
    adaptive execution splits large partitions and merges small ones to the
    advisory size: each task writes few files of a reasonable size instead
    of one small file per partition value it happens to hold.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a committed Parquet table folder; refuses one without ``_SUCCESS``."""
    if not path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"no committed table at {path}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def csv_export(df: DataFrame, path: str, single_file: bool = True, lossless: bool = False) -> None:
    """Replaces the folder at ``path`` with a CSV export that has a header line.

    ``single_file`` gives one data file. On a mounted file system its parts are written in
    parallel and then copied in parallel to their places in that file, so the folder holds
    the rows twice for a while. Other stores cannot write into the middle of a file: there
    one task writes the whole file, and ``single_file=False``, which leaves one file per
    partition, is the way for very large exports.
    """
    options = {"header": "true", **(LOSSLESS_CSV if lossless else {})}
    folder = _mounted_folder(df.sparkSession, path) if single_file else None
    if folder is None:
        out = df.repartition(1) if single_file else df
        out.write.mode("overwrite").options(**options).csv(path)
    else:
        _joined_csv(df, path, folder, options)


def _joined_csv(df: DataFrame, path: str, folder: str, options: dict[str, str]) -> None:
    """Writes a file with the header, adds the rows to it and only then marks the export as complete."""
    spark = df.sparkSession
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    header = spark.createDataFrame([], df.schema).coalesce(1)
    header.write.mode("overwrite").options(**options, **unmarked).csv(path)
    (name,) = data_files(spark, path, ".csv")
    parts = f"_parts-{uuid.uuid4().hex}"
    df.write.options(**options | {"header": "false"}).csv(f"{path.rstrip('/')}/{parts}")
    checksum = os.path.join(folder, f".{name}.crc")
    if os.path.exists(checksum):  # it is that of the header alone
        os.remove(checksum)
    sources = [os.path.join(folder, parts, f) for f in sorted(os.listdir(os.path.join(folder, parts))) if f.endswith(".csv")]
    _append_files(spark, sources, os.path.join(folder, name))
    shutil.rmtree(os.path.join(folder, parts))
    with open(os.path.join(folder, SUCCESS_MARKER), "wb"):
        pass


def _append_files(spark: SparkSession, sources: list[str], target: str) -> None:
    """Appends ``sources`` in order to ``target``; each task copies one piece to its place."""
    pieces, end = [], os.path.getsize(target)
    for source in sources:
        size = os.path.getsize(source)
        for start in range(0, size, PIECE_BYTES):
            pieces.append((source, start, min(PIECE_BYTES, size - start), end + start))
        end += size

    def copy(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                source, start, left, at = pieces[i]
                with open(source, "rb") as r, open(target, "r+b") as w:
                    r.seek(start)
                    w.seek(at)
                    while left:
                        data = r.read(min(left, 4 << 20))
                        if not data:
                            raise EOFError(f"{source} is shorter than when it was written")
                        w.write(data)
                        left -= len(data)
            yield batch

    if pieces:
        spark.range(0, len(pieces), 1, len(pieces)).mapInArrow(copy, "id long").write.format("noop").mode("overwrite").save()


def read_csv_export(
    spark: SparkSession, path: str, schema: T.StructType, lossless: bool = False
) -> DataFrame:
    """Reads an export back with the dialect it was written in, in parallel.

    If no line ends within quotes, every line is a row and Spark can split the file
    anywhere. Otherwise the lines of each row are put together first."""
    options = {"lineSep": "\n", **(LOSSLESS_CSV if lossless else {})}
    lines = spark.read.option("lineSep", "\n").text(path)
    turns = _turns_quotes(F.col("value"), lossless)
    if lines.where(turns).isEmpty():
        return spark.read.schema(schema).options(header="true", **options).csv(path)
    row = F.from_csv("record", schema.simpleString(), options | {"multiLine": "true"})
    return _csv_records(lines, turns).select(row.alias("row")).select("row.*")


def _turns_quotes(line: Column, lossless: bool) -> Column:
    """Whether a quoted field is open at just one end of ``line``: it has an odd number of quotes that are not escaped."""
    plain = line if lossless else F.regexp_replace(line, r"(?s)\\.", "")
    return line.contains('"') & ((F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit("")))) % 2 == 1)


def _csv_records(lines: DataFrame, turns: Column) -> DataFrame:
    """The rows of a CSV export as text, without headers; fields may span lines.

    Files are read in blocks. Lines at the start of a block that go on with a row of an
    earlier block are moved there; then every block finds its rows on its own."""
    block = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    lines = stored(
        lines.select(block.alias("block"), F.monotonically_increasing_id().alias("n"), "value", turns.cast("int").alias("turns")),
        "csv-lines",
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.when(F.col("turns") == 1, F.col("n"))
    # One row per block.
    blocks = stored(
        lines.groupBy("block")
        .agg(F.sum("turns").alias("all_turns"), F.min("n").alias("first"), F.min(turn).alias("first_turn"))
        .select(
            "block",
            "first",
            "first_turn",
            (F.coalesce(F.sum("all_turns").over(before), F.lit(0)) % 2 == 1).alias("open"),
            F.last(F.when(F.col("all_turns") > 0, F.col("block")), ignorenulls=True).over(before).alias("opened_in"),
        ),
        "csv-blocks",
    )
    goes_on = F.col("open") & (F.col("n") <= F.coalesce("first_turn", "n"))
    is_header = (F.col("block.start") == 0) & (F.col("n") == F.col("first"))
    home = F.when(goes_on, F.col("opened_in")).otherwise(F.col("block"))
    in_home = Window.partitionBy("home").orderBy("block", "n")
    turns_before = F.coalesce(F.sum("turns").over(in_home.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    line = F.struct("block", "n", "value")
    return (
        lines.join(blocks, "block")
        .where(~is_header)
        .select(home.alias("home"), "block", "n", "value", "turns")
        .repartition(max(1, blocks.count()), "home")
        .withColumn("starts", (turns_before % 2 == 0).cast("int"))
        .withColumn("nth", F.sum("starts").over(in_home.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("home", "nth")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["value"]), "\n").alias("record"))
    )


def _local(path: str) -> str | None:
    """The local file-system path of ``path``, or None for other file systems."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return None if "://" in path else path


def _hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its Path, or None without a JVM
    gateway (a Spark Connect session)."""
    try:
        sc = spark.sparkContext
        jvm = sc._jvm
    except Exception:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the operating system, or None if it lies in another store."""
    found = _hadoop_fs(spark, path)
    if found is None:
        return _local(path)
    fs, hpath = found
    return fs.makeQualified(hpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def path_exists(spark: SparkSession, path: str) -> bool:
    found = _hadoop_fs(spark, path)
    if found is not None:
        fs, hpath = found
        return bool(fs.exists(hpath))
    local = _local(path)
    if local is None:
        raise RuntimeError(f"cannot check {path} without a JVM gateway")
    return os.path.exists(local)


def is_file(spark: SparkSession, path: str) -> bool:
    found = _hadoop_fs(spark, path)
    if found is not None:
        fs, hpath = found
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
    local = _local(path)
    return local is not None and os.path.isfile(local)


def data_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Names of the visible data files in a folder (hidden and marker files skipped)."""
    found = _hadoop_fs(spark, path)
    if found is not None:
        fs, hpath = found
        names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    else:
        local = _local(path)
        if local is None:
            raise RuntimeError(f"cannot list {path} without a JVM gateway")
        names = os.listdir(local)
    return sorted(n for n in names if not n.startswith((".", "_")) and n.endswith(suffix))
