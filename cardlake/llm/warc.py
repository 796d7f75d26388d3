"""WARC archives of web pages in which repeated payloads are stored once.

Headers are shuffled by payload digest to find the original response of every
payload; records with an equal payload are joined to it and become revisit
records that name it. Archives are text files of Spark's own writer: a record
ends with two line ends, which is the separator that the writer puts between
rows, so archives can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import join_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
RECORDS = (
    "page_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, payload string"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, as WARC headers carry it."""
    digits = F.sha1(F.encode(payload, "UTF-8"))
    # 20 bits at a time: five hexadecimal digits are four base-32 digits.
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Writes one record per row of ``pages(page_id, url, html)`` as compressed WARC files.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest ``page_id`` is a response with the whole payload and the others are
    revisits of it; rows that repeat the largest id are all responses. A null html
    is an empty payload; a null url or id leaves its header without a value, and
    such pages without an id never revisit others. Other columns are ignored.
    ``folder`` must not exist yet.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    sized = pages.withColumns({"digest": payload_digest(F.col("html")), "bytes": F.octet_length("html")})

    heads = sized.where(F.col("bytes") >= min_bytes).select("page_id", "url", "digest")
    original = F.max(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("original")
    originals = heads.groupBy("digest").agg(original, F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # The hash beside the digest makes Spark shuffle for the join itself, so that it can split a hot payload.
    revisits = join_path(folder, "revisits")
    heads.withColumn("spread", F.xxhash64("digest")).join(
        originals.withColumn("spread", F.xxhash64("digest")), ["digest", "spread"]
    ).where("page_id < original.page_id").select("page_id", "digest", "original").distinct().write.parquet(revisits)

    record_id = lambda of: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(of.cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    one_line = lambda text: F.regexp_replace(text, r"[\r\n]+", " ")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("bytes").cast("string")),
        F.lit("\r\n"),
    )
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    revisit = F.col("original").isNotNull()
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Target-URI", one_line(F.col("url"))),
        line("WARC-Date", date),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                line("WARC-Refers-To", record_id(F.col("original.page_id"))),
                line("WARC-Refers-To-Target-URI", one_line(F.col("original.url"))),
            ),
        ).otherwise(F.lit("")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    (
        sized.join(spark.read.parquet(revisits), ["page_id", "digest"], "left")
        .withColumn("http", http)
        .withColumn("block", block)
        .select(record.alias("record"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .text(join_path(folder, "warc"))
    )


def parse_records(lines: Iterable[bytes]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Headers (names in lower case) and block of each record of an archive given as its CRLF-separated lines."""
    lines = iter(lines)
    for line in lines:
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers = _headers(lines)
        parts = [next(lines)]
        size, length = len(parts[0]), int(headers[b"content-length"])
        while size < length:
            parts.append(next(lines))
            size += 2 + len(parts[-1])
        if size != length:
            raise ValueError(f"a block of {size} bytes where {length} are announced")
        yield headers, b"\r\n".join(parts)


def _headers(lines: Iterator[bytes]) -> dict[bytes, bytes]:
    found = {}
    for line in lines:
        if not line:
            break
        name, _, value = line.partition(b":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(record_id: bytes | None) -> int | None:
    digits = (record_id or b"").decode().removeprefix(f"<{RECORD_ID}").removesuffix(">")
    return int(digits) if digits else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records under ``folder`` as ``write_archives`` left them, one row each.

    ``payload`` is null for revisits, whose ``payload_bytes`` and ``payload_digest``
    are those of the payload they refer to; of responses both are taken from the
    payload itself. A damaged record fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for headers, block in parse_records(x for b in batches for x in b.column(0).to_pylist()):
            head, _, payload = block.partition(b"\r\n\r\n")
            revisit = headers[b"warc-type"] == b"revisit"
            if revisit:
                length = int(_headers(iter(head.split(b"\r\n")[1:]))[b"content-length"])
                digest = headers[b"warc-payload-digest"].decode().removeprefix("sha1:")
            else:
                length = len(payload)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            rows.append(
                (
                    _page(headers.get(b"warc-record-id")),
                    headers[b"warc-type"].decode(),
                    headers.get(b"warc-target-uri", b"").decode(),
                    length,
                    digest,
                    _page(headers.get(b"warc-refers-to")),
                    None if revisit else payload.decode(),
                )
            )
            size += len(block)
            if size > 4_000_000 or len(rows) >= 10_000:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    # Compressed files are read whole and in order, one after another, so records never part.
    lines = spark.read.option("lineSep", "\r\n").text(join_path(folder, "warc"))
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    whole, text = pa.int64(), pa.string()
    names = [x.split()[0] for x in RECORDS.split(", ")]
    kinds = [whole, text, text, whole, text, whole, text]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
