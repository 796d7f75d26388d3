"""Structured Streaming over the transaction change feed.

The feed is read as a file stream with its declared schema and processed in
micro-batches with ``foreachBatch``. Every job writes each micro-batch's
result into partitions named by the batch id, replacing them, so a batch
replayed after a failure or restart rewrites the same rows: nothing is lost
or counted twice.

Redelivered events (equal ``seq``) are dropped exactly, however late they
come: each job keeps a registry of the seqs it has taken, partitioned by seq
block and batch id. A micro-batch keeps only the seqs absent from the
registry's earlier batches and records its own. Seqs follow commit order, so
a batch touches few, recent seq blocks, and the lookup joins on the block
column so Spark can prune the other blocks. No streaming state store is used.

Readers merge the partitions: the current transaction table takes the
highest ``seq`` per id over the snapshot and all batches (so an older event
arriving after a newer one changes nothing); totals add up per-batch
partial sums, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.text import category_key
from cardlake.functions.timecols import floor_div
from cardlake.model import MOVIMENTO_LOG, TOTAL
from cardlake.operators import changes
from cardlake.operators.transforms import INGESTION_COLUMN
from cardlake.session import join_path
from cardlake.sources import files

BATCH = "batch_id"
SEQ_BLOCK = "seq_block"
SEQS_PER_BLOCK = 1 << 20


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams all its files; a single file is streamed through a
    one-file glob (the file source lists folders or globs)."""
    if files.is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(MOVIMENTO_LOG.schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(_stream_path(spark, path))


def run_batches(
    spark: SparkSession,
    feed_path: str,
    checkpoint: str,
    handle,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams the feed into ``handle(batch, batch_id)`` until the available
    files are processed; progress is saved in ``checkpoint``."""
    events = read_feed_stream(spark, feed_path, max_files_per_trigger)
    q = (
        events.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def write_batch(df: DataFrame, batch_id: int, path: str, *more: str) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*more, BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    df = spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    return df if before is None else df.where(F.col(BATCH) < before)


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn(SEQ_BLOCK, floor_div(F.col("seq"), SEQS_PER_BLOCK))


def _unseen(spark: SparkSession, events: DataFrame, batch_id: int, registry: str, schema: str) -> DataFrame:
    """``events`` (with seq blocks) whose seq no batch before ``batch_id``
    recorded in ``registry``. Only the registry partitions between the batch's
    smallest and largest seq block are read."""
    if not files.path_exists(spark, registry):
        return events
    lo, hi = events.agg(F.min(SEQ_BLOCK), F.max(SEQ_BLOCK)).first()
    if lo is None:
        return events
    seen = (
        spark.read.schema(schema)
        .parquet(registry)
        .where((F.col(BATCH) < batch_id) & F.col(SEQ_BLOCK).between(lo, hi))
    )
    return events.join(seen.select("seq", SEQ_BLOCK), ["seq", SEQ_BLOCK], "left_anti")


def first_deliveries(spark: SparkSession, batch: DataFrame, batch_id: int, registry: str) -> DataFrame:
    """The batch's events whose seq no earlier batch has taken, one row per
    seq; records their seqs in ``registry`` under this batch id.

    The lookup reads only entries of earlier batches, so evaluating the
    result again after this batch's entries are written gives the same rows.
    """
    once = _with_block(batch.dropDuplicates(["seq"]))
    fresh = _unseen(spark, once, batch_id, registry, f"seq long, {SEQ_BLOCK} long, {BATCH} long")
    write_batch(fresh.select("seq", SEQ_BLOCK), batch_id, registry, SEQ_BLOCK)
    return fresh.drop(SEQ_BLOCK)


# -- Bronze change table -----------------------------------------------------

_BRONZE_SCHEMA = (
    "seq long, op string, id long, vlr_transacao decimal(10,2), des_transacao string, "
    f"data_movimento timestamp_ntz, id_cartao long, capturado_em timestamp_ntz, {INGESTION_COLUMN} timestamp, "
    f"{SEQ_BLOCK} long, {BATCH} long"
)


def ingest_feed_to_bronze(
    spark: SparkSession,
    feed_path: str,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends each event once, with the micro-batch time as ``dt_ingestao``.
    The Bronze table itself, partitioned by seq block and batch id, is the
    registry of ingested seqs."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        once = _with_block(batch.dropDuplicates(["seq"]))
        fresh = _unseen(spark, once, batch_id, bronze_path, _BRONZE_SCHEMA)
        out = fresh.withColumn(INGESTION_COLUMN, F.current_timestamp())
        write_batch(out, batch_id, bronze_path, SEQ_BLOCK)

    return run_batches(spark, feed_path, checkpoint, handle, max_files_per_trigger)


def read_bronze_changes(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The Bronze change table: the feed's eight columns and ``dt_ingestao``."""
    df = spark.read.schema(_BRONZE_SCHEMA).parquet(bronze_path)
    return df.select(*MOVIMENTO_LOG.columns, INGESTION_COLUMN)


# -- Current transaction table (upserts and deletes) -------------------------

_CHANGE_SCHEMA = (
    "id long, seq long, op string, vlr_transacao decimal(10,2), des_transacao string, "
    "data_movimento timestamp_ntz, id_cartao long"
)


def upsert_changes(
    spark: SparkSession, feed_path: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keeps, per micro-batch, the latest event of each id it touches."""
    changes_path = join_path(store, "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(spark, batch, batch_id, join_path(store, "seqs"))
        write_batch(changes.latest_events(fresh), batch_id, changes_path)

    return run_batches(spark, feed_path, checkpoint, handle, max_files_per_trigger)


def current_transactions(spark: SparkSession, snapshot: DataFrame, store: str) -> DataFrame:
    """The snapshot with every stored change applied, highest seq per id winning."""
    ch = read_batches(spark, join_path(store, "changes"), _CHANGE_SCHEMA)
    return changes.apply_feed(snapshot, ch.drop(BATCH))


# -- Daily spend per category -------------------------------------------------


def _insert_rows(events: DataFrame) -> DataFrame:
    return events.where((F.col("op") == "I") & F.col("data_movimento").isNotNull())


def daily_category_partials(batch: DataFrame) -> DataFrame:
    rows = _insert_rows(batch)
    return rows.groupBy(
        F.to_date("data_movimento").alias("day"), category_key(F.col("des_transacao")).alias("category")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("vlr_transacao").cast(TOTAL).alias("total"),
    )


def stream_daily_category_partials(
    spark: SparkSession, feed_path: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(spark, batch, batch_id, join_path(store, "seqs"))
        write_batch(daily_category_partials(fresh), batch_id, join_path(store, "partials"))

    return run_batches(spark, feed_path, checkpoint, handle, max_files_per_trigger)


def daily_category_totals(spark: SparkSession, store: str) -> DataFrame:
    p = read_batches(
        spark, join_path(store, "partials"), "day date, category string, transactions long, total decimal(20,2)"
    )
    return p.groupBy("day", "category").agg(
        F.sum("transactions").alias("transactions"), F.sum("total").cast(TOTAL).alias("total")
    )


# -- Ten-minute velocity alerts -------------------------------------------------


def window_partials(batch: DataFrame, minutes: int = 10) -> DataFrame:
    rows = _insert_rows(batch).where(F.col("id_cartao").isNotNull())
    w = F.window("data_movimento", f"{minutes} minutes")
    return rows.groupBy("id_cartao", w.alias("w")).agg(F.count(F.lit(1)).alias("transactions")).select(
        "id_cartao", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "transactions"
    )


def stream_velocity_partials(
    spark: SparkSession, feed_path: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(spark, batch, batch_id, join_path(store, "seqs"))
        write_batch(window_partials(fresh), batch_id, join_path(store, "partials"))

    return run_batches(spark, feed_path, checkpoint, handle, max_files_per_trigger)


def velocity_window_alerts(spark: SparkSession, store: str, threshold: int = 3) -> DataFrame:
    p = read_batches(
        spark,
        join_path(store, "partials"),
        "id_cartao long, window_start timestamp_ntz, window_end timestamp_ntz, transactions long",
    )
    g = p.groupBy("id_cartao", "window_start", "window_end").agg(F.sum("transactions").alias("transactions"))
    return g.where(F.col("transactions") >= threshold)


# -- Card spend totals with retractions ------------------------------------------

_DELTA_SCHEMA = "id_cartao long, d_transactions long, d_amounts long, d_total decimal(20,2)"


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    v = F.col("vlr_transacao")
    return df.where(F.col("id_cartao").isNotNull()).select(
        "id_cartao",
        F.lit(sign).cast("long").alias("d_transactions"),
        F.when(v.isNotNull(), sign).otherwise(0).cast("long").alias("d_amounts"),
        (F.coalesce(v, F.lit(0)) * sign).cast(TOTAL).alias("d_total"),
    )


# Largest number of touched ids a micro-batch broadcasts to its lookups.
BROADCAST_IDS = 2_000_000


def spend_deltas(
    snapshot: DataFrame, prior_changes: DataFrame, batch: DataFrame, broadcast_ids: bool = False
) -> tuple[DataFrame, DataFrame]:
    """For one micro-batch: the latest event per id, and the per-card deltas
    that retract each touched id's previous row and add its new one. An event
    older than what was already applied to its id changes nothing.

    With ``broadcast_ids`` (set by the caller after counting them) the
    touched ids are broadcast, so the snapshot and the change store are only
    scanned, never shuffled, to find the previous rows."""
    latest = changes.latest_events(batch)
    ids = F.broadcast(latest.select("id")) if broadcast_ids else latest.select("id")
    prev_change = changes.latest_events(prior_changes.join(ids, "id", "left_semi"))
    prev_snap = snapshot.join(ids, "id", "left_semi").select(
        "id", F.lit(None).cast("long").alias("seq"), F.lit("S").alias("op"), *changes.VALUE_COLUMNS
    )
    prev = prev_snap.join(prev_change.select("id"), "id", "left_anti").unionByName(prev_change)
    p = prev.select(
        "id",
        F.col("seq").alias("p_seq"),
        F.col("op").alias("p_op"),
        *[F.col(c).alias(f"p_{c}") for c in changes.VALUE_COLUMNS],
    )
    j = latest.join(p, "id", "left")
    applied = j.where(F.col("p_seq").isNull() | (F.col("seq") > F.col("p_seq")))
    old = applied.where(F.col("p_op").isNotNull() & (F.col("p_op") != "D")).select(
        F.col("p_id_cartao").alias("id_cartao"), F.col("p_vlr_transacao").alias("vlr_transacao")
    )
    new = applied.where(F.col("op") != "D").select("id_cartao", "vlr_transacao")
    deltas = _contribution(old, -1).unionByName(_contribution(new, 1))
    per_card = deltas.groupBy("id_cartao").agg(
        F.sum("d_transactions").alias("d_transactions"),
        F.sum("d_amounts").alias("d_amounts"),
        F.sum("d_total").cast(TOTAL).alias("d_total"),
    )
    return latest, per_card


def stream_card_spend(
    spark: SparkSession,
    snapshot: DataFrame,
    feed_path: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    changes_path = join_path(store, "changes")
    deltas_path = join_path(store, "deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(spark, batch, batch_id, join_path(store, "seqs"))
        prior = read_batches(spark, changes_path, _CHANGE_SCHEMA, before=batch_id).drop(BATCH)
        small = fresh.select("id").distinct().count() <= BROADCAST_IDS
        latest, per_card = spend_deltas(snapshot, prior, fresh, broadcast_ids=small)
        # The deltas read only earlier batches' changes, so writing this
        # batch's changes afterwards leaves them unchanged on re-evaluation.
        write_batch(per_card, batch_id, deltas_path)
        write_batch(latest, batch_id, changes_path)

    return run_batches(spark, feed_path, checkpoint, handle, max_files_per_trigger)


def card_spend_totals(spark: SparkSession, snapshot: DataFrame, store: str) -> DataFrame:
    """Snapshot contributions plus every batch's deltas, per card."""
    base = _contribution(snapshot.select("id_cartao", "vlr_transacao"), 1)
    d = read_batches(spark, join_path(store, "deltas"), _DELTA_SCHEMA).drop(BATCH)
    g = base.unionByName(d).groupBy("id_cartao").agg(
        F.sum("d_transactions").alias("transactions"),
        F.sum("d_amounts").alias("_amounts"),
        F.sum("d_total").alias("_total"),
    )
    return g.where(F.col("transactions") > 0).select(
        "id_cartao", "transactions", F.when(F.col("_amounts") > 0, F.col("_total")).cast(TOTAL).alias("total")
    )
