"""Tables kept current by the change feed without looking anything up in them.

Each micro-batch writes the last event of every transaction it touches, already
joined with what the table needs, into a partition of its own. Readers let the
highest ``seq`` of a transaction win over the starting rows. So a batch costs the
same however long the stream has run, replays replace their own partition, and
neither the order nor the size of batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.render import as_text
from cardlake.model import SILVER_COLUMNS, SILVER_NAMES, TOTAL
from cardlake.operators import changes, lookups
from cardlake.session import join_path
from cardlake.sources import files
from cardlake.streaming.feed import BATCH, read_batches, run_batches, write_batch

_SILVER_SCHEMA = "id_movimento long, last_seq long, present boolean, " + ", ".join(f"{c} string" for c in SILVER_NAMES)


def _holders(cards: DataFrame) -> DataFrame:
    return cards.where("id_associado is not null").select(F.col("id").alias("id_cartao"), "id_associado")


def _last_change(changed: DataFrame, key: str, seq: str) -> DataFrame:
    """The row with the highest ``seq`` of every ``key``."""
    row = F.max_by(F.struct(*changed.columns), F.col(seq)).alias("row")
    return changed.groupBy(key).agg(row).select("row.*")


# -- Spend per holder ------------------------------------------------------------


def stream_holder_changes(
    spark: SparkSession, cards: DataFrame, feed_path: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Writes every changed transaction's amount and holder; the holder is null once it counts for nobody."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = changes.latest_events(batch).join(_holders(cards), "id_cartao", "left")
        holder = F.when(F.col("op") != "D", F.col("id_associado")).alias("id_associado")
        write_batch(found.select("id", "seq", holder, "vlr_transacao"), batch_id, store)

    return run_batches(spark, feed_path, checkpoint, handle, max_files_per_trigger)


def spend_by_holder(spark: SparkSession, snapshot: DataFrame, cards: DataFrame, store: str) -> DataFrame:
    """Current transactions and spend per holder: unchanged snapshot rows, summed per card first, and the last changes."""
    changed = read_batches(spark, store, "id long, seq long, id_associado long, vlr_transacao decimal(10,2)").drop(BATCH)
    sums = [F.count(F.lit(1)).alias("n"), F.sum("vlr_transacao").alias("s")]
    unchanged = snapshot.join(changed.select("id").distinct(), "id", "left_anti").groupBy("id_cartao").agg(*sums)
    parts = (
        unchanged.join(_holders(cards), "id_cartao")
        .select("id_associado", "n", "s")
        .unionByName(_last_change(changed, "id", "seq").where("id_associado is not null").groupBy("id_associado").agg(*sums))
    )
    return parts.groupBy("id_associado").agg(F.sum("n").alias("transactions"), F.sum("s").cast(TOTAL).alias("total"))


# -- Silver ----------------------------------------------------------------------


def _silver_rows(transactions: DataFrame, profiles: DataFrame, how: str) -> DataFrame:
    """Silver text columns with the transaction's id and seq; ``present`` is false for rows that Silver lacks."""
    rows = transactions.join(profiles.withColumn("known", F.lit(True)), "id_cartao", how)
    present = F.coalesce(F.col("known") & (F.col("op") != "D"), F.lit(False)).alias("present")
    texts = [as_text(F.col(source)).alias(name) for name, _, source in SILVER_COLUMNS]
    return rows.select(F.col("id").alias("id_movimento"), F.col("seq").alias("last_seq"), present, *texts)


def start_silver(
    spark: SparkSession, transactions: DataFrame, cards: DataFrame, accounts: DataFrame, members: DataFrame, path: str
) -> None:
    """Writes the Silver table before any change, unless an earlier run did."""
    start = join_path(path, "start")
    if files.path_exists(spark, join_path(start, files.SUCCESS_MARKER)):
        return
    unchanged = transactions.withColumns({"seq": F.lit(None).cast("long"), "op": F.lit("S")})
    files.parquet_snapshot(_silver_rows(unchanged, lookups.card_profile(cards, accounts, members), "inner"), start)


def stream_silver(
    spark: SparkSession,
    cards: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    feed_path: str,
    path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Adds the rebuilt rows of every micro-batch's transactions to the Silver table at ``path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        profiles = lookups.card_profile(cards, accounts, members)
        write_batch(_silver_rows(changes.latest_events(batch), profiles, "left"), batch_id, join_path(path, "changes"))

    return run_batches(spark, feed_path, checkpoint, handle, max_files_per_trigger)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The current Silver table: one row per transaction left in it, with its id and the deciding event's seq."""
    changed = read_batches(spark, join_path(path, "changes"), _SILVER_SCHEMA).drop(BATCH)
    start = files.parquet_scan(spark, join_path(path, "start"))
    untouched = changes.rows_without(start, changed.select("id_movimento"), "id_movimento")
    return untouched.unionByName(_last_change(changed, "id_movimento", "last_seq").where("present")).drop("present")
