"""Per-card time-ordered windows that stay parallel when one card is hot.

A window partitioned by card puts every transaction of a card in one task; a
fleet card carrying a third of all rows would then be sorted and scanned by a
single task.

* Running values, previous rows and sessions first cut all transactions into
  ranges of about equal size in the order of card, time and id. A busy card
  spans several ranges, even if its rows share one time; most cards lie in
  one. Values are computed within each card's part of a range and carried
  over from the parts before it, of which there is one row each.
* Range windows (seven-day spend, sixty-minute bursts) run as plain range
  windows for cards up to ``target_rows`` rows. Hotter cards are split at hour
  boundaries: whole hours come from per-card-hour totals, and the one partial
  hour at the window's far edge is brought into the current hour as a
  time-shifted copy of its rows, so each row is shuffled at most twice.

Hours are fixed-width buckets of the zone-free timestamp; any card-hour holds
at most the transactions of one card in one hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardlake.functions.timecols import MICROS_PER_HOUR, epoch_micros, floor_div, seconds_between
from cardlake.model import TOTAL
from cardlake.session import join_path, run_dir

CARD = "id_cartao"
TS = "data_movimento"
# Rows of a card above which its range windows are computed by hours.
DEFAULT_TARGET_ROWS = 1_000_000
# Rows for each task that sorts and groups purchases by card.
ROWS_PER_TASK = 500_000


def card_rows(transactions: DataFrame) -> DataFrame:
    """Transactions with a card and a time, with their hour and zone-free micros."""
    rows = transactions.where(F.col(CARD).isNotNull() & F.col(TS).isNotNull())
    m = epoch_micros(F.col(TS))
    return rows.withColumn("_m", m).withColumn("_h", floor_div(F.col("_m"), MICROS_PER_HOUR))


def split_hot_cards(rows: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> tuple[DataFrame, DataFrame]:
    """(rows of cards with at most ``target_rows`` rows, rows of hotter cards).

    The list of hotter cards is written first, so Spark knows its size and
    sends it to every task or joins by card accordingly.
    """
    spark = rows.sparkSession
    path = join_path(run_dir(spark, "hot-cards"), "cards")
    rows.groupBy(CARD).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows).select(CARD).write.parquet(path)
    hot = spark.read.parquet(path)
    return rows.join(hot, CARD, "left_anti"), rows.join(hot, CARD, "left_semi")


def _tasks(rows: DataFrame) -> list[int]:
    """The number of tasks to deal ``rows`` out to, or nothing if Spark may choose it.

    Spark merges small shuffle partitions until each core has one, so its tasks grow with the table."""
    n = -(-rows.count() // ROWS_PER_TASK)
    return [max(n, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))] if n > 1 else []


def in_ranges(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_part``, the range of similar size that each falls into in
    the order of card, time and id. They are written, so every later use sees
    the same ranges."""
    path = join_path(run_dir(rows.sparkSession, "card-ranges"), "rows")
    rows.repartitionByRange(*_tasks(rows), CARD, TS, "id").withColumn("_part", F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _by_part(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_tasks(rows), CARD, "_part")


def _in_part() -> WindowSpec:
    return Window.partitionBy(CARD, "_part").orderBy(TS, "id")


def _parts_before() -> WindowSpec:
    return Window.partitionBy(CARD).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def card_running_total(transactions: DataFrame) -> DataFrame:
    """Each transaction's position in its card's history and the running spend."""
    rows = in_ranges(card_rows(transactions).select("id", CARD, TS, "vlr_transacao"))
    v = F.col("vlr_transacao")
    so_far = _in_part().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = rows.groupBy(CARD, "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(v).alias("_s"))
    before = parts.select(
        CARD, "_part", F.sum("_n").over(_parts_before()).alias("_n_before"), F.sum("_s").over(_parts_before()).alias("_s_before")
    )
    local = _by_part(rows).withColumns({"_n": F.count(F.lit(1)).over(so_far), "_s": F.sum(v).over(so_far)})
    total = F.coalesce(F.col("_s") + F.col("_s_before"), "_s", "_s_before")
    return local.join(before, [CARD, "_part"]).select(
        "id",
        CARD,
        TS,
        "vlr_transacao",
        (F.col("_n") + F.coalesce("_n_before", F.lit(0))).alias("txn_number"),
        total.cast(TOTAL).alias("running_total"),
    )


def time_between_transactions(transactions: DataFrame) -> DataFrame:
    """Each transaction with the same card's previous one and the seconds between them."""
    rows = in_ranges(card_rows(transactions).select("id", CARD, TS))
    last = rows.groupBy(CARD, "_part").agg(F.max(F.struct(TS, "id")).alias("_last"))
    by_part = Window.partitionBy(CARD).orderBy("_part")
    before = last.select(CARD, "_part", F.lag("_last").over(by_part).alias("_before"))
    local = _by_part(rows).withColumn("_previous", F.lag(F.struct(TS, "id")).over(_in_part()))
    previous = F.coalesce("_previous", "_before")
    return local.join(before, [CARD, "_part"]).select(
        "id", CARD, previous["id"].alias("prev_id"), seconds_between(previous[TS], F.col(TS)).alias("gap_seconds")
    )


def card_sessions(transactions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions: a new one starts at a card's first purchase or after more than
    ``gap_seconds`` without activity.

    Sessions are first built within each part; only these are joined with what
    came before, and those that go on from one part to the next are merged."""
    rows = in_ranges(card_rows(transactions).select("id", CARD, TS, "vlr_transacao"))
    pause = lambda earlier, later: (seconds_between(earlier, later) > gap_seconds).cast("int")
    starts = F.coalesce(pause(F.lag(TS).over(_in_part()), F.col(TS)), F.lit(0))
    so_far = _in_part().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = (
        _by_part(rows).withColumn("_starts", starts)
        .withColumn("_no", F.sum("_starts").over(so_far))
        .groupBy(CARD, "_part", "_no")
        .agg(
            F.min(TS).alias("session_start"),
            F.max(TS).alias("session_end"),
            F.count(F.lit(1)).alias("transactions"),
            F.sum("vlr_transacao").alias("total"),
        )
    )
    parts = pieces.groupBy(CARD, "_part").agg(
        F.min("session_start").alias("_first"), F.max("session_end").alias("_last"), F.max("_no").alias("_starts")
    )
    by_part = Window.partitionBy(CARD).orderBy("_part")
    parts = parts.withColumn("_new", F.coalesce(pause(F.lag("_last").over(by_part), F.col("_first")), F.lit(1)))
    before = F.coalesce(F.sum(F.col("_starts") + F.col("_new")).over(_parts_before()), F.lit(0))
    offsets = parts.select(CARD, "_part", (before + F.col("_new")).alias("_offset"))
    return (
        pieces.join(offsets, [CARD, "_part"])
        .withColumn("session_no", (F.col("_offset") + F.col("_no")).cast("int"))
        .repartition(*_tasks(rows), CARD, "session_no")
        .groupBy(CARD, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("transactions").alias("transactions"),
            F.sum("total").cast(TOTAL).alias("total"),
        )
    )


def _with_shifted_copies(rows: DataFrame, shift_hours: int) -> DataFrame:
    """Rows (kind 0) plus copies moved ``shift_hours`` later (kind 1), with
    ``_k`` = 2 * micros + kind as a single numeric order key."""
    own = rows.withColumn("_kind", F.lit(0))
    moved = rows.withColumn("_kind", F.lit(1)).withColumns(
        {"_m": F.col("_m") + F.lit(shift_hours * MICROS_PER_HOUR), "_h": F.col("_h") + F.lit(shift_hours)}
    )
    both = own.unionByName(moved)
    return both.withColumn("_k", F.col("_m") * 2 + F.col("_kind"))


def rolling_7day_spend_per_card(
    transactions: DataFrame, days: int = 7, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Per transaction t: the card's rows with time in (t - days, t], t included.

    Cards with at most ``target_rows`` rows use a range window per card; hotter
    cards use the hour decomposition, which spreads one card over many tasks.
    """
    rows = card_rows(transactions).select("id", CARD, TS, "vlr_transacao", "_m", "_h")
    normal, hot = split_hot_cards(rows, target_rows)
    v = F.col("vlr_transacao")
    w = Window.partitionBy(CARD).orderBy("_m").rangeBetween(-(days * 24 * MICROS_PER_HOUR - 1), 0)
    plain = normal.select(
        "id",
        CARD,
        TS,
        F.count(F.lit(1)).over(w).alias("count_7d"),
        F.sum(v).over(w).cast(TOTAL).alias("total_7d"),
    )
    return plain.unionByName(_rolling_by_hours(hot, days))


def _rolling_by_hours(rows: DataFrame, days: int) -> DataFrame:
    hours = days * 24
    both = _with_shifted_copies(rows, hours)
    v = F.col("vlr_transacao")
    is_own = F.col("_kind") == 0
    is_moved = F.col("_kind") == 1
    part = Window.partitionBy(CARD, "_h")
    upto = part.orderBy("_k").rangeBetween(Window.unboundedPreceding, 1)
    whole = part
    # Own rows at or before t; moved rows at or before t (their originals are
    # at or before t - days, so outside the window).
    x = both.withColumns(
        {
            "_own_n": F.sum(F.when(is_own, 1).otherwise(0)).over(upto),
            "_own_s": F.sum(F.when(is_own, v)).over(upto),
            "_own_c": F.count(F.when(is_own, v)).over(upto),
            "_mv_n_le": F.sum(F.when(is_moved, 1).otherwise(0)).over(upto),
            "_mv_s_le": F.sum(F.when(is_moved, v)).over(upto),
            "_mv_c_le": F.count(F.when(is_moved, v)).over(upto),
            "_mv_n": F.sum(F.when(is_moved, 1).otherwise(0)).over(whole),
            "_mv_s": F.sum(F.when(is_moved, v)).over(whole),
            "_mv_c": F.count(F.when(is_moved, v)).over(whole),
        }
    ).where(is_own)
    hourly = rows.groupBy(CARD, "_h").agg(
        F.count(F.lit(1)).alias("_hn"), F.sum(v).alias("_hs"), F.count(v).alias("_hc")
    )
    between = Window.partitionBy(CARD).orderBy("_h").rangeBetween(-(hours - 1), -1)
    mid = hourly.select(
        CARD,
        "_h",
        F.coalesce(F.sum("_hn").over(between), F.lit(0)).alias("_mid_n"),
        F.sum("_hs").over(between).alias("_mid_s"),
        F.coalesce(F.sum("_hc").over(between), F.lit(0)).alias("_mid_c"),
    )
    j = x.join(mid, [CARD, "_h"])
    z = F.lit(0)
    count_7d = F.col("_own_n") + F.col("_mid_n") + (F.col("_mv_n") - F.col("_mv_n_le"))
    amounts = F.col("_own_c") + F.col("_mid_c") + (F.col("_mv_c") - F.col("_mv_c_le"))
    total = (
        F.coalesce(F.col("_own_s"), z)
        + F.coalesce(F.col("_mid_s"), z)
        + (F.coalesce(F.col("_mv_s"), z) - F.coalesce(F.col("_mv_s_le"), z))
    )
    return j.select(
        "id",
        CARD,
        TS,
        count_7d.cast("long").alias("count_7d"),
        F.when(amounts > 0, total).cast(TOTAL).alias("total_7d"),
    )


def velocity_alerts(
    transactions: DataFrame, threshold: int = 5, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Cards with some t whose [t, t + 60 minutes) span holds ``threshold`` or more rows.

    Cards with at most ``target_rows`` rows use a range window per card; hotter
    cards use hour buckets, with the next hour's rows moved back one hour.
    """
    rows = card_rows(transactions).select("id", CARD, TS, "_m", "_h")
    normal, hot = split_hot_cards(rows, target_rows)
    w = Window.partitionBy(CARD).orderBy("_m").rangeBetween(0, MICROS_PER_HOUR - 1)
    plain = normal.select(CARD, TS, F.count(F.lit(1)).over(w).alias("burst"))
    scored = plain.unionByName(_bursts_by_hours(hot))
    hit = F.col("burst") >= threshold
    g = scored.groupBy(CARD).agg(
        F.max("burst").alias("max_burst"),
        F.min(F.when(hit, F.col(TS))).alias("first_alert_at"),
        F.count(F.when(hit, 1)).alias("alert_count"),
    )
    return g.where(F.col("max_burst") >= threshold)


def _bursts_by_hours(rows: DataFrame) -> DataFrame:
    """Per row t of the given cards: rows in [t, t + 1 hour), via hour buckets."""
    # Copies of the next hour's rows, moved one hour back into this hour.
    own = rows.withColumn("_kind", F.lit(0))
    moved = rows.withColumn("_kind", F.lit(1)).withColumns(
        {"_m": F.col("_m") - F.lit(MICROS_PER_HOUR), "_h": F.col("_h") - F.lit(1)}
    )
    both = own.unionByName(moved).withColumn("_k", F.col("_m") * 2 + F.col("_kind"))
    part = Window.partitionBy(CARD, "_h").orderBy("_k")
    is_own = F.col("_kind") == 0
    x = both.withColumns(
        {
            # own rows at or after t (same time included)
            "_ge": F.sum(F.when(is_own, 1).otherwise(0)).over(part.rangeBetween(0, Window.unboundedFollowing)),
            # moved rows strictly before t: originals before t + one hour
            "_lt": F.sum(F.when(~is_own, 1).otherwise(0)).over(part.rangeBetween(Window.unboundedPreceding, -1)),
        }
    ).where(is_own)
    burst = (F.col("_ge") + F.coalesce(F.col("_lt"), F.lit(0))).cast("long")
    return x.select(CARD, TS, burst.alias("burst"))


def amount_outliers_per_card(transactions: DataFrame, min_rows: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Transactions more than ``sigmas`` population standard deviations from
    their card's mean amount, for cards with at least ``min_rows`` amounts.

    Per-card sums of cents and squared cents are exact integers combined
    map-side; the variance is (n * S2 - S1^2) / n^2, rounded once.
    """
    rows = transactions.where(F.col(CARD).isNotNull() & F.col("vlr_transacao").isNotNull())
    cents = (F.col("vlr_transacao") * 100).cast("decimal(38,0)")
    stats = rows.groupBy(CARD).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("vlr_transacao").alias("_s"),
        F.sum(cents).alias("_s1"),
        F.sum(cents * cents).alias("_s2"),
    )
    n = F.col("_n")
    nd = n.cast("double")
    spread = (n.cast("decimal(38,0)") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    stats = stats.where(n >= min_rows).select(
        CARD,
        (F.col("_s").cast("double") / nd).alias("mean"),
        (F.sqrt(spread / (nd * nd)) / 100.0).alias("stddev"),
    )
    stats = stats.where(F.col("stddev") > 0)
    j = rows.select("id", CARD, "vlr_transacao").join(stats, CARD)
    z = (F.col("vlr_transacao").cast("double") - F.col("mean")) / F.col("stddev")
    return j.withColumn("z", z).where(F.abs(F.col("z")) > sigmas).select(
        "id", CARD, "vlr_transacao", "mean", "stddev", "z"
    )
