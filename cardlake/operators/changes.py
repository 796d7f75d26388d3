"""The transaction change feed: events, merge, history and feed reports.

Feed rows with equal ``seq`` are copies of one event (redeliveries), so the
event set is the feed with one row per ``seq``. For each transaction id the
event with the highest ``seq`` decides its current state; file order and
capture times play no part. Picking that event is a ``max_by`` aggregate per
id, which combines map-side, so the merge is one aggregate of the feed and
one anti join against the snapshot; applying the feed twice, or in seq-range
pieces in order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.timecols import MICROS_PER_DAY, hours_between
from cardlake.model import MOVIMENTO, TOTAL
from cardlake.operators.ids import append_batch, id_block

VALUE_COLUMNS = ["vlr_transacao", "des_transacao", "data_movimento", "id_cartao"]
ROW_COLUMNS = MOVIMENTO.columns
# Largest bitmap of ids that every task gets, in bits: 32 MB.
BITMAP_BITS = 1 << 28


def feed_events(log: DataFrame) -> DataFrame:
    """One row per event: redelivered copies (equal ``seq``) collapse."""
    return log.dropDuplicates(["seq"])


def latest_events(events: DataFrame) -> DataFrame:
    """Per id, the event with the highest seq: id, seq, op and the row values."""
    last = F.max_by(F.struct("seq", "op", *VALUE_COLUMNS), F.col("seq"))
    return events.groupBy("id").agg(last.alias("e")).select("id", "e.*")


def apply_feed(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """The current transaction table: the snapshot with the feed's upserts and deletes.

    ``events`` may hold redelivered copies; the highest seq per id is the same with them."""
    latest = latest_events(events)
    untouched = snapshot.join(latest.select("id"), "id", "left_anti")
    upserted = latest.where(F.col("op") != "D").select(*ROW_COLUMNS)
    return untouched.select(*ROW_COLUMNS).unionByName(upserted)


def rows_without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``ids``, a table of that one column. Most rows are not shuffled.

    Each id sets the bit at its hash in a bitmap that all tasks get. A row whose bit is not
    set stays where it is; only the others are joined with the ids. The bitmap has a largest
    size: with ever more ids more rows are joined, and the result is the same.
    """
    bits = min(BITMAP_BITS, max(1024, 1 << (32 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    block, word = F.shiftright(place, 10), F.shiftright(place, 6).bitwiseAND(15).cast("int")
    bit = place.bitwiseAND(63).cast("int")
    # A row holds 1024 bits in 16 words.
    ones = ids.select(block.alias("block"), word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("one"))
    words = [F.coalesce(F.bit_or(F.when(F.col("word") == i, F.col("one"))), F.lit(0)) for i in range(16)]
    bitmap = ones.repartition("block").groupBy("block").agg(F.array(*words).alias("words"))
    looked_up = rows.join(F.broadcast(bitmap), block == F.col("block"), "left")
    perhaps = F.coalesce(F.getbit(F.col("words")[word], bit) == 1, F.lit(False))
    absent = looked_up.where(~perhaps).select(*rows.columns)
    return absent.unionByName(looked_up.where(perhaps).select(*rows.columns).join(ids, key, "left_anti"))


def movimento_history(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of each transaction with its validity interval.

    The snapshot row is version 1 (valid_from null); each 'I' or 'U' starts a
    version at its capture time; every event ends the open version. Rows the
    feed never touches are their own single, current version and pass
    through without a shuffle by id when the touched ids are few enough for
    Spark to broadcast; only touched ids are ordered, per id, by seq.
    """
    touched = events.select("id").distinct()
    untouched = snapshot.join(touched, "id", "left_anti").select(
        "id",
        F.lit(1).alias("version"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *VALUE_COLUMNS,
    )
    base = snapshot.join(touched, "id", "left_semi").select(
        "id",
        F.lit(None).cast("long").alias("seq"),
        F.lit("S").alias("op"),
        *VALUE_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("capturado_em"),
    )
    ev = events.select("id", "seq", "op", *VALUE_COLUMNS, "capturado_em")
    w = Window.partitionBy("id").orderBy(F.col("seq").asc_nulls_first())
    steps = base.unionByName(ev).withColumn("valid_to", F.lead("capturado_em").over(w))
    versions = steps.where(F.col("op") != "D").select(
        "id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("capturado_em").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *VALUE_COLUMNS,
    )
    return untouched.unionByName(versions)


def feed_change_summary(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("capturado_em").alias("day"), "op").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("id").alias("ids")
    )


def _late_inserts(events: DataFrame) -> DataFrame:
    return events.where((F.col("op") == "I") & F.col("data_movimento").isNotNull())


def late_capture_share(events: DataFrame) -> DataFrame:
    ins = _late_inserts(events).withColumn(
        "_lag", F.timestamp_diff("MICROSECOND", F.col("data_movimento"), F.col("capturado_em"))
    )
    g = ins.groupBy(F.to_date("capturado_em").alias("day")).agg(
        F.count(F.lit(1)).alias("inserts"),
        F.count(F.when(F.col("_lag") > MICROS_PER_DAY, 1)).alias("late"),
        F.max("_lag").alias("_max"),
    )
    return g.select(
        "day",
        "inserts",
        "late",
        (F.col("late").cast("double") / F.col("inserts").cast("double")).alias("late_share"),
        (F.col("_max").cast("double") / 3_600_000_000).alias("max_lag_hours"),
    )


def late_feed_events(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("op").isin("I", "U") & F.col("data_movimento").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("data_movimento"), F.col("capturado_em"))
    return rows.where(lag > MICROS_PER_DAY).select(
        "seq", "op", "id", "data_movimento", "capturado_em",
        hours_between(F.col("data_movimento"), F.col("capturado_em")).alias("lag_hours"),
    )


def duplicate_feed_events(log: DataFrame) -> DataFrame:
    """Seqs on two or more feed rows, and whether all those rows are equal.

    Rows are first counted per distinct content (nulls equal), then per seq:
    a seq is identical when it has one distinct content.
    """
    per_content = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_seq = per_content.groupBy("seq").agg(
        F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_seq.where(F.col("copies") >= 2).select(
        "seq", "copies", (F.col("_variants") == 1).alias("identical")
    )


def append_inserts_with_new_ids(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """The feed's insert events as new rows whose ids continue after the
    snapshot's largest id, densely in seq order."""
    inserts = events.where(F.col("op") == "I").select(
        "seq", F.col("id").alias("source_id"), *VALUE_COLUMNS
    )
    numbered = append_batch(
        snapshot, inserts, [F.col("seq")], [id_block(F.col("seq"))], existing_key="id", name="new_id"
    )
    return numbered.select("new_id", "seq", "source_id", *VALUE_COLUMNS)


def orphan_changes(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Updates and deletes of transactions that do not exist at that point: the
    feed deleted them before, or neither it nor the snapshot ever held them."""
    earlier = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    state = F.last(F.when(F.col("op").isin("I", "D"), F.col("op")), ignorenulls=True).over(earlier)
    steps = events.select("seq", "op", "id", "capturado_em", state.alias("_state")).where(F.col("op").isin("U", "D"))
    deleted = steps.where(F.col("_state") == "D")
    unknown = steps.where(F.col("_state").isNull()).join(snapshot.select("id"), "id", "left_anti")
    return deleted.unionByName(unknown).select("seq", "op", "id", "capturado_em")


def restated_monthly_spend(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """How the feed changes each month's spend after the snapshot reported it.

    Per month with transactions before or after: the reported and the current total, and
    the amounts ``added`` to, ``removed`` from and ``corrected`` within the month, so that a
    purchase moved to another month is removed from one and added to the other. Null amounts
    count as 0; transactions without a date belong to no month. Only transactions that the
    feed touches are compared one by one, the rest enter as monthly totals.
    """
    month = F.trunc(F.to_date("data_movimento"), "month").alias("month")
    amount = F.coalesce("vlr_transacao", F.lit(0)).cast(TOTAL)
    none = F.lit(0).cast(TOTAL)
    latest = latest_events(log)
    before = snapshot.join(latest.select("id"), "id", "left_semi").select("id", month, amount.alias("old"), none.alias("new"), F.lit(0).alias("now"))
    after = latest.where("op != 'D'").select("id", month, none.alias("old"), amount.alias("new"), F.lit(1).alias("now"))
    per_id = before.unionByName(after).groupBy("id", "month").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.min("now").alias("first"), F.max("now").alias("last")
    )
    part = lambda kept, value, name: F.when(kept, value).otherwise(none).cast(TOTAL).alias(name)
    changed = per_id.select(
        "month",
        none.alias("reported_total"),
        part(F.col("first") == 1, F.col("new"), "added"),
        part(F.col("last") == 0, F.col("old"), "removed"),
        part((F.col("first") == 0) & (F.col("last") == 1), F.col("new") - F.col("old"), "corrected"),
    )
    reported = snapshot.select(month, amount.alias("reported_total"), *(none.alias(c) for c in ("added", "removed", "corrected")))
    sums = [F.sum(c).cast(TOTAL).alias(c) for c in ("reported_total", "added", "removed", "corrected")]
    current = F.expr("reported_total + added - removed + corrected").cast(TOTAL).alias("current_total")
    return reported.unionByName(changed).where("month is not null").groupBy("month").agg(*sums).select("*", current)


def full_load_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two full loads of the transaction table, one row per id that differs.

    ``op`` is 'I', 'U' or 'D' and the values are those of the new load, null for 'D', so the
    result can be applied to the old load like a feed. ``changed_columns`` names the columns
    that differ in a 'U'. Values are compared exactly, nulls are equal. Each load has an id once.
    """
    columns = F.struct(*VALUE_COLUMNS)
    both = old.select("id", columns.alias("old")).join(new.select("id", columns.alias("new")), "id", "full")
    differs = lambda c: ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    names = F.filter(F.array(*(F.when(differs(c), F.lit(c)) for c in VALUE_COLUMNS)), lambda c: c.isNotNull())
    op = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").when(F.size(names) > 0, "U")
    return both.withColumn("op", op).where("op is not null").select(
        "id", "op", F.when(F.col("op") == "U", names).alias("changed_columns"), "new.*"
    )
