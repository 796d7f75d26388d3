"""Change-feed jobs against reference SQL, and the merge laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlake.operators import changes
from cardlake.plans import feed, keys
from cardlake.sources.tables import read_table
from tests.oracle import assert_same, rows_of_spark

NAMES = [
    "movimento_cdc_merge",
    "movimento_history",
    "silver_after_feed",
    "feed_change_summary",
    "late_capture_share",
    "duplicate_feed_events",
    "late_feed_events",
    "append_with_new_ids",
    "feed_orphan_changes",
    "restated_monthly_spend",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd, name):
    job = getattr(feed, name)
    sql = getattr(feed, f"{name.upper()}_SQL")
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("name", ["transaction_row_numbers", "compact_ids"])
def test_keys_match_reference_sql(spark, sf001, odd, name):
    job = getattr(keys, name)
    sql = getattr(keys, f"{name.upper()}_SQL")
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


def test_merge_is_idempotent_and_splits_by_seq(spark, odd):
    snap = read_table(spark, odd, "movimento")
    log = read_table(spark, odd, "movimento_log")
    once = changes.apply_feed(snap, changes.feed_events(log))
    twice = changes.apply_feed(once, changes.feed_events(log))
    assert rows_of_spark(once) == rows_of_spark(twice)
    mid = log.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    first = changes.apply_feed(snap, changes.feed_events(log.where(F.col("seq") <= mid)))
    second = changes.apply_feed(first, changes.feed_events(log.where(F.col("seq") > mid)))
    assert rows_of_spark(second) == rows_of_spark(once)


def test_row_numbers_do_not_depend_on_partitioning(spark, odd):
    from cardlake.operators import ids

    t = read_table(spark, odd, "movimento")
    a = rows_of_spark(ids.transaction_row_numbers(t))
    b = rows_of_spark(ids.transaction_row_numbers(t.repartition(7, "id_cartao")))
    assert a == b


def test_compacted_tables_join_as_before(spark, odd):
    from cardlake.operators.lookups import silver_flat
    from cardlake.sources.tables import read_tables

    t = read_tables(spark, odd, "associado", "conta", "cartao", "movimento")
    new, _ = keys.compact_tables(t)
    before = silver_flat(t["movimento"], t["cartao"], t["conta"], t["associado"])
    after = silver_flat(new["movimento"], new["cartao"], new["conta"], new["associado"])
    assert rows_of_spark(before) == rows_of_spark(after)


# A made-up snapshot and feed.
ROWS = "id long, vlr_transacao decimal(10,2), des_transacao string, data_movimento timestamp_ntz, id_cartao long"


def _loads(spark):
    old = [(1, 10, "a", "2026-01-05", 1), (2, 20, "b", "2026-01-06", 1), (3, None, None, "2026-02-01", None), (4, 5, "d", None, 2), (5, 7, "e", "2026-02-02", 2)]
    new = [(1, 12, "a", "2026-01-05", 1), (2, 20, "b", "2026-03-06", 1), (3, None, None, "2026-02-01", None), (4, 5, "D", None, 2), (6, 9, "f", "2026-02-03", 3)]
    frame = lambda rows: spark.createDataFrame([(*r[:3], r[3], r[4]) for r in rows], ROWS.replace("timestamp_ntz", "string").replace("decimal(10,2)", "int")).selectExpr(
        "id", "cast(vlr_transacao as decimal(10,2)) vlr_transacao", "des_transacao", "cast(data_movimento as timestamp_ntz) data_movimento", "id_cartao"
    )
    return frame(old), frame(new)


def test_changes_between_full_loads(spark):
    old, new = _loads(spark)
    found = changes.full_load_changes(old, new)
    assert {r["id"]: (r["op"], r["changed_columns"]) for r in found.collect()} == {
        1: ("U", ["vlr_transacao"]), 2: ("U", ["data_movimento"]), 4: ("U", ["des_transacao"]), 5: ("D", None), 6: ("I", None),
    }
    assert changes.full_load_changes(old, old).isEmpty()
    feed_like = found.withColumn("seq", F.col("id"))
    assert rows_of_spark(changes.apply_feed(old, feed_like)) == rows_of_spark(new)


def test_months_are_restated(spark):
    old, new = _loads(spark)
    log = changes.full_load_changes(old, new).withColumn("seq", F.col("id"))
    found = {str(r[0]): tuple(map(float, r[1:])) for r in changes.restated_monthly_spend(old, log).collect()}
    # reported, added, removed, corrected, current
    assert found == {"2026-01-01": (30, 0, 20, 2, 12), "2026-02-01": (7, 9, 7, 0, 9), "2026-03-01": (0, 20, 0, 0, 20)}
