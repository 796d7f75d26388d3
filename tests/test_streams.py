"""Streaming jobs: final tables equal the batch results, and restarts from the
checkpoint lose or repeat nothing, also with redeliveries across micro-batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.plans import streams
from cardlake.sources.tables import read_table
from cardlake.streaming import feed as sf
from tests.oracle import assert_same, rows_of_sql, rows_of_spark

NAMES = [
    "feed_stream_to_bronze",
    "movimento_upsert_stream",
    "stream_daily_category_totals",
    "stream_card_velocity_alerts",
    "stream_card_spend_totals",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd, name):
    job = getattr(streams, name)
    sql = getattr(streams, f"{name.upper()}_SQL")
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


def test_feed_in_one_file_is_read_by_its_address(spark, sf0001):
    root = f"file://{os.path.abspath(sf0001)}"
    assert_same(streams.feed_stream_to_bronze(spark, root), sf0001, streams.FEED_STREAM_TO_BRONZE_SQL)


def _split_feed(spark, root: str, landing: str) -> list[str]:
    """Writes the feed as three files by seq range, plus (made up for the test)
    a redelivery of some first-piece events inside the last piece."""
    log = read_table(spark, root, "movimento_log")
    q = log.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)
    pieces = [
        log.where(F.col("seq") <= q[0]),
        log.where((F.col("seq") > q[0]) & (F.col("seq") <= q[1])),
        log.where(F.col("seq") > q[1]),
    ]
    pieces[2] = pieces[2].unionByName(pieces[0].orderBy("seq").limit(25))
    staged = []
    for i, p in enumerate(pieces):
        d = os.path.join(landing, f"_stage{i}")
        p.coalesce(1).write.parquet(d)
        part = [f for f in os.listdir(d) if f.endswith(".parquet")][0]
        staged.append(os.path.join(d, part))
    return staged


def _publish(staged: list[str], feed_dir: str, upto: int) -> None:
    os.makedirs(feed_dir, exist_ok=True)
    for i in range(upto):
        target = os.path.join(feed_dir, f"part-{i}.parquet")
        if not os.path.exists(target):
            os.link(staged[i], target)


def test_restarts_give_the_batch_result(spark, odd):
    base = tempfile.mkdtemp(prefix="cardlake-stream-")
    staged = _split_feed(spark, odd, base)
    feed_dir = os.path.join(base, "feed")
    snap = read_table(spark, odd, "movimento")
    runs = {
        "bronze": lambda: sf.ingest_feed_to_bronze(
            spark, feed_dir, os.path.join(base, "bronze"), os.path.join(base, "ck_b"), max_files_per_trigger=1
        ),
        "upsert": lambda: sf.upsert_changes(
            spark, feed_dir, os.path.join(base, "up"), os.path.join(base, "ck_u"), max_files_per_trigger=1
        ),
        "daily": lambda: sf.stream_daily_category_partials(
            spark, feed_dir, os.path.join(base, "daily"), os.path.join(base, "ck_d"), max_files_per_trigger=1
        ),
        "velocity": lambda: sf.stream_velocity_partials(
            spark, feed_dir, os.path.join(base, "vel"), os.path.join(base, "ck_v"), max_files_per_trigger=1
        ),
        "spend": lambda: sf.stream_card_spend(
            spark, snap, feed_dir, os.path.join(base, "spend"), os.path.join(base, "ck_s"), max_files_per_trigger=1
        ),
    }
    _publish(staged, feed_dir, 2)
    for run in runs.values():
        run()
    _publish(staged, feed_dir, 3)
    for run in runs.values():
        run()
    bronze = sf.read_bronze_changes(spark, os.path.join(base, "bronze")).drop("dt_ingestao")
    assert rows_of_spark(bronze) == rows_of_sql(odd, streams.FEED_STREAM_TO_BRONZE_SQL)
    assert rows_of_spark(sf.current_transactions(spark, snap, os.path.join(base, "up"))) == rows_of_sql(
        odd, streams.MOVIMENTO_UPSERT_STREAM_SQL
    )
    assert rows_of_spark(sf.daily_category_totals(spark, os.path.join(base, "daily"))) == rows_of_sql(
        odd, streams.STREAM_DAILY_CATEGORY_TOTALS_SQL
    )
    assert rows_of_spark(sf.velocity_window_alerts(spark, os.path.join(base, "vel"))) == rows_of_sql(
        odd, streams.STREAM_CARD_VELOCITY_ALERTS_SQL
    )
    assert rows_of_spark(sf.card_spend_totals(spark, snap, os.path.join(base, "spend"))) == rows_of_sql(
        odd, streams.STREAM_CARD_SPEND_TOTALS_SQL
    )


def test_older_events_arriving_later_change_nothing(spark, odd):
    base = tempfile.mkdtemp(prefix="cardlake-stream-")
    staged = _split_feed(spark, odd, base)
    feed_dir = os.path.join(base, "feed")
    os.makedirs(feed_dir)
    snap = read_table(spark, odd, "movimento")
    # Deliver the newest piece first, then the two older ones.
    for n, i in enumerate((2, 0, 1)):
        target = os.path.join(feed_dir, f"part-{n}.parquet")
        os.link(staged[i], target)
        os.utime(target, (1_700_000_000 + n * 100, 1_700_000_000 + n * 100))
    sf.upsert_changes(spark, feed_dir, os.path.join(base, "up"), os.path.join(base, "ck_u"), max_files_per_trigger=1)
    sf.stream_card_spend(
        spark, snap, feed_dir, os.path.join(base, "spend"), os.path.join(base, "ck_s"), max_files_per_trigger=1
    )
    assert rows_of_spark(sf.current_transactions(spark, snap, os.path.join(base, "up"))) == rows_of_sql(
        odd, streams.MOVIMENTO_UPSERT_STREAM_SQL
    )
    assert rows_of_spark(sf.card_spend_totals(spark, snap, os.path.join(base, "spend"))) == rows_of_sql(
        odd, streams.STREAM_CARD_SPEND_TOTALS_SQL
    )


def test_bronze_change_table_stamps_each_micro_batch_once(spark, odd):
    base = tempfile.mkdtemp(prefix="cardlake-stream-")
    staged = _split_feed(spark, odd, base)
    feed_dir = os.path.join(base, "feed")
    _publish(staged, feed_dir, 3)
    bronze = os.path.join(base, "bronze")
    sf.ingest_feed_to_bronze(spark, feed_dir, bronze, os.path.join(base, "ck"), max_files_per_trigger=1)
    stamps = spark.read.parquet(bronze).groupBy("dt_ingestao").count().collect()
    assert 1 <= len(stamps) <= 3
    assert spark.read.parquet(bronze).where(F.col("dt_ingestao").isNull()).count() == 0


def test_a_batch_of_only_redeliveries_changes_nothing(spark, odd):
    base = tempfile.mkdtemp(prefix="cardlake-stream-")
    staged = _split_feed(spark, odd, base)
    feed_dir = os.path.join(base, "feed")
    _publish(staged, feed_dir, 3)
    bronze, daily = os.path.join(base, "bronze"), os.path.join(base, "daily")
    sf.ingest_feed_to_bronze(spark, feed_dir, bronze, os.path.join(base, "ck_b"))
    sf.stream_daily_category_partials(spark, feed_dir, daily, os.path.join(base, "ck_d"))
    before_bronze = rows_of_spark(sf.read_bronze_changes(spark, bronze).drop("dt_ingestao"))
    before_daily = rows_of_spark(sf.daily_category_totals(spark, daily))
    # A made-up late redelivery: the first piece's events arrive again.
    late = os.path.join(feed_dir, "part-late.parquet")
    os.link(staged[0], late)
    sf.ingest_feed_to_bronze(spark, feed_dir, bronze, os.path.join(base, "ck_b"))
    sf.stream_daily_category_partials(spark, feed_dir, daily, os.path.join(base, "ck_d"))
    assert rows_of_spark(sf.read_bronze_changes(spark, bronze).drop("dt_ingestao")) == before_bronze
    assert rows_of_spark(sf.daily_category_totals(spark, daily)) == before_daily
