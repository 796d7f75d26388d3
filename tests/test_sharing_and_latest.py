"""The star schema, the pseudonymous release, the churn forecast and tables kept current by the feed."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.model import SILVER_NAMES, SPECS
from cardlake.operators import changes
from cardlake.plans import feed, quality, sharing, streams
from cardlake.sources.tables import read_table, read_tables
from cardlake.streaming import latest
from cardlake.streaming.feed import write_batch
from tests.oracle import assert_same, rows_of_spark

AT = dt.datetime(2026, 1, 1, 12)


def test_star_schema(spark, sf001, scratch):
    fact = sharing.star_schema_build(spark, sf001, scratch)
    assert_same(fact, sf001, sharing.STAR_SCHEMA_BUILD_SQL)
    keys = {"day": "day", "category": "category", "card": "id_cartao", "account": "id_conta", "member": "id_associado"}
    for name, key in keys.items():
        dimension = spark.read.parquet(os.path.join(scratch, name))
        own = key if key in ("day", "category") else "id"
        assert dimension.groupBy(own).count().where("count > 1").isEmpty()
        keyed = dimension.select(F.col(own).alias(key))
        assert fact.where(F.col(key).isNotNull()).join(keyed, key, "left_anti").isEmpty()
    first, last, n = spark.read.parquet(os.path.join(scratch, "day")).agg(F.min("day"), F.max("day"), F.count("*")).first()
    assert n == (last - first).days + 1


def test_incomplete_transactions_stay_in_the_fact_table(spark, odd):
    assert sharing.star_schema_build(spark, odd).count() == read_table(spark, odd, "movimento").count()


def test_release_hides_people(spark, sf001):
    one = sharing.silver_pseudonymous_release(spark, sf001, key=b"first made-up key")
    two = sharing.silver_pseudonymous_release(spark, sf001, key=b"second made-up key")
    assert one.count() == read_flat(spark, sf001).count()
    assert rows_of_spark(one.drop("holder_token", "card_token")) == rows_of_spark(two.drop("holder_token", "card_token"))
    assert one.join(two, "card_token").isEmpty()
    rare = one.where("age_band is not null or account_type is not null or opened_year is not null")
    holders = rare.groupBy("age_band", "account_type", "opened_year").agg(F.countDistinct("holder_token").alias("n"))
    assert holders.agg(F.min("n")).first()[0] >= 10
    flat = read_flat(spark, sf001)
    assert one.select("holder_token").distinct().count() == flat.select("id_associado").distinct().count()
    assert one.select("card_token").distinct().count() == flat.select("id_cartao").distinct().count()


def read_flat(spark, root):
    from cardlake.operators.lookups import flat_transactions

    t = read_tables(spark, root, "movimento", "cartao", "conta", "associado")
    return flat_transactions(*t.values())


def test_tokens_are_keyed_hashes(spark):
    import hashlib
    import hmac

    key = b"made-up key"
    tokens = spark.range(1).select(sharing.token(F.lit("card 7"), key), sharing.token(F.lit(None), key))
    assert tuple(tokens.first()) == (hmac.new(key, b"card 7", hashlib.sha256).hexdigest(), None)
    plan = tokens._jdf.queryExecution().toString().lower()
    for pad in (0, 0x36, 0x5C):  # as it is, and as the two constants of the hash
        secret = bytes(b ^ pad for b in key)
        for shown in (secret.decode("latin-1").lower(), secret.hex(), secret.hex(" "), ", ".join(map(str, secret))):
            assert shown not in plan


@pytest.mark.parametrize("name", ["card_spend_by_holder_stream", "silver_incremental_after_feed"])
def test_tables_after_the_feed(spark, sf001, odd, scratch, name):
    job, sql = getattr(streams, name), getattr(streams, f"{name.upper()}_SQL")
    assert_same(job(spark, odd), odd, sql)
    for _ in range(2):  # the second run finds nothing new
        assert_same(job(spark, sf001, scratch), sf001, sql)


def test_batches_of_any_size_and_order_give_the_same_silver(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "movimento_log")
    t = read_tables(spark, sf0001, "movimento", "cartao", "conta", "associado")
    pieces, silver = os.path.join(scratch, "feed"), os.path.join(scratch, "silver")
    for part in (2, 0, 1, 2):  # out of order, and one delivered twice
        log.where(F.col("seq") % 3 == part).coalesce(1).write.mode("append").parquet(pieces)
    latest.start_silver(spark, *t.values(), silver)
    before = {f: os.stat(os.path.join(silver, "start", f)).st_mtime_ns for f in os.listdir(os.path.join(silver, "start"))}
    latest.stream_silver(
        spark, t["cartao"], t["conta"], t["associado"], pieces, silver, os.path.join(scratch, "_checkpoint"), max_files_per_trigger=1
    )
    found = latest.read_silver(spark, silver)
    assert_same(found, sf0001, streams.SILVER_INCREMENTAL_AFTER_FEED_SQL)
    assert rows_of_spark(found.select(*SILVER_NAMES)) == rows_of_spark(feed.silver_after_feed(spark, sf0001))
    assert before == {f: os.stat(os.path.join(silver, "start", f)).st_mtime_ns for f in before}


def test_untouched_silver_rows_are_read_where_they_lie(spark, scratch):
    quarter = F.floor(F.col("id_movimento") / 1000)
    texts = [F.lit("x").alias(c) for c in SILVER_NAMES]
    rows = spark.range(0, 4000, 1, 4).select(F.col("id").alias("id_movimento"), F.lit(None).cast("long").alias("last_seq"), F.lit(True).alias("present"), *texts)
    rows.write.parquet(os.path.join(scratch, "start"))  # four files
    write_batch(rows.where("id_movimento % 100 = 7").withColumn("last_seq", F.col("id_movimento")), 0, os.path.join(scratch, "changes"))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as with more changed ids than Spark sends to every task
    try:
        found = latest.read_silver(spark, scratch).select("last_seq", quarter.alias("quarter"), F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(name, before)
    assert len(found) == 4000 and sum(r.last_seq is not None for r in found) == 40
    quarters: dict[int, set[int]] = {}
    for r in found:
        quarters.setdefault(r.task, set()).add(r.quarter)
    assert sum(len(quarters[r.task]) == 1 for r in found) > 3600


@pytest.mark.parametrize("bits", [1024, 1 << 28])
def test_rows_without_ids(spark, monkeypatch, bits):
    monkeypatch.setattr(changes, "BITMAP_BITS", bits)
    keys = [None, None, 10**15, -5, -5, *range(3000)]
    gone = [None, -5, -5, 77, *range(1000, 2900)]
    rows = spark.createDataFrame([(k, str(k)) for k in keys], "id long, text string")
    found = changes.rows_without(rows, spark.createDataFrame([(k,) for k in gone], "id long"), "id").collect()
    # A null id equals no other one.
    assert sorted(r.text for r in found) == sorted(str(k) for k in keys if k is None or k not in gone)
    assert all(str(r.id) == r.text for r in found)
    assert changes.rows_without(rows, rows.select("id").limit(0), "id").count() == len(keys)


def test_changes_of_missing_transactions(spark):
    rows = [(1, "D", 1), (2, "U", 1), (3, "I", 1), (4, "U", 1), (5, "U", 2), (6, "I", 2), (7, "D", 2), (8, "D", 2), (9, "U", 3)]
    log = spark.createDataFrame([(s, op, i, None, None, None, None, AT) for s, op, i in rows], SPECS["movimento_log"].schema)
    snapshot = spark.createDataFrame([(i, None, None, AT, None) for i in (1, 3)], SPECS["movimento"].schema)
    assert sorted(r.seq for r in changes.orphan_changes(snapshot, log).collect()) == [2, 5, 8]


def test_wider_stored_types_are_set_aside(spark, scratch):
    root, target = os.path.join(scratch, "source"), os.path.join(scratch, "checked")
    for name in ("conta", "cartao"):
        spark.createDataFrame([], SPECS[name].schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    members = [(1, "a" * 101, "b", 2**31, "c"), (2, "a" * 100, None, 2**31 - 1, "c")]
    spark.createDataFrame(members, "id long, nome string, sobrenome string, idade long, email string").write.parquet(
        os.path.join(root, "associado.parquet")
    )
    amounts = [(1, Decimal("99999999.990"), "x", AT, 1), (2, Decimal("-99999999.991"), "x", AT, 1), (3, None, None, None, None)]
    spark.createDataFrame(
        amounts, "id long, vlr_transacao decimal(20,3), des_transacao string, data_movimento timestamp_ntz, id_cartao long"
    ).write.parquet(os.path.join(root, "movimento.parquet"))
    for _ in range(2):  # a rerun replaces what the first run wrote
        found = {tuple(r) for r in quality.conform_types(spark, root, target).collect()}
    assert found == {
        ("associado", 1, "nome", "too_long", 101), ("associado", 1, "idade", "out_of_range", None),
        ("movimento", 2, "vlr_transacao", "out_of_range", None),
    }
    accepted = spark.read.parquet(os.path.join(target, "accepted", "movimento"))
    assert accepted.schema == SPECS["movimento"].schema and sorted(r.id for r in accepted.collect()) == [1, 3]
    kept = spark.read.parquet(os.path.join(target, "quarantine", "associado")).collect()
    assert [(r.id, r.idade, len(r.violations)) for r in kept] == [(1, 2**31, 2)]
