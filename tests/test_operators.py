"""Unit checks of the small operators, and plan properties of the jobs."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.functions.text import python_category_key, strip_accents, trim_ws
from cardlake.operators import ids, quality, transforms
from cardlake.plans import card_activity, reports, silver
from tests.oracle import rows_of_spark


def test_qualify_key_and_projection(spark):
    df = spark.createDataFrame([(1, "a")], "id long, nome string")
    q = transforms.qualify_key(df, "associado")
    assert q.columns == ["id_associado", "nome"]
    with pytest.raises(ValueError):
        transforms.qualify_key(q, "associado")
    p = transforms.project_columns(q, [("name", "nome"), ("key", "id_associado")])
    assert p.columns == ["name", "key"] and p.first() == ("a", 1)
    assert transforms.stringify(df).dtypes == [("id", "string"), ("nome", "string")]


def test_stamp_is_one_value_per_write(spark):
    df = spark.range(1000).repartition(7)
    stamped = transforms.stamp_ingestion(df)
    assert stamped.select("dt_ingestao").distinct().count() == 1
    fixed = transforms.stamp_ingestion(df, at=dt.datetime(2026, 7, 1, 12))
    assert fixed.select("dt_ingestao").distinct().first()[0].hour == 12


def test_round_money_ties_to_even(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (10.0,), (1499.999,)], "v double")
    got = [r[0] for r in df.select(transforms.round_money(F.col("v"))).collect()]
    assert got == [Decimal("2.68"), Decimal("0.12"), Decimal("10.00"), Decimal("1500.00")]


def test_printed_name(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("João", "Silva"), (None, "Souza"), ("Ana", None), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(transforms.printed_name(F.col("a"), F.col("b"))).collect()]
    assert got == ["JOÃO SILVA", "SOUZA", "ANA", None]


def test_identity_is_dense_and_partition_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"), (F.col("id") % 13).alias("g"))
    order = [F.col("g"), F.col("k")]
    a = ids.assign_identity(df, order, [F.col("g")], start=10)
    b = ids.assign_identity(df.repartition(11, "k"), order, [F.col("g")], start=10)
    assert rows_of_spark(a) == rows_of_spark(b)
    rows = sorted((r.g, r.k, r.row_no) for r in a.collect())
    assert [r[2] for r in rows] == list(range(10, 10 + 5000))


def test_append_batch_and_propagation(spark):
    existing = spark.createDataFrame([(3,), (9,)], "id long")
    batch = spark.createDataFrame([("b",), ("a",)], "name string")
    out = ids.append_batch(existing, batch, [F.col("name")], [F.lit(0)])
    assert sorted((r.name, r.id) for r in out.collect()) == [("a", 10), ("b", 11)]
    empty = existing.limit(0)
    assert sorted(r.id for r in ids.append_batch(empty, batch, [F.col("name")], [F.lit(0)]).collect()) == [1, 2]
    children = spark.createDataFrame([("x", "a"), ("y", "b"), ("z", "q")], "child string, parent_name string")
    parents = out.select(F.col("name").alias("parent_name"), "id")
    got = {r.child: r.parent_id for r in ids.propagate_keys(children, parents, "parent_name", "parent_id").collect()}
    assert got == {"x": 10, "y": 11, "z": None}


def test_row_counts(spark):
    t = {"a": spark.range(3), "b": spark.range(0)}
    assert {r.table_name: r.row_count for r in quality.row_counts(t).collect()} == {"a": 3, "b": 0}


def test_accent_removal_matches_unicode_rule(spark):
    # Every precomposed Latin-1 and Latin Extended-A letter, a decomposed
    # accent, tabs and no-break spaces around the text.
    letters = "".join(chr(c) for c in range(0xC0, 0x180) if chr(c).isalpha())
    samples = [letters, "\tFarmácia ", " COMBUSTÍVEL ", None, ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(F.lower(strip_accents(trim_ws(F.col("s"))))).collect()]
    assert got == [python_category_key(s) for s in samples]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        silver.silver_flat,
        silver.silver_flat_distinct,
        reports.spend_by_member,
        reports.top_transactions_per_card,
        card_activity.card_running_total,
        card_activity.rolling_7day_spend_per_card,
        card_activity.velocity_alerts,
    ],
)
def test_plans_have_no_python_or_cartesian_steps(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "PushedFilters" in plan


def test_silver_shuffles_transactions_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(silver.silver_flat(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "movimento" in block]
    assert scans and "ReadSchema: struct<vlr_transacao" in scans[0]
    assert plan.count("Exchange hashpartitioning(id_cartao") <= 2


def test_nfc_precheck_never_clears_a_changing_string(spark):
    import unicodedata

    from cardlake.functions.text import may_change_under_nfc

    # Every character up to U+33FF on its own, a decomposed accent, a name,
    # decomposed Hangul and plain text.
    samples = [chr(cp) for cp in range(0x80, 0x3400)] + ["e\u0301", "Jo\u00e3o", "\u1100\u1161", "plain", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    flagged = {r.s: r.m for r in df.select("s", may_change_under_nfc(F.col("s")).alias("m")).collect()}
    for s in samples:
        if unicodedata.normalize("NFC", s) != s:
            assert flagged[s], repr(s)
    assert not flagged["plain"]


def test_profile_of_empty_table_lists_every_column(spark):
    from cardlake.model import MOVIMENTO

    empty = spark.createDataFrame([], MOVIMENTO.schema)
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count, r.min_value) for r in
           quality.column_profile(empty, "movimento").collect()}
    assert got == {c: (0, 0, 0, None) for c in MOVIMENTO.columns}


def test_reversal_matching(spark):
    from cardlake.model import MOVIMENTO
    from cardlake.operators.reports import unmatched_reversals

    t = dt.datetime
    d = Decimal
    # Made-up purchases and reversals for the test.
    rows = [
        (1, d("10.00"), "Online", t(2026, 1, 1), 7),
        (2, d("-10.00"), "Estorno", t(2026, 1, 2), 7),   # matched by 1
        (3, d("-25.00"), "Estorno", t(2026, 1, 2), 7),   # no purchase of 25.00
        (4, d("25.00"), "Online", t(2026, 1, 3), 7),     # after the reversal 3
        (5, d("-10.00"), "Estorno", t(2026, 1, 2), 8),   # other card
        (6, d("-10.00"), "Estorno", t(2026, 1, 2), None),
        (7, d("-10.00"), "Estorno", None, 7),
    ]
    df = spark.createDataFrame(rows, MOVIMENTO.schema)
    assert sorted(r.id for r in unmatched_reversals(df).collect()) == [3, 5, 6, 7]


def test_scale_conf_sizes_partitions():
    from cardlake.session import scale_conf

    small = scale_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_conf(100 * (1 << 40))
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert scale_conf(500 * (1 << 30))["spark.sql.shuffle.partitions"] == "2000"


def test_rows_wider_than_declared_are_set_aside_for_loading(spark):
    from cardlake.model import SPECS
    from cardlake.sources.jdbc import within_widths

    # Made-up members: one first name over the declared 100 characters.
    rows = [(1, "Ana", "Lima", 30, None), (2, "x" * 101, "Lima", 30, None), (3, None, None, None, None)]
    df = spark.createDataFrame(rows, SPECS["associado"].schema)
    ok, bad = within_widths(df, SPECS["associado"])
    assert sorted(r.id for r in ok.collect()) == [1, 3]
    assert [r.id for r in bad.collect()] == [2]


def test_time_arithmetic_ignores_the_session_zone(spark):
    from cardlake.functions.timecols import MICROS_PER_HOUR, epoch_bucket, epoch_micros, seconds_between

    # A spring-forward gap and an ambiguous fall-back hour in Europe/Berlin.
    pairs = [
        ("2024-03-31 01:30:00", "2024-03-31 03:30:00"),
        ("2024-10-27 02:10:00", "2024-10-27 02:50:00"),
        ("2024-10-27 02:50:00", "2024-10-27 03:10:00"),
    ]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        F.to_timestamp_ntz("a").alias("a"), F.to_timestamp_ntz("b").alias("b")
    )
    cols = [seconds_between(F.col("a"), F.col("b")), epoch_micros(F.col("a")), epoch_bucket(F.col("b"), MICROS_PER_HOUR)]
    results = []
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([tuple(r) for r in df.select(*cols).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == [7200.0, 2400.0, 1200.0]


def test_run_folders_live_in_the_shared_folder(spark):
    from cardlake.session import run_dir, shared_dir

    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
