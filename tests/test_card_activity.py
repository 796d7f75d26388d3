"""Per-card windows against direct SQL windows and self-joins, on clean and odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardlake.model import SPECS
from cardlake.operators import card_windows
from cardlake.plans import card_activity
from cardlake.sources.tables import read_table
from tests.oracle import assert_same

NAMES = [
    "card_running_total",
    "time_between_transactions",
    "rolling_7day_spend_per_card",
    "card_sessions",
    "velocity_alerts",
    "amount_outliers_per_card",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd, name):
    job = getattr(card_activity, name)
    sql = getattr(card_activity, f"{name.upper()}_SQL")
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("target_rows", [3, 50])
@pytest.mark.parametrize("name", ["rolling_7day_spend_per_card", "velocity_alerts"])
def test_split_cards_give_the_same_result(spark, odd, name, target_rows):
    df = getattr(card_windows, name)(read_table(spark, odd, "movimento"), target_rows=target_rows)
    assert_same(df, odd, getattr(card_activity, f"{name.upper()}_SQL"))


@pytest.fixture()
def many_ranges(spark):
    """Keeps small shuffle partitions apart, so that busy cards span several ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("name", ["card_running_total", "time_between_transactions", "card_sessions"])
def test_cards_across_ranges(spark, many_ranges, odd, name):
    df = getattr(card_windows, name)(read_table(spark, odd, "movimento"))
    assert_same(df, odd, getattr(card_activity, f"{name.upper()}_SQL"))


def test_a_busy_card_whose_rows_share_one_time(spark, many_ranges):
    at = dt.datetime(2026, 1, 1, 12)
    rows = [(i, Decimal("1.50"), "Online", at, 7) for i in range(1, 401)]
    rows += [(401, None, "Online", at + dt.timedelta(minutes=31), 7), (402, Decimal("-2.00"), "Estorno", at, 8)]
    t = spark.createDataFrame(rows, SPECS["movimento"].schema)
    assert card_windows.in_ranges(t.where("id_cartao = 7")).select("_part").distinct().count() > 3

    totals = {r.id: (r.txn_number, r.running_total) for r in card_windows.card_running_total(t).collect()}
    assert totals == {i: (i, Decimal("1.50") * i) for i in range(1, 401)} | {401: (401, Decimal(600)), 402: (1, Decimal(-2))}
    gaps = {r.id: (r.prev_id, r.gap_seconds) for r in card_windows.time_between_transactions(t).collect()}
    assert gaps == {1: (None, None), 401: (400, 1860.0), 402: (None, None)} | {i: (i - 1, 0.0) for i in range(2, 401)}
    sessions = {(r.id_cartao, r.session_no): (r.transactions, r.total) for r in card_windows.card_sessions(t).collect()}
    assert sessions == {(7, 1): (400, Decimal(600)), (7, 2): (1, None), (8, 1): (1, Decimal(-2))}


def test_many_sessions_are_built_by_more_tasks(spark, monkeypatch):
    # Made-up purchases for the test: 400 rows of 20 cards, 20 or 40 minutes apart.
    at = dt.datetime(2026, 1, 1)
    rows = [(i, Decimal("1.50"), "Online", at + dt.timedelta(minutes=20 * (i // 20 + i // 60)), i % 20) for i in range(400)]
    t = spark.createDataFrame(rows, SPECS["movimento"].schema)
    want = sorted(card_windows.card_sessions(t).collect())
    monkeypatch.setattr(card_windows, "ROWS_PER_TASK", 20)
    df = card_windows.card_sessions(t)
    assert df.rdd.getNumPartitions() == 20
    assert sorted(df.collect()) == want
    assert len(want) == 20 * 7
