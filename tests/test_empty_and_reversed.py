"""Empty source tables, and cards whose history starts with a reversal."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from cardlake.model import SPECS
from cardlake.operators.reports import card_activation_delay, top_transactions_per_card
from cardlake.plans import bronze, reports


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, spec in SPECS.items():
        spark.createDataFrame([], spec.schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_totals_of_nothing(spark, empty):
    assert [tuple(r) for r in reports.spend_cube(spark, empty).collect()] == [("total", None, None, 0, None)]
    assert [tuple(r) for r in reports.spend_rollup(spark, empty).collect()] == [("total", None, None, 0, None)]


def _transactions(spark, rows):
    return spark.createDataFrame(
        [(i, Decimal(v), "Online", t, card) for i, v, t, card in rows], SPECS["movimento"].schema
    )


def test_a_reversal_is_no_first_purchase(spark):
    day = lambda d: dt.datetime(2026, 1, d, 12)
    t = _transactions(spark, [(1, "-20.00", day(3), 7), (2, "20.00", day(5), 7), (3, "-5.00", day(4), 8)])
    cards = spark.createDataFrame([(7, 70), (8, 70)], "id long, id_conta long")
    accounts = spark.createDataFrame([(70, day(1))], "id long, data_criacao timestamp")
    found = card_activation_delay(t, cards, accounts).select("id", "days_to_first_use").collect()
    assert [tuple(r) for r in found] == [(7, 4)]


def test_largest_transactions_break_ties_by_id(spark):
    at = dt.datetime(2026, 1, 1)
    t = _transactions(spark, [(5, "9.00", at, 1), (4, "9.00", at, 1), (3, "1.00", at, 1), (2, "10.00", at, 1), (1, "3.00", at, 2)])
    found = top_transactions_per_card(t, k=3).select("id_cartao", "rank", "id").collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2), (1, 2, 4), (1, 3, 5), (2, 1, 1)]
