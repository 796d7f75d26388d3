"""Small made-up tables with every edge the Silver build must handle: null and
unknown keys at each lookup, a holder who is not the owner, card numbers above
2^53, twins, nulls in every value, a transaction dated before its account."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from cardlake.model import SILVER_SCHEMA, SPECS
from cardlake.operators import lookups, quality
from cardlake.operators.transforms import distinct_rows
from cardlake.sources import files
from tests.oracle import rows_of_spark

T = dt.datetime


@pytest.fixture(scope="module")
def edge(spark):
    # Made-up rows for the test.
    members = [
        (1, "João", "Silva", 18, "a@example.com"),
        (2, "Ana", "Conceição", 75, "b@example.com"),
        (3, None, "Souza", None, None),
        (4, "Rui", "Lima", 40, "d@example.com"),
    ]
    accounts = [
        (1, "CORRENTE", T(2022, 1, 1), 1),
        (2, "POUPANCA", T(2023, 6, 15, 12, 30, 0, 120000), None),
    ]
    cards = [
        (1, 4000000000000001, "JOÃO SILVA", 1, 1),
        (2, 123, "ANA CONCEIÇÃO", 1, 2),
        (3, 9999999999999999, None, 2, 3),
        (4, 4000000000000004, "JOÃO SILVA", None, 1),
        (5, 4000000000000005, "NINGUÉM", 1, 99),
        (6, 4000000000000006, "JOÃO SILVA", 1, 1),
    ]
    d = Decimal
    txns = [
        (1, d("10.50"), "Online", T(2024, 1, 2, 3, 4, 5), 1),
        (2, d("10.50"), "Online", T(2024, 1, 2, 3, 4, 5), 1),
        (3, d("1500.00"), "Farmácia", T(2024, 2, 29, 23, 59, 59), 2),
        (4, None, None, None, 3),
        (5, None, None, None, 3),
        (6, d("20.00"), "Online", T(2024, 3, 1), 4),
        (7, d("30.00"), "Online", T(2024, 3, 1), 5),
        (8, d("40.00"), "Online", T(2024, 3, 1), None),
        (9, d("50.00"), "Online", T(2024, 3, 1), 99),
        (10, d("-0.05"), "Estorno", T(2021, 12, 31), 1),
    ]
    def mk(rows, name):
        return spark.createDataFrame(rows, SPECS[name].schema)

    return mk(txns, "movimento"), mk(cards, "cartao"), mk(accounts, "conta"), mk(members, "associado")


def test_silver_rows_and_rendering(edge):
    flat = lookups.silver_flat(*edge)
    assert flat.count() == 6
    distinct = {tuple(r): 0 for r in lookups.silver_flat_distinct(*edge).collect()}
    want = {
        ("João", "Silva", "18", "10.50", "Online", "2024-01-02 03:04:05", "4000000000000001", "JOÃO SILVA",
         "CORRENTE", "2022-01-01 00:00:00"),
        ("João", "Silva", "18", "-0.05", "Estorno", "2021-12-31 00:00:00", "4000000000000001", "JOÃO SILVA",
         "CORRENTE", "2022-01-01 00:00:00"),
        ("Ana", "Conceição", "75", "1500.00", "Farmácia", "2024-02-29 23:59:59", "123", "ANA CONCEIÇÃO",
         "CORRENTE", "2022-01-01 00:00:00"),
        (None, "Souza", None, None, None, None, "9999999999999999", None, "POUPANCA", "2023-06-15 12:30:00.12"),
    }
    assert set(distinct) == want
    copies = {}
    for r in flat.collect():
        copies[tuple(r)] = copies.get(tuple(r), 0) + 1
    assert sorted(copies.values()) == [1, 1, 2, 2]


def test_distinct_is_idempotent(edge):
    once = lookups.silver_flat_distinct(*edge)
    assert rows_of_spark(distinct_rows(once)) == rows_of_spark(once)


def test_join_losses_and_quarantine(edge):
    stages = {r.stage: (r.rows, r.lost) for r in lookups.join_loss_report(*edge).collect()}
    assert stages == {"transactions": (10, 0), "with_card": (8, 2), "with_account": (7, 1), "with_holder": (6, 1)}
    reasons = {r.id: r.reason for r in lookups.classify_transactions(*edge).collect() if r.reason}
    assert reasons == {8: "null_card", 9: "unknown_card", 6: "null_account", 7: "unknown_holder"}


def test_foreign_key_violations_skip_nulls(edge):
    t, c, a, m = edge
    got = {(r.child_table, r.fk_column, r.child_id, r.missing_id)
           for r in lookups.foreign_key_violations({"movimento": t, "cartao": c, "conta": a, "associado": m}).collect()}
    assert got == {("cartao", "id_associado", 5, 99), ("movimento", "id_cartao", 9, 99)}


def test_empty_input_keeps_schema(spark, edge):
    t, c, a, m = edge
    empty = t.limit(0)
    out = lookups.silver_flat(empty, c, a, m)
    assert out.count() == 0 and out.schema == SILVER_SCHEMA


def test_key_violations(spark):
    # Made-up rows with a repeated and a null key.
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id long")
    got = {(r.id, r.copies) for r in quality.primary_key_violations(df, "t").collect()}
    assert got == {(1, 2), (None, 1)}


VALUES = [None, "", " pad ", "a,b", 'q"x', "two\nlines", "Farmácia"]


def _one_column(spark, values):
    rows = [(v,) + (None,) * 9 for v in values]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_lossless_csv_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cardlake-csv-"), "silver")
    files.csv_export(_one_column(spark, VALUES), out, lossless=True)
    files.csv_export(_one_column(spark, VALUES), out, lossless=True)
    assert len(files.data_files(spark, out, ".csv")) == 1
    back = [r[0] for r in files.read_csv_export(spark, out, SILVER_SCHEMA, lossless=True).collect()]
    assert sorted(back, key=repr) == sorted(VALUES, key=repr)


def test_default_csv_dialect(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cardlake-csv-"), "silver")
    files.csv_export(_one_column(spark, VALUES), out)
    back = [r[0] for r in files.read_csv_export(spark, out, SILVER_SCHEMA).collect()]
    want = [None, None, "pad", "a,b", 'q"x', "two\nlines", "Farmácia"]
    assert sorted(back, key=repr) == sorted(want, key=repr)
    text = open(os.path.join(out, files.data_files(spark, out, ".csv")[0]), encoding="utf-8").read()
    assert text.splitlines()[0].split(",")[0] == "nome_associado"
    assert '"q\\"x"' in text


def test_empty_export_has_header_only(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cardlake-csv-"), "silver")
    files.csv_export(_one_column(spark, []), out)
    names = files.data_files(spark, out, ".csv")
    assert len(names) == 1
    assert open(os.path.join(out, names[0]), encoding="utf-8").read().strip().startswith("nome_associado,")
