"""Bronze snapshots, generators and the full run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cardlake.model import CATEGORIES
from cardlake.operators import generate
from cardlake.plans import bronze, etl
from cardlake.sources.tables import read_table
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize(
    "name", ["bronze_snapshot", "bronze_snapshot_unstamped", "bronze_row_counts", "bronze_partitioned_by_month"]
)
def test_bronze_matches_reference_sql(spark, sf001, odd, name):
    job = getattr(bronze, name)
    sql = getattr(bronze, f"{name.upper()}_SQL")
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


def test_bronze_rerun_replaces_partial_output(spark, odd, scratch):
    target = os.path.join(scratch, "bronze")
    # A stopped earlier run: a stray data file and no commit marker.
    os.makedirs(os.path.join(target, "movimento"))
    with open(os.path.join(target, "movimento", "part-stale.parquet"), "wb") as f:
        f.write(b"not parquet")
    with pytest.raises(FileNotFoundError):
        bronze.read_bronze(spark, target, "movimento")
    first = rows_of_spark(bronze.bronze_snapshot(spark, odd, target))
    second = rows_of_spark(bronze.bronze_snapshot(spark, odd, target))
    assert first == second
    stamps = bronze.read_bronze(spark, target, "movimento").select("dt_ingestao").distinct().count()
    assert stamps == 1


def test_generated_tables_are_repeatable_and_in_range(spark, sf0001):
    as_of = dt.datetime(2026, 7, 1)
    members = read_table(spark, sf0001, "associado")
    acc = generate.generate_accounts(members, as_of, seed=3, first_id=10)
    acc2 = generate.generate_accounts(members.repartition(5), as_of, seed=3, first_id=10)
    assert rows_of_spark(acc) == rows_of_spark(acc2)
    n = members.count()
    got = acc.orderBy("id").collect()
    assert [r.id for r in got] == list(range(10, 10 + n))
    ids_sorted = sorted(r.id for r in members.collect())
    assert [r.id_associado for r in got] == ids_sorted
    assert {r.tipo for r in got} <= {"CORRENTE", "POUPANCA"}
    lo = as_of - dt.timedelta(days=1095)
    assert all(lo <= r.data_criacao <= as_of for r in got)

    cards = generate.generate_cards(read_table(spark, sf0001, "conta"), members, seed=3)
    c = cards.collect()
    assert len(c) == read_table(spark, sf0001, "conta").count()
    assert all(r.num_cartao is None or 0 <= r.num_cartao < 10**16 for r in c)

    txns = generate.generate_transactions(read_table(spark, sf0001, "cartao"), as_of, seed=3)
    per_card = txns.groupBy("id_cartao").count().collect()
    assert all(3 <= r["count"] <= 8 for r in per_card)
    t = txns.collect()
    assert sorted(r.id for r in t) == list(range(1, len(t) + 1))
    assert all(10 <= float(r.vlr_transacao) <= 1500 for r in t)
    assert {r.des_transacao for r in t} <= set(CATEGORIES)
    lo = as_of - dt.timedelta(days=365)
    assert all(lo <= r.data_movimento <= as_of for r in t)
    # ids follow card id, then draw order
    ordered = txns.orderBy("id").select("id_cartao").collect()
    cards_in_order = [r.id_cartao for r in ordered]
    assert cards_in_order == sorted(cards_in_order)


def test_printed_name_on_generated_cards(spark):
    # Made-up members for the test.
    members = spark.createDataFrame(
        [(1, "João", "Silva"), (2, None, "Souza"), (3, None, None)], "id long, nome string, sobrenome string"
    )
    accounts = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 99), (5, None)], "id long, id_associado long")
    cards = {r.id_conta: r.nom_impresso for r in generate.generate_cards(accounts, members).collect()}
    assert cards == {1: "JOÃO SILVA", 2: "SOUZA", 3: None, 4: None, 5: None}


def test_full_run_appends_and_rebuilds(spark, sf0001, scratch):
    source = os.path.join(scratch, "source")
    for name in etl.SOURCES:
        read_table(spark, sf0001, name).write.parquet(os.path.join(source, name))
    out = {r.table_name: r for r in etl.run_pipeline(spark, source, os.path.join(scratch, "work"), n=20, seed=1).collect()}
    for name in ("associado", "conta", "cartao"):
        assert out[name].rows_after - out[name].rows_before == 20
    d = out["movimento"].rows_after - out["movimento"].rows_before
    assert 60 <= d <= 160
    from cardlake.plans.silver import silver_flat

    assert out["silver"].rows_after == silver_flat(spark, source).count()
    again = {r.table_name: r for r in etl.run_pipeline(spark, source, os.path.join(scratch, "work"), n=0).collect()}
    assert again["associado"].rows_before == again["associado"].rows_after == out["associado"].rows_after
    assert again["silver"].rows_after == out["silver"].rows_after


def test_ensure_tables_keeps_existing(spark, scratch):
    root = os.path.join(scratch, "src")
    assert etl.ensure_tables(spark, root) == list(etl.SOURCES)
    # A made-up member row for the test.
    spark.createDataFrame([(1, "Ana", "Lima", 30, "a@example.com")], "id long, nome string, sobrenome string, idade int, email string").write.mode("append").parquet(os.path.join(root, "associado"))
    assert etl.ensure_tables(spark, root) == []
    assert spark.read.parquet(os.path.join(root, "associado")).count() == 1


def test_generated_tables_pass_key_reference_and_type_checks(spark):
    from cardlake.model import SPECS
    from cardlake.operators import lookups, quality

    as_of = dt.datetime(2026, 7, 1)
    members = generate.generate_members(spark, 300, seed=2)
    accounts = generate.generate_accounts(members, as_of, seed=2)
    cards = generate.generate_cards(accounts, members, seed=2)
    txns = generate.generate_transactions(cards, as_of, seed=2)
    tables = {"associado": members, "conta": accounts, "cartao": cards, "movimento": txns}
    assert quality.all_primary_key_violations(tables).count() == 0
    assert lookups.foreign_key_violations(tables).count() == 0
    assert all(quality.conform_types(df, SPECS[name])[1].isEmpty() for name, df in tables.items())
    assert quality.member_age_violations(members).count() == 0
    assert [f.name for f in members.schema.fields] == SPECS["associado"].columns
    assert lookups.silver_flat(txns, cards, accounts, members).count() == txns.count()


def test_catalog_tables_are_created_once_with_declared_types(spark):
    from cardlake.model import SPECS
    from cardlake.sources.catalog import ensure_catalog_tables

    assert ensure_catalog_tables(spark, "cardlake_src") == list(etl.SOURCES)
    for name in etl.SOURCES:
        assert spark.table(f"cardlake_src.{name}").schema.simpleString() == SPECS[name].schema.simpleString()
    # A made-up member row for the test.
    spark.sql("INSERT INTO cardlake_src.associado VALUES (1, 'Ana', 'Lima', 30, 'a@example.com')")
    assert ensure_catalog_tables(spark, "cardlake_src") == []
    assert spark.table("cardlake_src.associado").count() == 1


def test_full_run_names_the_failing_stage(spark, scratch):
    source = os.path.join(scratch, "broken")
    etl.ensure_tables(spark, source)
    # A made-up table whose id column has the wrong type stops the run early.
    spark.createDataFrame([("x",)], "id string").write.mode("overwrite").parquet(os.path.join(source, "cartao"))
    with pytest.raises(etl.StageFailed) as err:
        etl.run_pipeline(spark, source, os.path.join(scratch, "work"), n=5)
    assert "stage '" in str(err.value)


@pytest.mark.parametrize("written", [0, 1, 2, 3, 4])
def test_a_stopped_batch_is_finished_by_the_next_run(spark, scratch, monkeypatch, written):
    source = os.path.join(scratch, "source")
    etl.ensure_tables(spark, source)
    etl.append_generated_batch(spark, source, 4, 1, etl.AS_OF)
    before = etl._counts(spark, source)

    find, asked = etl._source_path, []

    def stop(session, root, name):  # each table is looked up twice while ids are chosen and checked, then once to write
        asked.append(name)
        if len(asked) > 4 + 2 * written:
            raise OSError("made-up failure")
        return find(session, root, name)

    monkeypatch.setattr(etl, "_source_path", stop)
    if written < 4:
        with pytest.raises(OSError):
            etl.append_generated_batch(spark, source, 7, 2, etl.AS_OF)
    else:
        monkeypatch.setattr(spark.__class__, "createDataFrame", _only_once(spark.__class__.createDataFrame))
        with pytest.raises(OSError):
            etl.append_generated_batch(spark, source, 7, 2, etl.AS_OF)
    monkeypatch.undo()
    assert sum(etl._counts(spark, source)[name] > before[name] for name in etl.SOURCES) == written

    etl.append_generated_batch(spark, source, 7, 2, etl.AS_OF)
    after = etl._counts(spark, source)
    assert [after[name] - before[name] for name in ("associado", "conta", "cartao")] == [7, 7, 7]
    assert 21 <= after["movimento"] - before["movimento"] <= 56
    for name in etl.SOURCES:
        ids = [r["id"] for r in etl._source(spark, source, name).collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))
    etl.append_generated_batch(spark, source, 1, 3, etl.AS_OF)
    assert etl._counts(spark, source)["associado"] == after["associado"] + 1


def _only_once(create):
    """Lets the log entry at the start of a batch be made, but not the one at its end."""
    made = []

    def once(session, rows, *args, **options):
        if rows and made:
            raise OSError("made-up failure")
        made.extend(rows)
        return create(session, rows, *args, **options)

    return once
