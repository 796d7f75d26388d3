"""Source tables in the session's catalog."""

from __future__ import annotations

import uuid

import pytest

from cardlake.model import SPECS
from cardlake.sources.catalog import ensure_catalog_tables, set_up_source_tables
from cardlake.sources.tables import read_table


@pytest.fixture()
def database(spark):
    return f"source_{uuid.uuid4().hex}"


def test_missing_tables_get_their_declared_widths_and_others_stay(spark, sf0001, database):
    spark.sql(f"CREATE DATABASE {database}")
    read_table(spark, sf0001, "associado").write.saveAsTable(f"{database}.associado")
    rows = set_up_source_tables(spark, database).collect()
    found = {(r["table_name"], r["column_name"]): r for r in rows}
    assert len(rows) == 19
    for name, spec in SPECS.items():
        for i, field in enumerate(spec.schema.fields if name != "movimento_log" else (), 1):
            row = found[name, field.name]
            assert row["position"] == i
            assert row["created"] == (name != "associado")
            assert row["max_length"] == (spec.widths.get(field.name) if row["created"] else None)
    members = read_table(spark, sf0001, "associado").count()
    assert {r["table_name"]: r["row_count"] for r in rows} == {"associado": members, "conta": 0, "cartao": 0, "movimento": 0}
    assert found["movimento", "vlr_transacao"]["type"] == "decimal(10,2)"
    assert found["conta", "data_criacao"]["type"] == "timestamp"


def test_a_second_run_changes_nothing(spark, sf0001, database):
    assert len(ensure_catalog_tables(spark, database)) == 4
    read_table(spark, sf0001, "conta").where("length(tipo) <= 20").write.insertInto(f"{database}.conta")
    first = set_up_source_tables(spark, database).collect()
    assert first == set_up_source_tables(spark, database).collect()
    assert not any(r["created"] for r in first)
    assert {r["row_count"] for r in first if r["table_name"] == "conta"} != {0}


def test_too_long_texts_are_refused(spark, database):
    ensure_catalog_tables(spark, database)
    row = "SELECT 1L id, repeat('x', {}) tipo, timestamp_ntz'2026-01-01' data_criacao, 1L id_associado"
    spark.sql(row.format(20)).write.insertInto(f"{database}.conta")
    with pytest.raises(Exception, match="(?i)length"):
        spark.sql(row.format(21)).write.insertInto(f"{database}.conta")
    assert spark.table(f"{database}.conta").count() == 1
