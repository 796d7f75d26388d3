"""Jobs that narrow their input before they touch all transactions, and numbering in two steps."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cardlake.operators import generate, ids, lookups
from cardlake.sources.tables import read_tables
from tests.test_generate_exact import AS_OF


@pytest.fixture()
def tables(spark, sf001):
    # As with tables far above the limit, only very small ones are sent to every task.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    yield read_tables(spark, sf001, "movimento", "cartao", "conta", "associado")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffled(df) -> list[str]:
    """The columns of every shuffle by a key, from the formatted plan."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan)


def test_few_orphans_are_found_without_shuffling_transactions(tables):
    found = lookups.orphans(tables["movimento"], "id_cartao", tables["cartao"])
    assert _shuffled(found) == []
    assert found.count() > 0


def test_distinct_silver_shuffles_no_transactions_with_card_columns(tables):
    shuffles = _shuffled(lookups.silver_flat_distinct(*tables.values()))
    wide = [s for s in shuffles if "vlr_transacao" in s]
    assert wide and not any("nom" in s or "tipo" in s for s in wide)


def test_preview_shuffles_only_card_ids_of_transactions(tables):
    assert not any("vlr_transacao" in s for s in _shuffled(lookups.silver_first_rows(*tables.values(), 5)))


def test_generated_transactions_are_not_shuffled(tables):
    assert not any("draw" in s or "place" in s for s in _shuffled(generate.generate_transactions(tables["cartao"], AS_OF)))


def test_repeated_cards_repeat_their_transactions(spark):
    once = generate.generate_transactions(spark.createDataFrame([(4,), (9,)], "id long"), AS_OF).orderBy("id").collect()
    twice = generate.generate_transactions(spark.createDataFrame([(9,), (4,), (4,)], "id long"), AS_OF, first_id=5).orderBy("id").collect()
    expected = [r[1:] for r in once for _ in range(2 if r["id_cartao"] == 4 else 1)]
    assert [r[1:] for r in twice] == expected
    assert [r["id"] for r in twice] == list(range(5, 5 + len(twice)))


def test_numbers_over_many_sections_negative_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(ids, "_SECTION", 3)
    keys = [None, None, *range(-40, 60), 7, 10**12]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(4)
    out = ids.assign_identity(df, [F.col("k")], [ids.floor_div(F.col("k"), 4)], start=10, size=F.lit(2)).collect()
    order = sorted(keys, key=lambda k: (k is not None, k or 0))
    assert sorted(r["row_no"] for r in out) == [10 + 2 * i for i in range(len(keys))]
    assert [r["k"] for r in sorted(out, key=lambda r: r["row_no"])] == order
