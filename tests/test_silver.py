"""Silver table: joins, text rendering, deduplication, preview and exports."""

from __future__ import annotations

import pytest

from cardlake.model import SILVER_NAMES
from cardlake.plans import silver
from tests.oracle import assert_same

CASES = [
    ("silver_flat", silver.SILVER_FLAT_SQL),
    ("silver_flat_distinct", silver.SILVER_FLAT_DISTINCT_SQL),
    ("silver_preview", silver.SILVER_PREVIEW_SQL),
    ("join_loss_report", silver.JOIN_LOSS_REPORT_SQL),
    ("silver_with_quarantine", silver.SILVER_WITH_QUARANTINE_SQL),
    ("silver_csv_export", silver.SILVER_CSV_EXPORT_SQL),
    ("silver_distinct_csv_export", silver.SILVER_DISTINCT_CSV_EXPORT_SQL),
    ("silver_lossless_csv_export", silver.SILVER_LOSSLESS_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    job = getattr(silver, name)
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


def test_silver_schema_is_ten_strings(spark, sf0001):
    df = silver.silver_flat(spark, sf0001)
    assert df.columns == SILVER_NAMES
    assert {f.dataType.simpleString() for f in df.schema.fields} == {"string"}


def test_silver_and_quarantine_cover_every_transaction_once(spark, odd, scratch):
    import os

    from cardlake.sources.tables import read_tables

    t = read_tables(spark, odd, "movimento", "cartao", "conta", "associado")
    kept, dropped = silver.write_silver_with_quarantine(
        spark, t["movimento"], t["cartao"], t["conta"], t["associado"],
        os.path.join(scratch, "silver"), os.path.join(scratch, "quarantine"),
    )
    assert kept.count() + dropped.count() == t["movimento"].count()
    assert kept.count() == silver.silver_flat(spark, odd).count()
    assert dropped.select("id").distinct().count() == dropped.count()
