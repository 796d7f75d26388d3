"""Quality checks against reference SQL, on clean-ish and odd tables."""

from __future__ import annotations

import pytest

from cardlake.plans import quality
from tests.oracle import assert_same

NAMES = [
    "primary_key_violations",
    "foreign_key_violations",
    "conform_types",
    "member_age_violations",
    "member_text_anomalies",
    "printed_name_mismatches",
    "quality_scorecard",
    "column_profile",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd, name):
    job = getattr(quality, name)
    sql = getattr(quality, f"{name.upper()}_SQL")
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)
