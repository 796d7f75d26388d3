"""Report jobs against reference SQL, and sketches against exact answers."""

from __future__ import annotations

import math

import pytest

from cardlake.plans import reports
from tests.oracle import assert_same, duck

EXACT = [
    "spend_by_category_month",
    "spend_by_member",
    "spend_by_account_type",
    "spend_by_age_band",
    "monthly_spend_per_card",
    "category_pivot_per_member",
    "category_share_per_member",
    "spend_rollup",
    "spend_cube",
    "top_members_by_spend",
    "top_transactions_per_card",
    "hot_card_report",
    "monthly_active_cards",
    "member_cohort_retention",
    "month_over_month_member_spend",
    "daily_spend_gapfilled",
    "median_amount_per_category",
    "approx_heavy_hitter_cards",
    "twin_transactions",
    "shared_card_numbers",
    "shared_emails",
    "category_variants",
    "transactions_before_account_opening",
    "holder_owner_mismatch",
    "members_without_transactions",
    "member_product_counts",
    "dormant_cards",
    "unmatched_reversals",
    "card_activation_delay",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, sf001, odd, name):
    job = getattr(reports, name)
    sql = getattr(reports, f"{name.upper()}_SQL")
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


def test_distinct_cards_estimate_within_five_percent(spark, sf001, odd):
    for root in (sf001, odd):
        got = {r.day: r.cards_estimate for r in reports.approx_distinct_cards_per_day(spark, root).collect()}
        want = dict(duck(root).execute(reports.APPROX_DISTINCT_CARDS_PER_DAY_SQL).fetchall())
        assert got.keys() == want.keys()
        for day, exact in want.items():
            assert abs(got[day] - exact) <= 0.05 * exact


def test_quantiles_within_one_percent(spark, sf001, odd):
    for root in (sf001, odd):
        got = {r.category: r for r in reports.approx_amount_quantiles_per_category(spark, root).collect()}
        con = duck(root)
        rows = con.execute(
            f"SELECT {reports.CATEGORY_SQL} AS c, CAST(vlr_transacao AS DOUBLE) "
            "FROM movimento WHERE vlr_transacao IS NOT NULL"
        ).fetchall()
        groups: dict = {}
        for c, v in rows:
            groups.setdefault(c, []).append(v)
        assert got.keys() == groups.keys()
        for c, vs in groups.items():
            vs.sort()
            n = len(vs)
            assert got[c].amounts == n
            for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                exact = vs[max(math.ceil(q * n), 1) - 1]
                assert abs(getattr(got[c], field) - exact) <= 0.01 * abs(exact) + 1e-9


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = reports.stratified_sample_by_category(spark, sf001)
    b = reports.stratified_sample_by_category(spark, sf001.rstrip("/"))
    ids_a = {r.id for r in a.collect()}
    assert ids_a == {r.id for r in b.repartition(3).collect()}
    con = duck(sf001)
    sizes = dict(con.execute(f"SELECT {reports.CATEGORY_SQL}, count(*) FROM movimento GROUP BY 1").fetchall())
    kept: dict = {}
    for r in a.collect():
        kept[r.category] = kept.get(r.category, 0) + 1
    for c, n in sizes.items():
        assert abs(kept.get(c, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1
