"""Every job with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from panelkit.plans import analytics, checks, feed, ingest, marts, publish
from panelkit.plans.sql import all_reference_sql
from tests.compare import assert_same

JOBS = {}
for module in (analytics, checks, feed, ingest, marts, publish):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            JOBS.setdefault(name, fn)
JOBS["refresh_run"] = ingest.refresh_run_report

# Rows are matched on the key where one exists, so ties left open (which of
# two equal rows gets rank 1) cannot make the comparison flaky.
KEYS = {
    "cohort_gap": ["indicator_code", "year"],
    "gap_after_replay": ["indicator_code", "year"],
    "gap_trend": ["indicator_code", "year"],
    "gap_trend_fit": ["indicator_code"],
    "cohort_median": ["indicator_code", "year", "entity_group"],
    "cohort_dispersion": ["indicator_code", "year", "entity_group"],
    "interpolate_missing_years": ["entity_code", "indicator_code", "year"],
}
# Results that depend on an order the definition leaves open among ties.
TIE_OPEN = {"recency_rank", "latest_flag", "wide_mart"}

SQL = all_reference_sql()


def check(spark, base_dir, name):
    df = JOBS[name](spark, base_dir)
    if name in TIE_OPEN:
        drop = [c for c in ("recency_rank", "is_latest_observation") if c in df.columns]
        sql = f"SELECT * EXCLUDE ({', '.join(drop)}) FROM ({SQL[name].strip()})"
        assert_same(df.drop(*drop), base_dir, sql)
        return
    assert_same(df, base_dir, SQL[name], key=KEYS.get(name))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf_mid, name):
    check(spark, sf_mid, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """Same comparison on tables with NULLs, repeated rows and repeated keys."""
    check(spark, odd_dir, name)
