"""The cohort marts on a hand-built panel whose expected results were worked out by hand."""

from __future__ import annotations

import pytest

from panelkit.plans import marts
from tests.panel_builder import landing_row, write_panel

# Entities as (is_focus, is_benchmark): F1 focus, F2 both (counts as focus),
# B1 and B2 benchmark, O1 no flags.  X9 and I9 are in no list.
ENTITIES = [
    ("F1", "Focus one", True, False, "R", "C"),
    ("F2", "Focus two", True, True, "R", "C"),
    ("B1", "Bench one", False, True, "R", "C"),
    ("B2", "Bench two", False, True, "R", "C"),
    ("O1", "Other one", None, None, None, None),
]
INDICATORS = [
    ("I1", "Indicator one", "digital", "percent", True),
    ("I2", "Indicator two", "economy", "usd", True),
]
LANDING = [
    landing_row("F1", "I1", 2020, 10), landing_row("F2", "I1", 2020, 20),
    landing_row("B1", "I1", 2020, 40), landing_row("B2", "I1", 2020, 50),
    landing_row("O1", "I1", 2020, 99), landing_row("F1", "I1", 2021, 0),
    landing_row("F2", "I1", 2021, None), landing_row("B1", "I1", 2022, 60.5),
    landing_row("O1", "I1", 2023, 7), landing_row("F1", "I2", 2020, 8),
    landing_row("B1", "I2", 2020, 5), landing_row("X9", "I1", 2019, 1),
    landing_row("F1", "I9", 2024, 2),
]


@pytest.fixture(scope="module")
def panel(spark):
    return write_panel(spark, landing=LANDING, entities=ENTITIES, indicators=INDICATORS)


def f(x):
    return None if x is None else float(x)


def test_cohort_gap(spark, panel):
    rows = {(r.indicator_code, r.year): (f(r.focus_avg_value), r.focus_entity_count,
                                         f(r.benchmark_avg_value), r.benchmark_entity_count,
                                         f(r.gap_benchmark_minus_focus))
            for r in marts.cohort_gap(spark, panel).collect()}
    assert rows == {
        ("I1", 2020): (15.0, 2, 45.0, 2, 30.0),
        ("I1", 2021): (0.0, 1, None, None, None),
        ("I1", 2022): (None, None, 60.5, 1, None),
        ("I2", 2020): (8.0, 1, 5.0, 1, -3.0),
    }


def test_fact_and_wide_mart_keep_ten_rows(spark, panel):
    assert marts.fact_observations(spark, panel).count() == 10
    wide = marts.wide_mart(spark, panel)
    assert wide.count() == 10
    other = wide.where("entity_code = 'O1' AND year = 2023").collect()[0]
    assert other.focus_avg_value is None and other.benchmark_avg_value is None


def test_latest_rows(spark, panel):
    latest = {(r.entity_code, r.indicator_code, r.year)
              for r in marts.wide_mart(spark, panel).where("is_latest_observation").collect()}
    assert latest == {("F1", "I1", 2021), ("F2", "I1", 2020), ("B1", "I1", 2022),
                      ("B2", "I1", 2020), ("O1", "I1", 2023), ("F1", "I2", 2020),
                      ("B1", "I2", 2020)}
    standing = marts.latest_standing(spark, panel)
    assert {(r.entity_code, r.indicator_code, r.year) for r in standing.collect()} == latest


def test_health_counts_orphans(spark, panel):
    row = marts.panel_health(spark, panel).collect()[0]
    assert (row.total_observations, row.entities_present, row.indicators_present,
            row.earliest_year, row.latest_year) == (12, 6, 3, 2019, 2024)


def test_health_of_empty_table(spark):
    empty = write_panel(spark, entities=ENTITIES, indicators=INDICATORS)
    row = marts.panel_health(spark, empty).collect()[0]
    assert row.total_observations == 0 and row.entities_present == 0
    assert row.last_refresh_at is None and row.time_since_refresh is None
    assert row.earliest_year is None


def test_gap_trend_skips_years_without_gap(spark, panel):
    rows = marts.gap_trend(spark, panel).collect()
    assert {(r.indicator_code, r.year) for r in rows} == {("I1", 2020), ("I2", 2020)}
    assert all(r.prev_year is None for r in rows)


def test_clock_ignores_session_time_zone(spark, panel):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = marts.panel_health(spark, panel).collect()[0].time_since_refresh
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    utc = marts.panel_health(spark, panel).collect()[0].time_since_refresh
    assert tokyo == utc
