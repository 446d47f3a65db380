"""Scores, like-for-like gap changes and year lags, worked out by hand."""

from __future__ import annotations

from panelkit.plans import analytics, publish
from panelkit import schemas
from tests.panel_builder import dec, landing_row, write_panel

import pytest

ENTITIES = [("F1", "F1", True, False, None, None), ("F2", "F2", True, False, None, None),
            ("B1", "B1", False, True, None, None), ("B1", "B1 again", False, True, None, None),
            ("X1", "X1", True, False, None, None), ("X1", "X1 again", False, True, None, None)]
INDICATORS = [("UP", "more is better", "digital", "u", True), ("DOWN", "less is better", "economy", "u", False)]


def test_score_averages_standings_over_reported_indicators(spark):
    landing = [landing_row("F1", "UP", 2020, 10), landing_row("F2", "UP", 2020, 5), landing_row("B1", "UP", 2020, 5),
               landing_row("X1", "UP", 2020, 1), landing_row("F1", "DOWN", 2020, 10), landing_row("F2", "DOWN", 2020, 2),
               landing_row("unlisted", "UP", 2020, 99)]
    rows = analytics.entity_score(spark, write_panel(spark, landing=landing, entities=ENTITIES, indicators=INDICATORS)).collect()
    # UP: standings 1, 3/4, 3/4, 1/4; DOWN: F2 1, F1 1/2.
    assert {r.entity_code: (r.n_indicators, r.score) for r in rows} == {
        "F1": (2, 0.75), "F2": (2, 0.875), "B1": (1, 0.75), "X1": (1, 0.25)}


def test_gap_change_only_counts_entities_with_both_years(spark):
    landing = [landing_row("F1", "UP", 2019, 1), landing_row("F1", "UP", 2020, 3),
               landing_row("F2", "UP", 2020, 1000), landing_row("F2", "UP", 2018, 1),
               landing_row("B1", "UP", 2019, 10), landing_row("B1", "UP", 2020, "10.000000000000000001"),
               landing_row("X1", "UP", 2019, 4), landing_row("X1", "UP", 2020, 8),
               landing_row("F1", "DOWN", 2019, 5), landing_row("F1", "DOWN", 2020, 4),
               landing_row("B1", "DOWN", 2020, 4), landing_row("B1", "DOWN", 2018, 4)]
    folder = write_panel(spark, landing=landing, entities=ENTITIES, indicators=INDICATORS)
    rows = {(r.indicator_code, r.year): tuple(r)[2:] for r in analytics.gap_change_same_entities(spark, folder).collect()}
    # X1 is listed in both cohorts and counts in both; B1 is listed twice and counts once.
    assert set(rows) == {("UP", 2020), ("DOWN", 2020)}
    assert rows["UP", 2020] == (2, 3, 2, dec("2.0000000000000000005"), dec("-0.9999999999999999995"))
    assert rows["DOWN", 2020] == (1, -1, None, None, None)


def test_lag_behind_the_newest_year_of_the_indicator(spark):
    landing = [landing_row("F1", "UP", 2018, 1), landing_row("F1", "UP", 2019, 1), landing_row("B1", "UP", 2021, 1),
               landing_row("F1", "DOWN", 2015, 1), landing_row("F1", "DOWN", 2017, None)]
    rows = analytics.latest_year_lag(spark, write_panel(spark, landing=landing)).collect()
    assert {(r.entity_code, r.indicator_code): (r.latest_year, r.indicator_latest_year, r.lag) for r in rows} == {
        ("F1", "UP"): (2019, 2021, 2), ("B1", "UP"): (2021, 2021, 0), ("F1", "DOWN"): (2015, 2015, 0)}


def test_csv_lists_keep_text_and_reject_bad_lines(spark, tmp_path):
    good = tmp_path / "good.csv"
    header = ",".join(f.name for f in schemas.ENTITY_METADATA.fields)
    good.write_bytes(f'{header}\n001,"  a ""b"", c\r\nd ",true,,,2020-01-01\n'.encode())
    row = publish.read_seed(spark, str(good), schemas.ENTITY_METADATA).first()
    assert tuple(row) == ("001", '  a "b", c\r\nd ', True, None, None, "2020-01-01")
    for name, line in (("flag", "K,K,maybe,false,r,c"), ("short", "K,K,true"), ("long", "K,K,true,false,r,c,more")):
        bad = tmp_path / f"{name}.csv"
        bad.write_text(f"{header}\n{line}\n", encoding="utf-8")
        with pytest.raises(Exception, match="(?i)malformed"):
            publish.read_seed(spark, str(bad), schemas.ENTITY_METADATA).collect()
