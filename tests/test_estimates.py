"""Estimates of unpublished values: chosen by past errors, and better than repeating the last value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit.plans import analytics, ingest
from tests.panel_builder import landing_row, write_panel


def test_each_indicator_is_continued_its_own_way(spark):
    steady = [landing_row(e, "STEADY", y, start + 3 * (y - 2010)) for e, start in (("A", 5), ("B", 50), ("C", 9))
              for y in range(2010, 2021) if e == "A" or y < (2020 if e == "B" else 2018)]
    # Swings around 10, so its mean is a better guess than its last value or any trend.
    swinging = [landing_row(e, "SWING", y, 10 + (4 if y % 2 else -4)) for e in ("A", "B") for y in range(2000, 2021) if e == "A" or y < 2020]
    short = [landing_row("A", "SHORT", 2020, 1), landing_row("B", "SHORT", 1990, 7), landing_row("B", "SHORT", 2020, None)]
    rows = analytics.estimate_unpublished_values(spark, write_panel(spark, landing=steady + swinging + short)).collect()
    found = {(r.entity_code, r.indicator_code): r for r in rows}
    assert set(found) == {("B", "STEADY"), ("C", "STEADY"), ("B", "SWING"), ("B", "SHORT")}
    assert {r.year for r in rows} == {2020}
    assert found["B", "STEADY"].estimate == pytest.approx(80)
    assert found["C", "STEADY"].estimate == pytest.approx(39) and found["C", "STEADY"].last_year == 2017
    assert abs(found["B", "SWING"].estimate - 10) < 4
    assert (found["B", "SHORT"].estimate, found["B", "SHORT"].last_year, found["B", "SHORT"].last_value) == (7, 1990, 7)


def test_estimates_beat_the_last_value_on_what_is_published_later(spark, sf_mid):
    later = ingest.replay_feed_history(spark, sf_mid).where("value IS NOT NULL").select("entity_code", "indicator_code", "year", "value")
    rows = analytics.estimate_unpublished_values(spark, sf_mid).join(later, ["entity_code", "indicator_code", "year"])
    error = lambda c: F.avg(F.abs(F.col(c).cast("double") - F.col("value").cast("double")))
    ratios = rows.groupBy("indicator_code").agg((error("estimate") / F.nullif(error("last_value"), F.lit(0.0))).alias("r"))
    assert ratios.agg(F.avg("r")).first()[0] < 0.8


def test_empty_panel_has_no_estimates(spark):
    assert analytics.estimate_unpublished_values(spark, write_panel(spark)).collect() == []
