"""Yearly values from monthly facility reports (all made up for the test), landed beside stored rows."""

from __future__ import annotations

import datetime as dt

from panelkit.plans import ingest
from panelkit.sources.tables import PanelInputs
from tests.panel_builder import dec, landing_row, write_panel

REPORTS = "report_id long, facility long, entity_code string, measure string, reported_on timestamp_ntz, value double"


def test_reports_land_as_yearly_sums_and_twice_is_once(spark):
    day = lambda month, d=1, year=2024: dt.datetime(year, month, d)
    rows = [(1, 7, "A", "beds", day(1), 10.0), (2, 7, "A", "beds", day(1, 31), 12.5), (3, 7, "A", "beds", day(2), 1.0),
            (4, 8, "A", "beds", day(1), 100.0), (4, 8, "A", "beds", day(1), 100.0), (5, 7, "A", "beds", day(1, year=2023), 3.0),
            (6, 9, "B", "beds", day(1), float("nan")), (7, 9, "B", "beds", day(1), float("inf")), (8, 9, "B", None, day(1), 1.0),
            (9, 9, "B", "beds", day(1), None), (10, None, "B", "beds", day(1), 1.0)]
    reports = spark.createDataFrame(rows, REPORTS)
    stored = [landing_row("A", "HF.beds", 2024, 1, unit="old"), landing_row("A", "HF.beds", 1999, 4), landing_row("A", "I1", 2024, None)]
    store = ingest.fresh_store(spark, "reports_test").init(PanelInputs(spark, write_panel(spark, landing=stored)).landing)
    once = sorted(ingest.land_reports(store, reports).collect(), key=str)
    assert {(r.entity_code, r.indicator_code, r.year): (r.value, r.unit) for r in once} == {
        ("A", "HF.beds", 2024): (dec("113.5"), None), ("A", "HF.beds", 2023): (dec(3), None),
        ("A", "HF.beds", 1999): (dec(4), None), ("A", "I1", 2024): (None, None)}
    assert {r.report_id for r in spark.table("raw.rejected_reports").collect()} == {6, 7, 8, 9, 10}
    assert sorted(ingest.land_reports(store, reports).collect(), key=str) == once
    assert sorted(ingest.land_reports(store, reports.limit(0)).collect(), key=str) == once
