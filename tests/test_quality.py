"""Each data check finds the faults planted for it."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from panelkit.operators import quality
from panelkit.operators.quality import CheckFailed
from panelkit.plans import checks, publish
from tests.panel_builder import landing_row, write_panel

AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

ENTITIES = [
    ("A", "Alpha", True, False, "R", "C"),
    ("A", "Alpha", True, False, "R", "C"),          # exact copy
    ("B", "Beta", False, True, "R", "C"),
    ("B", "Beta-bis", True, False, "R", "C"),       # same code, other name and flags
    ("C", "Gamma", None, None, None, None),
]
INDICATORS = [
    ("I1", "One", "digital", "percent", True),
    ("I2", "Two", "Digital", "usd", False),         # category outside the list (case)
    ("I2", "Two again", "Digital", "usd", False),   # code listed twice
    ("I3", "Three", "health", None, None),          # outside the list, NULL unit
]
LANDING = [
    landing_row("A", "I1", 2020, 1, loaded=AS_OF - dt.timedelta(hours=24)),
    landing_row("B", "I2", 2020, 2, unit="eur"),
    landing_row("C", "I3", 2021, 3, unit="x"),
    landing_row("Z", "I1", 2020, 4),                # unknown entity
    landing_row("A", "I9", 2020, 5),                # unknown indicator
    landing_row("A", "I1", 2019, None),             # no value
    landing_row(None, "I1", 2018, 6),               # NULL key part
    ("A", "I2", 2017, None, None, None, 1, None),   # NULL loaded_at (made-up faults for the test)
    landing_row("C", "I1", 2016, 8), landing_row("C", "I1", 2016, 8),  # repeated key
]


@pytest.fixture(scope="module")
def dirty(spark):
    return write_panel(spark, landing=LANDING, entities=ENTITIES, indicators=INDICATORS)


def test_not_null_finds_null_keys(spark, dirty):
    got = {(r.relation, r.column_name): (r.failures, r.status)
           for r in checks.check_not_null(spark, dirty).collect()}
    assert len(got) == 17
    assert got[("stage_observations", "entity_code")] == (1, "fail")
    assert got[("stage_observations", "value")] == (0, "pass")
    assert got[("fact_observations", "value")] == (0, "pass")


def test_unique_finds_repeated_codes(spark, dirty):
    got = {(r.relation, r.value): r.n for r in checks.check_unique(spark, dirty).collect()}
    assert got == {("classify_entities", "A"): 2, ("classify_entities", "B"): 2,
                   ("dim_entities", "A"): 2, ("dim_entities", "B"): 2,
                   ("stage_indicators", "I2"): 2, ("dim_indicators", "I2"): 2}


def test_accepted_values_finds_odd_categories(spark, dirty):
    got = {(r.column_name, r.value): r.n for r in checks.check_accepted_values(spark, dirty).collect()}
    assert got == {("category", "Digital"): 2, ("category", "health"): 1}


def test_relationships_hold_after_inner_joins(spark, dirty):
    assert checks.check_relationships(spark, dirty).count() == 0


def test_relationships_find_every_orphan_in_one_scan(spark):
    facts = [("A", "I1", 2020), ("Z", "I1", 2020), ("Z", "I1", 2020), ("Z", "I9", 2021), (None, "I9", 2022), ("A", None, 2023)]
    folder = tempfile.mkdtemp(prefix="facts-") + "/fact"
    spark.createDataFrame(facts, "entity_code string, indicator_code string, year int").write.parquet(folder)
    found = quality.relationship_violations(quality.Relations({
        "fact_observations": spark.read.parquet(folder),
        # A code listed twice and one without a code.
        "dim_entities": spark.createDataFrame([("A",), ("A",), (None,)], "entity_code string"),
        "dim_indicators": spark.createDataFrame([("I1",)], "indicator_code string")}))
    assert sorted((r.column_name, r.value, r.year) for r in found.collect()) == [
        ("entity_code", "Z", 2020), ("entity_code", "Z", 2020), ("entity_code", "Z", 2021),
        ("indicator_code", "I9", 2021), ("indicator_code", "I9", 2022)]
    assert found.columns == ["relation", "column_name", "value", "year"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_primary_key_violations(spark, dirty):
    got = sorted((r.kind, r.entity_code, r.year, r.n)
                 for r in checks.check_primary_key(spark, dirty).collect())
    assert got == [("duplicate_key", "C", 2016, 2), ("null_key", None, 2018, 1),
                   ("null_loaded_at", "A", 2017, 1)]


def test_suite_reports_25_checks_and_build_fails(spark, dirty):
    report = checks.check_suite(spark, dirty)
    rows = {(r.relation, r.column_name, r.check_name): (r.failures, r.status) for r in report.collect()}
    assert len(rows) == 25
    assert rows[("classify_entities", "entity_code", "unique")] == (2, "fail")
    assert rows[("stage_indicators", "category", "accepted_values")] == (2, "fail")
    assert rows[("fact_observations", "entity_code", "relationships")] == (0, "pass")
    with pytest.raises(CheckFailed):
        checks.check_suite(spark, dirty, fail_on_error=True)
    with pytest.raises(CheckFailed):
        publish.build_marts(spark, dirty)


def test_freshness_grades(spark):
    def grade(hours):
        folder = write_panel(spark, landing=[
            landing_row("A", "I1", 2020, 1, loaded=AS_OF - dt.timedelta(hours=hours))])
        return checks.check_freshness(spark, folder).collect()[0].status
    assert grade(24) == "pass"
    assert grade(24.001) == "warn"
    assert grade(72) == "warn"
    assert grade(72.5) == "error"
    empty = write_panel(spark)
    row = checks.check_freshness(spark, empty).collect()[0]
    assert row.status == "error" and row.last_loaded_at is None


def test_audits(spark, dirty):
    orphans = {(r.entity_code, r.indicator_code, r.reason)
               for r in checks.orphan_observations(spark, dirty).collect()}
    assert orphans == {("Z", "I1", "unknown_entity"), ("A", "I9", "unknown_indicator"),
                       (None, "I1", "unknown_entity")}
    conflicts = {(r.list, r.code): (r.n_rows, r.n_variants, r.conflicting)
                 for r in checks.metadata_conflicts(spark, dirty).collect()}
    assert conflicts == {("entity", "A"): (2, 1, False), ("entity", "B"): (2, 2, True),
                         ("indicator", "I2"): (2, 2, True)}
    mismatch = {(r.indicator_code, r.landing_unit, r.metadata_unit): r.n_rows
                for r in checks.unit_mismatch(spark, dirty).collect()}
    assert mismatch == {("I2", "eur", "usd"): 1, ("I3", "x", None): 1}
