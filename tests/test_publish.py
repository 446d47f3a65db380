"""Publishing: layered schemas, views, mart tables rebuilt in full, typed seeds."""

from __future__ import annotations

import os
import tempfile

import pytest

from panelkit import schemas
from panelkit.plans import marts, publish
from panelkit.sinks import catalog
from panelkit.sinks.landing import LandingStore
from tests.panel_builder import landing_row


def test_build_publishes_every_layer(spark, sf_small):
    report = publish.build_marts_report(spark, sf_small)
    assert report.count() == 25
    layers = {r.layer: r for r in publish.publish_layers(spark, sf_small).collect()}
    assert set(layers) == {"raw", "staging", "marts"}
    assert spark.table("marts.wide_mart").count() == marts.wide_mart(spark, sf_small).count()
    assert spark.table("staging.stage_observations").count() == \
        marts.stage_observations(spark, sf_small).count()
    kinds = {r.tableName: r.isTemporary for r in spark.sql("SHOW TABLES IN staging").collect()}
    assert "stage_observations" in kinds


def test_rebuild_after_catalog_loses_its_entries(spark, sf_small):
    publish.materialize_marts(spark, sf_small)
    for name in ("dim_entities", "dim_indicators", "fact_observations", "cohort_gap",
                 "wide_mart", "panel_health"):
        spark.sql(f"DROP TABLE marts.{name}")
    wide = publish.materialize_marts(spark, sf_small)
    assert wide.count() == marts.wide_mart(spark, sf_small).count()


def test_seed_csv_is_typed_and_strict(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    good = os.path.join(folder, "entities.csv")
    with open(good, "w", encoding="utf-8") as fh:
        # made-up entities for the test, with accents and apostrophes
        fh.write("entity_code,entity_name,is_focus,is_benchmark,region,capital\n")
        fh.write("E1,Yaoundé Rep,true,false,Centre,Yaoundé\n")
        fh.write("E2,N'Djamena Land,false,true,Sahel,N'Djamena\n")
    rows = publish.read_seed(spark, good, schemas.ENTITY_METADATA).collect()
    assert [(r.entity_code, r.capital, r.is_focus) for r in rows] == [
        ("E1", "Yaoundé", True), ("E2", "N'Djamena", False)]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("entity_code,entity_name,is_focus,is_benchmark,region,capital\n")
        fh.write("E3,Broken,maybe,false,X,Y\n")
    with pytest.raises(Exception):
        publish.read_seed(spark, bad, schemas.ENTITY_METADATA).collect()


def test_rebuilds_keep_two_copies_and_readers_of_the_last_build(spark):
    catalog.publish_layers(spark)
    last = None
    for n in range(1, 8):
        table = catalog.materialize_table(spark.range(n), "marts.rebuilt")
        assert table.count() == n and (last is None or last.count() == n - 1)
        last = table
    folder = catalog.table_location(spark, "marts.rebuilt").removeprefix("file:")
    assert len([f for f in os.listdir(folder) if not f.startswith(".")]) == 2


def test_landing_versions_are_written_once_and_removed_when_superseded(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "landing")
    rows = lambda indicator, value: spark.createDataFrame([landing_row("A", indicator, 2020, value)], schemas.LANDING)
    store = LandingStore(spark, path).init(rows("I'1", 0).unionByName(rows("I2", 0)))
    catalog.publish_layers(spark)
    store.register("raw.versions")
    for value in range(1, 6):
        before = store.read()
        store.replace_partitions(rows("I'1", value))
        assert {(r.indicator_code, int(r.value)) for r in before.collect()} == {("I'1", value - 1), ("I2", 0)}
        assert {(r.indicator_code, int(r.value)) for r in spark.table("raw.versions").collect()} == {("I'1", value), ("I2", 0)}
    held = [d for d, _, files in os.walk(os.path.join(path, "rows")) if "indicator_code=" in d and files]
    assert len(held) == 3
