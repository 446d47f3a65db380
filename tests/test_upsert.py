"""Upsert and replay properties of the landing table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.operators import feed as feed_ops
from panelkit.plans import ingest
from panelkit.operators.quality import CheckFailed
from panelkit.sinks.landing import LandingStore, null_keys
from panelkit.sources.tables import PanelInputs
from tests.panel_builder import (body, landing_row, page_row, record, request_row, run_row, ts,
                                 write_panel)

FIRST_RUN, SECOND_RUN = 202507070600, 202507140600


def small_panel(spark):
    runs = [run_row(FIRST_RUN, ts(0)), run_row(SECOND_RUN, ts(168))]
    requests = [request_row(1, FIRST_RUN, "I1", ["K", "N"]), request_row(2, SECOND_RUN, "I1", ["K"]),
                request_row(3, SECOND_RUN, "I2", ["K"])]
    pages = [
        # run 1: K twice in one batch (the later row wins), N new
        page_row(10, 1, "I1", 1, body([record("K", "2020", 1, unit="u"),
                                       record("N", "2020", 5),
                                       record("K", "2020", 1.5, unit="u2")])),
        # run 2: K revised with an empty unit, which must become NULL
        page_row(20, 2, "I1", 1, body([record("K", "2020", 2, unit="")])),
        # run 2, I2 fails: nothing of it lands
        page_row(30, 3, "I2", 1, "busy", status=503),
    ]
    landing = [landing_row("K", "I1", 2020, 0, unit="old"), landing_row("L", "I1", 2019, 9),
               landing_row("K", "I2", 2020, 7)]
    return write_panel(spark, runs=runs, requests=requests, pages=pages, landing=landing)


def as_dict(df):
    return {(r.entity_code, r.indicator_code, r.year):
            (float(r.value), r.unit, r.loaded_at) for r in df.collect()}


def test_ingest_one_run(spark):
    folder = small_panel(spark)
    rows = as_dict(ingest.ingest_run(spark, folder, FIRST_RUN))
    start = ts(0).replace(tzinfo=None)
    assert rows[("K", "I1", 2020)][:2] == (1.5, "u2")
    assert rows[("N", "I1", 2020)][:2] == (5.0, None)
    assert rows[("L", "I1", 2019)][0] == 9.0
    assert rows[("K", "I2", 2020)][0] == 7.0
    assert rows[("K", "I1", 2020)][2].replace(tzinfo=None) == start


def test_replay_applies_runs_in_order_and_keeps_untouched_rows(spark):
    folder = small_panel(spark)
    rows = as_dict(ingest.replay_feed_history(spark, folder))
    assert rows[("K", "I1", 2020)][:2] == (2.0, None)
    assert rows[("K", "I1", 2020)][2].replace(tzinfo=None) == ts(168).replace(tzinfo=None)
    assert rows[("N", "I1", 2020)][0] == 5.0
    assert rows[("K", "I2", 2020)][0] == 7.0
    assert len(rows) == 4


def _sequential(spark, folder):
    inputs = PanelInputs(spark, folder)
    store = LandingStore(spark, os.path.join(tempfile.mkdtemp(prefix="seq-"), "landing"))
    store.init(seed=inputs.landing)
    plan = feed_ops.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    for row in inputs.runs.select("run_id").orderBy("run_id").collect():
        ingest.ingest(store, plan, row["run_id"])
    return store


def test_replay_equals_run_by_run_ingest(spark, sf_small):
    """One-pass replay gives the table that ingesting every run in order gives."""
    sequential = _sequential(spark, sf_small).read()
    replayed = ingest.replay_feed_history(spark, sf_small)
    assert sequential.count() == replayed.count()
    assert sequential.exceptAll(replayed).count() == 0
    assert replayed.exceptAll(sequential).count() == 0


def test_ingesting_a_run_twice_changes_nothing(spark):
    folder = small_panel(spark)
    inputs = PanelInputs(spark, folder)
    store = LandingStore(spark, os.path.join(tempfile.mkdtemp(prefix="twice-"), "landing"))
    store.init(seed=inputs.landing)
    plan = feed_ops.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    ingest.ingest(store, plan, SECOND_RUN)
    once = as_dict(store.read())
    ingest.ingest(store, plan, SECOND_RUN)
    assert as_dict(store.read()) == once


def test_landing_init_creates_an_empty_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="init-"), "landing")
    store = LandingStore(spark, path).init()
    assert store.read().count() == 0
    assert store.read().schema.fieldNames() == schemas.LANDING_COLUMNS


def test_rejected_batch_leaves_the_store_intact(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="reject-"), "landing")
    seed = spark.createDataFrame([landing_row("A", "I1", 2020, 1)], schemas.LANDING)
    store = LandingStore(spark, path).init(seed=seed)
    bad = seed.unionByName(seed.withColumn("value", F.lit(2).cast(schemas.VALUE_TYPE)))
    try:
        store.replace_partitions(bad)
        raised = False
    except RuntimeError:
        raised = True
    assert raised
    assert [float(r.value) for r in store.read().collect()] == [1.0]


def test_value_revisions_and_withdrawn_values(spark):
    runs = [run_row(FIRST_RUN, ts(0))]
    requests = [request_row(1, FIRST_RUN, "I1", ["K", "W"])]
    pages = [page_row(10, 1, "I1", 1, body([record("K", "2020", 3), record("W", "2020", None)]))]
    landing = [landing_row("K", "I1", 2020, 1), landing_row("W", "I1", 2020, 4)]
    folder = write_panel(spark, runs=runs, requests=requests, pages=pages, landing=landing)
    rev = [(r.entity_code, float(r.old_value), float(r.new_value), r.revised_by_run)
           for r in ingest.value_revisions(spark, folder).collect()]
    assert rev == [("K", 1.0, 3.0, FIRST_RUN)]
    gone = [(r.entity_code, float(r.stored_value), r.withdrawn_in_run)
            for r in ingest.withdrawn_values(spark, folder).collect()]
    assert gone == [("W", 4.0, FIRST_RUN)]
    changes = [(r.indicator_code, r.inserted, r.updated, r.restamped)
               for r in ingest.upsert_changes(spark, folder).collect()]
    assert changes == [("I1", 0, 1, 0)]


def test_refresh_rebuilds_marts_only_when_the_run_applies(spark):
    folder = small_panel(spark)
    # run 1 applies every requested indicator and finished: marts are rebuilt
    report = ingest.refresh_run(spark, folder, FIRST_RUN, fail_on_error=False).collect()[0]
    assert (report.rows_processed, report.indicators_processed, report.succeeded) == (3, 1, True)
    assert spark.table("marts.check_results").count() == 25
    # run 2 has a failed indicator: the landing write happens, then the job fails
    with pytest.raises(ingest.RefreshFailed):
        ingest.refresh_run(spark, folder, SECOND_RUN)
    report = ingest.refresh_run_report(spark, folder, SECOND_RUN).collect()[0]
    assert (report.rows_processed, report.indicators_processed, report.succeeded) == (1, 2, False)


def test_refreshes_add_to_one_landing_table(spark):
    folder = small_panel(spark)
    store = LandingStore(spark, os.path.join(tempfile.mkdtemp(prefix="kept-"), "landing"))
    for run in (FIRST_RUN, SECOND_RUN):
        ingest.refresh_run(spark, folder, run, fail_on_error=False, store=store)
    assert as_dict(store.read()) == as_dict(ingest.replay_feed_history(spark, folder))


def test_seed_rows_with_a_repeated_key_are_not_landed(spark):
    store = LandingStore(spark, os.path.join(tempfile.mkdtemp(prefix="seed-"), "landing"))
    with pytest.raises(CheckFailed):
        store.init(seed=spark.createDataFrame([landing_row("A", "I1", 2020, 1), landing_row("A", "I1", 2020, 2)], schemas.LANDING))
    assert not store.exists()


def test_the_null_check_reads_no_rows_of_a_sound_table(spark):
    store = LandingStore(spark, os.path.join(tempfile.mkdtemp(prefix="sound-"), "landing"))
    store.replace_partitions(spark.createDataFrame([landing_row("A", i, 2020, 1) for i in ("I1", "I2")], schemas.LANDING), True)
    found = null_keys(spark.read.schema(schemas.STORED_LANDING).parquet(os.path.join(store.path, "rows")))
    assert found.collect() == []
    scans = found._jdf.queryExecution().executedPlan().collectLeaves()
    assert [scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size())] == [0, 0]
    assert store.read().first().loaded_at.replace(tzinfo=None) == ts(-500).replace(tzinfo=None)


@pytest.mark.parametrize("entity, indicator, year, column", [
    (None, "I1", 2020, None), ("A", None, 2020, None), ("A", "", 2020, None), ("A", "I1", None, None), ("A", "I1", 2020, "loaded_at")])
def test_rows_with_a_null_in_the_key_are_not_landed(spark, entity, indicator, year, column):
    rows = spark.createDataFrame([landing_row("B", "I1", 2020, 1), landing_row(entity, indicator, year, 1)], schemas.LANDING)
    if column:
        rows = rows.withColumn(column, F.when(F.col("entity_code") == "B", F.col(column)))
    store = LandingStore(spark, os.path.join(tempfile.mkdtemp(prefix="nulls-"), "landing"))
    with pytest.raises(CheckFailed):
        store.replace_partitions(rows, unique_by_construction=True)
    assert not store.exists()
