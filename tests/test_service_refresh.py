"""Fetching planned requests from saved service answers, and refreshing from them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.operators import feed as feed_ops
from panelkit.operators.upsert import upsert
from panelkit.plans import feed, ingest
from panelkit.sinks.landing import LandingStore
from panelkit.sources import tables
from panelkit.sources.paged_feed import PageWalk, request_key
from panelkit.sources.tables import PanelInputs, read_table
from tests.panel_builder import body, landing_row, page_row, record, request_row, run_row, ts, write_panel


def test_pages_follow_the_advertised_count(spark):
    one = [record("K", "2020", 1)]
    service = [
        ("K;N", "I1", 1, 200, body(one, pages=3)), ("K;N", "I1", 2, 200, body(one, meta=False)),
        ("K;N", "I1", 3, 200, body(one, pages=3)), ("K;N", "I1", 4, 200, body(one, pages=3)),
        ("K", "I1", 1, 200, body([], pages=3)), ("K", "I1", 2, 200, body(one, pages=3)),
        ("K", "I2", 1, 503, None), ("K", "I2", 2, 200, body(one, pages=3)),
        ("K", "I3", 1, 200, body(one, pages=3)), ("K", "I3", 3, 200, body(one, pages=3)),
        ("", "I1", 1, 200, body(one)),
    ]
    planned = [(1, "I1", ["K", "N"]), (2, "I1", ["K"]), (3, "I2", ["K"]), (4, "I3", ["K"]), (5, "I1", []), (6, "I9", ["K"])]
    pages = ingest.fetch_feed_pages(spark, write_panel(spark, planned=planned, service=service)).collect()
    assert sorted((p.request_id, p.page) for p in pages) == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (4, 1)]
    assert len({p.fetch_id for p in pages}) == len(pages)


def test_fetch_agrees_with_asking_page_by_page(spark, sf_small):
    answers = {(a.entity_key, a.indicator_code, a.page): (a.http_status, a.body)
               for a in read_table(spark, sf_small, "service_pages").collect()}
    want = set()
    for r in read_table(spark, sf_small, "planned_requests").collect():
        walk = PageWalk()
        while r.entity_codes and walk.page:
            answer = answers.get((request_key(r.entity_codes), r.indicator_code, walk.page))
            if answer is None:
                break
            want.add((r.request_id, walk.page, *answer))
            walk.answered(*answer)
    got = ingest.fetch_feed_pages(spark, sf_small).select("request_id", "page", "http_status", "body").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_service_refresh_lands_on_top_of_saved_runs(spark):
    run = 202507070600
    folder = write_panel(
        spark, runs=[run_row(run, ts(0))], requests=[request_row(1, run, "I1", ["K"])],
        pages=[page_row(1, 1, "I1", 1, body([record("K", "2020", 2), record("K", "2021", 3)]))],
        landing=[landing_row("K", "I1", 2020, 1), landing_row("K", "I2", 2020, 9)],
        planned=[(7, "I1", ["K"]), (8, "I2", ["K"]), (9, "I2", ["N"]), (10, "I1", [])],
        service=[("K", "I1", 1, 200, body([record("K", "2020", 4)])),
                 # I2 does not land because one of its requests fails.
                 ("K", "I2", 1, 200, body([record("K", "2020", 5, indicator="I2")])), ("N", "I2", 1, 503, None)])
    store = LandingStore(spark, os.path.join(tempfile.mkdtemp(prefix="service-"), "landing"))
    rows = {(r.indicator_code, r.year): int(r.value) for r in ingest.refresh_from_service(spark, folder, store=store).collect()}
    assert rows == {("I1", 2020): 4, ("I1", 2021): 3, ("I2", 2020): 9}
    # Saved runs and the new one are written together.
    assert len(os.listdir(os.path.join(store.path, "rows"))) == 1
    again = ingest.refresh_from_service(spark, folder, store=store).collect()
    assert {(r.indicator_code, r.year): int(r.value) for r in again} == rows


def calls_of(monkeypatch, module, name: str) -> list:
    """Gets an entry for each later call of ``module.name``."""
    calls, function = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: calls.append(name) or function(*args))
    return calls


def test_gap_history_skips_runs_that_fail(spark, monkeypatch):
    runs = [202507070600, 202507140600, 202507210600]
    # The second run lands I1 but not I2, so it has no rows; its I1 value shows after the third.
    folder = write_panel(
        spark, runs=[run_row(r, ts(168 * i)) for i, r in enumerate(runs)],
        requests=[request_row(1, runs[0], "I1", ["K"]), request_row(2, runs[1], "I1", ["K"]),
                  request_row(3, runs[1], "I2", ["K"]), request_row(4, runs[2], "I2", ["K"])],
        pages=[page_row(1, 1, "I1", 1, body([record("K", "2020", 2)])), page_row(2, 2, "I1", 1, body([record("K", "2020", 6)])),
               page_row(3, 3, "I2", 1, None, status=503), page_row(4, 4, "I2", 1, body([record("K", "2020", 1, indicator="I2")]))],
        landing=[landing_row("N", "I1", 2020, 10)],
        entities=[("K", "K", True, False, None, None), ("N", "N", False, True, None, None)],
        indicators=[("I1", "one", "digital", "u", True), ("I2", "two", "digital", "u", True)])
    searches = calls_of(monkeypatch, tables, "unique_pages")
    rows = ingest.gap_after_each_refresh(spark, folder).collect()
    assert len(searches) == 1
    gap = {(r.run_id, r.indicator_code): r.gap_benchmark_minus_focus for r in rows}
    assert gap == {(runs[0], "I1"): 8, (runs[2], "I1"): 4, (runs[2], "I2"): None}


def test_the_plan_asks_for_every_pair_once(spark, sf_small):
    for size in (3, 50):
        plan = ingest.plan_refresh_requests(spark, sf_small, max_entities=size)
        asked = plan.select("entity_codes", "indicator_code", F.explode("entity_codes").alias("entity_code"))
        scope = feed.request_scope(spark, sf_small).select("entity_code", "indicator_code")
        pairs = asked.select("entity_code", "indicator_code")
        assert pairs.exceptAll(scope).count() == 0 and scope.exceptAll(pairs).count() == 0
        entities = scope.select("entity_code").distinct().count()
        assert {r["count"] for r in plan.groupBy("indicator_code").count().collect()} == {-(-entities // size)}
        newest = read_table(spark, sf_small, "feed_requests").agg(F.max("request_id")).first()[0]
        ids = [r.request_id for r in plan.collect()]
        assert len(set(ids)) == len(ids) and min(ids) > newest


def test_live_refresh_lands_what_the_service_answers(spark):
    """Saved answers stand in for the service."""
    entities = [("K", "K", True, False, None, None), ("N", "N", False, True, None, None), ("X", "X", False, False, None, None)]
    folder = write_panel(spark, landing=[landing_row("N", "I1", 2020, 1)], entities=entities, indicators=[("I1", "one", "digital", "u", True)])
    codes = ingest.plan_refresh_requests(spark, folder).first().entity_codes
    answers = tempfile.mkdtemp(prefix="service-")
    os.makedirs(os.path.join(answers, "I1", request_key(codes)))
    for page, rows in enumerate(([record("K", "2020", 4)], [record("N", "2020", 6)]), start=1):
        with open(os.path.join(answers, "I1", request_key(codes), f"{page}.json"), "w", encoding="utf-8") as f:
            f.write(body(rows, pages=2))
    store = LandingStore(spark, os.path.join(tempfile.mkdtemp(prefix="live-"), "landing"))
    landed = ingest.refresh_live_service(spark, folder, {"transport": f"dir:{answers}"}, store, started_at=ts(500))
    assert {(r.entity_code, int(r.value), r.loaded_at.replace(tzinfo=None)) for r in landed.collect()} == {
        (e, v, ts(500).replace(tzinfo=None)) for e, v in (("K", 4), ("N", 6))}
    assert spark.table("marts.cohort_gap").first().gap_benchmark_minus_focus == 2
    # A service that does not answer changes nothing.
    with pytest.raises(ingest.RefreshFailed):
        ingest.refresh_live_service(spark, folder, {"transport": "dir:/nowhere"}, store, started_at=ts(600))
    assert store.read().exceptAll(landed).count() == 0


def test_undoing_a_refresh_equals_never_making_it(spark, sf_small, monkeypatch):
    inputs = PanelInputs(spark, sf_small)
    runs = sorted(r.run_id for r in inputs.runs.select("run_id").collect())
    without = feed_ops.FeedPlan(inputs.runs, inputs.requests.where(F.col("run_id") != runs[-2]), inputs.pages)
    want = upsert(inputs.landing, without.batches(), inputs.runs).select(*schemas.LANDING_COLUMNS)
    parses = calls_of(monkeypatch, feed_ops, "parsed_pages")
    got = ingest.undo_refresh(spark, sf_small)
    assert len(parses) == 1
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert got.exceptAll(ingest.replay_feed_history(spark, sf_small)).count() > 0
