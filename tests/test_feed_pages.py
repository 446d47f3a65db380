"""Paging, validation and normalisation of saved feed pages.

All page bodies, records and error texts below are made up for the test.
"""

from __future__ import annotations

import json

from panelkit.plans import feed
from tests.panel_builder import (body, page_row, record, request_row, run_row, ts,
                                 write_panel)

RUN = 202507070600


def build(spark, pages, requests=None):
    requests = requests or [request_row(1, RUN, "I1", ["A"])]
    return write_panel(spark, runs=[run_row(RUN, ts())], requests=requests, pages=pages)


def walk(spark, folder):
    return {r.request_id: (r.ok, r.pages_read, r.failed_page)
            for r in feed.page_walk(spark, folder).collect()}


def records(spark, folder):
    return [(r.entity_code, r.indicator_code, r.year, None if r.value is None else float(r.value),
             r.unit, r.obs_status, r.decimal_places)
            for r in feed.feed_records(spark, folder).orderBy("request_id", "page", "pos").collect()]


def test_one_page_of_mixed_records(spark):
    """Text fields stay as given, empty or absent ones become NULL, and a withdrawn value ends nothing."""
    bare = {"countryiso3code": "QB7", "date": "1998", "value": -0.125}
    page = [record("QA1", "2004", 12, indicator="WATER.A", unit="km", status="E", decimal_=3),
            record("QA1", "2003", None, indicator="WATER.A"), bare,
            record("QA1", "+2002", 1e-3, indicator="WATER.B", unit="", status="", decimal_=None)]
    folder = build(spark, [page_row(10, 1, "WATER.C", 1, body(page))], [request_row(1, RUN, "WATER.C", ["QA1", "QB7"])])
    assert records(spark, folder) == [
        ("QA1", "WATER.A", 2004, 12.0, "km", "E", 3),
        ("QB7", "WATER.C", 1998, -0.125, None, None, None),
        ("QA1", "WATER.B", 2002, 0.001, None, None, None)]
    assert walk(spark, folder) == {1: (True, 1, None)}


def test_incomplete_records_are_dropped_but_zero_kept(spark):
    recs = [record("", "2020", 1.0), record("A", "", 2.0), record("A", "2019", 0),
            record(" A", "2018", 3.0), record("A", "2017", 4.0, indicator=None),
            record("A", "2016", 5.0, indicator={"id": ""})]
    folder = build(spark, [page_row(10, 1, "I1", 1, body(recs))])
    got = records(spark, folder)
    assert [(e, i, y, v) for e, i, y, v, *_ in got] == [
        ("A", "I1", 2019, 0.0), (" A", "I1", 2018, 3.0), ("A", "I1", 2017, 4.0),
        ("A", "I1", 2016, 5.0)]


def test_page_count_text_reads_two_pages(spark):
    pages = [page_row(10, 1, "I1", 1, json.dumps([{"pages": "2"}, [record("A", "2020", 1)]])),
             page_row(11, 1, "I1", 2, json.dumps([{"pages": "2"}, [record("A", "2019", 2)]]))]
    folder = build(spark, pages)
    assert walk(spark, folder) == {1: (True, 2, None)}
    assert len(records(spark, folder)) == 2


def test_missing_null_or_zero_page_count_reads_one_page(spark):
    for meta in ({}, {"pages": None}, {"pages": 0}, {"pages": ""}):
        pages = [page_row(10, 1, "I1", 1, json.dumps([meta, [record("A", "2020", 1)]])),
                 page_row(11, 1, "I1", 2, json.dumps([meta, [record("A", "2019", 2)]]))]
        folder = build(spark, pages)
        assert walk(spark, folder) == {1: (True, 1, None)}, meta


def test_empty_page_ends_the_walk(spark):
    for empty in ([], None):
        pages = [page_row(10, 1, "I1", 1, body([record("A", "2020", 1)], pages=3)),
                 page_row(11, 1, "I1", 2, body(empty, pages=3, page=2)),
                 page_row(12, 1, "I1", 3, body([record("A", "2018", 3)], pages=3, page=3))]
        folder = build(spark, pages)
        assert walk(spark, folder) == {1: (True, 2, None)}
        assert [r[2] for r in records(spark, folder)] == [2020]


def test_null_metadata_keeps_previous_count(spark):
    pages = [page_row(10, 1, "I1", 1, body([record("A", "2020", 1)], pages=2)),
             page_row(11, 1, "I1", 2, body([record("A", "2019", 2)], meta=False))]
    folder = build(spark, pages)
    assert walk(spark, folder) == {1: (True, 2, None)}


def test_bad_pages_fail_the_attempt(spark):
    cases = {
        "http": page_row(10, 1, "I1", 1, "<html>busy</html>", status=503),
        "no_body": page_row(10, 1, "I1", 1, None),
        "not_json": page_row(10, 1, "I1", 1, '[{"page":1,"pages":1},[{"count'),
        "not_pair": page_row(10, 1, "I1", 1, json.dumps([{"message": "bad request"}])),
        "bad_pages": page_row(10, 1, "I1", 1, json.dumps([{"pages": "three"}, [record("A", "2020", 1)]])),
        "bad_date": page_row(10, 1, "I1", 1, body([record("A", "2020", 1), record("A", "2022Q1", 2)])),
    }
    for reason, page in cases.items():
        folder = build(spark, [page])
        assert walk(spark, folder) == {1: (False, 1, 1)}, reason
        assert records(spark, folder) == []
        q = feed.quarantine_bad_pages(spark, folder).collect()
        assert [(r.reason, r.fetch_id) for r in q] == [(reason, 10)]


def test_quarter_date_with_null_value_is_dropped_without_error(spark):
    folder = build(spark, [page_row(10, 1, "I1", 1, body([record("A", "2022Q1", None),
                                                           record("A", "2021", 1)]))])
    assert walk(spark, folder) == {1: (True, 1, None)}
    assert [r[2] for r in records(spark, folder)] == [2021]


def test_missing_later_page_fails_and_lands_nothing(spark):
    pages = [page_row(10, 1, "I1", 1, body([record("A", "2020", 1)], pages=3)),
             page_row(11, 1, "I1", 3, body([record("A", "2018", 1)], pages=3, page=3))]
    folder = build(spark, pages)
    assert walk(spark, folder) == {1: (False, 2, 2)}
    q = feed.quarantine_bad_pages(spark, folder).collect()
    assert [(r.reason, r.failed_page, r.fetch_id) for r in q] == [("missing_page", 2, None)]
    assert records(spark, folder) == []


def test_request_without_pages_fails_at_page_one(spark):
    folder = build(spark, [], [request_row(1, RUN, "I1", ["A"])])
    assert walk(spark, folder) == {1: (False, 1, 1)}


def test_exact_repeated_page_counts_once(spark):
    page = page_row(10, 1, "I1", 1, body([record("A", "2020", 1), record("B", "2020", 2)]))
    folder = build(spark, [page, page])
    assert len(records(spark, folder)) == 2
    summary = feed.run_summary(spark, folder).collect()
    assert [(r.indicator_code, r.applied, r.rows_processed) for r in summary] == [("I1", True, 2)]


def test_validate_reports_reason_and_page_count(spark):
    pages = [page_row(10, 1, "I1", 1, json.dumps([{"pages": "3"}, [record("A", "2020", 1)]])),
             page_row(11, 1, "I1", 2, json.dumps([{"pages": "x"}, None])),
             page_row(12, 1, "I1", 3, "oops", status=502)]
    folder = build(spark, pages)
    got = {r.fetch_id: (r.valid, r.reason, r.pages, r.n_records)
           for r in feed.envelope_validate(spark, folder).collect()}
    assert got == {10: (True, None, 3, 1), 11: (True, None, None, 0), 12: (False, "http", None, None)}


def test_indicator_applies_only_when_every_entity_list_succeeds(spark):
    requests = [request_row(1, RUN, "I1", ["A"]), request_row(2, RUN, "I1", ["B"]),
                request_row(3, RUN, "I1", ["B"], attempt=2), request_row(4, RUN, "I2", ["A"])]
    pages = [page_row(10, 1, "I1", 1, body([record("A", "2020", 1)])),
             page_row(11, 2, "I1", 1, "busy", status=429),
             page_row(12, 3, "I1", 1, body([record("B", "2020", 2)])),
             page_row(13, 4, "I2", 1, "busy", status=503)]
    folder = build(spark, pages, requests)
    summary = {r.indicator_code: (r.applied, r.rows_processed)
               for r in feed.run_summary(spark, folder).collect()}
    assert summary == {"I1": (True, 2), "I2": (False, 0)}
    recovered = feed.retry_recovery(spark, folder).collect()
    assert [(r.entity_codes, r.recovered_attempt, r.attempts) for r in recovered] == [(["B"], 2, 2)]
    failed = feed.failed_requests(spark, folder).collect()
    assert [(r.indicator_code, r.attempts) for r in failed] == [("I2", 1)]


def test_pages_are_parsed_once_and_their_bodies_not_shuffled(spark):
    page = page_row(10, 1, "I1", 1, body([record("A", "2020", 1)]))
    plan = feed.feed_plan(spark, build(spark, [page, page]))
    assert "SortMergeJoin" not in plan.pages._jdf.queryExecution().executedPlan().toString()
    records = plan.records()
    assert records.count() == 1
    assert "json" not in records._jdf.queryExecution().optimizedPlan().toString()
