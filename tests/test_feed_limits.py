"""Values that do not fit, text after the JSON array, and exact changes; all rows are made up for the test."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions import envelope as env
from panelkit.operators import analytics, feed
from panelkit.session import BATCH_ROWS, LONG_ROWS, JobTables

PAGES = "fetch_id long, request_id long, page int, http_status int, body string"
RECORD = '{"countryiso3code":"AAA","date":"2020","value":%s,"indicator":{"id":"X.Y"}}'


def exploded(spark, value):
    body = '[{"pages":1},[' + RECORD % value + "]]"
    return feed.envelope_explode(spark.createDataFrame([(71, 5, 1, 200, body)], PAGES))


def test_value_too_large_stops_the_job_and_names_the_page(spark):
    with pytest.raises(Exception, match="fetch_id 71"):
        exploded(spark, "1e25").collect()


def test_fitting_and_null_values_pass(spark):
    assert exploded(spark, "0.000000000000000001").first()["value"] == Decimal("1E-18")
    assert exploded(spark, "null").first()["value"] is None


@pytest.mark.parametrize("body, reason", [
    ('[{"pages":1},[]]', None), ('[{"pages":1},[]] x', "not_json"), ('[{"pages":1},[]],1', "not_json"),
    ("", "not_json"), ("[1]", "not_pair"), ('[{"pages":1,"pages":2},[]]', None)])
def test_page_reason(spark, body, reason):
    row = spark.createDataFrame([(200, body)], "http_status int, body string")
    assert row.select(env.page_reason().alias("r")).first()["r"] == reason


def test_change_keeps_the_last_decimal(spark):
    rows = [("AAA", "X.Y", 2020, Decimal("1.000000000000000001")), ("AAA", "X.Y", 2021, Decimal("3.000000000000000004"))]
    staged = spark.createDataFrame(rows, "entity_code string, indicator_code string, year int, value decimal(38,18)")
    changes = {r["year"]: r["change"] for r in analytics.year_over_year_change(staged).collect()}
    assert changes == {2020: None, 2021: Decimal("2.000000000000000003")}


def test_request_scope_has_no_row_limit(spark):
    indicators = spark.range(100_001).select(F.concat(F.lit("I."), "id").alias("indicator_code"))
    entities = spark.createDataFrame([("AAA", "A", True, False, None, None)], schemas.ENTITY_METADATA)
    assert feed.request_scope(entities, indicators).count() == 100_001


def test_bodies_of_any_form_give_the_same_records(spark):
    """The usual form is read straight into typed rows, all others field by field."""
    usual = '[{"pages":1,"note":"a ] \\" }"},[' + RECORD % "-12.5" + "," + RECORD % "null" + "]]"
    others = [usual.replace('"X.Y"}', '"X.Y"},"decimal":"3"'), usual.replace("-12.5", '"-12.5 "'), usual.replace('"pages":1', '"pages":{"n":1}'),
              usual.replace(",[", " ,\n[ ").replace("]]", "]\n]")]
    pages = spark.createDataFrame([(i, 5, 1, 200, b) for i, b in enumerate([usual, *others])], PAGES)
    rows = feed.envelope_explode(pages).orderBy("fetch_id", "pos").collect()
    found = [[(r.pos, r.entity_code, r.date, r.value, r.indicator_id) for r in rows if r.fetch_id == i] for i in range(5)]
    assert found == [[(0, "AAA", "2020", Decimal("-12.5"), "X.Y"), (1, "AAA", "2020", None, "X.Y")]] * 5
    assert [r.decimal for r in rows] == [None, None, 3, 3] + [None] * 6


@pytest.mark.parametrize("records", [
    '{"date":"1"}],"_records":[{"date":"2"}', '{"date":"1"}],"_marked":[{"date":"2"}', '{"date":"1"}],[{"date":"2"}', "{'date':'1'}", '{"date":"1"},', '{"date":NaN}'])
def test_broken_lists_are_no_page(spark, records):
    parsed = feed.parsed_pages(spark.createDataFrame([(1, 5, 1, 200, f'[{{"pages":1}},[{records}]]')], PAGES))
    assert parsed.first()["outline"]["reason"] in ("not_json", "not_pair")


def test_number_with_separators_is_no_value(spark):
    with pytest.raises(Exception, match="fetch_id 71"):
        exploded(spark, '"1,000"').collect()


def test_bodies_are_not_walked_by_characters(spark):
    """Finding a place in a long text by characters reads all of it, once for each place."""
    pages = spark.createDataFrame([], PAGES)
    plan = feed.parsed_pages(pages)._jdf.queryExecution().analyzed().toString()
    assert not re.search(r"(?<!octet_)length\(body|substr(ing)?\(body", plan)


def test_pages_of_a_run_are_found_without_shuffling_bodies(spark):
    tables = (spark.createDataFrame([], s) for s in (schemas.FEED_RUNS, schemas.FEED_REQUESTS, schemas.FEED_PAGES))
    plan = feed.FeedPlan(*tables).of_run(1)
    assert "strategy=broadcast" in plan.pages._jdf.queryExecution().analyzed().toString()


def test_long_pages_are_decoded_few_at_a_time(spark, monkeypatch):
    """A batch of 4,096 long pages does not fit a task's share of memory."""
    used, write, usual = [], JobTables.write, spark.conf.get(BATCH_ROWS)
    monkeypatch.setattr(JobTables, "write", lambda self, df, name: used.append(df.sparkSession.conf.get(BATCH_ROWS)) or write(self, df, name))
    tables = (spark.createDataFrame([], s) for s in (schemas.FEED_RUNS, schemas.FEED_REQUESTS, schemas.FEED_PAGES))
    plan = feed.FeedPlan(*tables)
    plan.parsed()
    plan.stored_walk()
    assert [int(rows) for rows in used] == [LONG_ROWS] * 2 and spark.conf.get(BATCH_ROWS) == usual
