"""The paged feed source, driven by saved responses in a folder (no network)."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from panelkit.operators import feed
from panelkit.sources.paged_feed import PagedFeedSource, request_key


def save(root, indicator, codes, page, payload):
    folder = os.path.join(root, indicator, request_key(codes))
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{page}.json"), "w", encoding="utf-8") as fh:
        fh.write(payload if isinstance(payload, str) else json.dumps(payload))


def rec(entity, date, value):
    # made-up observations for the test
    return {"indicator": {"id": "I1"}, "countryiso3code": entity, "date": date, "value": value,
            "unit": "", "obs_status": "", "decimal": 1}


def test_source_pages_by_advertised_count(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    save(root, "I1", ["A", "B"], 1, [{"pages": "3"}, [rec("A", "2020", 1)]])
    save(root, "I1", ["A", "B"], 2, [{"pages": 3}, [rec("B", "2020", 2)]])
    save(root, "I1", ["A", "B"], 3, [{"pages": 3}, []])
    save(root, "I1", ["C"], 1, [{"pages": 2}, [rec("C", "2019", 3)]])      # page 2 missing
    save(root, "I2", ["A", "B"], 1, '{"error": "busy"}')                   # bad envelope
    save(root, "I2", ["C"], 1, [None, None])                               # no records
    spark.dataSource.register(PagedFeedSource)
    pages = (spark.read.format("panel_feed")
             .option("indicators", "I1,I2").option("entities", "A,B,C")
             .option("chunk_size", "2").option("transport", f"dir:{root}").load())
    got = sorted((r.indicator_code, r.request_key, r.page, r.http_status) for r in pages.collect())
    assert got == [("I1", "A;B", 1, 200), ("I1", "A;B", 2, 200), ("I1", "A;B", 3, 200),
                   ("I1", "C", 1, 200), ("I1", "C", 2, 404),
                   ("I2", "A;B", 1, 200), ("I2", "C", 1, 200)]
    # The fetched pages feed the same validation as saved pages.
    framed = pages.select(
        F.xxhash64("indicator_code", "request_key", "page").alias("fetch_id"),
        F.xxhash64("indicator_code", "request_key").alias("request_id"),
        "indicator_code", "page", F.current_timestamp().alias("fetched_at"), "http_status", "body")
    reasons = sorted((r.page, r.reason) for r in feed.envelope_validate(framed).collect()
                     if r.reason is not None)
    assert reasons == [(1, "not_pair"), (2, "http")]


def test_empty_entity_list_makes_no_request(spark):
    spark.dataSource.register(PagedFeedSource)
    pages = (spark.read.format("panel_feed").option("indicators", "I1").option("entities", "")
             .option("transport", "dir:/nonexistent").load())
    assert pages.count() == 0
