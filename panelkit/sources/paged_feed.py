"""Fetching an indicator feed page by page, in parallel on the executors.

``fetch_requests`` makes the requests of a table, which is what refreshes do.  The data source
``panel_feed`` reads a few indicators and entities given as options.

Each of its input partitions is one indicator and one chunk of entity codes, so
fetching runs in parallel on the executors and the number of partitions caps
the load put on the remote service.  A partition requests page 1, follows the
page count each page advertises, stops after the first page with no records,
and stops at the first HTTP error or malformed envelope (the row is still
emitted, so the failure can be quarantined downstream).  An empty entity list
makes no request.

Rows are raw pages: ``(indicator_code, entity_codes, request_key, page,
http_status, body)``; the page operators in ``panelkit.operators.feed``
validate and flatten them.  The transport is pluggable: ``http`` for the live
service, or ``dir:<folder>`` for saved responses laid out as
``<folder>/<indicator>/<request_key>/<page>.json``.

    spark.dataSource.register(PagedFeedSource)
    pages = (spark.read.format("panel_feed")
             .option("indicators", "DG.NET.USR.PC,DG.MOB.SUB.H1")
             .option("entities", "QA0000008,QB0000015,QK0000001")
             .option("transport", "http")
             .option("base_url", "https://feed.example.org/v2")
             .load())
"""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = ("indicator_code string, entity_codes array<string>, request_key string, page int, "
          "http_status int, body string")


def request_key(entity_codes: list[str]) -> str:
    """The entity list as the service expects it in a request: codes joined by ';'."""
    return ";".join(entity_codes)


class DirectoryTransport:
    """Saved responses in a folder; a missing file answers 404."""

    def __init__(self, root: str):
        self.root = root

    def get(self, indicator: str, key: str, page: int, per_page: int) -> tuple[int, str | None]:
        path = os.path.join(self.root, indicator, key, f"{page}.json")
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()


class HttpTransport:
    """The live service: ``<base_url>/country/<key>/indicator/<code>?format=json&...``.

    A service that can't be reached answers 503, like one that is busy.
    """

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def get(self, indicator: str, key: str, page: int, per_page: int) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({"format": "json", "per_page": per_page, "page": page})
        url = (f"{self.base_url}/country/{urllib.parse.quote(key, safe=';')}/indicator/"
               f"{urllib.parse.quote(indicator)}?{query}")
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except OSError:
            return 503, None


def make_transport(options: dict):
    spec = options.get("transport", "http")
    if spec.startswith("dir:"):
        return DirectoryTransport(spec[len("dir:"):])
    return HttpTransport(options["base_url"], float(options.get("timeout", "30")))


def advertised_pages(metadata, current: int) -> int | None:
    """Next page count from a metadata object; None when the count is unreadable."""
    if not isinstance(metadata, dict):
        return current
    value = metadata.get("pages")
    if value is None or value == "" or value == 0:
        return 1
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return max(int(value), 1)
    if isinstance(value, str) and value.isdigit():
        return max(int(value), 1)
    return None


def envelope(status: int, body: str | None) -> tuple:
    """Metadata and records of a successful answer; two times None when it is anything else."""
    try:
        parts = json.loads(body) if status == 200 and body else None
    except ValueError:
        parts = None
    return tuple(parts) if isinstance(parts, list) and len(parts) == 2 else (None, None)


class PageWalk:
    """Which page of a request to ask for next: ``page``, or None when the walk has ended.

    A page follows while the advertised count, which every answer may revise, lies beyond the current
    page and the answer held records.
    """

    def __init__(self):
        self.page: int | None = 1
        self.count: int | None = 1

    def answered(self, status: int, body: str | None) -> None:
        metadata, records = envelope(status, body)
        self.count = advertised_pages(metadata, self.count) if records else None
        self.page = self.page + 1 if self.count and self.page < self.count else None


def answers(transport, indicator: str, entity_codes: list[str], per_page: int) -> Iterator[tuple[int, int, str | None]]:
    """``page, http_status, body`` of every answer that one request receives."""
    walk = PageWalk()
    while walk.page:
        asked = walk.page
        answer = transport.get(indicator, request_key(entity_codes), asked, per_page)
        walk.answered(*answer)
        yield asked, *answer


def fetch_requests(requests: DataFrame, options: dict[str, str], at_once: int) -> DataFrame:
    """``request_id, indicator_code, page, http_status, body`` of every answer to ``requests``.

    ``requests`` has a request_id, an indicator_code and entity_codes; one without entities asks for nothing.
    ``options`` name the transport as for the data source.  At most ``at_once`` requests are under way together.
    """
    names = ["request_id", "indicator_code", "page", "http_status", "body"]
    types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string()]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport, per_page = make_transport(options), int(options.get("per_page", "20000"))
        for batch in batches:
            for id_, indicator, codes in zip(*(c.to_pylist() for c in batch.columns)):
                # One answer at a time: a page may be large.
                for answer in answers(transport, indicator, codes, per_page):
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((id_, indicator, *answer), types)], names=names)

    asked = requests.where(F.size("entity_codes") > 0).select("request_id", "indicator_code", "entity_codes")
    return asked.repartition(at_once).mapInArrow(ask, "request_id long, indicator_code string, page int, http_status int, body string")


class FeedPartition(InputPartition):
    def __init__(self, indicator: str, entity_codes: list[str]):
        super().__init__((indicator, entity_codes))
        self.indicator = indicator
        self.entity_codes = entity_codes


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.indicators = [c for c in self.options.get("indicators", "").split(",") if c]
        self.entities = [c for c in self.options.get("entities", "").split(",") if c]
        self.chunk = int(self.options.get("chunk_size", "50"))
        self.per_page = int(self.options.get("per_page", "20000"))

    def partitions(self):
        chunks = [self.entities[i:i + self.chunk] for i in range(0, len(self.entities), self.chunk)]
        return [FeedPartition(ind, codes) for ind in self.indicators for codes in chunks]

    def read(self, partition: FeedPartition | None):
        if partition is None:  # no indicator or no entity: nothing to request
            return
        transport = make_transport(self.options)
        key = request_key(partition.entity_codes)
        for answer in answers(transport, partition.indicator, partition.entity_codes, self.per_page):
            yield (partition.indicator, partition.entity_codes, key, *answer)


class PagedFeedSource(DataSource):
    """``spark.read.format("panel_feed")``: raw pages of an indicator feed."""

    @classmethod
    def name(cls) -> str:
        return "panel_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(self.options)
