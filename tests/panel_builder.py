"""Build small panel folders for tests: every table written with its declared schema."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile

from panelkit import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 7, 7, 6, 0, tzinfo=UTC)


def ts(hours: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def dec(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x))


def body(records, pages=1, page=1, meta=True) -> str:
    """A page body ``[metadata, records]``; ``meta=False`` puts null metadata."""
    metadata = {"page": page, "pages": pages, "per_page": 50} if meta else None
    return json.dumps([metadata, records])


def record(entity, date, value, indicator="I1", unit="", status="", decimal_=1):
    rec = {"countryiso3code": entity, "date": date, "value": value, "unit": unit,
           "obs_status": status, "decimal": decimal_}
    if indicator is not None:
        rec["indicator"] = indicator if isinstance(indicator, dict) else {"id": indicator}
    return rec


def write_panel(spark, runs=(), requests=(), pages=(), landing=(), entities=(), indicators=(), planned=(), service=()):
    """Write all tables into a fresh folder and return its path."""
    folder = tempfile.mkdtemp(prefix="panel-")
    for name, rows in (("feed_runs", runs), ("feed_requests", requests), ("feed_pages", pages),
                       ("landing_observations", landing), ("entity_metadata", entities),
                       ("indicator_metadata", indicators), ("planned_requests", planned),
                       ("service_pages", service)):
        df = spark.createDataFrame(list(rows), schemas.TABLES[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def run_row(run_id, started, finished=True, kind="scheduled"):
    return (run_id, kind, started, started + dt.timedelta(hours=1) if finished else None)


def request_row(request_id, run_id, indicator, entities, attempt=1, at=None):
    return (request_id, run_id, indicator, list(entities), 2015, 2025, 50, attempt, at or ts())


def page_row(fetch_id, request_id, indicator, page, text, status=200, at=None):
    return (fetch_id, request_id, indicator, page, at or ts(), status, text)


def landing_row(entity, indicator, year, value, loaded=None, unit=None, status=None, places=1):
    return (entity, indicator, year, dec(value), unit, status, places, loaded or ts(-500))
