"""Jobs over the saved feed: page validation, page walks, records and run reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import feed
from panelkit.session import new_workspace
from panelkit.sources.tables import PanelInputs


def feed_plan(spark: SparkSession, base_dir: str) -> feed.FeedPlan:
    inputs = PanelInputs(spark, base_dir)
    return feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)


def envelope_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate every saved page; invalid pages are written to a quarantine table."""
    workspace = new_workspace(spark, "page_validation")
    checked_path = os.path.join(workspace, "validated_pages")
    feed.envelope_validate(PanelInputs(spark, base_dir).pages).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    checked.where("NOT valid").select("fetch_id", "request_id", "page", "reason").write.parquet(
        os.path.join(workspace, "invalid_pages"))
    return checked


def envelope_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every valid page, one row per record, with the page position."""
    return feed.envelope_explode(PanelInputs(spark, base_dir).pages)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened records that have a value, a date and an entity code."""
    return feed.drop_incomplete(feed.envelope_explode(PanelInputs(spark, base_dir).pages))


def normalize_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete records mapped to the landing fields, with the fallback indicator code."""
    inputs = PanelInputs(spark, base_dir)
    return feed.normalize_records(inputs.pages, inputs.requests)


def page_walk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request attempt: success, pages examined, and the failing page."""
    return feed_plan(spark, base_dir).walk.select("request_id", "ok", "pages_read", "failed_page")


def feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised records of every successful attempt, with arrival-order columns."""
    return feed.feed_records(feed_plan(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows processed per run and requested indicator, and whether it was applied."""
    return feed.run_summary(feed_plan(spark, base_dir).stored_walk(counts=True))


def quarantine_bad_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed attempts with the failing page and reason, written to their own table."""
    failed = feed.quarantine_bad_pages(feed_plan(spark, base_dir))
    out = os.path.join(new_workspace(spark, "attempt_quarantine"), "failed_attempts")
    failed.write.parquet(out)
    return spark.read.parquet(out)


def failed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request groups of a run with no successful attempt."""
    return feed.failed_requests(feed_plan(spark, base_dir))


def retry_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request groups recovered by a retry, and how long recovery took."""
    return feed.retry_recovery(feed_plan(spark, base_dir))


def dropped_records_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records read per run and indicator, and why incomplete ones were dropped."""
    return feed.dropped_records_summary(feed_plan(spark, base_dir).stored_walk(counts=True))


def late_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved pages fetched after the next run had started."""
    inputs = PanelInputs(spark, base_dir)
    return feed.late_fetches(inputs.runs, inputs.requests, inputs.pages)


def scope_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records of tracked entities and listed indicators."""
    inputs = PanelInputs(spark, base_dir)
    return feed.scope_filter(feed.feed_records(feed_plan(spark, base_dir)),
                             inputs.entities, inputs.indicators)


def request_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity-indicator pairs a full refresh must request."""
    inputs = PanelInputs(spark, base_dir)
    return feed.request_scope(inputs.entities, inputs.indicators)


def scope_not_delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested-scope pairs that no successful attempt delivered."""
    inputs = PanelInputs(spark, base_dir)
    return feed.scope_not_delivered(feed_plan(spark, base_dir), inputs.entities, inputs.indicators)


def batch_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys repeated within one run's batch, and the value kept."""
    return feed.batch_duplicate_keys(feed_plan(spark, base_dir))
