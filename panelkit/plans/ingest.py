"""Landing jobs: initialise the landing table, ingest one run, replay all runs.

Each job here works on a landing store.  The ``(spark, base_dir)`` entry
points seed a fresh store in a new workspace folder from the panel's stored
landing table, so that every call starts from the same state; production code
keeps one ``LandingStore`` and calls the same functions on it.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions.clock import DEFAULT_AS_OF, as_of_literal, parse_as_of
from panelkit.operators import feed, fetch, reports as facility, revisions, upsert as up
from panelkit.plans.models import PanelModels
from panelkit.plans.publish import Layers, build_marts_on, register_landing
from panelkit.session import JobTables, new_workspace
from panelkit.sinks import catalog
from panelkit.sinks.landing import LandingStore, path_exists
from panelkit.sources.paged_feed import fetch_requests
from panelkit.sources.tables import PanelInputs, table_path

log = logging.getLogger(__name__)

# When the planned requests are due: the Monday after the newest saved run.
NEXT_REFRESH = "2025-08-11T06:00:00Z"


def fresh_store(spark: SparkSession, label: str) -> LandingStore:
    """A landing store in a fresh workspace, not created yet.

    The first landing into it is written as the merge of the stored landing
    table with the batch, which gives the same table as copying the stored
    rows first and upserting after, with one write instead of two.
    """
    return LandingStore(spark, os.path.join(new_workspace(spark, label), "raw", "observations"))


def default_run_id(inputs: PanelInputs) -> int:
    """The earliest run: the first one to apply on top of the stored landing table."""
    return inputs.runs.agg(F.min("run_id")).first()[0]


def apply_batch(store: LandingStore, batch: DataFrame, runs: DataFrame,
                seed: DataFrame | None = None) -> None:
    """Merge ``batch`` (feed records with arrival columns) into the store.

    An existing store rewrites only the partitions the batch touches.  A
    store that does not exist yet is created from ``seed`` (the stored
    landing rows, or all ``rows_of_saved_runs``) merged with the batch.
    """
    store.upsert(batch, runs, seed)


def landing_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the landing table if absent (from the stored rows) and expose it unchanged."""
    inputs = PanelInputs(spark, base_dir)
    path = os.path.join(new_workspace(spark, "landing_init"), "raw", "observations")
    store = LandingStore(spark, path)
    source = os.path.join(base_dir, "landing_observations.parquet")
    store.init(seed=inputs.landing if path_exists(spark, source) else None)
    return store.read()


def ingest(store: LandingStore, plan: feed.FeedPlan, run_id: int,
           applied_only: bool = True, seed: DataFrame | None = None) -> DataFrame:
    """Land one run into ``store``; returns that run's per-indicator summary.

    With ``applied_only`` (the refresh rule) an indicator lands only when
    every entity list requested for it succeeded; otherwise all records of
    successful attempts land.
    """
    plan = plan.of_run(run_id)
    # Both the walk and the records come from the parsed pages.
    plan.parsed()
    walk, batch = plan.stored_walk(counts=True), plan.records()
    if applied_only:
        ok = plan.applied().where("applied").select(F.col("indicator_code").alias("request_indicator"))
        batch = batch.join(ok, "request_indicator", "left_semi")
    apply_batch(store, batch, plan.runs, seed)
    return feed.run_summary(walk)


def upsert_observations(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Merge all successful-attempt records of one run into the landing table."""
    inputs = PanelInputs(spark, base_dir)
    run_id = default_run_id(inputs) if run_id is None else run_id
    store = fresh_store(spark, "upsert")
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    ingest(store, plan, run_id, applied_only=False, seed=inputs.landing)
    return store.read()


def ingest_run(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Ingest one run end to end; failed indicators land nothing.  Returns the landing table."""
    inputs = PanelInputs(spark, base_dir)
    run_id = default_run_id(inputs) if run_id is None else run_id
    store = fresh_store(spark, "ingest")
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    summary = ingest(store, plan, run_id, seed=inputs.landing)
    summary_path = os.path.join(os.path.dirname(store.path), "run_summary")
    summary.write.mode("overwrite").parquet(summary_path)
    log.info("run %s ingested; summary at %s", run_id, summary_path)
    return store.read()


def replayed(inputs: PanelInputs, landing: DataFrame | None = None) -> DataFrame:
    """The landing table after every saved run, each row with the stamp of the record that set it."""
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    base = inputs.landing if landing is None else landing
    return up.upsert(base, plan.batches(), inputs.runs)


def rows_of_saved_runs(inputs: PanelInputs) -> DataFrame:
    """The stored landing rows and all records of the saved runs, stamped: what a merge with a later run picks from.

    Its last row of each key is the one that applying the saved runs first would leave.
    """
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    return up.stamped_landing(inputs.landing).unionByName(up.stamped_batch(plan.batches(), inputs.runs))


def replay_feed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the landing table by applying every saved run, in run order, and write it.

    All runs are merged in one last-writer-wins aggregation ordered by
    (run, request, page, position), which gives exactly the table that
    applying the runs one by one would give.
    """
    inputs = PanelInputs(spark, base_dir)
    store = fresh_store(spark, "replay")
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    apply_batch(store, plan.batches(), inputs.runs, seed=inputs.landing)
    return store.read()


def gap_after_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort gap per indicator and year on the replayed landing table."""
    inputs = PanelInputs(spark, base_dir)
    landing = replayed(inputs).select(*schemas.LANDING_COLUMNS)
    return PanelModels.from_dir(spark, base_dir, landing=landing).gap


def value_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values the saved feed revises, with old and new value and the revising run."""
    inputs = PanelInputs(spark, base_dir)
    return up.value_revisions(inputs.landing, replayed(inputs))


def withdrawn_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values whose latest source record is null (kept by design)."""
    inputs = PanelInputs(spark, base_dir)
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    return up.withdrawn_values(inputs.landing, plan.batches(keep_null_values=True))


def upsert_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys inserted, updated or only restamped per run and requested indicator."""
    inputs = PanelInputs(spark, base_dir)
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    return up.upsert_changes(inputs.landing, plan.batches())


def value_states(inputs: PanelInputs) -> DataFrame:
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    return revisions.value_states(inputs.landing, plan.batches(), inputs.runs)


def observation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the history table: each value every observation has had, and when it was current."""
    layer = Layers().raw
    catalog.publish_layers(spark, [layer])
    history = revisions.observation_history(value_states(PanelInputs(spark, base_dir)))
    return catalog.materialize_table(history, f"{layer}.observation_history")


def indicator_revision_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each indicator's stored values that each run revises."""
    return revisions.indicator_revision_rate(value_states(PanelInputs(spark, base_dir)))


def explain_gap_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each gap's move with a complete refresh came from revised values, and how much from new ones."""
    inputs, models = PanelInputs(spark, base_dir), PanelModels.from_dir(spark, base_dir)
    plan = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    states = revisions.value_states(inputs.landing, plan.batches(), inputs.runs)
    return revisions.gap_moves(states, revisions.complete_runs(inputs.runs, plan.applied()), models.dim_entities, models.dim_indicators)


class RefreshFailed(RuntimeError):
    """Raised after the landing write when a requested indicator was not applied."""


def refresh_run(spark: SparkSession, base_dir: str, run_id: int | None = None,
                as_of=DEFAULT_AS_OF, fail_on_error: bool = True,
                store: LandingStore | None = None, saved: feed.FeedPlan | None = None) -> DataFrame:
    """One refresh: ingest the run, then rebuild and check the marts only if it fully applied.

    ``store`` is the landing table that successive refreshes add to; it is created from the
    stored landing rows when it does not exist yet.  Without one, the refresh starts from those
    rows in a workspace of its own.  Successive refreshes can share the plan of the ``saved`` feed,
    so that repeated pages are looked for once.

    Returns one row (run_id, rows_processed, indicators_processed, succeeded).
    With ``fail_on_error`` the job raises after the landing write when the run
    did not fully apply, and after reporting when a mart check fails.
    """
    inputs = PanelInputs(spark, base_dir)
    run_id = default_run_id(inputs) if run_id is None else run_id
    store = store or fresh_store(spark, "refresh")
    saved = saved or feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    summary = ingest(store, saved, run_id, seed=inputs.landing)
    # feed_runs holds one row per run: reading one flag for control flow.
    finished_row = inputs.runs.where(F.col("run_id") == F.lit(run_id)).select(
        F.col("finished_at").isNotNull().alias("finished")
    ).first()
    finished = bool(finished_row and finished_row["finished"])
    return finish_refresh(store, inputs, summary, run_id, finished, as_of, fail_on_error)


def finish_refresh(store: LandingStore, inputs: PanelInputs, summary: DataFrame, run_id: int,
                   finished: bool, as_of, fail_on_error: bool) -> DataFrame:
    """Store the outcome row of an ingested run, and rebuild the marts if every indicator applied."""
    spark = store.spark
    report = summary.agg(
        F.sum("rows_processed").cast("bigint").alias("rows_processed"),
        F.count_distinct("indicator_code").cast("bigint").alias("indicators_processed"),
        # A run without any request had nothing that could fail.
        F.coalesce(F.bool_and("applied"), F.lit(True)).alias("all_applied"),
    ).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.coalesce(F.col("rows_processed"), F.lit(0)).cast("bigint").alias("rows_processed"),
        "indicators_processed",
        (F.col("all_applied") & F.lit(finished)).alias("succeeded"),
    )
    out = os.path.join(new_workspace(spark, "refresh_report"), str(run_id))
    report.write.parquet(out)
    report = spark.read.parquet(out)
    succeeded = report.first()["succeeded"]
    if succeeded:
        build_marts_on(spark, store, inputs, as_of=as_of, fail_on_error=fail_on_error)
    else:
        log.error("run %s failed: not every requested indicator was applied", run_id)
        # What did land shows in the staging views; the marts stay as they were.
        catalog.publish_layers(spark, [Layers().raw])
        register_landing(spark, store)
        if fail_on_error:
            raise RefreshFailed(f"run {run_id} did not apply every requested indicator")
    return report


def refresh_run_report(spark: SparkSession, base_dir: str, run_id: int | None = None,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """``refresh_run`` that reports the outcome row instead of raising."""
    return refresh_run(spark, base_dir, run_id, as_of, fail_on_error=False)


def gap_after_each_refresh(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh with every saved run in turn; the cohort gap as each complete run left it.

    All refreshes add to one landing table.  A run that did not fully apply leaves the marts as they
    were and has no rows; what it landed shows from the next complete run on.
    """
    inputs = PanelInputs(spark, base_dir)
    store, kept = fresh_store(spark, "refreshes"), JobTables(spark, "gap_history")
    saved = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    of_run = lambda gap, run_id: gap.select(F.lit(run_id).cast("bigint").alias("run_id"), "*")
    gaps = [of_run(PanelModels.from_dir(spark, base_dir).gap.where(F.lit(False)), None)]
    for run in inputs.runs.select("run_id").distinct().orderBy("run_id").collect():
        report = refresh_run(spark, base_dir, run["run_id"], as_of, fail_on_error=False, store=store, saved=saved)
        if report.first()["succeeded"]:
            gap = spark.table(f"{Layers().marts}.cohort_gap")
            gaps.append(kept.write(of_run(gap, run["run_id"]), str(run["run_id"])))
    return reduce(DataFrame.unionByName, gaps)


def plan_refresh_requests(spark: SparkSession, base_dir: str, max_entities: int = fetch.MAX_ENTITIES) -> DataFrame:
    """Plan the next full refresh and save it as a table of planned requests, which the fetch jobs read."""
    inputs, folder = PanelInputs(spark, base_dir), new_workspace(spark, "request_plan")
    plan = fetch.planned_requests(inputs.entities, inputs.indicators, inputs.requests, max_entities)
    plan.write.parquet(table_path(folder, "planned_requests"))
    return PanelInputs(spark, folder).table("planned_requests")


def save_pages(spark: SparkSession, answers: DataFrame, fetched_at) -> DataFrame:
    """Save answers of the service as ``feed_pages`` rows."""
    folder = new_workspace(spark, "fetch")
    # The ids are unique in what is written, whichever attempt of a task wrote it.
    answers.select(
        F.monotonically_increasing_id().alias("fetch_id"), "request_id", "indicator_code", "page",
        as_of_literal(fetched_at).alias("fetched_at"), "http_status", "body",
    ).write.parquet(table_path(folder, "feed_pages"))
    return PanelInputs(spark, folder).pages


def fetch_feed_pages(spark: SparkSession, base_dir: str, fetched_at=NEXT_REFRESH) -> DataFrame:
    """Make the planned requests to the paged service and save every answer as a ``feed_pages`` row."""
    inputs = PanelInputs(spark, base_dir)
    return save_pages(spark, fetch.fetched_pages(inputs.table("planned_requests"), inputs.table("service_pages")), fetched_at)


def land_fetched(store: LandingStore, inputs: PanelInputs, requests: DataFrame, pages: DataFrame, started_at, as_of,
                 fail_on_error: bool) -> DataFrame:
    """Land fetched ``pages`` of ``requests`` as one run that started at ``started_at``; returns the landing table.

    A store that does not exist yet gets all saved runs in the same write.  The marts are rebuilt only when every indicator
    applied; otherwise the run is logged as failed, or raises with ``fail_on_error``.
    """
    seed = None if store.exists() else rows_of_saved_runs(inputs)
    start: dt.datetime = parse_as_of(started_at)
    run_id = int(start.strftime("%Y%m%d%H%M"))
    runs = store.spark.range(1).select(F.lit(run_id).cast("bigint").alias("run_id"), as_of_literal(start).alias("started_at"))
    # A request without entities succeeds without asking for anything.
    requests = requests.where(F.size("entity_codes") > 0).withColumn("run_id", F.lit(run_id).cast("bigint"))
    summary = ingest(store, feed.FeedPlan(runs, requests, pages), run_id, seed=seed)
    finish_refresh(store, inputs, summary, run_id, True, as_of, fail_on_error)
    return store.read()


def refresh_from_service(spark: SparkSession, base_dir: str, started_at=NEXT_REFRESH,
                         as_of=DEFAULT_AS_OF, fail_on_error: bool = False,
                         store: LandingStore | None = None) -> DataFrame:
    """Fetch the planned requests from saved answers and land them as one run after all saved runs.

    ``store`` is the landing table that earlier refreshes left; without one, the saved runs are replayed too.
    """
    inputs = PanelInputs(spark, base_dir)
    pages = fetch_feed_pages(spark, base_dir, started_at)
    return land_fetched(store or fresh_store(spark, "service_refresh"), inputs, inputs.table("planned_requests"), pages,
                        started_at, as_of, fail_on_error)


def refresh_live_service(spark: SparkSession, base_dir: str, service: dict[str, str], store: LandingStore,
                         started_at: dt.datetime | None = None, at_once: int = 4, fail_on_error: bool = True) -> DataFrame:
    """Plan a full refresh, fetch it from the live service and land it in ``store``.

    ``service`` names the transport (see ``sources.paged_feed``), such as ``{"base_url": "https://feed.example.org/v2"}``;
    at most ``at_once`` requests are under way together.  The fetched pages are saved before anything lands.
    """
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    requests = plan_refresh_requests(spark, base_dir)
    pages = save_pages(spark, fetch_requests(requests, service, at_once), started_at)
    return land_fetched(store, PanelInputs(spark, base_dir), requests, pages, started_at, started_at, fail_on_error)


def land_reports(store: LandingStore, reports: DataFrame, landed_at=NEXT_REFRESH) -> DataFrame:
    """Land monthly facility reports (see ``operators.reports``) as yearly values beside the feed's; returns the landing table.

    Yearly values replace stored rows with their key, so landing the same reports again changes nothing.  Incomplete
    reports and those without a finite value are kept in the table ``rejected_reports`` of the raw layer.
    """
    spark, layer = store.spark, Layers().raw
    catalog.publish_layers(spark, [layer])
    catalog.materialize_table(reports.where(~facility.usable()), f"{layer}.rejected_reports")
    totals = JobTables(spark, "reports").write(facility.yearly_totals(reports, as_of_literal(landed_at)), "totals")
    others = store.read_stored(totals).join(totals, schemas.KEY, "left_anti")
    store.replace_partitions(others.unionByName(totals, allowMissingColumns=True))
    return store.read()


def take_back(store: LandingStore, inputs: PanelInputs, run_id: int, saved: feed.FeedPlan | None = None) -> None:
    """Restore what the landing table would hold if run ``run_id`` had never been made.

    The run's own rows are told by their stamps.  Each gives way to the last record that another run delivered, or
    to the row stored before all runs, or goes.  Only the indicators of such rows are written.  A plan of the ``saved``
    feed that pages were already parsed for spares parsing them again.
    """
    lost = store.read_stored().where(F.col("run_id") == run_id).select(*schemas.KEY)
    lost = JobTables(store.spark, "undo").write(lost, "lost")
    if not lost.limit(1).count():
        return
    saved = saved or feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
    # Whether a run's indicator applied depends on that run alone.
    others = saved.batches().where(F.col("run_id") != run_id)
    earlier = up.upsert(inputs.landing.join(lost, schemas.KEY, "left_semi"), others.join(lost, schemas.KEY, "left_semi"), inputs.runs)
    kept = store.read_stored(lost).where(~F.col("run_id").eqNullSafe(run_id))
    store.replace_partitions(kept.unionByName(earlier), unique_by_construction=True, touched=lost)


def undo_refresh(spark: SparkSession, base_dir: str, run_id: int | None = None, as_of=DEFAULT_AS_OF,
                 store: LandingStore | None = None) -> DataFrame:
    """Take back one refresh, keeping all later ones, and rebuild the marts; returns the landing table.

    By default the last run but one.  Without a ``store`` the job starts from a table that all saved runs were applied to.
    """
    inputs = PanelInputs(spark, base_dir)
    if run_id is None:
        # One row per run.
        latest = [r["run_id"] for r in inputs.runs.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
        run_id = latest[-1] if latest else -1
    store, saved = store or fresh_store(spark, "undo"), None
    if not store.exists():
        saved = feed.FeedPlan(inputs.runs, inputs.requests, inputs.pages)
        apply_batch(store, saved.batches(), inputs.runs, seed=inputs.landing)
    take_back(store, inputs, run_id, saved)
    build_marts_on(spark, store, inputs, as_of=as_of, fail_on_error=False)
    return store.read()
