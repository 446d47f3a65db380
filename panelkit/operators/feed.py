"""Reading the saved feed: validate pages, walk each request's pages, flatten records.

A saved page is one fetch of one page of one request.  A request attempt
reads pages 1, 2, ... following the page count that each page advertises,
and stops at the first page whose record list is empty.  Any bad page (HTTP
error, missing or unparsable body, wrong envelope, bad page count, or a
complete record whose date is not a year) fails the whole attempt, and a
failed attempt contributes no records.

Plan notes
----------
* Bodies are parsed once per job into typed records (``parsed_pages``), which are stored where
  both the page walk and the records are needed: no Python, no schema inference.
* Every operator here takes saved pages without repeats (``PanelInputs.pages``), so
  no exploded record has to be compared with others.
* The page walk runs on a thin per-page index (ids, page number, flags, the
  advertised count and, where asked for, counts of records), never on bodies.
* The walk is a window over one request's pages (bounded by the page count
  of one request) followed by an aggregate picking each request's first
  stopping page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions import envelope as env
from panelkit.session import JobTables

RECORD_FIELDS = ["entity_code", "date", "value", "indicator_id", "unit", "obs_status", "decimal"]
ORDER = ["run_id", "request_id", "page", "pos"]


# ---------------------------------------------------------------- page level

PARSE_PARTITIONS = "spark.panelkit.parsePartitions"


def spread(pages: DataFrame) -> DataFrame:
    """Saved pages as scanned, or dealt to as many partitions as ``spark.panelkit.parsePartitions`` says.

    The setting is off by default, so page bodies are not shuffled.  It helps when a small file of well
    compressed pages is read as one split and a single core would parse them all.
    """
    wanted = pages.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return pages.repartition(int(wanted)) if wanted else pages


RECORD_COUNTS = ("records_read", "null_value", "no_date", "no_entity", "n_kept")


def record_counts(recs: Column, where: Column) -> Column:
    """RECORD_COUNTS of a page: all records, those that lack each field, and those that lack none and have a year."""
    has_value = lambda r: env.record_value(r, where).isNotNull()
    tests = (lambda r: ~has_value(r), lambda r: env.is_blank(r["date"]), lambda r: env.is_blank(r["countryiso3code"]),
             lambda r: has_value(r) & ~env.is_blank(r["countryiso3code"]) & F.coalesce(env.is_int_text(r["date"]), F.lit(False)))
    size = lambda rows: F.when(recs.isNull(), 0).otherwise(F.size(rows)).cast("bigint")
    return F.struct(*(size(rows).alias(name) for name, rows in zip(RECORD_COUNTS, [recs, *(F.filter(recs, t) for t in tests)])))


def page_place(columns: list[str]) -> Column:
    """Names a page in an error message."""
    return F.concat_ws(", ", *(F.concat(F.lit(f"{c} "), F.col(c).cast("string"))
                               for c in ("fetch_id", "request_id", "page") if c in columns))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with, in place of ``body``, what it holds: ``outline`` and ``recs``, its records as typed rows.

    ``outline`` is a struct of reason (the first failing check of a page, see ``env.page_reason``), meta_is_object, pages
    (advertised count of an object metadata, NULL otherwise or when unreadable) and n_records.
    """
    others = [c for c in pages.columns if c != "body"]
    plain = pages.select(*others, "body", env.head().alias("_head")).select("*", env.plain_records("_head").alias("_plain"))
    listed = plain.select(*others, "body", "_head", env.complete_list("_plain").alias("_list"))
    # The metadata of a usual page is parsed before an empty list.
    v = F.when(F.col("_list").isNotNull(), F.try_parse_json(F.concat("_head", F.lit("]]")))).otherwise(env.parsed("body"))
    parsed = listed.select(*others, "body", "_list", v.alias("_v"))
    v = F.col("_v")
    step = parsed.select(
        *others, env.page_reason(v=v).alias("_reason"), env.metadata(v).alias("_meta"),
        F.coalesce("_list", env.typed_records(v)).alias("recs"),
        F.is_variant_null(F.try_variant_get(v, "$[1]", "variant")).alias("_recs_null"))
    valid = F.col("_reason").isNull()
    meta_obj = valid & F.col("_meta").isNotNull()
    n_records = F.when(valid, F.when(F.col("recs").isNotNull(), F.size("recs")).when(F.col("_recs_null"), F.lit(0)))
    return step.select(*others, F.struct(
        F.col("_reason").alias("reason"), meta_obj.alias("meta_is_object"),
        F.when(meta_obj, env.advertised_pages(env.pages_member(F.col("_meta")))).alias("pages"),
        n_records.alias("n_records")).alias("outline"), "recs")


def page_index(parsed: DataFrame, counts: bool = False) -> DataFrame:
    """One thin row per page of ``parsed_pages`` with its validity facts.

    Columns: fetch_id, request_id, page, fetched_at, valid, reason (first of
    http, no_body, not_json, not_pair), meta_is_object, pages (advertised
    count of an object metadata, NULL otherwise or when unreadable),
    bad_pages, n_records, bad_date, and ``counts`` (RECORD_COUNTS) if asked for.
    """
    valid = F.col("outline.reason").isNull()
    return parsed.select(
        "fetch_id", "request_id", "page", "fetched_at", valid.alias("valid"), "outline.reason", "outline.meta_is_object", "outline.pages",
        (F.col("outline.meta_is_object") & F.col("outline.pages").isNull()).alias("bad_pages"), "outline.n_records",
        (valid & env.has_bad_date(F.col("recs"))).alias("bad_date"),
        *([record_counts(F.when(valid, F.col("recs")), page_place(parsed.columns)).alias("counts")] if counts else []),
    )


def envelope_validate(pages: DataFrame) -> DataFrame:
    """Per saved page: valid flag, reason, advertised page count, record count."""
    return page_index(parsed_pages(spread(pages))).select(
        "fetch_id", "request_id", "page", "valid", "reason", "pages", "n_records"
    )


def page_walk(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Walk every request attempt over its saved pages.

    Returns one row per feed_requests row with the request's own columns and
    ok, pages_read, failed_page, fail_reason and failed_fetch_id, and RECORD_COUNTS over
    the pages read if the index has counts.
    """
    counts = RECORD_COUNTS if "counts" in index.columns else ()
    w = Window.partitionBy("request_id").orderBy("page")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = index.where(F.col("page") >= 1).select(
        "request_id", "page", "fetch_id",
        F.row_number().over(w).alias("rn"),
        F.coalesce(F.col("reason"),
                   F.when(F.col("bad_pages"), F.lit("bad_pages")),
                   F.when(F.col("bad_date"), F.lit("bad_date"))).alias("fail"),
        F.coalesce(F.last("pages", ignorenulls=True).over(upto), F.lit(1)).alias("count"),
        F.coalesce(F.col("n_records") == 0, F.lit(False)).alias("empty"),
        *(F.sum(f"counts.{c}").over(upto).alias(c) for c in counts),
    )
    gap = F.col("page") != F.col("rn")
    ends_ok = F.col("fail").isNull() & (F.col("empty") | (F.col("page") >= F.col("count")))
    event = walked.select(
        "request_id", "rn",
        F.when(gap, F.col("rn")).when(F.col("fail").isNotNull() | ends_ok, F.col("page"))
        .alias("at"),
        F.when(gap, F.lit("missing_page")).otherwise(F.col("fail")).alias("why"),
        F.when(gap, F.lit(None).cast("bigint")).otherwise(F.col("fetch_id")).alias("fid"), *counts,
    )
    first = event.groupBy("request_id").agg(
        F.min_by(F.struct("at", "why", "fid", *counts), F.col("at")).alias("e"),
        F.max("rn").alias("n_present"),
    )
    joined = requests.join(first, "request_id", "left")
    has_event = F.col("e.at").isNotNull()
    next_missing = F.coalesce(F.col("n_present"), F.lit(0)) + 1
    at = F.when(has_event, F.col("e.at")).otherwise(next_missing).cast("int")
    why = F.when(has_event, F.col("e.why")).otherwise(F.lit("missing_page"))
    return joined.select(
        *[F.col(c) for c in requests.columns],
        why.isNull().alias("ok"),
        at.alias("pages_read"),
        F.when(why.isNotNull(), at).alias("failed_page"),
        why.alias("fail_reason"),
        F.when(has_event & why.isNotNull(), F.col("e.fid")).alias("failed_fetch_id"),
        *(F.col(f"e.{c}").alias(c) for c in counts),
    )


# -------------------------------------------------------------- record level

def explode_records(parsed: DataFrame) -> DataFrame:
    """Flatten the records of ``parsed_pages`` into rows; pos is the 0-based place in the page.

    A value that does not fit the landing type stops the job and names its page.
    """
    others = [c for c in parsed.columns if c not in ("outline", "recs")]
    r = F.col("_r")
    return parsed.select(*others, F.posexplode("recs").alias("pos", "_r")).select(
        *others, F.col("pos").cast("int").alias("pos"), r["countryiso3code"].alias("entity_code"), r["date"].alias("date"),
        env.record_value(r, page_place(others)).alias("value"), r["indicator"]["id"].alias("indicator_id"),
        r["unit"].alias("unit"), r["obs_status"].alias("obs_status"), r["decimal"].alias("decimal"))


def envelope_explode(pages: DataFrame) -> DataFrame:
    """Records of every valid page (status 200, two-element array)."""
    parsed = parsed_pages(spread(pages).select("fetch_id", "request_id", "page", "http_status", "body"))
    return explode_records(parsed.where("http_status = 200 AND outline.reason IS NULL").drop("http_status")).select(
        "fetch_id", "request_id", "page", "pos", *RECORD_FIELDS
    )


def complete(value_required: bool = True) -> Column:
    cond = ~env.is_blank(F.col("date")) & ~env.is_blank(F.col("entity_code"))
    if value_required:
        cond = cond & F.col("value").isNotNull()
    return cond


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Keep records with a value, a date and an entity code (zero kept, nothing trimmed)."""
    return records.where(complete())


def normalize(records: DataFrame, fallback_col: str = "request_indicator") -> DataFrame:
    """Map complete records to the landing fields; records without an integer date are removed.

    The year cast is guarded by the integer test, so reordered predicates can
    never raise on a quarter date such as ``2019Q3``.
    """
    good_date = env.is_int_text(F.col("date"))
    return records.where(good_date).select(
        *[c for c in records.columns if c not in RECORD_FIELDS],
        "entity_code",
        F.coalesce(F.nullif(F.col("indicator_id"), F.lit("")), F.col(fallback_col))
        .alias("indicator_code"),
        F.when(good_date, F.col("date")).try_cast("int").alias("year"),
        "value",
        F.nullif(F.col("unit"), F.lit("")).alias("unit"),
        F.nullif(F.col("obs_status"), F.lit("")).alias("obs_status"),
        F.col("decimal").alias("decimal_places"),
    )


def normalize_records(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Complete records mapped to the seven landing fields, keyed by (fetch_id, pos)."""
    kept = drop_incomplete(envelope_explode(pages))
    fallback = requests.select("request_id", F.col("indicator_code").alias("request_indicator"))
    return normalize(kept.join(fallback, "request_id", "left")).select(
        "fetch_id", "pos", "entity_code", "indicator_code", "year", "value", "unit",
        "obs_status", "decimal_places",
    )


def applied(walk: DataFrame) -> DataFrame:
    """(run_id, indicator_code) -> applied: every requested entity list succeeded in some attempt."""
    lists = walk.groupBy("run_id", "indicator_code", "entity_codes").agg(F.bool_or("ok").alias("ok"))
    return lists.groupBy("run_id", "indicator_code").agg(F.bool_and("ok").alias("applied"))


def read_by(walk: DataFrame, records: DataFrame) -> DataFrame:
    """``records`` of the pages that successful attempts read, with their run and requested indicator."""
    ok = walk.where("ok").select("request_id", "run_id", F.col("indicator_code").alias("request_indicator"), "pages_read")
    return records.join(ok, "request_id").where("page BETWEEN 1 AND pages_read").drop("pages_read")


class FeedPlan:
    """The feed tables and the frames derived from them, built once per job.

    ``walk`` holds one row per request attempt; ``records`` the normalised
    records of successful attempts with their arrival order and request
    indicator; ``applied`` whether each (run, requested indicator) landed.
    ``pages`` must hold each saved page once.
    """

    def __init__(self, runs: DataFrame, requests: DataFrame, pages: DataFrame):
        self.runs = runs
        self.requests = requests
        self._saved = pages
        self.pages = spread(pages)
        self._walks: dict[bool, DataFrame] = {}
        self._parsed: DataFrame | None = None

    def of_run(self, run_id: int) -> FeedPlan:
        """The plan of one run; other runs' pages are left out before their bodies are parsed."""
        requests = self.requests.where(F.col("run_id") == F.lit(run_id))
        # A request has an id of 8 bytes and pages of many kilobytes, so the ids go to the pages, never the other way.
        pages = self._saved.join(F.broadcast(requests.select("request_id")), "request_id", "left_semi")
        return FeedPlan(self.runs, requests, pages.select(*self._saved.columns))

    def parsed(self) -> DataFrame:
        """The parsed pages, stored: typed records take a fraction of the JSON text and of the time to parse it."""
        if self._parsed is None:
            tables = JobTables(self.requests.sparkSession, "parsed_pages")
            self._parsed = tables.write_long(parsed_pages(self.pages).select("fetch_id", "request_id", "page", "fetched_at", "outline", "recs"), "pages")
        return self._parsed

    def stored_walk(self, counts: bool = False) -> DataFrame:
        """Per-attempt walk outcome, computed once and stored, with RECORD_COUNTS if asked for.

        Every consumer (records, applied flags, reports) reads the walk; one
        row per request is small, so it is written once as a Parquet table in
        the shared job folder instead of being recomputed by each branch of a
        plan.  Read back from files, it carries its real size, so joins
        against it are broadcast only when it is actually small.  Jobs that
        need the records too call ``parsed`` before, so that pages are parsed once.
        """
        if counts not in self._walks:
            tables = JobTables(self.requests.sparkSession, "page_walk")
            parsed = parsed_pages(self.pages) if self._parsed is None else self._parsed
            self._walks[counts] = tables.write_long(page_walk(self.requests, page_index(parsed, counts)), "walk")
        return self._walks[counts]

    @property
    def walk(self) -> DataFrame:
        return self._walks.get(True) or self.stored_walk()

    def records(self, keep_null_values: bool = False) -> DataFrame:
        """Normalised records of successful attempts.

        Records are flattened from the parsed pages first and only the compact typed rows are joined to the
        successful attempts, so raw JSON bodies never cross the network even when the attempt table is too
        large to broadcast.
        """
        flat = explode_records(self.parsed().select("fetch_id", "request_id", "page", "recs"))
        return normalize(read_by(self.walk, flat.where(complete(value_required=not keep_null_values))))

    def applied(self) -> DataFrame:
        return applied(self.walk)

    def batches(self, keep_null_values: bool = False) -> DataFrame:
        """Records of applied (run, requested indicator) pairs: what each run lands."""
        records = self.records(keep_null_values)
        landing = self.applied().where("applied").select("run_id", F.col("indicator_code").alias("request_indicator"))
        return records.join(landing, ["run_id", "request_indicator"], "left_semi")


def feed_records(plan: FeedPlan) -> DataFrame:
    """Normalised records of every successful attempt, in arrival order columns."""
    return plan.records().select(
        "run_id", "request_id", "page", "pos", "entity_code", "indicator_code", "year",
        "value", "unit", "obs_status", "decimal_places",
    )


def run_summary(walk: DataFrame) -> DataFrame:
    """Rows processed per run and requested indicator, 0 when the indicator failed; ``walk`` must have counts."""
    counts = walk.where("ok").groupBy("run_id", "indicator_code").agg(F.sum("n_kept").alias("_n"))
    rows = F.when(F.col("applied"), F.coalesce("_n", F.lit(0))).otherwise(0)
    return applied(walk).join(counts, ["run_id", "indicator_code"], "left").select(
        "run_id", "indicator_code", "applied", rows.cast("bigint").alias("rows_processed"))


def quarantine_bad_pages(plan: FeedPlan) -> DataFrame:
    """Every failed attempt with the page, saved fetch and reason that failed it."""
    return plan.walk.where(~F.col("ok")).select(
        "request_id", "run_id", "indicator_code", "failed_page",
        F.col("failed_fetch_id").alias("fetch_id"), F.col("fail_reason").alias("reason"),
    )


def failed_requests(plan: FeedPlan) -> DataFrame:
    """Request groups of a run with no successful attempt."""
    groups = plan.walk.groupBy("run_id", "indicator_code", "entity_codes").agg(
        F.bool_or("ok").alias("_ok"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return groups.where(~F.col("_ok")).drop("_ok")


def retry_recovery(plan: FeedPlan) -> DataFrame:
    """Request groups whose first attempt failed but a later attempt succeeded."""
    groups = plan.walk.groupBy("run_id", "indicator_code", "entity_codes").agg(
        F.min_by(F.struct("ok", "requested_at"), F.col("attempt")).alias("first"),
        F.min_by(F.struct("attempt", "requested_at"),
                 F.when(F.col("ok"), F.col("attempt"))).alias("success"),
        F.count_if("ok").alias("_n_ok"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
    )
    recovered = groups.where(~F.col("first.ok") & (F.col("_n_ok") > 0))
    return recovered.select(
        "run_id", "indicator_code", "entity_codes", "attempts",
        F.col("success.attempt").alias("recovered_attempt"),
        (F.col("success.requested_at") - F.col("first.requested_at")).alias("delay"),
    )


def dropped_records_summary(walk: DataFrame) -> DataFrame:
    """Per run and requested indicator: records read, why some were dropped, and kept; ``walk`` must have counts."""
    totals = walk.where("ok").groupBy("run_id", "indicator_code").agg(*(F.sum(c).alias(c) for c in RECORD_COUNTS))
    return totals.where("records_read > 0").withColumnRenamed("records_read", "n_records")


def late_fetches(runs: DataFrame, requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Saved pages fetched after the next run had started."""
    w = Window.orderBy("run_id")
    # feed_runs holds one row per refresh run: a fixed, small list.
    nxt = runs.select(
        "run_id",
        F.lead("run_id").over(w).alias("next_run_id"),
        F.lead("started_at").over(w).alias("next_run_started_at"),
    )
    fetched = pages.select("fetch_id", "request_id", "fetched_at").distinct()
    joined = fetched.join(requests.select("request_id", "run_id"), "request_id").join(nxt, "run_id")
    return joined.where(F.col("fetched_at") > F.col("next_run_started_at")).select(
        "fetch_id", "run_id", "fetched_at", "next_run_id", "next_run_started_at"
    )


def tracked_entity_codes(entities: DataFrame) -> DataFrame:
    """Distinct entity codes with any row flagged focus or benchmark."""
    flagged = F.coalesce(F.col("is_focus"), F.lit(False)) | F.coalesce(F.col("is_benchmark"), F.lit(False))
    return entities.where(flagged).select("entity_code").distinct()


def scope_filter(records: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Records of tracked entities and listed indicators; semi joins add no rows."""
    return records.join(tracked_entity_codes(entities), "entity_code", "left_semi").join(
        indicators.select("indicator_code"), "indicator_code", "left_semi"
    ).select(*records.columns)


def request_scope(entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Tracked entities x listed indicators: the pairs a full refresh requests.

    The result is by definition a product.  Its indicator side is the
    hand-kept indicator list; the planner chooses how to join from its size.
    """
    codes = indicators.select("indicator_code").distinct()
    return tracked_entity_codes(entities).crossJoin(codes)


def scope_not_delivered(plan: FeedPlan, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Requested-scope pairs no successful attempt ever delivered a value for."""
    scope = request_scope(entities, indicators)
    delivered = plan.records().select("entity_code", "indicator_code").distinct()
    requested = plan.requests.select(
        "indicator_code", F.explode("entity_codes").alias("entity_code")
    ).distinct().withColumn("requested", F.lit(True))
    return scope.join(delivered, ["entity_code", "indicator_code"], "left_anti").join(
        requested, ["entity_code", "indicator_code"], "left"
    ).select("entity_code", "indicator_code",
             F.coalesce(F.col("requested"), F.lit(False)).alias("requested"))


def batch_duplicate_keys(plan: FeedPlan) -> DataFrame:
    """Keys arriving more than once in one run's batch, and the value the upsert keeps."""
    batch = plan.batches()
    return batch.groupBy("run_id", *schemas.KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        (F.count_distinct("value")
         + F.when(F.count_if(F.col("value").isNull()) > 0, 1).otherwise(0)).cast("bigint")
        .alias("n_values"),
        F.max_by("value", F.struct("request_id", "page", "pos")).alias("kept_value"),
    ).where(F.col("n") > 1)
