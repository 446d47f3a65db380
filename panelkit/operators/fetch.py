"""Fetching planned requests from a paged service whose answers are held in a table.

Which pages a request asks for depends on the answers before: the next page follows while the advertised
count, which every answer may revise, lies beyond the current page.  The walk is a window over one
request's pages, on rows without bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.feed import page_index, parsed_pages, tracked_entity_codes
from panelkit.session import JobTables

MAX_ENTITIES = 50


def planned_requests(entities: DataFrame, indicators: DataFrame, earlier: DataFrame, max_entities: int = MAX_ENTITIES) -> DataFrame:
    """``request_id, indicator_code, entity_codes``: as few requests as ask for every tracked entity and listed indicator once.

    All indicators ask for the same lists of up to ``max_entities`` entities.  Ids follow the largest of ``earlier`` requests.
    """
    tables = JobTables(entities.sparkSession, "request_plan")
    # Stored ids stay as they are; they count up within each partition, with gaps between partitions.
    codes = tables.write(tracked_entity_codes(entities).where("entity_code IS NOT NULL").select(
        "entity_code", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id")), "codes")
    parts = codes.groupBy("part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("id") - F.col("first") + F.col("start")
    lists = codes.join(starts, "part").groupBy(F.floor(place / max_entities).alias("list")).agg(F.collect_list("entity_code").alias("entity_codes"))
    # The hand-kept indicator list is short.
    listed = indicators.where("indicator_code IS NOT NULL").select("indicator_code").distinct()
    numbered = listed.select("indicator_code", F.row_number().over(Window.orderBy("indicator_code")).alias("nth"), F.count(F.lit(1)).over(Window.partitionBy()).alias("of"))
    last = earlier.agg(F.coalesce(F.max("request_id"), F.lit(0)).alias("last"))
    return numbered.crossJoin(lists).crossJoin(last).select(
        (F.col("last") + F.col("list") * F.col("of") + F.col("nth")).cast("long").alias("request_id"), "indicator_code", "entity_codes")


def fetched_pages(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``request_id, indicator_code, page, http_status, body`` of every answer that the requests receive.

    ``answers`` is keyed by ``entity_key`` (the entity codes joined by ';'), ``indicator_code`` and ``page``.
    A request ends with the first failed, unreadable or empty answer, which is returned too, or where an
    answer is missing.  A request without entities asks for nothing.
    """
    keyed = requests.where(F.size("entity_codes") > 0).select(
        "request_id", "indicator_code", F.array_join("entity_codes", ";").alias("entity_key"))
    offered = answers.where("page >= 1").join(keyed, ["entity_key", "indicator_code"]).select(
        "request_id", "indicator_code", "page", "http_status", "body")
    index = page_index(parsed_pages(offered.withColumns({"fetch_id": F.lit(None).cast("bigint"),
                                                         "fetched_at": F.lit(None).cast("timestamp")})))
    by_page = Window.partitionBy("request_id").orderBy("page")
    so_far = by_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    count = F.coalesce(F.last("pages", ignorenulls=True).over(so_far), F.lit(1))
    readable = F.col("reason").isNull() & ~F.col("bad_pages") & F.coalesce(F.col("n_records") > 0, F.lit(True))
    walked = index.select("request_id", "page", F.row_number().over(by_page).alias("nth"),
                          (readable & (F.col("page") < count)).alias("more"))
    asked = walked.withColumn("reached", F.coalesce(F.min("more").over(before), F.lit(True)))
    asked = asked.where("reached AND nth = page").select("request_id", "page")
    return offered.join(asked, ["request_id", "page"], "left_semi")
