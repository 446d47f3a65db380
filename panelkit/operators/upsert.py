"""Last-writer-wins merge of feed records into the landing table.

The landing table keeps one row per (entity, indicator, year).  A run's batch
overwrites every payload column of the keys it carries (NULLs included) and
restamps ``loaded_at`` with the run's start; other keys keep their row and
nothing is ever deleted.

Every record carries an arrival stamp ``(run_id, request_id, page, pos)``.
Because each run overwrites whole rows, applying runs one after another in
run order is the same as keeping, for each key, the record with the largest
stamp, and a stored row loses to any record.  The merge therefore keeps the last
row of each key among ``stored rows UNION batch records`` (``last_rows``):

* one shuffle and one sort, after it;
* order-independent, so late pages, replays and restarts converge to the
  same table (exact repeated records are harmless);
* a key's window holds at most its records, and no loop over runs is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import schemas

KEY = schemas.KEY
PAYLOAD = schemas.PAYLOAD
STAMP_FIELDS = schemas.STAMP.fieldNames()


def last_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each value of ``keys``, which include KEY, that is last by ``order`` (NULLs come first).

    Rows are dealt out by KEY, so that later steps on it need no shuffle.  Most are told apart by a hash of the keys,
    which sorts much faster than codes that share their first letters.
    """
    last = Window.partitionBy("_hash", *keys).orderBy(*(F.desc(c) for c in order))
    dealt = rows.repartition(*KEY).withColumn("_hash", F.xxhash64(*keys))
    return dealt.withColumn("_nth", F.row_number().over(last)).where("_nth = 1").drop("_hash", "_nth")


def stamped_batch(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Records with their arrival stamp and the run's start as ``loaded_at``, in the form of stored rows."""
    starts = runs.select("run_id", F.col("started_at").alias("loaded_at"))
    return records.join(starts, "run_id").select(*KEY, *PAYLOAD, "loaded_at", *STAMP_FIELDS)


def stamped_landing(landing: DataFrame) -> DataFrame:
    """Stored rows with the stamp they have, if any; a row without one is replaced by any record of any run."""
    stamp = [(F.col(f.name) if "run_id" in landing.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.STAMP.fields]
    return landing.select(*KEY, *PAYLOAD, "loaded_at", *stamp)


def upsert(landing: DataFrame, records: DataFrame, runs: DataFrame) -> DataFrame:
    """The landing table, with stamps, after merging ``records`` (with run_id and arrival columns).

    The row with the largest stamp stays per key.  Stored rows keep their stamps, so records may come in any order.
    """
    return last_rows(stamped_landing(landing).unionByName(stamped_batch(records, runs)), KEY, STAMP_FIELDS)


def value_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose stored value the replayed feed changed (NULL vs number counts)."""
    old = before.select(*KEY, F.col("value").alias("old_value"))
    # Rows without a run are the stored ones.
    new = after.where("run_id IS NOT NULL").select(*KEY, F.col("value").alias("new_value"), F.col("run_id").alias("revised_by_run"))
    return old.join(new, KEY).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    ).select(*KEY, "old_value", "new_value", "revised_by_run")


def withdrawn_values(landing: DataFrame, records_with_nulls: DataFrame) -> DataFrame:
    """Stored values whose latest source record (over all runs) is null."""
    last = last_rows(records_with_nulls.select(*STAMP_FIELDS, *KEY, "value"), KEY, STAMP_FIELDS)
    withdrawn = last.where(F.col("value").isNull()).select(*KEY, F.col("run_id").alias("withdrawn_in_run"))
    stored = landing.where(F.col("value").isNotNull()).select(
        *KEY, F.col("value").alias("stored_value")
    )
    return stored.join(withdrawn, KEY).select(*KEY, "stored_value", "withdrawn_in_run")


def upsert_changes(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """Per run and requested indicator: keys inserted, updated, or only restamped.

    A key's last record of each run and indicator is compared with the key's state just before that run: the last
    record of an earlier run or else the stored row.  Stored rows pass as a run before all others, so the whole
    history of a key lies together after one shuffle.
    """
    arrival = ["request_id", "page", "pos"]
    rows = batches.select(*KEY, "run_id", "request_indicator", *arrival, *PAYLOAD).unionByName(
        landing.select(*KEY, *PAYLOAD), allowMissingColumns=True)
    rows = last_rows(rows, [*KEY, "run_id", "request_indicator"], arrival).withColumn("_hash", F.xxhash64(*KEY))
    history = Window.partitionBy("_hash", *KEY).orderBy("run_id", *arrival)
    # Only the last record of a run is a state that later runs find.
    left = F.when(~F.lead("run_id").over(history).eqNullSafe(F.col("run_id")), F.struct(*PAYLOAD))
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    cmp = rows.withColumn("_left", left).withColumn("_before", F.last("_left", ignorenulls=True).over(earlier)).where("run_id IS NOT NULL")
    same = F.lit(True)
    for c in PAYLOAD:
        same = same & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    kind = (F.when(F.col("_before").isNull(), F.lit("inserted"))
            .when(~same, F.lit("updated")).otherwise(F.lit("restamped")))
    return cmp.select("run_id", F.col("request_indicator").alias("indicator_code"),
                      kind.alias("_kind")).groupBy("run_id", "indicator_code").agg(
        F.count_if(F.col("_kind") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("_kind") == "updated").cast("bigint").alias("updated"),
        F.count_if(F.col("_kind") == "restamped").cast("bigint").alias("restamped"),
    )
