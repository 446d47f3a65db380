"""How stored values changed from run to run.

Each run's last record of a key is compared with the key's state before that run:
the previous run that landed it, or else the stored row.  A key has at most one
state per run, which bounds the windows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions.cohorts import BENCHMARK, FOCUS
from panelkit.operators.upsert import last_rows

KEY = schemas.KEY
GAP_TYPE = "decimal(38,21)"
STORED = -1  # stands for the rows stored before all runs


def value_states(landing: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """``KEY, run_id, value, since``: each key's stored value (``run_id`` NULL) and what every run made of it."""
    starts = runs.select("run_id", F.col("started_at").alias("since"))
    landed = batches.join(starts, "run_id").select(*KEY, "run_id", "value", "since", "request_id", "page", "pos")
    stored = landing.select(*KEY, "value", F.col("loaded_at").alias("since"))
    states = last_rows(landed.unionByName(stored, allowMissingColumns=True), [*KEY, "run_id"], ["request_id", "page", "pos"])
    return states.select(*KEY, "run_id", "value", "since")


def observation_history(states: DataFrame) -> DataFrame:
    """Every value a key has had, numbered, with the time from which and until which it was current.

    Landing an equal value starts no version; NULL and a number are different.
    """
    by_run = Window.partitionBy(*KEY).orderBy(F.col("run_id").asc_nulls_first())
    changed = states.select(
        "*", F.row_number().over(by_run).alias("_nth"), F.lag("value").over(by_run).alias("_before"),
    ).where((F.col("_nth") == 1) | ~F.col("value").eqNullSafe(F.col("_before")))
    return changed.select(
        *KEY, F.row_number().over(by_run).alias("version"), "value", F.col("since").alias("valid_from"),
        F.lead("since").over(by_run).alias("valid_to"),
    )


def indicator_revision_rate(states: DataFrame) -> DataFrame:
    """Per run and landed indicator, the share of the values stored just before the run that it changed.

    A run has a row for an indicator if it landed records of it and some value was stored.
    """
    by_run = Window.partitionBy(*KEY).orderBy(F.col("run_id").asc_nulls_first())
    steps = states.select("indicator_code", "run_id", "value", F.lag("value").over(by_run).alias("before"))
    has, had = F.col("value").isNotNull(), F.col("before").isNotNull()
    per_run = steps.groupBy("indicator_code", "run_id").agg(
        (F.count_if(has) - F.count_if(had)).alias("_gained"),
        F.count_if(has & had & (F.col("value") != F.col("before"))).alias("n_revised"),
    )
    # One row per indicator and run from here on.
    earlier = (Window.partitionBy("indicator_code").orderBy(F.col("run_id").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    counted = per_run.withColumn("n_stored", F.sum("_gained").over(earlier))
    return counted.where("run_id IS NOT NULL AND n_stored > 0").select(
        "run_id", "indicator_code", "n_stored", "n_revised", (F.col("n_revised") / F.col("n_stored")).alias("revision_rate"))


def complete_runs(runs: DataFrame, applied: DataFrame) -> DataFrame:
    """``run_id, complete_run``: the first run, from ``run_id`` on, that finished and applied every indicator.

    What an incomplete run landed shows in the marts from that run on.  Runs without a later complete one have no row.
    """
    failed = applied.where("NOT applied").select("run_id").distinct().withColumn("_failed", F.lit(True))
    judged = runs.join(failed, "run_id", "left")
    complete = F.when(F.col("finished_at").isNotNull() & F.col("_failed").isNull(), F.col("run_id"))
    # One row per run: the only window here without a partition.
    onwards = Window.orderBy("run_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return judged.select("run_id", F.min(complete).over(onwards).alias("complete_run")).where("complete_run IS NOT NULL")


def gap_moves(states: DataFrame, complete: DataFrame, dim_entities: DataFrame, dim_indicators: DataFrame) -> DataFrame:
    """Split each move of a cohort gap between two complete runs into revised and newly reported values.

    ``revision_effect`` is what the gap would have moved by if only the values known before had changed, and
    ``entry_effect`` is the rest; both are NULL where there was no gap before.  A row needs a gap after the run and a new
    or changed value in a cohort.  Only changes are joined and summed: running totals over the runs give the averages,
    so the table is not built once per run.
    """
    landed = states.join(complete, "run_id").select(*KEY, "run_id", "complete_run", "value")
    stored = states.where("run_id IS NULL").select(
        *KEY, F.lit(STORED).cast("bigint").alias("run_id"), F.lit(STORED).cast("bigint").alias("complete_run"), "value")
    after = stored.unionByName(landed).groupBy(*KEY, "complete_run").agg(F.max_by("value", "run_id").alias("after"))
    by_run = Window.partitionBy(*KEY).orderBy("complete_run")
    changes = after.withColumn("before", F.lag("after").over(by_run)).where("NOT after <=> before")
    cohorts = dim_entities.select("entity_code", "entity_group").where(F.col("entity_group").isin(FOCUS, BENCHMARK))
    rows = changes.join(cohorts, "entity_code").join(dim_indicators.select("indicator_code"), "indicator_code")

    has, had = F.col("after").isNotNull(), F.col("before").isNotNull()
    change = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
    count = F.when(has, 1).otherwise(0) - F.when(had, 1).otherwise(0)
    sums = [F.count_if(has).alias("n_moved")]
    for group in (FOCUS, BENCHMARK):
        inside = F.col("entity_group") == group
        for kind, which in (("revised", had), ("entered", ~had)):
            sums += [F.coalesce(F.sum(F.when(inside & which, change)), F.lit(0)).cast("decimal(38,18)").alias(f"{group}_{kind}"),
                     F.coalesce(F.sum(F.when(inside & which, count)), F.lit(0)).alias(f"{group}_n_{kind}")]
    moved = rows.groupBy("indicator_code", "year", "complete_run").agg(*sums)

    # One row per indicator, year and complete run from here on.
    earlier = Window.partitionBy("indicator_code", "year").orderBy("complete_run").rowsBetween(Window.unboundedPreceding, -1)

    def average(group: str, *kinds: str):
        """The cohort's average before the run, moved by what the run did of ``kinds``."""
        def total(name):
            past = F.sum(F.col(f"{group}_{name}revised") + F.col(f"{group}_{name}entered")).over(earlier)
            return sum((F.col(f"{group}_{name}{kind}") for kind in kinds), F.coalesce(past, F.lit(0)))
        return total("").cast("decimal(38,18)") / F.nullif(total("n_"), F.lit(0)).cast("decimal(18,0)")

    gap = lambda *kinds: (average(BENCHMARK, *kinds) - average(FOCUS, *kinds)).cast(GAP_TYPE)
    gaps = moved.select("complete_run", "indicator_code", "year", "n_moved", gap().alias("gap_before"),
                        gap("revised").alias("_revised"), gap("revised", "entered").alias("gap_after"))
    effect = lambda a, b: F.when(F.col("gap_before").isNotNull(), F.col(a) - F.col(b)).cast(GAP_TYPE)
    return gaps.where((F.col("complete_run") != STORED) & (F.col("n_moved") > 0) & F.col("gap_after").isNotNull()).select(
        F.col("complete_run").alias("run_id"), "indicator_code", "year", "gap_before", "gap_after",
        effect("_revised", "gap_before").alias("revision_effect"), effect("gap_after", "_revised").alias("entry_effect"))
