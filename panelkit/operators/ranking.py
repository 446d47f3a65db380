"""Exact ranks and positions inside very large groups, without one task per group.

A window ``partitionBy(group).orderBy(v)`` sorts each whole group in a single
task; a cohort of millions of entities, or a key holding a third of the data,
would then become one straggler.  Instead the rows are first counted per
``(group, v)``, with map-side partial sums, so a value that most rows share is
one row from then on.  The distinct values are range-partitioned, each task
adds up the counts of its slice, and a small table of per-slice sums turns
local positions into global ones.

The sliced values are checkpointed (to the cluster's checkpoint folder) before
the two branches read them: range bounds come from sampling, so recomputing
the exchange per branch could number the slices differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import ensure_checkpoint_dir


def value_positions(df: DataFrame, group_cols: list[str], value: str,
                    num_partitions: int | None = None) -> DataFrame:
    """One row per group and distinct value, with its place in the group's ascending order.

    Adds ``_n`` (rows with the value), ``_before`` (rows with a smaller one) and
    ``_total`` (rows in the group).  NULLs come first.
    """
    counted = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
    sort_cols = [*group_cols, value]
    if num_partitions is None:
        spread = counted.repartitionByRange(*sort_cols)
    else:
        spread = counted.repartitionByRange(num_partitions, *sort_cols)
    ensure_checkpoint_dir(df.sparkSession)
    sliced = spread.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    smaller = (Window.partitionBy("_slice", *group_cols).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = sliced.withColumn("_local", F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
    # One row per (slice, group): bounded by slices + groups, tiny next to the data.
    sums = sliced.groupBy("_slice", *group_cols).agg(F.sum("_n").alias("_sum"))
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_slice", *group_cols,
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
                          F.sum("_sum").over(group).alias("_total"))
    return placed.join(offsets, ["_slice", *group_cols]).select(
        *group_cols, value, "_n", (F.col("_offset") + F.col("_local")).alias("_before"), "_total")
