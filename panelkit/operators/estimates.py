"""Estimates for values that are not published yet, by the forecast that did best on each indicator's past.

Some indicators move steadily, some wander and some return to a mean, so no single forecast suits all.  Every
series is forecast in several simple ways, for its unpublished year and for its own last few values from what came before
them.  Each indicator then uses the way with the smallest mean error on those known values.  What others have already published
for the newest year counts most, since a turn in that year tends to be common to all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import schemas

SERIES = schemas.SERIES
# How much less each year counts than the next one, in means and trends.
DECAYS = (0.3, 0.6, 0.8, 0.95)
# Known values per series that the forecasts are tried on.
TRIALS = 4
# How much less a trial counts for each year before the indicator's newest one.
TRIAL_DECAY = 0.1


def origins(staged: DataFrame, newest: DataFrame) -> DataFrame:
    """One row per series and forecast: ``known`` points, the ``target`` year and its ``actual`` value.

    Trial 0 is the indicator's newest year, for series that have no value in it yet.  A series has one point per year.
    """
    point = F.struct("year", F.col("value").cast("double").alias("v"), "value")
    series = staged.groupBy(*SERIES).agg(F.sort_array(F.collect_list(point)).alias("points")).join(newest, "indicator_code")
    tried = series.select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(TRIALS), F.greatest(F.size("points") - 2, F.lit(0))))).alias("trial"))
    held = F.when(F.col("trial") > 0, F.get("points", F.size("points") - F.col("trial")))
    rows = tried.select(*SERIES, "trial", F.slice("points", 1, F.size("points") - F.col("trial")).alias("known"),
                        F.coalesce(held["year"], "indicator_latest_year").alias("target"), held["v"].alias("actual"), "indicator_latest_year")
    return rows.withColumn("last", F.element_at("known", -1)).where("target > last.year")


def forecasts(rows: DataFrame) -> DataFrame:
    """Adds ``ways``, an array with one forecast per way; the first is the last known value."""
    keys = [*SERIES, "trial", "target", "actual", "last", "indicator_latest_year"]
    points = rows.select(*keys, F.explode("known").alias("p"))
    age = F.col("last.year").cast("double") - F.col("p.year")
    sums = []
    for i, decay in enumerate(DECAYS):
        weight = F.pow(F.lit(decay), age)
        for name, term in (("w", F.lit(1.0)), ("x", -age), ("xx", age * age), ("v", F.col("p.v")), ("xv", -age * F.col("p.v"))):
            sums.append(F.sum(weight * term).alias(f"{name}{i}"))
    summed, last = points.groupBy(*keys).agg(*sums), F.col("last.v")
    ahead = F.col("target").cast("double") - F.col("last.year")
    ways: list[Column] = [last]
    for i in range(len(DECAYS)):
        w, x, xx, v, xv = (F.col(f"{name}{i}") for name in ("w", "x", "xx", "v", "xv"))
        spread = w * xx - x * x
        slope = F.when(spread > 0, (w * xv - x * v) / spread).otherwise(0.0)
        ways += [v / w, (v - slope * x) / w + slope * ahead, last + slope * ahead]
    finite = lambda way: F.when(F.abs(way) < F.lit(float("inf")), way).otherwise(last)
    return summed.select(*keys, F.array(*map(finite, ways)).alias("ways"))


def best_ways(tried: DataFrame) -> DataFrame:
    """``indicator_code, way``: position of the forecast with the smallest mean error over an indicator's trials."""
    n = 1 + 3 * len(DECAYS)
    counts = F.pow(F.lit(TRIAL_DECAY), F.col("indicator_latest_year").cast("double") - F.col("target"))
    # All ways have the same trials, so sums order them as means do.
    errors = tried.where("trial > 0").groupBy("indicator_code").agg(
        *(F.sum(counts * F.abs(F.get("ways", F.lit(i)) - F.col("actual"))).alias(f"e{i}") for i in range(n)))
    errors = errors.select("indicator_code", F.array(*(f"e{i}" for i in range(n))).alias("errors"))
    return errors.select("indicator_code", F.array_position("errors", F.array_min("errors")).cast("int").alias("way"))


def unpublished_values(tried: DataFrame, best: DataFrame) -> DataFrame:
    """The estimate for each series without a value in its indicator's newest year.

    Indicators whose series are all too short for a trial keep the last known value.
    """
    rows = tried.where("trial = 0").join(best, "indicator_code", "left")
    return rows.select(*SERIES, F.col("target").alias("year"), F.element_at("ways", F.coalesce("way", F.lit(1))).alias("estimate"),
                       F.col("last.year").alias("last_year"), F.col("last.value").alias("last_value"))
