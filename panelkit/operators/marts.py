"""Dimensions, the fact table and the cohort marts.

Plan notes
----------
* The fact joins observations to both dimensions with inner equi-joins and
  lets the planner pick the strategy: the indicator list is tiny and is
  broadcast automatically from its measured size; the entity list grows with
  the panel, so it is broadcast only while it stays under the threshold and
  otherwise shuffled (with adaptive skew-join splitting for hot entities).
* Cohort averages are one conditional aggregate over (indicator, year) with
  map-side partial aggregation, so a hot indicator never lands in one task
  unreduced.  The result is small (indicators x years) and joins back to the
  fact without shuffling the fact on that coarse key.
* Series windows partition by (entity, indicator): each series holds at most
  one row per year and metadata copy, so window groups stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.clock import DEFAULT_AS_OF, age_since
from panelkit.functions.cohorts import BENCHMARK, FOCUS
from panelkit.operators.staging import classify_entities, stage_indicators

FACT_COLUMNS = [
    "entity_code", "entity_name", "entity_group", "indicator_code", "indicator_name",
    "category", "year", "value", "unit", "loaded_at",
]

GAP_COLUMNS = [
    "indicator_code", "year", "focus_avg_value", "focus_entity_count",
    "benchmark_avg_value", "benchmark_entity_count", "gap_benchmark_minus_focus",
]


def dim_entities(entities: DataFrame) -> DataFrame:
    """Entity dimension: seven columns with the cohort third."""
    return classify_entities(entities).select(
        "entity_code", "entity_name", "entity_group", "is_focus", "is_benchmark",
        "region", "capital",
    )


def dim_entities_from_staged(staged_entities: DataFrame) -> DataFrame:
    """Entity dimension from the already classified entity list."""
    return staged_entities.select(
        "entity_code", "entity_name", "entity_group", "is_focus", "is_benchmark",
        "region", "capital",
    )


def dim_indicators(indicators: DataFrame) -> DataFrame:
    """Indicator dimension: the staged indicator list's five columns."""
    return stage_indicators(indicators)


def fact_observations(staged: DataFrame, dim_ent: DataFrame, dim_ind: DataFrame) -> DataFrame:
    """Staged observations with entity and indicator attributes.

    Inner joins drop unknown codes; a code listed twice in a dimension yields
    two fact rows.  The unit comes from the indicator dimension.
    """
    obs = staged.select("entity_code", "indicator_code", "year", "value", "loaded_at")
    ent = dim_ent.select("entity_code", "entity_name", "entity_group")
    ind = dim_ind.select("indicator_code", "indicator_name", "category", "unit")
    return obs.join(ent, "entity_code", "inner").join(ind, "indicator_code", "inner").select(
        *FACT_COLUMNS
    )


def cohort_average(fact: DataFrame, group: str, prefix: str) -> DataFrame:
    """Unweighted average and row count of one cohort per indicator and year."""
    return (
        fact.where(F.col("entity_group") == group)
        .groupBy("indicator_code", "year")
        .agg(
            F.avg("value").alias(f"{prefix}_avg_value"),
            F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_entity_count"),
        )
    )


def cohort_gap(fact: DataFrame) -> DataFrame:
    """Focus and Benchmark averages per indicator and year, gap = benchmark - focus.

    Written as one pass instead of a full outer join of two aggregates: rows of
    either cohort are grouped once, and a cohort absent from a group gets a
    NULL average and a NULL (not zero) count.  Years with only Other rows have
    no row.  The sign of the gap never depends on polarity.
    """
    in_focus = F.col("entity_group") == FOCUS
    in_bench = F.col("entity_group") == BENCHMARK
    grouped = (
        fact.where(F.col("entity_group").isin(FOCUS, BENCHMARK))
        .groupBy("indicator_code", "year")
        .agg(
            F.avg(F.when(in_focus, F.col("value"))).alias("focus_avg_value"),
            F.count_if(in_focus).alias("n_focus"),
            F.avg(F.when(in_bench, F.col("value"))).alias("benchmark_avg_value"),
            F.count_if(in_bench).alias("n_bench"),
        )
    )
    return grouped.select(
        "indicator_code", "year", "focus_avg_value",
        F.nullif(F.col("n_focus"), F.lit(0)).cast("bigint").alias("focus_entity_count"),
        "benchmark_avg_value",
        F.nullif(F.col("n_bench"), F.lit(0)).cast("bigint").alias("benchmark_entity_count"),
        (F.col("benchmark_avg_value") - F.col("focus_avg_value")).alias("gap_benchmark_minus_focus"),
    )


def cohort_gap_by_region(staged: DataFrame, dim_ent: DataFrame, dim_ind: DataFrame) -> DataFrame:
    """The cohort comparison within each entity region, per indicator and year.

    Same rules as ``cohort_gap`` (one pass, NULL rather than zero counts,
    gap = benchmark - focus) with the entity's region as an extra key; a
    NULL region is its own group.  Fact rows are joined with the region of
    their entity-list row, so a code listed twice counts once per listing.
    """
    obs = staged.select("entity_code", "indicator_code", "year", "value")
    ent = dim_ent.select("entity_code", "entity_group", "region")
    ind = dim_ind.select("indicator_code")
    rows = obs.join(ent, "entity_code").join(ind, "indicator_code")
    in_focus = F.col("entity_group") == FOCUS
    in_bench = F.col("entity_group") == BENCHMARK
    grouped = (
        rows.where(F.col("entity_group").isin(FOCUS, BENCHMARK))
        .groupBy("indicator_code", "year", "region")
        .agg(
            F.avg(F.when(in_focus, F.col("value"))).alias("focus_avg_value"),
            F.count_if(in_focus).alias("n_focus"),
            F.avg(F.when(in_bench, F.col("value"))).alias("benchmark_avg_value"),
            F.count_if(in_bench).alias("n_bench"),
        )
    )
    return grouped.select(
        "indicator_code", "year", "region", "focus_avg_value",
        F.nullif(F.col("n_focus"), F.lit(0)).cast("bigint").alias("focus_entity_count"),
        "benchmark_avg_value",
        F.nullif(F.col("n_bench"), F.lit(0)).cast("bigint").alias("benchmark_entity_count"),
        (F.col("benchmark_avg_value") - F.col("focus_avg_value")).alias("gap_benchmark_minus_focus"),
    )


def series_window() -> Window:
    return Window.partitionBy("entity_code", "indicator_code")


def recency_rank(fact: DataFrame) -> DataFrame:
    """Number each series from its newest year: rank 1 is the latest row."""
    w = series_window().orderBy(F.col("year").desc())
    return fact.withColumn("recency_rank", F.row_number().over(w).cast("bigint"))


def latest_flag(fact: DataFrame) -> DataFrame:
    """Flag exactly one row per series, the one with the newest year."""
    return recency_rank(fact).withColumn(
        "is_latest_observation", F.col("recency_rank") == 1
    ).drop("recency_rank")


def wide_mart(fact: DataFrame, gap: DataFrame) -> DataFrame:
    """Every fact row beside its indicator-year cohort averages and gap, with recency."""
    g = gap.select("indicator_code", "year", "focus_avg_value", "benchmark_avg_value",
                   "gap_benchmark_minus_focus")
    ranked = recency_rank(fact)
    return ranked.join(g, ["indicator_code", "year"], "left").select(
        "entity_code", "entity_name", "entity_group", "indicator_code", "indicator_name",
        "category", "year", F.col("value").alias("entity_value"), "unit",
        "focus_avg_value", "benchmark_avg_value", "gap_benchmark_minus_focus",
        "recency_rank", (F.col("recency_rank") == 1).alias("is_latest_observation"),
    )


def panel_health(staged: DataFrame, as_of=DEFAULT_AS_OF, approximate: bool = False,
                 rsd: float = 0.01) -> DataFrame:
    """One-row health summary: last load and its age, rows, distinct codes, year span.

    With ``approximate`` the two distinct counts use HyperLogLog++ sketches
    (relative standard deviation ``rsd``), which merge map-side and need no
    extra shuffle of the codes; everything else stays exact.
    """
    if approximate:
        entities = F.approx_count_distinct("entity_code", rsd)
        indicators = F.approx_count_distinct("indicator_code", rsd)
    else:
        entities = F.count_distinct("entity_code")
        indicators = F.count_distinct("indicator_code")
    summary = staged.agg(
        F.max("loaded_at").alias("last_refresh_at"),
        F.count(F.lit(1)).cast("bigint").alias("total_observations"),
        entities.cast("bigint").alias("entities_present"),
        indicators.cast("bigint").alias("indicators_present"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
    )
    return summary.select(
        "last_refresh_at",
        age_since(as_of, F.col("last_refresh_at")).alias("time_since_refresh"),
        "total_observations", "entities_present", "indicators_present",
        "earliest_year", "latest_year",
    )


def latest_standing(fact: DataFrame, gap: DataFrame) -> DataFrame:
    """The newest row(s) of every series beside both cohort averages of that year."""
    newest = fact.withColumn("_newest", F.max("year").over(series_window()))
    latest = newest.where(F.col("year") == F.col("_newest")).drop("_newest")
    g = gap.select("indicator_code", "year", "focus_avg_value", "benchmark_avg_value",
                   "gap_benchmark_minus_focus")
    return latest.join(g, ["indicator_code", "year"], "left").select(
        "entity_code", "entity_name", "entity_group", "indicator_code", "indicator_name",
        "category", "year", F.col("value").alias("entity_value"), "unit",
        "focus_avg_value", "benchmark_avg_value", "gap_benchmark_minus_focus",
    )


def gap_trend(gap: DataFrame) -> DataFrame:
    """Each indicator's non-null gaps by year, with the previous such year and the change."""
    w = Window.partitionBy("indicator_code").orderBy("year")
    gaps = gap.where(F.col("gap_benchmark_minus_focus").isNotNull()).select(
        "indicator_code", "year", F.col("gap_benchmark_minus_focus").alias("gap")
    )
    return gaps.select(
        "indicator_code", "year", "gap",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("gap").over(w).alias("prev_gap"),
    ).withColumn("gap_change", (F.col("gap") - F.col("prev_gap")).cast(gaps.schema["gap"].dataType))


def gap_trend_fit(gap: DataFrame) -> DataFrame:
    """Least-squares line of each indicator's gap over the years.

    Uses the closed-form slope from five running sums, which aggregate
    map-side; the years are centred on the indicator's first year to keep the
    double arithmetic well conditioned.
    """
    gaps = gap.where(F.col("gap_benchmark_minus_focus").isNotNull()).select(
        "indicator_code", "year", F.col("gap_benchmark_minus_focus").cast("double").alias("y")
    )
    stats = gaps.groupBy("indicator_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("year").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("year", "y").alias("sxy"),
        F.var_pop("year").alias("sxx"),
    )
    slope = F.when(F.col("n_years") >= 2, F.col("sxy") / F.col("sxx"))
    fitted = F.when(
        F.col("n_years") >= 2,
        F.col("my") + (F.col("sxy") / F.col("sxx")) * (F.col("last_year") - F.col("mx")),
    ).otherwise(F.col("my"))
    return stats.select(
        "indicator_code", "n_years", "first_year", "last_year",
        slope.alias("slope"), fitted.alias("fitted_last"),
    )
