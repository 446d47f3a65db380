"""Series and cohort analytics over the staged panel and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions.cohorts import BENCHMARK, FOCUS, OTHER
from panelkit.operators.ranking import value_positions

SERIES = schemas.SERIES
COHORT_KEY = ["indicator_code", "year", "entity_group"]


def series_coverage(staged: DataFrame) -> DataFrame:
    """First and last year, years reported and holes inside the span, per series."""
    return staged.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
    ).withColumn(
        "n_missing",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("bigint"),
    )


def coverage_by_indicator_year(fact: DataFrame) -> DataFrame:
    """Distinct reporting entities of each cohort per indicator and year.

    Deduplicates (indicator, year, cohort, entity) first, with map-side
    partial aggregation, then counts per cohort in one pass.
    """
    distinct = fact.select("indicator_code", "year", "entity_group", "entity_code").distinct()
    return distinct.groupBy("indicator_code", "year").agg(
        F.count_if(F.col("entity_group") == FOCUS).cast("bigint").alias("focus_entities"),
        F.count_if(F.col("entity_group") == BENCHMARK).cast("bigint").alias("benchmark_entities"),
        F.count_if(F.col("entity_group") == OTHER).cast("bigint").alias("other_entities"),
    )


def newest_years(staged: DataFrame) -> DataFrame:
    """Each indicator's newest reported year."""
    return staged.groupBy("indicator_code").agg(F.max("year").alias("indicator_latest_year"))


def latest_year_lag(staged: DataFrame, newest: DataFrame) -> DataFrame:
    """How many years each series' newest value trails its indicator's newest year.

    Pass ``newest_years`` as a stored table: the planner then knows how small it is and leaves the
    series where they are.
    """
    series = staged.groupBy(*SERIES).agg(F.max("year").alias("latest_year"))
    return series.join(newest, "indicator_code").select(
        "entity_code", "indicator_code", "latest_year", "indicator_latest_year",
        (F.col("indicator_latest_year") - F.col("latest_year")).alias("lag"),
    )


def _cohort_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("entity_group").isin(FOCUS, BENCHMARK))


def cohort_dispersion(fact: DataFrame) -> DataFrame:
    """Count, min, max and population standard deviation per indicator, year and cohort."""
    return _cohort_rows(fact).groupBy(*COHORT_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_pop(F.col("value").cast("double")).alias("stddev_value"),
    )


def cohort_median(fact: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Exact median per indicator, year and cohort, mean of the two middle values when n is even.

    Built on distributed positions (``value_positions``), so a huge cohort is
    ordered across many tasks and only the one or two middle values are kept.
    """
    placed = value_positions(_cohort_rows(fact), COHORT_KEY, "value", num_partitions)
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    middle = placed.where((F.col("_before") < hi) & (F.col("_before") + F.col("_n") >= lo))
    return middle.groupBy(*COHORT_KEY, F.col("_total").alias("n")).agg(
        F.avg(F.col("value").cast("double")).alias("median_value")
    )


def cohort_median_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per indicator, year and cohort from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges partial summaries map-side; its rank error is at most
    ``n / accuracy``.  ``n`` stays exact.
    """
    return _cohort_rows(fact).groupBy(*COHORT_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(F.col("value").cast("double"), 0.5, accuracy).alias("median_value"),
    )


def interpolate_missing_years(staged: DataFrame) -> DataFrame:
    """Straight-line values for the missing years strictly inside each series."""
    w = Window.partitionBy(*SERIES).orderBy("year")
    pairs = staged.select(
        *SERIES, "year", F.col("value").cast("double").alias("v"),
        F.lead("year").over(w).alias("next_year"),
        F.lead(F.col("value").cast("double")).over(w).alias("next_v"),
    ).where(F.col("next_year") > F.col("year") + 1)
    filled = pairs.select(
        *SERIES, "year", "v", "next_year", "next_v",
        F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("y"),
    )
    frac = (F.col("y") - F.col("year")) / (F.col("next_year") - F.col("year"))
    return filled.select(
        *SERIES, F.col("y").alias("year"),
        (F.col("v") + (F.col("next_v") - F.col("v")) * frac).alias("value"),
    )


def year_over_year_change(staged: DataFrame) -> DataFrame:
    """Each observation with the previous reported year of its series and the change."""
    w = Window.partitionBy(*SERIES).orderBy("year")
    prev = staged.select(
        *SERIES, "year", "value",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("value").over(w).alias("prev_value"),
    )
    return prev.select(
        *SERIES, "year", "value", "prev_year", "prev_value",
        # Subtracting at full precision would round the 18th decimal away.
        (F.col("value").cast("decimal(37,18)") - F.col("prev_value").cast("decimal(37,18)"))
        .cast(schemas.VALUE_TYPE).alias("change"),
        (F.col("year") - F.col("prev_year")).alias("years_between"),
    )


def latest_per_series(fact: DataFrame) -> DataFrame:
    """(entity, indicator) -> newest year and its value, one row per series."""
    newest = fact.groupBy(*SERIES).agg(
        F.max_by(F.struct("year", "value"), "year").alias("_latest")
    )
    return newest.select(*SERIES, F.col("_latest.year").alias("year"),
                         F.col("_latest.value").alias("value"))


def entity_latest_profile(fact: DataFrame) -> DataFrame:
    """One row per entity mapping each reported indicator to its newest value and year.

    The per-entity maps hold one entry per indicator, so their size is bounded
    by the fixed indicator list, not by the data.
    """
    latest = latest_per_series(fact)
    return latest.groupBy("entity_code").agg(
        F.map_from_entries(F.collect_list(F.struct("indicator_code", "value"))).alias("latest_values"),
        F.map_from_entries(F.collect_list(F.struct("indicator_code", "year"))).alias("latest_years"),
    )


def focus_missing_latest(fact: DataFrame) -> DataFrame:
    """Focus entities without a value for an indicator's newest reported year.

    Every Focus entity is paired with every indicator that has fact rows
    (one row per indicator), and pairs the entity reports at the newest year are removed
    with an anti join.
    """
    newest = fact.groupBy("indicator_code").agg(F.max("year").alias("indicator_latest_year"))
    focus = fact.where(F.col("entity_group") == FOCUS).select("entity_code").distinct()
    series = fact.groupBy(*SERIES).agg(F.max("year").alias("entity_latest_year"))
    grid = focus.crossJoin(newest)
    current = fact.select("entity_code", "indicator_code", F.col("year").alias("indicator_latest_year")).distinct()
    missing = grid.join(current, ["entity_code", "indicator_code", "indicator_latest_year"], "left_anti")
    return missing.join(series, SERIES, "left").select(
        "entity_code", "indicator_code", "indicator_latest_year", "entity_latest_year"
    )


def indicator_polarity(indicators: DataFrame) -> DataFrame:
    """indicator_code -> lower_is_better (true when any listing says higher is not better)."""
    return indicators.groupBy("indicator_code").agg(
        F.bool_or(F.coalesce(~F.col("is_higher_better"), F.lit(False))).alias("lower_is_better")
    )


def ranked_rows(staged: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Staged rows with a known entity and indicator (semi joins: copies add no rows)."""
    return staged.join(entities.select("entity_code"), "entity_code", "left_semi").join(
        indicators.select("indicator_code"), "indicator_code", "left_semi"
    ).select(*staged.columns)


def entity_rank_in_year(staged: DataFrame, entities: DataFrame, indicators: DataFrame,
                        num_partitions: int | None = None) -> DataFrame:
    """Competition rank of entities per indicator and year, best first, by polarity."""
    rows = ranked_rows(staged, entities, indicators).select(*SERIES, "year", "value").join(
        indicator_polarity(indicators), "indicator_code"
    )
    key = ["indicator_code", "year"]
    placed = value_positions(rows, key, "value", num_partitions)
    larger = F.col("_total") - F.col("_before") - F.col("_n")
    ahead = F.when(F.col("lower_is_better"), F.col("_before")).otherwise(larger)
    return rows.join(placed, [*key, "value"]).select(
        "entity_code", "indicator_code", "year", "value",
        (ahead + 1).alias("rank"), F.col("_total").alias("n_ranked"),
    )


def entity_score(ranked: DataFrame) -> DataFrame:
    """Each entity's average standing per year over the indicators it reports.

    A standing is the share of ranked entities that are not ahead, so the best has 1.
    """
    standing = 1 - (F.col("rank") - 1) / F.col("n_ranked")
    return ranked.groupBy("entity_code", "year").agg(
        F.count(F.lit(1)).alias("n_indicators"), F.avg(standing).alias("score"))


def gap_change_same_entities(staged: DataFrame, dim_ent: DataFrame, dim_ind: DataFrame) -> DataFrame:
    """Each cohort's average change since the year before, over entities with a value in both years.

    An entity counts once per cohort, however often the list repeats it.  A cohort without such entities
    has NULL in both its columns; ``gap_change`` is benchmark minus focus.
    """
    year_before = Window.partitionBy(*SERIES).orderBy("year").rangeBetween(-1, -1)
    exact = lambda c: c.cast("decimal(37,18)")
    changes = staged.select(
        *SERIES, "year",
        (exact(F.col("value")) - exact(F.max("value").over(year_before))).cast(schemas.VALUE_TYPE).alias("change"),
    ).where(F.col("change").isNotNull())
    cohorts = dim_ent.where(F.col("entity_group").isin(FOCUS, BENCHMARK)).select("entity_code", "entity_group").distinct()
    rows = changes.join(dim_ind.select("indicator_code"), "indicator_code", "left_semi").join(cohorts, "entity_code")
    of = lambda group: F.when(F.col("entity_group") == group, F.col("change"))
    counted = lambda group: F.nullif(F.count(of(group)), F.lit(0))
    return rows.groupBy("indicator_code", "year").agg(
        counted(FOCUS).alias("focus_entity_count"), F.avg(of(FOCUS)).alias("focus_change"),
        counted(BENCHMARK).alias("benchmark_entity_count"), F.avg(of(BENCHMARK)).alias("benchmark_change"),
    ).withColumn("gap_change", F.col("benchmark_change") - F.col("focus_change"))


def latest_vs_benchmark(staged: DataFrame, entities: DataFrame, indicators: DataFrame,
                        gap: DataFrame) -> DataFrame:
    """Whether each series' latest value beats that year's benchmark average, by polarity."""
    rows = ranked_rows(staged, entities, indicators)
    latest = latest_per_series(rows)
    bench = gap.select("indicator_code", "year", "benchmark_avg_value")
    joined = latest.join(bench, ["indicator_code", "year"], "left").join(
        indicator_polarity(indicators), "indicator_code"
    )
    beats = F.when(
        F.col("lower_is_better"), F.col("value") < F.col("benchmark_avg_value")
    ).otherwise(F.col("value") > F.col("benchmark_avg_value"))
    return joined.select(
        "entity_code", "indicator_code", "year", "value", "benchmark_avg_value",
        beats.alias("beats_benchmark"),
    )


def years_behind_benchmark(staged: DataFrame, dim_ent: DataFrame, indicators: DataFrame, gap: DataFrame) -> DataFrame:
    """For each Focus series' latest value, the latest year whose benchmark average was not better, by polarity.

    Series whose latest year has no benchmark average are left out.  Both results are NULL if the average was
    always better, and ``years_behind`` is 0 for an entity that is level or ahead.
    """
    focus = dim_ent.where(F.col("entity_group") == FOCUS).select("entity_code")
    latest = latest_per_series(staged.join(focus, "entity_code", "left_semi"))
    # One short list of yearly averages per indicator.
    averages = gap.where("benchmark_avg_value IS NOT NULL").groupBy("indicator_code").agg(
        F.collect_list(F.struct("year", F.col("benchmark_avg_value").alias("average"))).alias("averages"))
    rows = latest.join(averages, "indicator_code").join(indicator_polarity(indicators), "indicator_code")
    reached = F.filter("averages", lambda a: (a["year"] <= F.col("year")) & F.when(
        F.col("lower_is_better"), a["average"] >= F.col("value")).otherwise(a["average"] <= F.col("value")))
    matched = F.array_max(F.transform(reached, lambda a: a["year"]))
    return rows.where(F.exists("averages", lambda a: a["year"] == F.col("year"))).select(
        "entity_code", "indicator_code", "year", "value", matched.alias("matched_year"), (F.col("year") - matched).alias("years_behind"))


def gap_direction_by_category(gap: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per category and year, indicators where Focus trails or leads Benchmark, by polarity."""
    listed = indicators.select("indicator_code", "category", "is_higher_better").distinct()
    gaps = gap.where(F.col("gap_benchmark_minus_focus").isNotNull()).select(
        "indicator_code", "year", F.col("gap_benchmark_minus_focus").alias("g")
    )
    higher = F.coalesce(F.col("is_higher_better"), F.lit(True))
    behind = (higher & (F.col("g") > 0)) | (~higher & (F.col("g") < 0))
    ahead = (higher & (F.col("g") < 0)) | (~higher & (F.col("g") > 0))
    return gaps.join(listed, "indicator_code").groupBy("category", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_indicators"),
        F.count_if(behind).cast("bigint").alias("n_focus_behind"),
        F.count_if(ahead).cast("bigint").alias("n_focus_ahead"),
    )
