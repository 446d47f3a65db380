"""Jobs for series coverage, cohort statistics, rankings and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import analytics, estimates
from panelkit.plans.models import PanelModels
from panelkit.session import JobTables


def _m(spark, base_dir) -> PanelModels:
    return PanelModels.from_dir(spark, base_dir)


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, years reported and holes of each entity-indicator series."""
    return analytics.series_coverage(_m(spark, base_dir).staged)


def coverage_by_indicator_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting entities of each cohort per indicator and year."""
    return analytics.coverage_by_indicator_year(_m(spark, base_dir).fact)


def latest_year_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years each series' newest value trails its indicator's newest year."""
    staged = _m(spark, base_dir).staged
    newest = JobTables(spark, "latest_year_lag").write(analytics.newest_years(staged), "newest")
    return analytics.latest_year_lag(staged, newest)


def cohort_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, range and standard deviation of each cohort per indicator and year."""
    return analytics.cohort_dispersion(_m(spark, base_dir).fact)


def cohort_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact cohort median per indicator and year."""
    return analytics.cohort_median(_m(spark, base_dir).fact)


def cohort_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based cohort median per indicator and year."""
    return analytics.cohort_median_approx(_m(spark, base_dir).fact)


def interpolate_missing_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line values for the missing years inside each series."""
    return analytics.interpolate_missing_years(_m(spark, base_dir).staged)


def entity_latest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entity's newest value and year for every indicator it reports."""
    return analytics.entity_latest_profile(_m(spark, base_dir).fact)


def focus_missing_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focus entities lacking a value for an indicator's newest year."""
    return analytics.focus_missing_latest(_m(spark, base_dir).fact)


def gap_direction_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and year, indicators where Focus trails or leads, by polarity."""
    m = _m(spark, base_dir)
    return analytics.gap_direction_by_category(m.gap, m.indicators)


def year_over_year_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation with the previous reported year and the change since."""
    return analytics.year_over_year_change(_m(spark, base_dir).staged)


def entity_rank_in_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity ranks per indicator and year, best first by polarity."""
    m = _m(spark, base_dir)
    return analytics.entity_rank_in_year(m.staged, m.entities, m.indicators)


def latest_vs_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each series' latest value beats that year's benchmark average."""
    m = _m(spark, base_dir)
    # Stored first, the small gap table has a known size when the join is planned.
    gap = JobTables(spark, "latest_vs_benchmark").write(m.gap, "gap")
    return analytics.latest_vs_benchmark(m.staged, m.entities, m.indicators, gap)


def entity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entity's average standing per year over all indicators it reports."""
    return analytics.entity_score(entity_rank_in_year(spark, base_dir))


def gap_change_same_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each indicator's gap moved within a year among entities that report both years."""
    m = _m(spark, base_dir)
    return analytics.gap_change_same_entities(m.staged, m.dim_entities, m.dim_indicators)


def years_behind_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many years each Focus entity trails the Benchmark average, per indicator."""
    m = _m(spark, base_dir)
    gap = JobTables(spark, "years_behind").write(m.gap, "gap")
    return analytics.years_behind_benchmark(m.staged, m.dim_entities, m.indicators, gap)


def estimate_unpublished_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """An estimate for every series that has no value yet in its indicator's newest year."""
    staged, tables = _m(spark, base_dir).staged, JobTables(spark, "estimates")
    newest = tables.write(analytics.newest_years(staged), "newest")
    tried = tables.write(estimates.forecasts(estimates.origins(staged, newest)), "forecasts")
    return estimates.unpublished_values(tried, tables.write(estimates.best_ways(tried), "best"))
