"""Jobs for the staging models, dimensions, fact and cohort marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.clock import DEFAULT_AS_OF
from panelkit.functions.cohorts import BENCHMARK, FOCUS
from panelkit.operators import marts
from panelkit.plans import publish
from panelkit.plans.models import PanelModels
from panelkit.session import JobTables
from panelkit.sinks import catalog


def stage_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows with a value, all eight columns unchanged."""
    return PanelModels.from_dir(spark, base_dir).staged


def classify_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entity list with each row's cohort."""
    return PanelModels.from_dir(spark, base_dir).staged_entities


def stage_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator list with code, name, category, unit and polarity."""
    return PanelModels.from_dir(spark, base_dir).staged_indicators


def dim_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven-column entity dimension."""
    return PanelModels.from_dir(spark, base_dir).dim_entities


def dim_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-column indicator dimension."""
    return PanelModels.from_dir(spark, base_dir).dim_indicators


def fact_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations joined to both dimensions; unknown codes dropped."""
    return PanelModels.from_dir(spark, base_dir).fact


def cohort_avg_focus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average value and row count of Focus entities per indicator and year."""
    return marts.cohort_average(PanelModels.from_dir(spark, base_dir).fact, FOCUS, "focus")


def cohort_avg_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average value and row count of Benchmark entities per indicator and year."""
    return marts.cohort_average(
        PanelModels.from_dir(spark, base_dir).fact, BENCHMARK, "benchmark"
    )


def cohort_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focus and Benchmark averages per indicator and year, gap benchmark minus focus."""
    return PanelModels.from_dir(spark, base_dir).gap


def cohort_gap_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focus and Benchmark averages and their gap per indicator, year and entity region."""
    m = PanelModels.from_dir(spark, base_dir)
    return marts.cohort_gap_by_region(m.staged, m.dim_entities, m.dim_indicators)


def recency_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows numbered from each series' newest year."""
    return marts.recency_rank(PanelModels.from_dir(spark, base_dir).fact)


def latest_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with each series' newest observation flagged."""
    return marts.latest_flag(PanelModels.from_dir(spark, base_dir).fact)


def wide_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the wide mart table: every fact row beside its cohort averages and gap, with recency."""
    m = PanelModels.from_dir(spark, base_dir)
    layer = publish.Layers().marts
    catalog.publish_layers(spark, [layer])
    # Stored first, the small gap table has a known size when the join is planned.
    gap = catalog.materialize_table(m.gap, f"{layer}.cohort_gap")
    return catalog.materialize_table(marts.wide_mart(m.fact, gap), f"{layer}.wide_mart")


def panel_health(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the health table: a one-row summary of the staged landing table."""
    layer = publish.Layers().marts
    catalog.publish_layers(spark, [layer])
    health = marts.panel_health(PanelModels.from_dir(spark, base_dir).staged, as_of)
    return catalog.materialize_table(health, f"{layer}.panel_health")


def panel_health_approx(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Health summary with sketch-based distinct counts for very large tables."""
    return marts.panel_health(
        PanelModels.from_dir(spark, base_dir).staged, as_of, approximate=True
    )


def latest_standing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' newest observation beside the cohort averages of that year."""
    m = PanelModels.from_dir(spark, base_dir)
    gap = JobTables(spark, "latest_standing").write(m.gap, "gap")
    return marts.latest_standing(m.fact, gap)


def gap_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indicator's non-null gaps by year with the previous gap and the change."""
    return marts.gap_trend(PanelModels.from_dir(spark, base_dir).gap)


def gap_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares slope of each indicator's gap over the years."""
    return marts.gap_trend_fit(PanelModels.from_dir(spark, base_dir).gap)
