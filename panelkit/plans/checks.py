"""Data-quality jobs: the declared checks, key and freshness checks, and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.clock import DEFAULT_AS_OF
from panelkit.operators import audit, marts, quality
from panelkit.plans.models import PanelModels
from panelkit.sources.tables import PanelInputs


def model_relations(models: PanelModels, as_of=DEFAULT_AS_OF) -> quality.Relations:
    """The checked models by name, built from one model graph."""
    return quality.Relations({
        "stage_observations": models.staged,
        "classify_entities": models.staged_entities,
        "stage_indicators": models.staged_indicators,
        "dim_entities": models.dim_entities,
        "dim_indicators": models.dim_indicators,
        "fact_observations": models.fact,
        "cohort_gap": models.gap,
        "panel_health": marts.panel_health(models.staged, as_of),
        "wide_mart": models.wide,
    })


def _relations(spark, base_dir, as_of):
    return model_relations(PanelModels.from_dir(spark, base_dir), as_of)


def raise_for_status(report: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` when any row of a check report has status 'fail'."""
    failed = report.where("status = 'fail'").collect()
    if failed:
        names = ", ".join(f"{r['relation']}.{r['column_name']}:{r['check_name']}" for r in failed)
        raise quality.CheckFailed(f"{len(failed)} check(s) failed: {names}")
    return report


def check_not_null(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """NULL counts for the 17 declared not-null columns."""
    return quality.not_null_counts(_relations(spark, base_dir, as_of))


def check_unique(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Repeated values of the 4 declared unique columns."""
    return quality.unique_violations(_relations(spark, base_dir, as_of))


def check_accepted_values(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Values outside the accepted cohort and category lists."""
    return quality.accepted_values_violations(_relations(spark, base_dir, as_of))


def check_relationships(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows whose entity or indicator has no dimension row."""
    return quality.relationship_violations(_relations(spark, base_dir, as_of))


def check_suite(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                fail_on_error: bool = False) -> DataFrame:
    """All 25 declared checks with failures and status; raises on failure if asked."""
    report = quality.check_suite(_relations(spark, base_dir, as_of))
    return raise_for_status(report) if fail_on_error else report


def check_freshness(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age grade of the landing table's newest load."""
    return quality.check_freshness(PanelInputs(spark, base_dir).landing, as_of)


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows breaking the key: NULL key parts, NULL loaded_at, repeated keys."""
    return quality.check_primary_key(PanelInputs(spark, base_dir).landing)


def orphan_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged observations the fact drops because a code is unknown."""
    m = PanelModels.from_dir(spark, base_dir)
    return audit.orphan_observations(m.staged, m.entities, m.indicators)


def metadata_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes listed more than once in the metadata lists, and whether copies differ."""
    inputs = PanelInputs(spark, base_dir)
    return audit.metadata_conflicts(inputs.entities, inputs.indicators)


def unit_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged units disagreeing with the indicator list's unit."""
    m = PanelModels.from_dir(spark, base_dir)
    return audit.unit_mismatch(m.staged, m.indicators)


def freshness_by_indicator(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Freshness grade of each indicator's newest load."""
    return audit.freshness_by_indicator(PanelInputs(spark, base_dir).landing, as_of)
