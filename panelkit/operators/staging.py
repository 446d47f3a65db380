"""Staging models: the landing table and the two metadata lists, lightly shaped.

Staging never trims, case-folds or deduplicates: repeated metadata codes and
odd text are kept so that the quality checks can see them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions.cohorts import entity_group


def stage_observations(landing: DataFrame) -> DataFrame:
    """Landing rows that carry a value (zero kept), all eight columns unchanged."""
    return landing.where(F.col("value").isNotNull()).select(
        *[F.col(c) for c in schemas.LANDING_COLUMNS]
    )


def classify_entities(entities: DataFrame) -> DataFrame:
    """The entity list with each row's cohort: Focus, Benchmark or Other."""
    return entities.select(
        "entity_code", "entity_name", "is_focus", "is_benchmark",
        entity_group().alias("entity_group"), "region", "capital",
    )


def stage_indicators(indicators: DataFrame) -> DataFrame:
    """The indicator list: code, name, category, unit and polarity, unchanged."""
    return indicators.select(
        "indicator_code", "indicator_name", "category", "unit", "is_higher_better"
    )
