"""The model graph: staging -> dimensions -> fact -> cohort marts.

``PanelModels`` wires the operators together once so every job reads the same
definitions.  All members are lazy DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import marts, staging
from panelkit.sources.tables import PanelInputs


@dataclass
class PanelModels:
    landing: DataFrame
    entities: DataFrame
    indicators: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, landing: DataFrame | None = None):
        inputs = PanelInputs(spark, base_dir)
        return cls(
            landing=inputs.landing if landing is None else landing,
            entities=inputs.entities,
            indicators=inputs.indicators,
        )

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_observations(self.landing)

    @cached_property
    def staged_entities(self) -> DataFrame:
        return staging.classify_entities(self.entities)

    @cached_property
    def staged_indicators(self) -> DataFrame:
        return staging.stage_indicators(self.indicators)

    @cached_property
    def dim_entities(self) -> DataFrame:
        return marts.dim_entities(self.entities)

    @cached_property
    def dim_indicators(self) -> DataFrame:
        return marts.dim_indicators(self.indicators)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_observations(self.staged, self.dim_entities, self.dim_indicators)

    @cached_property
    def gap(self) -> DataFrame:
        return marts.cohort_gap(self.fact)

    @cached_property
    def wide(self) -> DataFrame:
        return marts.wide_mart(self.fact, self.gap)
