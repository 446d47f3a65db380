"""Audits of what the models silently drop or replace, and metadata hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.clock import DEFAULT_AS_OF, age_since, freshness_status


def orphan_observations(staged: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Staged rows the fact drops because the entity or indicator code is unknown."""
    ent = entities.select("entity_code").distinct().withColumn("_known_e", F.lit(True))
    ind = indicators.select("indicator_code").distinct().withColumn("_known_i", F.lit(True))
    tagged = staged.join(ent, "entity_code", "left").join(ind, "indicator_code", "left")
    reason = (
        F.when(F.col("_known_e").isNull() & F.col("_known_i").isNull(), F.lit("unknown_both"))
        .when(F.col("_known_e").isNull(), F.lit("unknown_entity"))
        .when(F.col("_known_i").isNull(), F.lit("unknown_indicator"))
    )
    return tagged.select("entity_code", "indicator_code", "year", "value",
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def _conflicts(df: DataFrame, code: str, label: str) -> DataFrame:
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_code = variants.groupBy(code).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_variants"),
    ).where(F.col("n_rows") > 1)
    return per_code.select(
        F.lit(label).alias("list"), F.col(code).alias("code"), "n_rows", "n_variants",
        (F.col("n_variants") > 1).alias("conflicting"),
    )


def metadata_conflicts(entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Codes listed more than once in a metadata list, and whether the copies differ.

    Whole rows are compared by grouping on every column, where NULLs are equal.
    """
    return _conflicts(entities, "entity_code", "entity").unionByName(
        _conflicts(indicators, "indicator_code", "indicator")
    )


def unit_mismatch(staged: DataFrame, indicators: DataFrame) -> DataFrame:
    """Staged units that differ from the indicator list's unit, which the fact replaces."""
    listed = indicators.select("indicator_code", F.col("unit").alias("metadata_unit")).distinct()
    rows = staged.where(F.col("unit").isNotNull()).select(
        "indicator_code", F.col("unit").alias("landing_unit")
    )
    joined = rows.join(listed, "indicator_code")
    return (
        joined.where(~F.col("landing_unit").eqNullSafe(F.col("metadata_unit")))
        .groupBy("indicator_code", "landing_unit", "metadata_unit")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def freshness_by_indicator(landing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each indicator's newest load time, its age, row count and freshness grade."""
    per = landing.groupBy("indicator_code").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )
    age = age_since(as_of, F.col("last_loaded_at"))
    return per.select("indicator_code", "last_loaded_at", age.alias("age"), "n_rows",
                      freshness_status(age).alias("status"))
