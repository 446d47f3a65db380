"""Declared data checks over the models.

Each check returns a DataFrame of violations (empty means pass) or, for the
suite, one summary row per declared check.  Not-null counts look only at rows with
a NULL, so that Parquet's statistics spare reading files without one, and a relation
is scanned once for all its relationships.  Every check aggregates map-side before it shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.clock import DEFAULT_AS_OF, age_since, freshness_status
from panelkit.functions.cohorts import COHORTS

ACCEPTED_CATEGORIES = ("digital", "infrastructure", "economy", "governance", "demographics")

# The declared checks, by relation.
NOT_NULL = {
    "stage_observations": ["entity_code", "indicator_code", "year", "value"],
    "classify_entities": ["entity_code"],
    "stage_indicators": ["indicator_code"],
    "dim_entities": ["entity_code"],
    "dim_indicators": ["indicator_code"],
    "fact_observations": ["entity_code", "indicator_code", "value"],
    "cohort_gap": ["indicator_code"],
    "panel_health": ["last_refresh_at", "total_observations", "entities_present",
                     "indicators_present"],
    "wide_mart": ["entity_value"],
}
UNIQUE = [
    ("classify_entities", "entity_code"),
    ("dim_entities", "entity_code"),
    ("stage_indicators", "indicator_code"),
    ("dim_indicators", "indicator_code"),
]
ACCEPTED = [
    ("classify_entities", "entity_group", COHORTS),
    ("stage_indicators", "category", ACCEPTED_CATEGORIES),
]
RELATIONSHIPS = [
    ("fact_observations", "entity_code", "dim_entities", "entity_code"),
    ("fact_observations", "indicator_code", "dim_indicators", "indicator_code"),
]

SUMMARY_COLUMNS = ["relation", "column_name", "check_name", "failures", "status"]


def _status(failures):
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@dataclass
class Relations:
    """The models a check suite runs over, by name."""

    frames: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]


def not_null_counts(relations: Relations) -> DataFrame:
    """One row per declared not-null check with its NULL count and status."""
    parts = []
    for relation, columns in NOT_NULL.items():
        with_null = relations[relation].where(reduce(or_, (F.col(c).isNull() for c in columns)))
        counts = with_null.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
            for c in columns
        ])).alias("s"))
        parts.append(stacked.select(
            F.lit(relation).alias("relation"), "s.column_name",
            F.lit("not_null").alias("check_name"), "s.failures",
        ))
    out = _union(parts)
    return out.withColumn("status", _status(F.col("failures")))


def unique_violations(relations: Relations) -> DataFrame:
    """Repeated non-null values of every declared unique column."""
    parts = [
        relations[rel].where(F.col(col).isNotNull()).groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") > 1)
        .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
                F.col(col).alias("value"), "n")
        for rel, col in UNIQUE
    ]
    return _union(parts)


def accepted_values_violations(relations: Relations) -> DataFrame:
    """Distinct non-null values outside each declared accepted list, with their row counts."""
    parts = [
        relations[rel].where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
                F.col(col).alias("value"), "n")
        for rel, col, values in ACCEPTED
    ]
    return _union(parts)


def relationship_violations(relations: Relations) -> DataFrame:
    """Child rows whose non-null code has no parent row."""
    parts = []
    for child in dict.fromkeys(r[0] for r in RELATIONSHIPS):
        rows, missing = relations[child], {}
        for col, parent, parent_col in (r[1:] for r in RELATIONSHIPS if r[0] == child):
            known = f"_known_{col}"
            parents = relations[parent].select(F.col(parent_col).alias(col)).distinct().withColumn(known, F.lit(True))
            rows = rows.join(parents, col, "left")
            missing[col] = F.col(col).isNotNull() & F.col(known).isNull()
        orphans = [F.when(test, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, test in missing.items()]
        found = rows.where(reduce(or_, missing.values())).select("year", F.explode(F.array_compact(F.array(*orphans))).alias("orphan"))
        parts.append(found.select(F.lit(child).alias("relation"), "orphan.column_name", "orphan.value", "year"))
    return _union(parts)


def check_suite(relations: Relations) -> DataFrame:
    """All 25 declared checks with failures and pass/fail status."""
    unique = unique_violations(relations).groupBy("relation", "column_name").agg(
        F.count(F.lit(1)).alias("failures"))
    accepted = accepted_values_violations(relations).groupBy("relation", "column_name").agg(
        F.count(F.lit(1)).alias("failures"))
    related = relationship_violations(relations).groupBy("relation", "column_name").agg(
        F.count(F.lit(1)).alias("failures"))

    def declared(pairs, name, found):
        spine = relations["dim_indicators"].sparkSession.createDataFrame(
            [(r, c) for r, c in pairs], "relation string, column_name string"
        )
        counted = spine.join(found, ["relation", "column_name"], "left")
        return counted.select(
            "relation", "column_name", F.lit(name).alias("check_name"),
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        )

    parts = [
        not_null_counts(relations).select(*SUMMARY_COLUMNS[:4]),
        declared(UNIQUE, "unique", unique),
        declared([(r, c) for r, c, _ in ACCEPTED], "accepted_values", accepted),
        declared([(r, c) for r, c, _, _ in RELATIONSHIPS], "relationships", related),
    ]
    return _union(parts).withColumn("status", _status(F.col("failures")))


def check_freshness(landing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Grade the age of the newest load: pass, warn past 24 h, error past 72 h or when empty."""
    last = landing.agg(F.max("loaded_at").alias("last_loaded_at"))
    age = age_since(as_of, F.col("last_loaded_at"))
    return last.select("last_loaded_at", age.alias("age"), freshness_status(age).alias("status"))


def check_primary_key(landing: DataFrame) -> DataFrame:
    """Rows breaking the landing key: NULL key parts, NULL loaded_at, repeated keys."""
    key_cols = ["entity_code", "indicator_code", "year"]
    null_key = landing.where(
        F.col("entity_code").isNull() | F.col("indicator_code").isNull() | F.col("year").isNull()
    ).select(F.lit("null_key").alias("kind"), *key_cols, F.lit(1).cast("bigint").alias("n"))
    null_loaded = landing.where(F.col("loaded_at").isNull()).select(
        F.lit("null_loaded_at").alias("kind"), *key_cols, F.lit(1).cast("bigint").alias("n")
    )
    repeated = (
        landing.where(F.col("entity_code").isNotNull() & F.col("indicator_code").isNotNull()
                      & F.col("year").isNotNull())
        .groupBy(*key_cols).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("duplicate_key").alias("kind"), *key_cols, "n")
    )
    return null_key.unionByName(null_loaded).unionByName(repeated)


class CheckFailed(RuntimeError):
    """Raised after reporting when a declared check or key check fails."""
