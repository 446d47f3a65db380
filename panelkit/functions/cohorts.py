"""Cohort labels and indicator polarity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FOCUS = "Focus"
BENCHMARK = "Benchmark"
OTHER = "Other"
COHORTS = (FOCUS, BENCHMARK, OTHER)


def entity_group(is_focus: str = "is_focus", is_benchmark: str = "is_benchmark") -> Column:
    """Focus when flagged focus, else Benchmark when flagged benchmark, else Other.

    A NULL flag counts as false, and an entity flagged both ways is Focus.
    """
    return (
        F.when(F.col(is_focus), F.lit(FOCUS))
        .when(F.col(is_benchmark), F.lit(BENCHMARK))
        .otherwise(F.lit(OTHER))
    )


def is_tracked(is_focus: str = "is_focus", is_benchmark: str = "is_benchmark") -> Column:
    """True when an entity belongs to either compared cohort (NULL flags are false)."""
    return F.coalesce(F.col(is_focus), F.lit(False)) | F.coalesce(F.col(is_benchmark), F.lit(False))
