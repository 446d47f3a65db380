"""The job clock and freshness grading.

A job's clock (``as_of``) is an argument fixed once per run, so reruns of the
same build give identical tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-07-01T00:00:00Z"
WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 72


def parse_as_of(as_of: str | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        stamp = as_of
    else:
        stamp = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc)


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """The clock as a TIMESTAMP literal, built from epoch microseconds.

    Going through epoch time keeps the instant exact whatever the session
    time zone is.
    """
    stamp = parse_as_of(as_of)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (stamp - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def age_since(as_of: str | dt.datetime, column: Column) -> Column:
    """``as_of - column`` as an INTERVAL DAY TO SECOND."""
    return as_of_literal(as_of) - column


def freshness_status(age: Column, warn_hours: int = WARN_AFTER_HOURS,
                     error_hours: int = ERROR_AFTER_HOURS) -> Column:
    """'error' past ``error_hours``, 'warn' past ``warn_hours``, else 'pass'.

    An age exactly on a limit takes the milder grade; an unknown age (no data)
    is an error.
    """
    return (
        F.when(age.isNull(), F.lit("error"))
        .when(age > F.make_dt_interval(F.lit(0), F.lit(error_hours)), F.lit("error"))
        .when(age > F.make_dt_interval(F.lit(0), F.lit(warn_hours)), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
